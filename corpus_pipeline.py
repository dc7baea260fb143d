"""Pipeline that converts raw documents into packed training sequences using ``holdfast.llm.stages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm import stages
from holdfast.scratch import materialize, releases_scratch

STAGES = [
    ("quality_rules", stages.keep_prose),
    ("jaccard_join", stages.keep_one_of_each_group),
    ("suffix_array_dedup", stages.cut_repeated_passages),
    ("decontamination", stages.drop_contaminated),
    ("packing", stages.pack_sequences),
]


@releases_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet in the cluster's shared directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
