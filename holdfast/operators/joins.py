"""A fact-to-dimension join that handles data skew by salting hot keys."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.session import estimate_size_bytes, get_shuffle_partitions

_SAMPLE_FRACTION = 0.01
_MAX_HOT_KEYS = 500


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    return estimate_size_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


def find_hot_keys(fact_df: DataFrame, key: str) -> list:
    """Return keys whose sampled row count exceeds half an average partition, up to the 500 most frequent."""
    sample_df = fact_df.select(key).dropna().sample(_SAMPLE_FRACTION, seed=0)
    # The rollup's grand total has a null key and sorts first.
    key_counts = (
        sample_df.rollup(key)
        .count()
        .orderBy(F.desc("count"), key)
        .take(_MAX_HOT_KEYS + 1)
    )
    threshold_divisor = 2 * get_shuffle_partitions(fact_df.sparkSession)
    return [
        row[key]
        for row in key_counts[1:]
        if row["count"] > max(1, key_counts[0]["count"] / threshold_divisor)
    ]


def join_dimension(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    key: str,
    how: str,
    narrow: bool = False,
) -> DataFrame:
    """Join ``fact_df`` to ``dimension_df``, which must have one row per join key.

    Spark broadcasts a dimension within the session's broadcast threshold, so the fact table is not
    shuffled. Otherwise both sides are shuffled: fact rows with hot or null keys are salted across
    all partitions, and only the dimension rows for those keys are replicated per salt value.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        narrow: whether dimension rows are only a few bytes each. If so, use a shuffle hash join with the
            dimension as the build side to avoid sorting the fact table.
    """
    spark = fact_df.sparkSession
    if fits_broadcast(dimension_df):
        return fact_df.join(dimension_df, key, how)

    is_hot = F.col(key).isin(find_hot_keys(fact_df, key)) | F.isnull(key)
    num_salts = F.when(is_hot, get_shuffle_partitions(spark)).otherwise(1)
    # Include the input partition ID in the salt so that exact duplicate rows are also distributed.
    hashable_columns = [
        f"`{name.replace('`', '``')}`"
        for name, dtype in fact_df.dtypes
        if not re.search("map<|variant", dtype)
    ]
    salt = F.pmod(F.hash(F.spark_partition_id(), *hashable_columns), num_salts)
    salt_column = f"_salt_{uuid.uuid4().hex}"
    replicated_df = dimension_df.withColumn(
        salt_column, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    replicated_df = replicated_df.hint("shuffle_hash") if narrow else replicated_df
    return (
        fact_df.withColumn(salt_column, salt)
        .join(replicated_df, [key, salt_column], how)
        .drop(salt_column)
    )
