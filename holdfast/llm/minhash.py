"""Near-duplicate removal with MinHash: ``lsh_forest`` generates candidates, which are verified on full shingle sets.

1. Documents with identical shingle sets are deduplicated into one *node*, so exact duplicates add no further cost.
2. The forest buckets the nodes into regions. Only the texts of nodes that share a region are read a second time.
3. Each node is assigned a *leader*: the most representative member of the regions it shares the most digits with.
   A leader and its assigned nodes are verified together, in tiles of bounded size. Each set is therefore shuffled
   once, however many trees matched it, and a large cluster of near-duplicates is connected through its original.
4. Regions that still span multiple components are assigned to tiles by ``seating``, and the remaining candidate
   pairs are verified in the same way. A candidate is skipped only if it is already connected or cannot be similar.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.arrays import binary_array, lengths_to_offsets, concat_ranges
from holdfast.llm.columns import (
    map_groups,
    make_text_udf,
    utf8_bytes,
    with_struct_fields,
)
from holdfast.llm.components import smallest_reachable
from holdfast.llm.copies import distinct_texts
from holdfast.llm.lsh_forest import ForestConfig, forest_regions
from holdfast.llm.seating import assign_candidate_tiles
from holdfast.llm.shingles import (
    DOCUMENT_WEIGHT,
    BitmapFilter,
    to_shingle_sets,
    is_similar,
    set_digests,
    shingle_sets,
    unpack_uint64,
)
from holdfast.llm.sieve import approximate_semi_join
from holdfast.llm.steps import materialize_step
from holdfast.llm.texts import TextBatch
from holdfast.operators.joins import join_dimension
from holdfast.operators.ordering import explode_copies
from holdfast.scratch import releases_scratch

_FIRST_TRIES = 8


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Attributes:
        shingle_words: The number of words per shingle.
        percent: The minimum Jaccard similarity, as a percentage.
        forest: The default misses a pair with 85 percent similarity with probability below 3e-7, and far less often
            where labels are sparse. For a lower threshold, use ``ForestConfig.miss_chance`` to choose a configuration.
        tile_shingles: The target number of shingles per verification tile. Does not affect results.
    """

    shingle_words: int = 3
    percent: int = 85
    forest: ForestConfig = ForestConfig()
    tile_shingles: int = 2**18

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must lie between 1 and 100, and a shingle needs a word"
            )


def _compute_sketches(texts: TextBatch, search: MinHashConfig) -> dict:
    shingles, text_indices = shingle_sets(texts, search.shingle_words)
    sizes = np.bincount(text_indices, minlength=len(texts))
    signatures = search.forest.signatures(shingles, sizes)
    return {
        "n_shingles": sizes,
        "digest": set_digests(shingles, sizes),
        "signature": binary_array(
            signatures, signatures[0].nbytes * np.arange(len(texts) + 1)
        ),
    }


class _ShingleSets:
    """Computes exact intersection sizes between non-empty sets of 64-bit values, given as one concatenated array."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray) -> None:
        unique_values, self._numbers = np.unique(values, return_inverse=True)
        self.sizes = sizes
        self._offsets = lengths_to_offsets(sizes)
        self._marks = np.zeros(len(unique_values), bool)

    def overlaps(self, one: int, others: np.ndarray) -> np.ndarray:
        value_ids = self._numbers[self._offsets[one] : self._offsets[one + 1]]
        self._marks[value_ids] = True
        is_shared = self._marks[
            self._numbers[concat_ranges(self._offsets[others], self.sizes[others])]
        ]
        self._marks[value_ids] = False
        return np.add.reduceat(
            is_shared, lengths_to_offsets(self.sizes[others])[:-1], dtype=np.int64
        )


def _verify_candidates(batches: Iterator[pa.RecordBatch], percent: int) -> list[dict]:
    """Merge the components of a tile's similar candidates and return an edge from each to the smallest merged id."""
    rows = pa.concat_batches(list(batches))
    # Start with the nodes in the most regions, which are the most likely to connect all others at once.
    rows = rows.take(np.argsort(-rows["regions"].value_lengths().to_numpy()))
    shingles = _ShingleSets(*unpack_uint64(rows["shingles"]))
    bitmap_filter = BitmapFilter(rows, percent)
    regions = _ShingleSets(
        rows["regions"].flatten().to_numpy(), rows["regions"].value_lengths().to_numpy()
    )
    original_ids = rows["component"].to_numpy()
    sizes = shingles.sizes
    merged_ids = original_ids.copy()

    for i in range(len(rows) - 1):
        if (merged_ids[i:] == merged_ids[i]).all():
            break
        pending = bitmap_filter.later_partners(i)
        batch_size = _FIRST_TRIES
        # After one match in a component, skip the comparisons with its other members.
        while len(pending := pending[merged_ids[pending] != merged_ids[i]]):
            candidates = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = _FIRST_TRIES * batch_size
            candidates = candidates[regions.overlaps(i, candidates) > 0]
            matches = candidates[
                is_similar(
                    shingles.overlaps(i, candidates),
                    sizes[i],
                    sizes[candidates],
                    percent,
                )
            ]
            if len(matches):
                ids_to_merge = merged_ids[np.append(matches, i)]
                merged_ids[np.isin(merged_ids, ids_to_merge)] = ids_to_merge.min()
    return [
        {
            "left": original_ids[original_ids != merged_ids],
            "right": merged_ids[original_ids != merged_ids],
        }
    ]


def _links(seated: DataFrame, percent: int) -> DataFrame:
    tiles = seated.select(
        "tile", "component", "regions", "size", "shingles", "bitmap"
    ).groupBy("tile")
    return map_groups(
        tiles, partial(_verify_candidates, percent=percent), "left long, right long"
    )


class _Candidates(NamedTuple):
    """The result of LSH candidate generation for a corpus.

    Attributes:
        rows: The number of rows in the corpus.
        sketches: Each row's ``doc_id`` and ``n_shingles``, plus its shingle set's ``digest`` if eligible for matching.
        nodes: One ``node`` per distinct digest, with the first row that has it and that row's text hash ``variant``.
        memberships: One row per ``region`` and node, with its shared ``digits`` and the per-node total ``all_digits``.
    """

    rows: int
    sketches: DataFrame
    nodes: DataFrame
    memberships: DataFrame


@releases_scratch
def _find_candidates(documents: DataFrame, search: MinHashConfig) -> _Candidates:
    texts_df = documents.select(
        F.col("doc_id").cast("long"),
        utf8_bytes().alias("text"),
        F.xxhash64(utf8_bytes()).alias("variant"),
    )
    sketch_udf = make_text_udf(
        partial(_compute_sketches, search=search),
        "n_shingles long, digest binary, signature binary",
    )
    valid_digest = F.when(
        F.isnotnull("doc_id") & (F.col("n_shingles") > 0), F.col("digest")
    )
    sketches_df = materialize_step(
        with_struct_fields(texts_df, sketch_udf("text"))
        .drop("text")
        .withColumn("digest", valid_digest)
    )
    num_rows = sketches_df.count()

    first_row = F.expr("min(struct(doc_id, variant, n_shingles, signature)) AS first")
    deduplicated_df = (
        sketches_df.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(first_row)
        .select("digest", "first.*")
    )
    # Materializing makes the generated ids stable, regardless of which task attempt wrote them.
    nodes_df = materialize_step(
        deduplicated_df.withColumn("node", F.monotonically_increasing_id())
    )

    regions_df = forest_regions(nodes_df, num_rows, search.forest).repartition("node")
    digit_counts_df = regions_df.groupBy("region", "node").agg(
        F.sum("depth").alias("digits")
    )
    memberships_df = materialize_step(
        digit_counts_df.withColumn(
            "all_digits", F.sum("digits").over(Window.partitionBy("node"))
        )
    )
    return _Candidates(
        num_rows,
        *[
            materialize_step(df.drop("signature"), num_rows)
            for df in (sketches_df, nodes_df)
        ],
        memberships_df,
    )


def _candidate_nodes(candidates: _Candidates, tile_shingles: int) -> DataFrame:
    """Return each ``node`` that has a candidate, with its document, ``regions``, ``weight`` and assigned tile ``part``.

    ``leads`` is the number of tiles for which the node is the leader.
    """
    num_rows, _, nodes_df, memberships_df = candidates
    leaders_df = memberships_df.groupBy("region").agg(
        F.max_by("node", F.struct("all_digits", "node")).alias("leader")
    )
    node_leaders_df = materialize_step(
        join_dimension(
            memberships_df, materialize_step(leaders_df, num_rows), "region", "inner"
        )
        .repartition("node")
        .withColumn("votes", F.sum("digits").over(Window.partitionBy("node", "leader")))
        .groupBy("node")
        .agg(
            F.expr("max_by(leader, struct(votes, leader)) AS leader"),
            F.collect_list("region").alias("regions"),
        )
        .join(
            nodes_df.selectExpr(
                "node", "doc_id", "variant", f"n_shingles + {DOCUMENT_WEIGHT} AS weight"
            ),
            "node",
        ),
        num_rows,
    )
    tile_counts_df = materialize_step(
        node_leaders_df.groupBy("leader").agg(
            F.ceil(F.sum("weight") / tile_shingles).alias("parts")
        ),
        num_rows,
    )
    joined_df = join_dimension(node_leaders_df, tile_counts_df, "leader", "inner").join(
        tile_counts_df.toDF("node", "leads"), "node", "left"
    )
    return materialize_step(
        joined_df.withColumn(
            "part", F.expr("xxhash64(leader, pmod(xxhash64(node, leader), parts))")
        ),
        num_rows,
    )


@releases_scratch
def _cluster_candidates(
    candidates: _Candidates, documents: DataFrame, search: MinHashConfig
) -> DataFrame:
    """Return each non-root ``node`` with the smallest node reachable through verified matches as its ``parent``."""
    num_rows = candidates.rows
    nodes_df = _candidate_nodes(candidates, search.tile_shingles)
    texts_df = approximate_semi_join(
        distinct_texts(documents), nodes_df, "doc_id"
    ).withColumn("variant", F.xxhash64("text"))
    node_texts_df = texts_df.join(nodes_df, ["doc_id", "variant"]).select(
        "node", "regions", "part", "leads", "text"
    )
    sets_df = materialize_step(to_shingle_sets(node_texts_df, search.shingle_words))

    leader_replicas_df = explode_copies(sets_df, "leads", "tile").withColumn(
        "tile", F.xxhash64("node", F.col("tile") - 1)
    )
    initial_tiles_df = sets_df.withColumn("tile", F.col("part")).union(
        leader_replicas_df.filter("tile <> part")
    )
    parents_df = smallest_reachable(
        _links(initial_tiles_df.withColumn("component", F.col("node")), search.percent),
        num_rows,
    )

    memberships_df = nodes_df.join(parents_df, "node", "left").selectExpr(
        "explode(regions) AS group",
        "node",
        "weight",
        "part",
        "coalesce(parent, node) AS component",
    )
    remaining_tiles_df = assign_candidate_tiles(
        materialize_step(memberships_df),
        sets_df,
        search.percent,
        search.tile_shingles,
        num_rows,
    )
    return (
        parents_df
        if remaining_tiles_df is None
        else smallest_reachable(
            _links(remaining_tiles_df, search.percent).union(parents_df), num_rows
        )
    )


@releases_scratch
def minhash_components(
    documents: DataFrame, search: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row of ``documents``.

    Words are split on ASCII whitespace, with A to Z lowercased. Each text is read in full and reduced to its
    distinct shingles, compared by 64-bit hash; a text with fewer than ``shingle_words`` words is one shingle.
    The similarity threshold is inclusive. ``component_id`` is the smallest ``doc_id`` in the document's connected
    component, including its own, and the document with that id is the one kept.

    A null text or one without words has an empty set and matches nothing. A row with a null id also matches nothing;
    it is kept and has a null component. Duplicate rows get the same result, and different texts with the same id are
    matched independently. Other columns are ignored.
    """
    num_rows, sketches_df, nodes_df, _ = candidates = _find_candidates(
        documents, search
    )
    roots_df = nodes_df.join(
        _cluster_candidates(candidates, documents, search), "node", "left"
    )
    roots_df = materialize_step(
        roots_df.selectExpr("digest", "doc_id", "coalesce(parent, node) AS root"),
        num_rows,
    )
    min_doc_ids_df = materialize_step(
        roots_df.groupBy("root").agg(F.min("doc_id").alias("first")), num_rows
    )
    component_ids_df = materialize_step(
        join_dimension(roots_df, min_doc_ids_df, "root", "inner").select(
            "digest", "first"
        ),
        num_rows,
    )
    return (
        join_dimension(
            sketches_df.select("doc_id", "n_shingles", "digest"),
            component_ids_df,
            "digest",
            "left",
        )
        .selectExpr("doc_id", "n_shingles", "coalesce(first, doc_id) AS component_id")
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )
