"""Near-duplicate detection: an exact Jaccard self-join on word shingles, using signature trees.

1. Deduplicate documents with identical shingle sets, so that exact duplicates add no further work.
2. Split the corpus into *blocks* by prefix filtering, since a single tree over the corpus would have every bit
   set in its upper nodes. With shingles in a global rare-first order, two similar sets share several shingles in
   their prefixes (roughly the first quarter). Documents that share a prefix shingle are assigned to the block of
   one of them. One shared shingle is enough, so each set has slack to drop blocks that it matched by chance.
   This introduces no false negatives.
3. Prune members whose maximum possible overlap is too small even for the block's smallest set. Materialize
   the remaining sets and distribute them as hashes into *tiles* of bounded size. A ``SignatureTree`` joins each
   tile, emitting one edge per connected document rather than all pairs.
4. Randomly partition oversized blocks into tiles twice, and compare each one's most typical member (its *hub*)
   with all others. This connects a large cluster of near-duplicates in linear time. For members that are still
   disconnected, ``seating`` prunes tile pairs with bitmaps before any set is shuffled again.

Use ``jaccard_join`` to get the similar pairs themselves. It uses the same blocks and trees, but does not
skip pairs that are already connected, so its cost grows with the number of similar pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    HashIndex,
    binary_array,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    run_starts_and_lengths,
)
from holdfast.llm.columns import (
    map_groups,
    make_text_udf,
    utf8_bytes,
    with_struct_fields,
)
from holdfast.llm.components import smallest_reachable
from holdfast.llm.copies import distinct_texts, deduplicate_by_id
from holdfast.llm.postings import (
    TAG_FIELD,
    Postings,
    sample_common_keys,
    shuffle_by_key,
)
from holdfast.llm.seating import assign_candidate_tiles
from holdfast.llm.shingles import (
    DOCUMENT_WEIGHT,
    to_shingle_sets,
    set_digests,
    shingle_sets,
    unpack_uint64,
)
from holdfast.llm.sieve import approximate_semi_join, exact_anti_join
from holdfast.llm.signature_tree import SignatureTree
from holdfast.llm.steps import materialize_step
from holdfast.llm.texts import TextBatch, iter_text_batches
from holdfast.llm.workers import broadcast_per_worker
from holdfast.operators.joins import join_dimension
from holdfast.operators.ordering import explode_copies
from holdfast.scratch import releases_scratch

_POSTING = np.dtype([TAG_FIELD, ("doc_id", "<i8"), ("size", "<u4")])
_SUMMARY_FIELDS = (
    "n_shingles long, digest binary, rare_lead binary, common_blocks array<long>"
)
_LINKABLE_FILTER = "doc_id IS NOT NULL AND n_shingles > 0"

# Target fill ratio of a tile shared by small blocks.
_SHARED_TILE_FILL = 0.25

# A set gets one prefix shingle of slack per this many shingles of required overlap.
_OVERLAP_PER_SPARE = 32


@dataclass(frozen=True)
class JaccardConfig:
    """Similarity criteria, plus two tuning settings that only affect performance.

    Attributes:
        shingle_words: Number of words per shingle.
        percent: Minimum Jaccard similarity (intersection over union), as a percentage.
        tile_shingles: Target number of shingles per signature tree.
        common_documents: Approximate document frequency at which a shingle is ordered after the rare ones.
    """

    shingle_words: int = 5
    percent: int = 80
    tile_shingles: int = 2**18
    common_documents: int = 100

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must lie between 1 and 100, and a shingle needs a word"
            )


class _ShingleOrder:
    """Global shingle ordering: rare shingles by hash, followed by common shingles by sampled frequency."""

    def __init__(
        self, common: dict[str, np.ndarray], similarity: JaccardConfig
    ) -> None:
        self._index = HashIndex(common["key"])
        self._counts = common["count"]
        self._blocks = common["source"]
        self._similarity = similarity

    def summarise(self, texts: TextBatch) -> dict:
        """Return each set's size, digest and rare prefix shingles, and the blocks of its common prefix shingles."""
        shingles, doc_indices = shingle_sets(texts, self._similarity.shingle_words)
        sizes = np.bincount(doc_indices, minlength=len(texts))
        min_overlap = (sizes * self._similarity.percent + 99) // 100
        prefix_lengths = np.minimum(
            sizes, sizes - min_overlap + 1 + 2 * (min_overlap // _OVERLAP_PER_SPARE)
        )

        matches, slots = self._index.find(shingles)
        n_common = np.bincount(doc_indices[matches], minlength=len(texts))
        rare_lengths = np.minimum(prefix_lengths, sizes - n_common)
        rare_prefix = np.delete(shingles, matches)[
            concat_ranges(lengths_to_offsets(sizes - n_common)[:-1], rare_lengths)
        ]
        slots = slots[np.lexsort((self._counts[slots], doc_indices[matches]))]
        prefix_slots = slots[
            concat_ranges(
                lengths_to_offsets(n_common)[:-1], prefix_lengths - rare_lengths
            )
        ]
        return {
            "n_shingles": sizes,
            "digest": set_digests(shingles, sizes),
            "rare_lead": binary_array(
                rare_prefix, 8 * lengths_to_offsets(rare_lengths)
            ),
            "common_blocks": list_array(
                lengths_to_offsets(prefix_lengths - rare_lengths),
                self._blocks[prefix_slots],
            ),
        }


def _prefix_postings(batches: Iterator[pa.RecordBatch]) -> Postings:
    for batch in batches:
        for rows, prefixes in iter_text_batches(batch["rare_lead"]):
            postings = np.zeros(len(prefixes), _POSTING)
            postings["doc_id"], postings["size"] = (
                batch["doc_id"][rows],
                batch["n_shingles"][rows],
            )
            yield np.frombuffer(prefixes.data, np.uint64), np.repeat(
                postings, prefixes.lengths // 8
            )


def _build_rare_blocks(postings: np.ndarray, percent: int) -> dict:
    """Group documents that share a shingle into blocks keyed by minimum id, splitting where sizes differ too much."""
    postings = postings.take(
        np.argsort(
            postings["tag"].astype(np.uint64) << np.uint64(32) | postings["size"]
        )
    )
    sizes = postings["size"].astype(np.int64)
    is_group_start = run_start_mask(postings["tag"])
    is_group_start[1:] |= 100 * sizes[:-1] < percent * sizes[1:]
    starts, doc_counts = run_starts_and_lengths(is_group_start)
    blocks = np.repeat(np.minimum.reduceat(postings["doc_id"], starts), doc_counts)

    members = np.flatnonzero(np.repeat(doc_counts > 1, doc_counts))
    members = members[np.lexsort((postings["doc_id"][members], blocks[members]))]
    starts, counts = run_starts_and_lengths(
        run_start_mask(blocks[members], postings["doc_id"][members])
    )
    members = members[starts]
    return {
        "block": blocks[members],
        "doc_id": postings["doc_id"][members],
        "size": sizes[members],
        "votes": counts,
    }


def _block_members(
    summaries: DataFrame, classes: DataFrame, similarity: JaccardConfig
) -> DataFrame:
    """Return one row per (``block``, ``doc_id``), with the set's ``size``, ``weight`` and ``largest_partner``."""
    distinct_sets = summaries.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        *[F.first(name).alias(name) for name in ("n_shingles", "rare_lead")],
    )
    prefix_fraction = 1 - similarity.percent / 100 * (1 - 2 / _OVERLAP_PER_SPARE)
    estimated_postings = (
        classes.agg(F.sum(F.ceil(prefix_fraction * F.col("n_shingles")))).first()[0]
        or 0
    )
    reducer = partial(_build_rare_blocks, percent=similarity.percent)
    schema = "block long, doc_id long, size long, votes long"
    rare_members = shuffle_by_key(
        distinct_sets, _prefix_postings, _POSTING, estimated_postings, reducer, schema
    )
    common_members = classes.select(
        F.explode("common_blocks"), "doc_id", "n_shingles", F.lit(1)
    )

    set_window = Window.partitionBy("doc_id", "size")
    percent = similarity.percent
    slack_expr = f"(overlap div {_OVERLAP_PER_SPARE})"
    unshared_expr = f"greatest(size - overlap + 1 + 2 * {slack_expr} - all_votes, 0)"
    return (
        rare_members.union(common_members)
        .repartition("doc_id")
        .groupBy("block", "doc_id", "size")
        .agg(F.sum("votes").alias("votes"))
        .withColumn("overlap", F.expr(f"(size * {percent} + 99) div 100"))
        .withColumn(
            "weaker_votes", F.sum("votes").over(set_window.orderBy("votes", "block"))
        )
        .withColumn("all_votes", F.sum("votes").over(set_window))
        .filter(f"weaker_votes > {slack_expr}")
        .selectExpr(
            "block",
            "doc_id",
            "size",
            f"size + {DOCUMENT_WEIGHT} AS weight",
            f"(size - {unshared_expr}) * {100 + percent} div {percent} - size AS largest_partner",
        )
    )


def _link_tile(
    batches: Iterator[pa.RecordBatch], similarity: JaccardConfig
) -> list[dict]:
    rows = pa.concat_batches(list(batches))
    (shingles, sizes), components = (
        unpack_uint64(rows["shingles"]),
        rows["component"].to_numpy(),
    )
    component_ids, first_indices, classes = np.unique(
        components, return_index=True, return_inverse=True
    )
    merged_labels = SignatureTree(
        shingles, sizes, classes, similarity.percent
    ).connect()
    _, min_indices, groups = np.unique(
        merged_labels[first_indices], return_index=True, return_inverse=True
    )
    parents = component_ids[min_indices[groups]]
    return [
        {
            "left": component_ids[component_ids != parents],
            "right": parents[component_ids != parents],
        }
    ]


def _links(seated: DataFrame, similarity: JaccardConfig) -> DataFrame:
    """Self-join the sets in each tile. ``seated`` has each set's ``tile``, ``shingles`` and current ``component``."""
    tiles = seated.select("tile", "component", "shingles").groupBy("tile")
    return map_groups(
        tiles, partial(_link_tile, similarity=similarity), "left long, right long"
    )


def _hash_to_tile(salt: int) -> Column:
    return F.xxhash64(
        "block", F.lit(salt), F.pmod(F.xxhash64("doc_id", F.lit(salt)), "tiles")
    )


def _member_sets(
    documents: DataFrame,
    members: DataFrame,
    n_shared_tiles: int,
    shingle_words: int,
    rows: int,
) -> DataFrame:
    """Return each member's set as a ``node``, with a ``home`` tile per block and a ``second`` tile per large block.

    Only these sets are materialized, because the sets of the whole corpus would be larger than its text.
    """
    is_large = F.col("tiles") > 1
    home_tile = F.when(is_large, _hash_to_tile(0)).otherwise(
        F.pmod(F.xxhash64("block"), F.lit(n_shared_tiles))
    )
    aggs = F.collect_set(home_tile).alias("home"), F.collect_set(
        F.when(is_large, _hash_to_tile(1))
    ).alias("second")
    assignments = materialize_step(members.groupBy("doc_id").agg(*aggs), rows)
    member_docs = approximate_semi_join(
        distinct_texts(documents), assignments, "doc_id"
    ).join(assignments, "doc_id")
    return materialize_step(
        to_shingle_sets(member_docs.withColumnRenamed("doc_id", "node"), shingle_words)
    )


def _initial_tile_assignments(blocking: _BlockedCorpus) -> DataFrame:
    """Assign each set to its own tiles, and replicate each large block's hub to all of that block's ``home`` tiles."""
    sets = blocking.member_sets
    assignments = sets.select(
        "node", "shingles", F.explode(F.concat("home", "second")).alias("tile")
    )
    if blocking.has_large_blocks:
        hubs = blocking.blocks.filter("tiles > 1").selectExpr(
            "hub AS node", "block", "tiles"
        )
        hubs = materialize_step(
            approximate_semi_join(sets, hubs, "node").join(hubs, "node")
        )
        home_tile = F.xxhash64("block", F.lit(0), F.col("number") - 1)
        assignments = assignments.union(
            explode_copies(hubs, "tiles", "number").select(
                "node", "shingles", home_tile
            )
        )
    return assignments.withColumnRenamed("node", "component")


def _remaining_tile_assignments(
    blocking: _BlockedCorpus, parents: DataFrame | None, similarity: JaccardConfig
) -> DataFrame | None:
    """Co-locate candidate pairs in large blocks, unless they share a ``home`` tile or a component in ``parents``."""
    if not blocking.has_large_blocks:
        return None
    members = blocking.members.filter("tiles > 1").select(
        F.col("block").alias("group"),
        F.col("doc_id").alias("node"),
        "weight",
        _hash_to_tile(0).alias("part"),
    )
    with_parent = (
        members.withColumn("parent", F.col("node"))
        if parents is None
        else members.join(parents, "node", "left")
    )
    nodes = materialize_step(
        with_parent.withColumn("component", F.coalesce("parent", "node")).drop(
            "parent"
        ),
        blocking.rows,
    )
    return assign_candidate_tiles(
        nodes,
        blocking.member_sets,
        similarity.percent,
        similarity.tile_shingles,
        blocking.rows,
    )


def _shared_id_links(sets: DataFrame) -> DataFrame:
    """Return edges that keep different texts with the same id in one component."""
    nodes_by_id = sets.groupBy("doc_id").agg(F.collect_set("node").alias("nodes"))
    return nodes_by_id.filter("doc_id IS NOT NULL AND size(nodes) > 1").select(
        "doc_id", F.explode("nodes")
    )


class _BlockedCorpus(NamedTuple):
    """A corpus split into candidate blocks.

    Attributes:
        sets: The ``doc_id``, ``n_shingles`` and ``digest`` of each of the ``rows`` input rows.
        classes: One row per distinct ``digest``, with its minimum ``doc_id``.
        members: The representative ids in each ``block``, joined with ``blocks``.
        member_sets: The shingle sets of those ids, keyed by ``node``.
    """

    rows: int
    sets: DataFrame
    classes: DataFrame
    members: DataFrame
    member_sets: DataFrame
    blocks: DataFrame
    has_large_blocks: bool


@releases_scratch
def _sets_and_members(
    documents: DataFrame, similarity: JaccardConfig
) -> tuple[int, DataFrame, DataFrame, DataFrame]:
    """Compute the first four ``_BlockedCorpus`` fields in one shingling pass, then release the prefix shingles."""
    texts = documents.select(F.col("doc_id").cast("long"), utf8_bytes().alias("text"))
    n_rows = texts.count()
    shingle_fn = partial(shingle_sets, shingle_words=similarity.shingle_words)
    common_shingles = sample_common_keys(
        texts, shingle_fn, n_rows, similarity.common_documents
    )
    get_order = broadcast_per_worker(
        texts.sparkSession,
        partial(_ShingleOrder, similarity=similarity),
        common_shingles,
    )
    summary_udf = make_text_udf(
        lambda batch: get_order().summarise(batch), _SUMMARY_FIELDS
    )
    summaries = materialize_step(
        with_struct_fields(texts, summary_udf("text")).drop("text")
    )

    representative = F.expr("min(struct(doc_id, n_shingles, common_blocks)) AS own")
    classes = materialize_step(
        summaries.filter(_LINKABLE_FILTER)
        .groupBy("digest")
        .agg(representative)
        .select("digest", "own.*"),
        n_rows,
    )
    members = materialize_step(
        _block_members(summaries.filter(_LINKABLE_FILTER), classes, similarity), n_rows
    )
    return (
        n_rows,
        materialize_step(summaries.select("doc_id", "n_shingles", "digest"), n_rows),
        classes,
        members,
    )


def _build_blocks(documents: DataFrame, similarity: JaccardConfig) -> _BlockedCorpus:
    n_rows, sets, classes, members = _sets_and_members(documents, similarity)
    block_stats = members.groupBy("block").agg(
        F.sum("weight").alias("total"),
        F.count("*").alias("members"),
        F.min("size").alias("smallest"),
        F.expr("max(struct(largest_partner / size, doc_id)).doc_id AS hub"),
    )
    n_tiles = F.ceil(F.col("total") / similarity.tile_shingles)
    blocks = materialize_step(
        block_stats.filter("members > 1").withColumn("tiles", n_tiles), n_rows
    )
    small_weight, n_large_blocks = blocks.selectExpr(
        "sum(total) FILTER (WHERE tiles = 1)", "count_if(tiles > 1)"
    ).first()
    members = join_dimension(members, blocks, "block", "inner").filter(
        "largest_partner >= smallest"
    )
    n_shared_tiles = ceil(
        (small_weight or 1) / (_SHARED_TILE_FILL * similarity.tile_shingles)
    )
    member_sets = _member_sets(
        documents, members, n_shared_tiles, similarity.shingle_words, n_rows
    )
    return _BlockedCorpus(
        n_rows, sets, classes, members, member_sets, blocks, n_large_blocks > 0
    )


def _join_blocks(
    blocking: _BlockedCorpus, extra_edges: DataFrame, similarity: JaccardConfig
) -> DataFrame:
    """Compute connected components over the edges found within all blocks plus ``extra_edges``."""
    parents = smallest_reachable(
        _links(_initial_tile_assignments(blocking), similarity).union(extra_edges),
        blocking.rows,
    )
    assignments = _remaining_tile_assignments(blocking, parents, similarity)
    return (
        parents
        if assignments is None
        else smallest_reachable(
            _links(assignments, similarity).union(parents), blocking.rows
        )
    )


@releases_scratch
def near_duplicate_components(
    documents: DataFrame, similarity: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Return the ``doc_id``, ``n_shingles`` and ``component_id`` of each row in ``documents``.

    Text is split on ASCII whitespace, and A-Z are lowercased. Each text becomes a set of distinct shingles,
    compared by 64-bit hash; a text shorter than the shingle length forms one shingle. ``component_id`` is
    the minimum ``doc_id`` in the document's connected component, including its own. The similarity threshold
    is inclusive. Texts are never truncated; a tile grows to fit them.

    A null or wordless text has an empty set and matches nothing. A row with a null id also matches nothing,
    and its component is null. Rows with the same id share a component. Other columns are ignored.
    """
    blocking = _build_blocks(documents, similarity)
    nodes = join_dimension(
        blocking.sets,
        blocking.classes.selectExpr("digest", "doc_id AS first"),
        "digest",
        "left",
    )
    nodes = nodes.selectExpr(
        "doc_id", "n_shingles", f"if({_LINKABLE_FILTER}, first, doc_id) AS node"
    )
    nodes = materialize_step(nodes, blocking.rows)
    parents = _join_blocks(blocking, _shared_id_links(nodes), similarity)
    component_id = F.coalesce("parent", "node").alias("component_id")
    return join_dimension(nodes, parents, "node", "left").select(
        "doc_id", "n_shingles", component_id
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each connected component, preserving all columns.

    ``deduplicate_by_id`` breaks ties between rows with that id. All rows with a null id are kept.
    """
    duplicate_ids = (
        near_duplicate_components(documents, similarity)
        .filter("doc_id <> component_id")
        .select("doc_id")
    )
    return exact_anti_join(
        deduplicate_by_id(documents),
        materialize_step(duplicate_ids.distinct()),
        "doc_id",
    )


def _find_tile_pairs(
    batches: Iterator[pa.RecordBatch], similarity: JaccardConfig
) -> Iterator[dict]:
    """Yield the similar pairs across the two sides of a tile, or within the tile if it has only one side."""
    rows = pa.concat_batches(list(batches))
    (shingles, sizes), sides = unpack_uint64(rows["shingles"]), rows["side"].to_numpy()
    digests = np.array(set_digests(shingles, sizes), object)
    classes = np.where(sides < 0, np.arange(len(sizes)), sides)
    for left, right, n_shared in SignatureTree(
        shingles, sizes, classes, similarity.percent
    ).links():
        yield {
            "one": np.minimum(digests[left], digests[right]),
            "other": np.maximum(digests[left], digests[right]),
            "n_shared": n_shared,
            "n_union": sizes[left] + sizes[right] - n_shared,
        }


def _all_tile_assignments(
    blocking: _BlockedCorpus, similarity: JaccardConfig
) -> DataFrame:
    """Co-locate every candidate pair in each block. ``home`` tiles are self-joined, so they have no sides."""
    home_assignments = blocking.member_sets.selectExpr(
        "explode(home) AS tile", "shingles", "-1 AS side"
    )
    remaining = _remaining_tile_assignments(blocking, None, similarity)
    return (
        home_assignments
        if remaining is None
        else home_assignments.union(remaining.select(*home_assignments.columns))
    )


class JaccardJoin(NamedTuple):
    """All similar pairs in a corpus. Documents with identical shingle sets are represented by their minimum id.

    Attributes:
        links: One row per pair of similar representatives, ``left`` and ``right`` in ascending order, with
            their ``n_shared`` and ``n_union`` shingle counts and ``jaccard`` similarity.
        members: Each row's ``doc_id``, ``n_shingles``, ``representative`` and ``n_links``: the number of other
            rows similar to it, including its exact duplicates.
    """

    links: DataFrame
    members: DataFrame


@releases_scratch
def jaccard_join(
    documents: DataFrame, similarity: JaccardConfig = JaccardConfig()
) -> JaccardJoin:
    """Return all scored pairs underlying ``near_duplicate_components``. Exact duplicates are counted, not paired.

    A row with a null id, or with a null or wordless text, has no representative and no matches. Repeated
    rows count as exact duplicates, and different texts with the same id are compared independently.
    """
    blocking = _build_blocks(documents, similarity)
    tiles = _all_tile_assignments(blocking, similarity).groupBy("tile")
    schema = "one binary, other binary, n_shared long, n_union long"
    pairs = map_groups(tiles, partial(_find_tile_pairs, similarity=similarity), schema)
    pairs = materialize_step(pairs.filter("one <> other").distinct())

    doc_digests = blocking.sets.selectExpr(
        "doc_id", "n_shingles", f"if({_LINKABLE_FILTER}, digest, NULL) AS digest"
    )
    class_stats = F.expr("struct(min(doc_id) AS first, count(*) AS copies) AS holders")
    classes = materialize_step(
        doc_digests.filter("digest IS NOT NULL").groupBy("digest").agg(class_stats),
        blocking.rows,
    )
    for join_key in ("one", "other"):
        pairs = materialize_step(
            join_dimension(
                pairs, classes.toDF(join_key, f"of_{join_key}"), join_key, "inner"
            )
        )

    endpoints = pairs.selectExpr(
        "stack(2, one, of_other.copies, other, of_one.copies) AS (digest, partners)"
    )
    degrees = classes.join(
        endpoints.groupBy("digest").agg(F.sum("partners").alias("partners")),
        "digest",
        "left",
    )
    return JaccardJoin(
        links=pairs.selectExpr(
            "least(of_one.first, of_other.first) AS left",
            "greatest(of_one.first, of_other.first) AS right",
            "n_shared",
            "n_union",
            "n_shared / n_union AS jaccard",
        ),
        members=join_dimension(
            doc_digests, materialize_step(degrees, blocking.rows), "digest", "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "holders.first AS representative",
            "coalesce(holders.copies - 1, 0) + coalesce(partners, 0) AS n_links",
        ),
    )
