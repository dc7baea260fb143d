"""Streaming file sources and the Parquet tables that are incrementally updated from them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from holdfast.files import ManagedFolder, list_folder
from holdfast.layouts import TableSchema
from holdfast.session import (
    session_settings,
    get_shuffle_partitions,
    create_small_dataframe,
)
from holdfast.sources.editions import get_current_version, publish

Step = Callable[[DataFrame], DataFrame]

_BATCH_ID_COLUMN = "written_in_batch"

# Defaults for any of these settings that the session leaves unset.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class ParquetStreamSource:
    """A streaming source that recursively watches a directory for new Parquet files."""

    folder: str
    files_per_batch: int = 1_000

    def read(self, spark: SparkSession, layout: TableSchema) -> DataFrame:
        """Read the files as a stream with an explicit schema, oldest first."""
        reader = spark.readStream.schema(layout.ddl).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(self.folder, recursiveFileLookup=True)


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _merge_by_key(keys: Sequence[str], agg_func: Callable[[str], Column]) -> Step:
    def merge(df: DataFrame) -> DataFrame:
        agg_exprs = [
            agg_func(name).alias(name)
            for name in df.columns
            if name not in (*keys, _BATCH_ID_COLUMN)
        ]
        return df.groupBy(*keys).agg(
            *agg_exprs, F.max(_BATCH_ID_COLUMN).alias(_BATCH_ID_COLUMN)
        )

    return merge


def upsert_by(*keys: str) -> Step:
    """Return a merge step that keeps the row from the latest micro-batch for each key."""
    return _merge_by_key(keys, lambda name: F.max_by(name, _BATCH_ID_COLUMN))


def sum_by(*keys: str) -> Step:
    """Return a merge step that sums the value columns by key across micro-batches."""
    return _merge_by_key(keys, F.sum)


class _Segment(NamedTuple):
    """The published output of micro-batches ``first`` through ``last``, inclusive."""

    first: int
    last: int
    path: str


@dataclass(frozen=True)
class StreamingTable:
    """A table maintained by a streaming query, stored in ``folder`` along with its checkpoint.

    Each micro-batch publishes only its new or changed rows, as a segment keyed by batch ID, so write
    cost does not grow with the table. Writes are idempotent: a batch replayed after a restart replaces
    its own segment, so no rows are lost or duplicated.

    Every ``fan_in`` segments of one tier are compacted into one segment of the next, so read and
    write amplification grow logarithmically with the number of batches.
    Superseded segments written by this run are deleted at the next compaction, giving readers time to finish.

    Attributes:
        stream: the streaming DataFrame; for an aggregation, each micro-batch holds only the updated groups.
        per_batch: batch transformation applied to each micro-batch.
        merge: combines rows from different micro-batches; by default all rows are kept.
    """

    stream: DataFrame
    folder: str
    per_batch: Step = _identity
    merge: Step = _identity
    fan_in: int = 8
    _written: dict[tuple[int, int], ManagedFolder] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        if self.fan_in < 2:
            raise ValueError("it takes at least two parts to fold")

    @property
    def _spark(self) -> SparkSession:
        return self.stream.sparkSession

    def _part(self, rows: DataFrame, batch_id: int) -> DataFrame:
        return self.per_batch(rows).withColumn(
            _BATCH_ID_COLUMN, F.lit(batch_id).cast("bigint")
        )

    def _publish(self, first: int, last: int, rows: DataFrame) -> None:
        folder = f"{self.folder}/batches/{first}" + (f"-{last}" if last > first else "")
        if managed_folder := ManagedFolder.make(self._spark, folder):
            self._written[first, last] = managed_folder
        publish(self._spark, folder, rows.write.parquet)

    def _write_part(self, rows: DataFrame, batch_id: int) -> None:
        self._publish(batch_id, batch_id, self._part(rows, batch_id))
        batches_to_compact = 1
        while (batch_id + 1) % (batches_to_compact * self.fan_in) == 0:
            batches_to_compact *= self.fan_in
        if batches_to_compact > 1:
            self.compact(since=batch_id + 1 - batches_to_compact)

    def start(
        self, trigger_interval: str | None = None, state_partitions: int | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or process all available data and stop.

        These tables accept arbitrarily late data, so there is no watermark and state never expires.
        Unless the session configures a state store, RocksDB is used so that state is not limited by
        executor memory. ``state_partitions`` is fixed on the first start and defaults to the session's
        shuffle partition count.
        """
        spark = self._spark
        settings = {
            key: spark.conf.get(key, default)
            for key, default in _STATE_STORE_DEFAULTS.items()
        }
        settings["spark.sql.shuffle.partitions"] = str(
            state_partitions or get_shuffle_partitions(spark)
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.stream.writeStream.outputMode("update").foreachBatch(
            self._write_part
        )
        # The query copies the session configuration when it starts.
        with session_settings(spark, settings):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/progress"
            )

    def _folders(self) -> list[_Segment]:
        """List all segment directories, published or not, sorted by first batch ID and then widest range first."""
        entries = [
            (entry.name.split("-"), entry.path)
            for entry in list_folder(self._spark, f"{self.folder}/batches")
        ]
        segments = [
            _Segment(int(batch_range[0]), int(batch_range[-1]), path)
            for batch_range, path in entries
        ]
        return sorted(segments, key=lambda segment: (segment.first, -segment.last))

    def _parts(self) -> list[_Segment]:
        """Return the minimal set of published segments that covers each committed micro-batch exactly once."""
        segments: list[_Segment] = []
        for segment in self._folders():
            if (not segments or segment.first > segments[-1].last) and (
                version := get_current_version(self._spark, segment.path)
            ):
                segments.append(segment._replace(path=version.path))
        return segments

    def _merged(self, segments: Sequence[_Segment]) -> DataFrame:
        if not segments:
            return self.merge(
                self._part(
                    create_small_dataframe(self._spark, [], self.stream.schema.toDDL()),
                    -1,
                )
            )
        return self.merge(
            self._spark.read.parquet(*[segment.path for segment in segments])
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""
        return self._merged(self._parts()).drop(_BATCH_ID_COLUMN)

    def catch_up(self, state_partitions: int | None = None) -> DataFrame:
        """Process all available files and return the updated table."""
        self.start(state_partitions=state_partitions).awaitTermination()
        return self.read()

    def superseded_parts(self) -> list[str]:
        """List segment directories superseded by compaction. Those from earlier runs are left to a retention policy."""
        return [segment.path for segment in self._superseded(self._parts())]

    def _superseded(self, active_segments: Sequence[_Segment]) -> list[_Segment]:
        def is_superseded_by(segment: _Segment, other: _Segment) -> bool:
            return (
                other.first <= segment.first
                and segment.last <= other.last
                and other[:2] != segment[:2]
            )

        return [
            segment
            for segment in self._folders()
            if any(is_superseded_by(segment, other) for other in active_segments)
        ]

    def compact(self, since: int = 0) -> None:
        """Compact segments from batch ``since`` onward into one. Do not call on a running stream, which compacts automatically."""
        active_segments = self._parts()
        for first, last, _ in self._superseded(active_segments):
            if managed_folder := self._written.pop((first, last), None):
                managed_folder.remove()
        segments_to_compact = [
            segment for segment in active_segments if segment.first >= since
        ]
        if len(segments_to_compact) > 1:
            self._publish(
                segments_to_compact[0].first,
                segments_to_compact[-1].last,
                self._merged(segments_to_compact),
            )
