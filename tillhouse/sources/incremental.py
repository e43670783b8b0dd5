"""Incremental Parquet tables with idempotent micro-batch writes.

Each batch overwrites its own ``micro_batch`` partition and reads a snapshot of the table from ``before`` that batch.
A replay after a crash therefore sees the same input and produces the same output.

Once a partition has accumulated several batches, a regular Spark job compacts them into one sorted segment. Readers
switch to that segment as soon as its completion marker exists, so they open few files however long a stream has run.
"""

import operator
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, lit, struct, substring_index
from pyspark.sql.types import IntegralType, StringType, StructType

from tillhouse.operators.relational import dedup_latest, null_safe_anti_join, skew_join
from tillhouse.sources.folders import exists, hadoop_path, glob_paths, write_file
from tillhouse.sources.readers import create_local_df
from tillhouse.sources.workspace import stage
from tillhouse.sources.writers import overwrite_partitions, table_exists, write_table

BATCH_COLUMN = "micro_batch"
DELETED_COLUMN = "is_deleted"
# A full load's batch ID sorts before all streaming batch IDs.
FULL_LOAD_BATCH_ID = -1
FOLD_AT = 8
_EXPIRIES_DIR = "_expiries"
# Above this many days, merge the per-day ranges into one to keep the predicate small.
_MAX_RANGES = 16


class Segment(NamedTuple):
    """A folder containing one partition's rows for batches ``first`` through ``last``."""

    partition: tuple[str, ...]
    first: int
    last: int

    @property
    def name(self) -> str:
        return (
            str(self.last) if self.first == self.last else f"{self.first}..{self.last}"
        )

    @property
    def day(self) -> str:
        return self.partition[0].split("=")[1]


@dataclass(frozen=True)
class BatchedTable:
    """Base class for Parquet tables written in micro-batches.

    ``partition_by``, if given, must start with a non-null date column that is functionally dependent on the key.
    Files are sorted by ``cluster_by``, which defaults to the key.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def read(
        self, before: int | None = None, days: Iterable[date | str] | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the one preceding batch ``before``, optionally limited to ``days``."""
        return self._current(self._live(before, days))

    def matching(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Semi-join the snapshot preceding batch ``before`` with ``keys_df``, on all columns of ``keys_df``.

        The join keys must be the day column and other columns determined by the table key. Only the requested days
        are listed. Each day's min/max ranges of string and integer keys are pushed down to skip files and pages.
        """
        if not table_exists(self.spark, self.path):
            return self._current([])
        days, range_filter = self._extent(keys_df)
        stored_df = self.scan(self._live(before, days)).filter(range_filter)
        return self._resolved(
            skew_join(stored_df, keys_df.distinct(), keys_df.columns, "left_semi")
        )

    def with_keys_of(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows whose key appears in ``df``, from the snapshot preceding batch ``before``."""
        return self.matching(
            df.select(*dict.fromkeys([*self.key, *self.partition_by])), before
        )

    def last_batch(self) -> int:
        """Return the highest batch ID that wrote rows, or ``FULL_LOAD_BATCH_ID`` if there is none."""
        return max(
            (segment.last for segment in self.segments()), default=FULL_LOAD_BATCH_ID
        )

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows with a full load, whose keys must be unique. Streams can continue from it."""
        expiries = self.expiries()
        load_df = self._as_stored(df).withColumn(BATCH_COLUMN, lit(FULL_LOAD_BATCH_ID))
        # An overwrite clears its target first, so stage the new rows before touching the existing ones.
        load_df = stage(load_df) if table_exists(self.spark, self.path) else load_df
        write_table(
            load_df,
            self.path,
            partition_by=[*self.partition_by, BATCH_COLUMN],
            cluster_by=self._order,
        )
        if expiries:
            self.expire_before(max(expiries)[0], FULL_LOAD_BATCH_ID - 1)

    def expire_before(self, cutoff_day: date | str, last_batch_id: int) -> None:
        """Hide partitions before ``cutoff_day`` from all readers, including rows that later batches add to them."""
        write_file(
            self.spark, f"{self.path}/{_EXPIRIES_DIR}/{cutoff_day}_{last_batch_id}"
        )

    def expiries(self) -> list[tuple[str, int]]:
        """Return the first retained day and the last known batch ID recorded in each expiry marker."""
        markers = (
            name.split("_")
            for _, name in glob_paths(self.spark, self.path, _EXPIRIES_DIR, "[0-9]*")
        )
        return [(day, int(batch_id)) for day, batch_id in markers]

    def segments(
        self, before: int | None = None, days: Iterable[date | str] | None = None
    ) -> list[Segment]:
        """Return the fewest complete segments covering the batches preceding ``before``.

        Segments are ordered oldest first within each partition. Expired days are included.
        """
        globs = [f"{column}=*" for column in self.partition_by]
        if days is not None:
            globs[0] = f"{self.partition_by[0]}={{{','.join(map(str, days))}}}"
        candidates = []
        for *partition, folder in glob_paths(
            self.spark, self.path, *globs, f"{BATCH_COLUMN}=*"
        ):
            batch_range = folder.split("=")[1].split("..")
            candidates.append(
                Segment(tuple(partition), int(batch_range[0]), int(batch_range[-1]))
            )
        selected: list[Segment] = []
        for segment in sorted(
            candidates,
            key=lambda segment: (segment.partition, segment.first, -segment.last),
        ):
            is_covered = (
                selected
                and selected[-1].partition == segment.partition
                and selected[-1].last >= segment.first
            )
            if (
                not is_covered
                and (before is None or segment.last < before)
                and self._is_complete(segment)
            ):
                selected.append(segment)
        return selected

    def scan(self, segments: Sequence[Segment]) -> DataFrame:
        """Read the raw rows of the given segments, with ``micro_batch`` set to each segment's last batch ID."""
        if not segments:
            return create_local_df(
                self.spark, [], f"{self._stored_schema()}, {BATCH_COLUMN} bigint"
            )
        reader = self.spark.read.schema(
            f"{self._stored_schema()}, {BATCH_COLUMN} string"
        ).option("basePath", self.path)
        last_batch_id = substring_index(BATCH_COLUMN, ".", -1).cast("long")
        return reader.parquet(*map(self._folder, segments)).withColumn(
            BATCH_COLUMN, last_batch_id
        )

    def fold(self, before: int) -> None:
        """Compact earlier segments in the partitions that batch ``before`` wrote to, once enough have accumulated.

        A segment is merged only with newer ones totalling at least half its size, so a row is rewritten a logarithmic
        number of times. Superseded segments are retained for in-flight readers and ignored by new ones.
        """
        globs = [f"{column}=*" for column in self.partition_by]
        updated = [
            tuple(parts[:-1])
            for parts in glob_paths(
                self.spark, self.path, *globs, f"{BATCH_COLUMN}={before}"
            )
        ]
        days = (
            {Segment(partition, 0, 0).day for partition in updated}
            if self.partition_by
            else None
        )
        by_partition = defaultdict(list)
        to_compact = defaultdict(list)
        for segment in self.segments(before, days):
            by_partition[segment.partition].append(segment)
        for group in filter(
            None,
            (self._worth_merging(by_partition[partition]) for partition in updated),
        ):
            to_compact[group[0].first, group[-1].last] += group
        for batch_range, segments in to_compact.items():
            df = self._newest(self.scan(segments)).drop(BATCH_COLUMN)
            name = Segment((), *batch_range).name
            overwrite_partitions(
                df,
                self.path,
                self.partition_by,
                self._order,
                by_range=True,
                **{BATCH_COLUMN: name},
            )
            for partition in {segment.partition for segment in segments}:
                write_file(self.spark, self._marker(Segment(partition, *batch_range)))

    def _worth_merging(self, segments: list[Segment]) -> list[Segment]:
        if len(segments) < FOLD_AT:
            return []
        hadoop_paths = (
            hadoop_path(self.spark, self._folder(segment)) for segment in segments
        )
        sizes = [
            file_system.getContentSummary(jvm_path).getLength()
            for file_system, jvm_path in hadoop_paths
        ]
        start_indices = range(len(segments) - FOLD_AT + 1)
        return next(
            (
                segments[start:]
                for start in start_indices
                if sizes[start] <= 2 * sum(sizes[start + 1 :])
            ),
            [],
        )

    @property
    def _order(self) -> Sequence[str]:
        return self.cluster_by or self.key

    def _folder(self, segment: Segment) -> str:
        return "/".join(
            [self.path, *segment.partition, f"{BATCH_COLUMN}={segment.name}"]
        )

    def _marker(self, segment: Segment) -> str:
        return f"{self._folder(segment)}/_FOLDED"

    def _is_complete(self, segment: Segment) -> bool:
        return segment.first == segment.last or exists(
            self.spark, self._marker(segment)
        )

    def _live(
        self, before: int | None, days: Iterable[date | str] | None
    ) -> list[Segment]:
        cutoff_day = max(self.expiries(), default=[""])[0] if self.partition_by else ""
        return [
            segment
            for segment in self.segments(before, days)
            if not cutoff_day or segment.day >= cutoff_day
        ]

    def _extent(self, keys_df: DataFrame) -> tuple[list[str] | None, Column]:
        """Return the days in ``keys_df`` and a predicate covering its min/max key ranges on those days."""
        day_cols = [F.col(column).cast("string") for column in self.partition_by[:1]]
        range_cols = [
            field.name
            for field in keys_df.schema
            if isinstance(field.dataType, StringType | IntegralType)
        ]
        min_max = (
            array(F.min(col), F.max(col)).alias(col)
            for col in range_cols
            if col not in self.partition_by
        )
        stats = (
            keys_df.dropna()
            .groupBy(*day_cols)
            .agg(count("*"), struct(*min_max).alias("ranges"))
            .collect()
        )
        ranges = [row.ranges.asDict() for row in stats]
        if len(ranges) > _MAX_RANGES:
            ranges = [
                {
                    col: [
                        min(r[col][0] for r in ranges),
                        max(r[col][1] for r in ranges),
                    ]
                    for col in ranges[0]
                }
            ]
        predicates = (
            reduce(operator.and_, (F.col(col).between(*r[col]) for col in r), lit(True))
            for r in ranges
        )
        return [row[0] for row in stats] if day_cols else None, reduce(
            operator.or_, predicates, lit(False)
        )

    def _stored_schema(self) -> str:
        return self.schema

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return df.select(*self.columns)

    def _newest(self, stored_df: DataFrame) -> DataFrame:
        return stored_df

    def _resolved(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.select(*self.columns)

    def _current(self, segments: Sequence[Segment]) -> DataFrame:
        return self._resolved(self.scan(segments))

    def _write(self, df: DataFrame, batch_id: int) -> None:
        overwrite_partitions(
            df, self.path, self.partition_by, self._order, **{BATCH_COLUMN: batch_id}
        )
        if batch_id - FULL_LOAD_BATCH_ID >= FOLD_AT:
            self.fold(batch_id)


class AppendTable(BatchedTable):
    """An append-only table whose rows are immutable once written."""

    def unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate ``df`` and drop rows whose key was written by an earlier batch.

        Deduplicating against the table itself catches duplicates however late they arrive, without unbounded
        streaming state.
        """
        return df.distinct().join(
            self.with_keys_of(df, batch_id), list(self.key), "left_anti"
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch, replacing any output from an earlier attempt at the same batch."""
        self._write(self._as_stored(df), batch_id)


class UpsertTable(BatchedTable):
    """A merge-on-read table. Batches write only changed rows, and reads return the latest row per key."""

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert new rows and update existing ones. Keys must be unique within ``df``."""
        self._write(self._as_stored(df), batch_id)

    def replace(self, old: DataFrame, new: DataFrame, batch_id: int) -> None:
        """Replace the stored rows ``old`` with ``new``: upsert changes and write tombstones for removed keys."""
        old = old.select(*self.columns)
        new = new.select(*self.columns)
        tombstones_df = old.join(new, list(self.key), "left_anti").withColumn(
            DELETED_COLUMN, lit(True)
        )
        self._write(
            self._as_stored(null_safe_anti_join(new, old)).unionByName(tombstones_df),
            batch_id,
        )

    def _stored_schema(self) -> str:
        return f"{self.schema}, {DELETED_COLUMN} boolean"

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return df.select(*self.columns).withColumn(DELETED_COLUMN, lit(False))

    def _newest(self, stored_df: DataFrame) -> DataFrame:
        return dedup_latest(stored_df, self.key, [BATCH_COLUMN])

    def _resolved(self, stored_df: DataFrame) -> DataFrame:
        return (
            self._newest(stored_df).filter(~F.col(DELETED_COLUMN)).select(*self.columns)
        )

    def _current(self, segments: Sequence[Segment]) -> DataFrame:
        """Merge each partition's base segment with its newer delta segments.

        The base is the oldest and largest segment and already has unique keys, so only the deltas are deduplicated.
        """
        base_segments = set(
            {segment.partition: segment for segment in reversed(segments)}.values()
        )
        base = (
            self.scan(sorted(base_segments))
            .filter(~F.col(DELETED_COLUMN))
            .select(*self.columns)
        )
        if len(base_segments) == len(segments):
            return base
        deltas = self.scan(
            [segment for segment in segments if segment not in base_segments]
        )
        return self._resolved(deltas).unionByName(
            base.join(deltas.select(*self.key), list(self.key), "left_anti")
        )
