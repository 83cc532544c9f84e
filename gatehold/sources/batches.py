"""Parquet tables with atomic, idempotent batch writes, for jobs that must tolerate interruption and replay.

Each write attempt uses its own directory, ``batch=<number>-<attempt>/<partitions>``, which is committed once
Spark writes the ``_SUCCESS`` marker. Files are never modified or deleted: an interrupted write leaves the table
unchanged, and an already committed batch is skipped. Each table supports only one writer at a time.
"""

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gatehold.operators.lineage import checkpoint_with_metrics
from gatehold.sources.files import find, glob_escape
from gatehold.sources.sinks import with_partition_columns, write_table


class PartitionedRows(NamedTuple):
    """A DataFrame and the table partitions its rows belong to, such as ``year=2018/month=3``."""

    rows: DataFrame
    partitions: set[str]


@dataclass(frozen=True)
class _BatchTable:
    spark: SparkSession
    path: str
    schema: str
    layout: Mapping[str, str] = field(default_factory=dict)
    """Partition columns mapped to SQL expressions, which must yield calendar periods as non-null integers."""
    _listed: dict[str, list[str]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def _contents(self) -> dict[str, list[str]]:
        """Map committed batch directories to their partitions, oldest first.

        Committed batches are immutable, so their listings are cached.
        """
        batch_dirs = find(self.spark, self.path, "batch=*")
        partition_glob = "/".join(f"{name}=*" for name in self.layout)
        for batch_dir in batch_dirs:
            if batch_dir not in self._listed and find(
                self.spark, f"{self.path}/{batch_dir}", "_SUCCESS"
            ):
                self._listed[batch_dir] = (
                    find(self.spark, f"{self.path}/{batch_dir}", partition_glob)
                    if partition_glob
                    else []
                )
        return {
            batch_dir: self._listed[batch_dir]
            for batch_dir in batch_dirs
            if batch_dir in self._listed
        }

    def batches(self) -> dict[int, str]:
        """Map committed batch ids to their directories, in ascending order."""
        return {
            int(batch_dir.removeprefix("batch=").split("-")[0]): batch_dir
            for batch_dir in self._contents()
        }

    def next_batch(self) -> int:
        """Return the id following the last committed batch, or 0 if there is none."""
        return max(self.batches(), default=-1) + 1

    def _locate(self, rows: DataFrame) -> PartitionedRows:
        path_segments_sql = "".join(
            f", '{name}=' || {sql}" for name, sql in self.layout.items()
        )
        rows, metrics = checkpoint_with_metrics(
            rows, partitions=f"collect_set(concat_ws('/'{path_segments_sql}))"
        )
        return PartitionedRows(rows, set(metrics["partitions"]))

    def _committed(self, before: int | None) -> list[str]:
        return [
            batch_dir
            for batch_id, batch_dir in self.batches().items()
            if before is None or batch_id < before
        ]

    def _copies(
        self, before: int | None, partitions: Collection[str] | None
    ) -> list[str]:
        """List committed ``<batch dir>/<partition>`` paths, oldest first, optionally filtered by partition."""
        versions = (
            (batch_dir, partition)
            for batch_dir in self._committed(before)
            for partition in self._listed[batch_dir]
        )
        return [
            f"{batch_dir}/{partition}"
            for batch_dir, partition in versions
            if partitions is None or partition in partitions
        ]

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(*StructType.fromDDL(self.schema).names)

    def _scan(self, subdirs: Collection[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        rows = reader.parquet(
            *(f"{glob_escape(self.path)}/{subdir}" for subdir in subdirs)
        )
        # A constant false filter marks the relation as empty, so the optimiser can prune joins and unions with it.
        return rows if subdirs else rows.filter("false")

    def _write(self, rows: DataFrame, batch_id: int, arranged: bool = False) -> None:
        batch_path = f"{self.path}/batch={batch_id:012d}-{uuid.uuid4().hex}"
        write_table(
            with_partition_columns(self._conform(rows), self.layout),
            batch_path,
            list(self.layout),
            arranged=arranged,
        )


class AppendTable(_BatchTable):
    """An append-only table containing the rows of all committed batches."""

    def read(
        self, before: int | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, optionally as it was before a batch or pruned to partitions like ``year=2018/month=3``."""
        full_scan = partitions is None or not self.layout
        return self._scan(
            self._committed(before) if full_scan else self._copies(before, partitions)
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows of one committed batch."""
        return self._scan([self.batches()[batch_id]])

    def append(self, rows: DataFrame, batch_id: int, arranged: bool = False) -> None:
        """Append the rows as a batch, unless that batch is already committed."""
        if batch_id not in self.batches():
            self._write(rows, batch_id, arranged)

    def append_unseen(
        self, rows: DataFrame, id_column: str, batch_id: int
    ) -> PartitionedRows:
        """Deduplicate the rows, then append and return those whose id is not in an earlier batch.

        Rows with the same id must be exact duplicates. They then share a partition, so only the partitions
        of the incoming rows are scanned, regardless of how much history the table holds.
        """
        rows, partitions = self._locate(self._conform(rows).distinct())
        new_rows = rows.join(self.read(batch_id, partitions), id_column, "left_anti")
        self.append(new_rows, batch_id)
        return PartitionedRows(new_rows, partitions)


class MergeTable(_BatchTable):
    """A copy-on-write table: a batch rewrites the affected partitions, and reads use the latest version of each."""

    def read(
        self, before: int | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, optionally as it was before a batch or pruned to partitions like ``year=2018/month=3``."""
        latest_paths = {
            path.split("/", 1)[1]: path for path in self._copies(before, partitions)
        }
        return self._scan(latest_paths.values())

    def merge(
        self,
        changes: DataFrame,
        batch_id: int,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        arranged: bool = False,
    ) -> None:
        """Rewrite the affected partitions as ``merge_fn(stored, changes)``, unless the batch is already committed.

        ``merge_fn`` must return rows for every affected partition, so deletes must be kept as tombstone rows.
        Set ``arranged`` if its output has few table partitions per task, to write it without a shuffle.
        """
        committed = self.batches()
        if batch_id in committed:
            return
        if batch_id < max(committed, default=batch_id):
            raise ValueError(
                f"batch {batch_id} cannot follow batch {max(committed)} in {self.path}"
            )
        changes, partitions = (
            self._locate(changes) if committed else PartitionedRows(changes, set())
        )
        self._write(
            merge_fn(self.read(batch_id, partitions), changes), batch_id, arranged
        )

    def upsert(self, rows: DataFrame, keys: Sequence[str], batch_id: int) -> None:
        """Upsert the rows: replace stored rows that match on ``keys`` and insert the rest."""

        def replace_by_key(stored: DataFrame, incoming: DataFrame) -> DataFrame:
            return stored.join(incoming, list(keys), "left_anti").unionByName(incoming)

        self.merge(self._conform(rows), batch_id, replace_by_key)
