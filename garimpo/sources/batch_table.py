"""A Parquet table written incrementally in numbered batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from garimpo.sources.folders import SUCCESS_MARKER, matching_paths, write_folder
from garimpo.sources.tables import create_empty_df

BATCH = "batch"

Merge = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class BatchTable:
    """Stores each batch in its own directory, so write cost depends only on the batch size.

    A batch is committed once its write completes. An interrupted write therefore leaves earlier
    batches readable, and writes are idempotent per batch ID.

    Without `merge` the table is append-only. With it, stored rows are merged on read into one
    row per key. The function also receives a `batch` column, and must give the same result when
    applied to its own output together with later rows. Every `compact_every` batches, the merged
    table is compacted into a snapshot. Older directories are then no longer read and may be expired.
    """

    spark: SparkSession
    path: str
    schema: StructType
    merge: Merge | None = None
    compact_every: int = 16

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return batch_id in self._finished("changes")

    def next_batch(self) -> int:
        """Return the ID after the last committed batch, or 0 for a new table."""
        return (
            max(self._finished("changes") + self._finished("snapshots"), default=-1) + 1
        )

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Write `df` as a batch, unless that batch is already committed."""
        change_ids = self._finished("changes")
        if batch_id in change_ids:
            return
        snapshot_id = max(self._finished("snapshots"), default=-1)
        if batch_id <= max([snapshot_id, *change_ids]):
            raise ValueError(
                f"batch {batch_id} is older than the last batch in {self.path}"
            )
        self._write("changes", batch_id, df)
        if (
            self.merge
            and sum(change_id > snapshot_id for change_id in change_ids) + 1
            >= self.compact_every
        ):
            self.compact()

    def compact(self) -> str:
        """Compact the table into a plain Parquet snapshot any tool can read, and return its path."""
        last_batch_id = self.next_batch() - 1
        if last_batch_id not in self._finished("snapshots"):
            self._write("snapshots", last_batch_id, self.read())
        return self._folder("snapshots", last_batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state before the given batch ID."""
        snapshot_ids = self._finished("snapshots", before)[-1:]
        change_ids = [
            n
            for n in self._finished("changes", before)
            if n > max(snapshot_ids, default=-1)
        ]
        if not change_ids and not snapshot_ids:
            return create_empty_df(self.spark, self.schema)
        if not change_ids:
            return self._scan("snapshots", snapshot_ids).drop(BATCH)
        df = self._scan("changes", change_ids)
        if snapshot_ids:
            df = df.unionByName(self._scan("snapshots", snapshot_ids))
        return (self.merge(df) if self.merge else df).select(self.schema.names)

    def _folder(self, subdir: str, batch_id: int) -> str:
        return f"{self.path}/{subdir}/{BATCH}={batch_id}"

    def _finished(self, subdir: str, before: int | None = None) -> list[int]:
        markers = matching_paths(
            self.spark, self.path, f"{subdir}/{BATCH}=*/{SUCCESS_MARKER}"
        )
        batch_ids = (
            int(marker.rpartition("=")[2].partition("/")[0]) for marker in markers
        )
        return sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )

    def _write(self, subdir: str, batch_id: int, df: DataFrame) -> None:
        write_folder(
            df.select(self.schema.names), self._folder(subdir, batch_id), "parquet"
        )

    def _scan(self, subdir: str, batch_ids: list[int]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType([*self.schema, StructField(BATCH, LongType())])
        )
        paths = [self._folder(subdir, batch_id) for batch_id in batch_ids]
        return reader.option("basePath", f"{self.path}/{subdir}").parquet(*paths)
