"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from garimpo.functions.dates import HOUR_MICROS
from garimpo.sources.batch_table import BatchTable, Merge


def get_time_bounds(
    batch: DataFrame, time_column: str, margin_hours: int = 0
) -> tuple[Column, Column]:
    """Return the batch's min and max timestamps, widened by a margin, or nulls if it is empty.

    The bounds are literals, so filters on them can be pushed down to Parquet.
    """
    micros = unix_micros(time_column)
    margin = margin_hours * HOUR_MICROS
    start, end = batch.agg(F.min(micros) - margin, F.max(micros) + margin).first()
    return tuple(timestamp_micros(lit(bound).cast("long")) for bound in (start, end))


class StreamJob(ABC):
    """Base class for jobs that write micro-batches to tables under one root directory.

    Spark tracks progress in `root/checkpoint` and, on restart, replays the unfinished batch with
    the same batch ID. A `BatchTable` writes each batch ID only once, so no row is lost or
    duplicated. `source` names the input table that defines the stream's schema.
    """

    source = "bronze_postings"

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Process one prepared micro-batch and write its output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query.

        With a `trigger_interval` such as "1 hour", run periodically. Otherwise, process all
        available input and stop.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream)
            .writeStream.option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.apply)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input, then return the result."""
        self.start(stream).awaitTermination()
        return self.read()

    def table(
        self, name: str, schema: StructType | str, merge: Merge | None = None
    ) -> BatchTable:
        """Return a `BatchTable` under this job's root directory."""
        table_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return BatchTable(self.spark, f"{self.root}/{name}", table_schema, merge)
