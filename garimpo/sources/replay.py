"""Replay a stored table in batches to backfill an incremental job."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

from garimpo.sources.workspace import new_shared_path


def split_by_arrival_time(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split `df` into consecutive batches of similar size by a non-null timestamp column."""
    micros = unix_micros(arrival_col)
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        df.agg(percentile_approx(micros, quantiles)).first()[0] if quantiles else None
    )
    batches, remaining_df = [], df
    for boundary in sorted(set(boundaries or ())):
        arrived_by_boundary = col(arrival_col) <= timestamp_micros(lit(boundary))
        batches.append(remaining_df.filter(arrived_by_boundary))
        remaining_df = df.filter(~arrived_by_boundary)
    return [*batches, remaining_df]


def read_folder_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, using an explicit schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def read_table_stream(
    spark: SparkSession, path: str, schema: StructType, num_batches: int
) -> DataFrame:
    """Stream a stored table in approximately `num_batches` micro-batches.

    A table with enough files, partitioned or not, is streamed in place. A file cannot span
    micro-batches, so a table with too few is first copied and repartitioned into more files.
    """
    df = spark.read.schema(schema).parquet(path)
    num_files = len(df.inputFiles())
    if num_files < num_batches:
        num_files = num_batches * max(
            df.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
        )
        path = new_shared_path(spark, "replay")
        df.repartition(num_files).write.parquet(path)
    return read_folder_stream(spark, path, schema, math.ceil(num_files / num_batches))
