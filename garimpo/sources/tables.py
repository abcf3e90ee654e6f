"""Helpers for reading, writing and repartitioning Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from garimpo.schema import TABLES
from garimpo.sources.folders import require_complete, write_folder

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"


def table_path(data_dir: str, name: str) -> str:
    """Return an input table's path under `data_dir`. It may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores ahead of expensive text processing.

    A DataFrame that already has enough partitions is returned unchanged, so large inputs are
    never shuffled here.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def repartition_documents(df: DataFrame) -> DataFrame:
    """Repartition a table whose rows are whole pages or files, like `ensure_min_partitions`.

    Such Parquet files often have a single row group, read by one task regardless of how many
    splits Spark plans. For small tables, the file count therefore determines the parallelism.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small = df.rdd.getNumPartitions() <= 2 * parallelism
    return (
        df.repartition(parallelism)
        if is_small and len(df.inputFiles()) < parallelism
        else df
    )


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Spark's default batch size suits narrow rows. With whole documents, a batch reaches tens of
    megabytes, and each task holds several copies off-heap.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` and return a DataFrame that reads it back."""
    write_folder(df, path, "parquet")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet layer after verifying that its write completed."""
    require_complete(spark, path)
    return spark.read.parquet(path)
