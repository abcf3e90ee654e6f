"""Persist intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="garimpo-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, truncating the lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` as a compressed Parquet table in the shared directory.

    Unlike a checkpoint, the table supports column pruning and has accurate size statistics.
    Upstream shuffle files are no longer needed, so Spark is set to clean them up immediately.
    """
    return _materialize_at(rows, new_shared_path(rows.sparkSession, label))


@contextmanager
def stored_meanwhile(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of the `with` block, then delete the table's directory."""
    spark = rows.sparkSession
    path = new_shared_path(spark, label)
    try:
        yield _materialize_at(rows, path)
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def _materialize_at(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint_with_metrics(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list[float]]:
    """Checkpoint `rows` and compute numeric aggregates in the same pass (0 for empty input)."""
    # Avoid `Observation`: in Spark 4.1, using one makes the session's ML models unserializable.
    observed_df = rows.observe("totals", *aggregates)
    checkpointed_df = checkpoint(observed_df)
    metrics = observed_df._jdf.queryExecution().observedMetrics().get("totals")
    if metrics.isDefined():
        values = map(metrics.get().get, range(len(aggregates)))
    else:
        values = checkpointed_df.agg(*aggregates).first()
    return checkpointed_df, [value or 0 for value in values]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across several writes, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
