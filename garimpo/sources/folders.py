"""Write output directories on any Hadoop file system and check their success markers."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Data files, day partitions, markers, checksums and staging directories of an interrupted write.
_SPARK_OUTPUT_GLOB = "{part-*,day=*,_*,.*.crc,.spark-staging-*}"


class IncompleteLayerError(RuntimeError):
    """Raised when a layer is missing or the job that wrote it did not complete."""


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob(spark: SparkSession, directory: str, pattern: str) -> Sequence:
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", directory)
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{escaped_dir}/{pattern}")
    return file_system.globStatus(hadoop_path) or ()


def matching_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List the paths under a directory that match a glob pattern."""
    return [status.getPath().toString() for status in _glob(spark, directory, pattern)]


def count_matches(spark: SparkSession, directory: str, pattern: str) -> int:
    """Count the paths under a directory that match a glob pattern."""
    return len(_glob(spark, directory, pattern))


def write_folder(
    rows: DataFrame,
    path: str,
    format: str,
    partition_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Overwrite any previous output with `rows` and write a success marker on completion.

    Raise `FileExistsError` if `path` contains anything else, so a typo cannot delete unrelated data.
    """
    spark = rows.sparkSession
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path) and (
        file_system.isFile(hadoop_path)
        or count_matches(spark, path, "*")
        > count_matches(spark, path, _SPARK_OUTPUT_GLOB)
    ):
        raise FileExistsError(f"{path} holds something other than an earlier output")
    options["mapreduce.fileoutputcommitter.marksuccessfuljobs"] = "true"
    rows.write.save(path, format, "overwrite", list(partition_by) or None, **options)


def require_complete(spark: SparkSession, path: str) -> None:
    """Raise `IncompleteLayerError` unless `path` has a success marker."""
    file_system, marker = _resolve_hadoop_path(spark, f"{path}/{SUCCESS_MARKER}")
    if not file_system.exists(marker):
        raise IncompleteLayerError(f"{path} is missing or was not written to the end")
