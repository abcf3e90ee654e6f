"""Full refresh: rebuild every layer under a root directory in a single Spark application."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from garimpo.plans import ingestion
from garimpo.plans.extraction import Crawl, write_extract
from garimpo.plans.gold import GoldOptions, write_gold
from garimpo.plans.silver import SilverOptions, write_silver
from garimpo.sources.csv_files import read_file_records, read_written_records
from garimpo.sources.tables import read_layer

log = logging.getLogger(__name__)


class LayerBuildError(RuntimeError):
    """Raised when a layer fails to build. Downstream layers are left unchanged."""

    def __init__(self, layer: str):
        super().__init__(f"the {layer} layer failed; later layers were not rebuilt")
        self.layer = layer


@dataclass(frozen=True)
class Refresh:
    """Rebuilds `landing` and `bronze` as CSV, then `silver` and `gold` as Parquet.

    Each layer reads the completed upstream layer and overwrites its own directory, so reruns are
    idempotent. Rejected records are written to `quarantine/<layer>`. Relative publication dates
    are resolved against `today`. Each `from_*` method returns the written gold table.
    """

    spark: SparkSession
    root: str
    today: date
    silver: SilverOptions = SilverOptions()
    gold: GoldOptions = GoldOptions()

    def path(self, layer: str) -> str:
        """Return the directory of a layer."""
        return f"{self.root}/{layer}"

    def from_uploads(self, uploads: DataFrame) -> DataFrame:
        """Rebuild all layers from a table of uploaded CSV files."""
        with self._building("landing") as (landing_path, quarantine_path):
            ingestion.write_landing(
                ingestion.get_latest_upload_records(uploads),
                landing_path,
                quarantine_path,
            )
        return self.from_landing()

    def from_files(self, source: str) -> DataFrame:
        """Rebuild all layers from the CSV files matching a path or glob pattern."""
        with self._building("landing") as (landing_path, quarantine_path):
            ingestion.write_landing(
                read_file_records(self.spark, source), landing_path, quarantine_path
            )
        return self.from_landing()

    def from_pages(self, crawl: Crawl) -> DataFrame:
        """Rebuild all layers from stored pages, writing the CSV `extract` first."""
        with self._building("extract") as (extract_path, quarantine_path):
            write_extract(crawl, extract_path, quarantine_path)
        with self._building("landing") as (landing_path, quarantine_path):
            ingestion.write_landing(
                read_written_records(self.spark, extract_path),
                landing_path,
                quarantine_path,
            )
        return self.from_landing()

    def from_landing(self) -> DataFrame:
        """Rebuild bronze, silver and gold from the existing landing layer."""
        with self._building("bronze") as (bronze_path, quarantine_path):
            ingestion.promote_to_bronze(
                self.spark, self.path("landing"), bronze_path, quarantine_path
            )
        with self._building("silver") as (silver_path, _):
            write_silver(
                ingestion.read_bronze(self.spark, bronze_path),
                silver_path,
                self.today,
                self.silver,
            )
        with self._building("gold") as (gold_path, _):
            return write_gold(read_layer(self.spark, silver_path), gold_path, self.gold)

    @contextmanager
    def _building(self, layer: str) -> Iterator[tuple[str, str]]:
        log.info("building %s", self.path(layer))
        try:
            yield self.path(layer), self.path(f"quarantine/{layer}")
        except Exception as error:
            raise LayerBuildError(layer) from error
