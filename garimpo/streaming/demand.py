"""Streaming demand aggregations over bronze rows."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    collect_set,
    count_if,
    date_sub,
    explode,
    flatten,
    sequence,
    transform,
    unix_date,
)

from garimpo.analytics.demand import data_jobs_with_work_mode
from garimpo.functions.dates import hours_between, utc_day
from garimpo.functions.skills import skill_set
from garimpo.operators.totals import add_up, count_by
from garimpo.plans.gold import WORK_MODE_COLUMN
from garimpo.plans.incremental import RecordLedger
from garimpo.plans.silver import fold_columns, filter_data_roles
from garimpo.sources.workspace import checkpoint
from garimpo.streaming.job import StreamJob


class DailyDemandStream(StreamJob):
    """Count data-job sightings per day, board and work mode, split into `on_time` and `late`.

    A record is late if it was loaded more than `late_hours` after it was scraped. Late records
    are also written to the `late` table.
    """

    _KEYS = ("day", "site", WORK_MODE_COLUMN)

    def __init__(self, spark: SparkSession, root: str, late_hours: int = 48):
        super().__init__(spark, root)
        self.late_hours = late_hours
        self.ledger = RecordLedger(spark, f"{root}/ledger")
        self.counts = self.table(
            "counts",
            f"day date, site string, {WORK_MODE_COLUMN} string, on_time bigint, late bigint",
            partial(add_up, keys=self._KEYS, measures=["on_time", "late"]),
        )
        self.late = self.table(
            "late",
            f"run_id bigint, id bigint, url string, site string, {WORK_MODE_COLUMN} string, "
            "scraped_at timestamp, loaded_at timestamp",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return data_jobs_with_work_mode(stream).select(self.late.schema.names)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        records = self.ledger.admit(batch, batch_id).withColumn(
            "day", utc_day("scraped_at")
        )
        is_late = hours_between("scraped_at", "loaded_at") > self.late_hours
        count_exprs = count_if(~is_late).alias("on_time"), count_if(is_late).alias(
            "late"
        )
        self.late.add(batch_id, records.filter(is_late))
        self.counts.add(batch_id, records.groupBy(*self._KEYS).agg(*count_exprs))

    def read(self) -> DataFrame:
        return self.counts.read()


class SkillWindowStream(StreamJob):
    """Maintain exact distinct counts of data-job postings per skill over a sliding window.

    The days on which a posting mentioned a skill are stored in Parquet. Each batch reads only the
    days that can share a window with its own, and counts a posting only in windows where it was
    not already counted. Rows can therefore arrive arbitrarily late, and executors hold no state.
    """

    _KEYS = ("window_start", "skill")

    def __init__(self, spark: SparkSession, root: str, days: int = 7):
        super().__init__(spark, root)
        self.days = days
        self.asked = self.table("asked", "url string, skill string, day date")
        self.counts = self.table(
            "counts",
            "window_start date, skill string, postings bigint",
            partial(add_up, keys=self._KEYS, measures=["postings"]),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        skill = explode(skill_set()).alias("skill")
        day = utc_day("scraped_at").alias("day")
        return fold_columns(filter_data_roles(stream), ["descricao_vaga"]).select(
            "url", skill, day
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        incoming = checkpoint(batch.distinct())
        existing = self._nearby(self.asked.read(before=batch_id), incoming)
        combined = incoming.unionByName(
            existing.withColumnRenamed("day", "known"), allowMissingColumns=True
        )
        new_windows = array_except(self._windows("day"), self._windows("known"))
        posting_windows = combined.groupBy("url", "skill").agg(
            new_windows.alias("windows")
        )
        increments = posting_windows.select(
            explode("windows").alias("window_start"), "skill"
        )
        self.asked.add(batch_id, incoming.sortWithinPartitions("day"))
        self.counts.add(batch_id, count_by(increments, *self._KEYS))

    def read(self) -> DataFrame:
        return self.counts.read()

    def _nearby(self, stored: DataFrame, incoming: DataFrame) -> DataFrame:
        """Filter stored rows to the days that can share a window with the incoming rows.

        Date literals enable Parquet predicate pushdown. The collect is bounded at one row per day.
        """
        days = [day for [day] in incoming.select(unix_date("day")).distinct().collect()]
        days_to_read = {
            day + offset for day in days for offset in range(1 - self.days, self.days)
        }
        literals = ", ".join(
            f"date_from_unix_date({day})" for day in sorted(days_to_read)
        )
        return stored.filter(f"day IN ({literals or 'NULL'})")

    def _windows(self, day_column: str) -> Column:
        """Return the start dates of the windows that contain any of a group's days."""
        days = collect_set(day_column)
        return flatten(
            transform(days, lambda d: sequence(date_sub(d, self.days - 1), d))
        )
