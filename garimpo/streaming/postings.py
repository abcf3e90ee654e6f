"""Per-posting activity, salary changes and alerts over a stream of bronze rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, struct, when

from garimpo.analytics.salaries import mean_salary_by_title
from garimpo.functions.dates import hours_between
from garimpo.functions.pay import monthly_salary
from garimpo.operators.lookup import Lookup, join_lookup
from garimpo.operators.ordered import OrderedGroups
from garimpo.operators.ranking import earliest, latest
from garimpo.operators.totals import add_up
from garimpo.plans.incremental import RecordLedger
from garimpo.plans.silver import fold_columns
from garimpo.schema import RECORD_KEY, SCRAPE_ORDER
from garimpo.sources.batch_table import BATCH
from garimpo.sources.workspace import checkpoint, checkpoint_with_metrics
from garimpo.streaming.job import StreamJob, get_time_bounds

_SIGHTING_SCHEMA = "run_id bigint, id bigint, url string, scraped_at timestamp"


def _extract_salaries(bronze: DataFrame) -> DataFrame:
    return bronze.withColumn("salario", monthly_salary()).filter(isnotnull("salario"))


def _filter_to_batch_urls(stored: DataFrame, batch: DataFrame) -> DataFrame:
    return join_lookup(stored, batch.select("url").distinct(), ["url"], "left_semi")


class SpellStream(StreamJob):
    """Sessionize sightings into spells, the continuous periods in which a posting was online.

    A spell ends after more than `gap_hours` without a sighting, and a late sighting can merge two
    spells. Each batch reads only its own postings' spells near its time range. It writes the
    merged spells and retracts the previous ones by writing them with negative sighting counts.
    """

    def __init__(self, spark: SparkSession, root: str, gap_hours: int = 72):
        super().__init__(spark, root)
        self.gap_hours = gap_hours
        self.ledger = RecordLedger(spark, f"{root}/ledger")
        self.spells = self.table(
            "spells",
            "url string, first_seen timestamp, last_seen timestamp, sightings bigint",
            self._net,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("url", *SCRAPE_ORDER)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        records = self.ledger.admit(batch, batch_id)
        start, end = get_time_bounds(records, "scraped_at", self.gap_hours)
        in_range = (col("last_seen") >= start) & (col("first_seen") <= end)
        existing = _filter_to_batch_urls(
            self.spells.read(before=batch_id).filter(in_range), records
        )
        # Sightings in a tumbling window of `gap_hours` share a spell, so pre-aggregate them to
        # leave few intervals per posting.
        intervals = records.groupBy(
            "url", F.window("scraped_at", f"{self.gap_hours} hours")
        ).agg(
            F.min("scraped_at").alias("first_seen"),
            F.max("scraped_at").alias("last_seen"),
            count("*").alias("sightings"),
        )
        merged = self._join_up(intervals.drop("window").unionByName(existing))
        retractions = existing.withColumn("sightings", -col("sightings"))
        self.spells.add(batch_id, merged.unionByName(retractions))

    def read(self) -> DataFrame:
        return self.spells.read()

    def _join_up(self, intervals: DataFrame) -> DataFrame:
        window = Window.partitionBy("url").orderBy("first_seen", "last_seen")
        prev_end = F.max("last_seen").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn(
                "after_gap", hours_between(prev_end, "first_seen") > self.gap_hours
            )
            .withColumn("spell", count_if("after_gap").over(window))
            .groupBy("url", "spell")
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                F.sum("sightings").alias("sightings"),
            )
            .drop("spell")
        )

    @staticmethod
    def _net(df: DataFrame) -> DataFrame:
        spells = add_up(df, ["url", "first_seen", "last_seen"], ["sightings"])
        return spells.filter(col("sightings") != 0)


class SalaryChangeStream(StreamJob):
    """Emit an event when a sighting's salary differs from the posting's previous stated salary.

    An in-order sighting needs only its posting's `last` salary. A late one is inserted in
    event-time order and can correct or retract the next sighting's event. The `salaries` table
    keeps the full history for this, without text columns, and is read only for such postings.
    """

    def __init__(self, spark: SparkSession, root: str, tolerance: float = 0.001):
        super().__init__(spark, root)
        self.is_change = F.abs(col("new_salary") - col("old_salary")) > tolerance
        self.salaries = self.table("salaries", f"{_SIGHTING_SCHEMA}, salario double")
        self.last = self.table(
            "last",
            self.salaries.schema,
            partial(latest, keys=["url"], order=SCRAPE_ORDER),
        )
        self.events = self.table(
            "events",
            f"{_SIGHTING_SCHEMA}, old_salary double, new_salary double",
            self._standing,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _extract_salaries(stream).select(self.salaries.schema.names)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_records, existing = self._fresh_and_known(
            checkpoint(batch.distinct()), batch_id
        )
        timeline = new_records.withColumn("fresh", lit(True)).unionByName(
            existing.withColumn("fresh", lit(False))
        )
        transitions = (
            OrderedGroups.of(timeline, ["url"], SCRAPE_ORDER)
            .with_previous("previous", struct("salario", "fresh"))
            .rows.withColumn("old_salary", col("previous.salario"))
            .withColumnRenamed("salario", "new_salary")
        )
        needs_upsert = when(col("fresh"), self.is_change).otherwise(
            col("previous.fresh")
        )
        self.salaries.add(batch_id, new_records)
        self.last.add(batch_id, self.last.merge(new_records))
        self.events.add(batch_id, transitions.filter(needs_upsert))

    def read(self) -> DataFrame:
        return self.events.read()

    def _fresh_and_known(
        self, batch: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the batch's new records and the stored records needed to detect changes."""
        sort_key = struct(*SCRAPE_ORDER)
        min_sort_keys = batch.groupBy("url").agg(F.min(sort_key).alias("first"))
        last_salaries = join_lookup(
            self.last.read(before=batch_id), min_sort_keys, ["url"], "inner"
        )
        has_late_data = sort_key >= col("first")
        last_salaries, [late_count] = checkpoint_with_metrics(
            last_salaries, count_if(has_late_data)
        )
        on_time = last_salaries.filter(~has_late_data).drop("first")
        if not late_count:
            return batch, on_time
        stored = self.salaries.read(before=batch_id)
        history = checkpoint(
            _filter_to_batch_urls(stored, last_salaries.filter(has_late_data))
        )
        new_records = checkpoint(batch.join(history, list(RECORD_KEY), "left_anti"))
        return new_records, on_time.unionByName(self._context(history, new_records))

    @staticmethod
    def _context(stored: DataFrame, new_records: DataFrame) -> DataFrame:
        """Return stored salaries from the batch's start on, plus each posting's last prior one."""
        start, _ = get_time_bounds(new_records, "scraped_at")
        is_older = col("scraped_at") < start
        last_before = latest(stored.filter(is_older), ["url"], SCRAPE_ORDER)
        return stored.filter(~is_older).unionByName(last_before)

    def _standing(self, df: DataFrame) -> DataFrame:
        return latest(df, RECORD_KEY, [BATCH]).filter(self.is_change)


class HighPayAlertStream(StreamJob):
    """Alert on postings that pay more than `factor` times the archive's mean for their title.

    Each posting gets one alert, for its earliest qualifying sighting.
    """

    def __init__(
        self, spark: SparkSession, root: str, archive: DataFrame, factor: float = 1.25
    ):
        super().__init__(spark, root)
        self.factor = factor
        self.means = Lookup.of(
            mean_salary_by_title(archive).filter(col("media_salarial") > 0)
        )
        self.alerts = self.table(
            "alerts",
            f"{_SIGHTING_SCHEMA}, nome_vaga string, salario double, media_salarial double",
            partial(earliest, keys=["url"], order=SCRAPE_ORDER),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        offers = _extract_salaries(stream).select(
            "url", *SCRAPE_ORDER, "nome_vaga", "salario"
        )
        return fold_columns(offers, ["nome_vaga"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        offers = join_lookup(batch, self.means, ["nome_vaga"], "inner")
        high_pay_offers = offers.filter(
            col("salario") > self.factor * col("media_salarial")
        )
        self.alerts.add(batch_id, self.alerts.merge(high_pay_offers))

    def read(self) -> DataFrame:
        return self.alerts.read().drop(*RECORD_KEY)
