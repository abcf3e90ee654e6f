"""Posting history reports. All read from bronze, since a daily overwrite loses history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    get,
    inline,
    lag,
    lead,
    lit,
    product,
    sequence,
    sha2,
    struct,
    when,
)

from garimpo.functions.dates import utc_day
from garimpo.functions.text import fingerprint
from garimpo.operators.lookup import join_lookup
from garimpo.operators.ordered import OrderedGroups
from garimpo.operators.ranking import latest
from garimpo.plans.silver import deduplicate_records
from garimpo.schema import SCRAPE_ORDER, TEXT_COLUMNS
from garimpo.sources.workspace import checkpoint

VERSIONED_COLUMNS = (
    "nome_vaga",
    "empresa",
    "faixa_salario",
    "localizacao",
    "modelo_contrato",
    "descricao_vaga",
)
# Exclude the publication date: a relative date changes daily even if the posting is not edited.
COMPARED_COLUMNS = tuple(name for name in TEXT_COLUMNS if name != "data_publicacao")


def posting_versions(bronze: DataFrame) -> DataFrame:
    """Build each posting's SCD Type 2 history, with validity intervals and scrape counts.

    Scrapes are sorted and compared using only a hash of their content. The text columns are
    joined back at the end, and are deduplicated per posting and content before the shuffle.
    """
    content_hash = fingerprint(*VERSIONED_COLUMNS).alias("content")
    records = deduplicate_records(bronze, "url", "scraped_at", content_hash)
    versions = checkpoint(
        OrderedGroups.of(records, ["url"], SCRAPE_ORDER)
        .with_run_number("version", col("content"))
        .rows.groupBy("url", col("version").cast("int").alias("version"), "content")
        .agg(F.min("scraped_at").alias("valid_from"), count("*").alias("sightings"))
    )
    end_times = versions.select("url", col("version") - 1, "valid_from")
    contents = (
        bronze.select("url", *VERSIONED_COLUMNS).distinct().select("*", content_hash)
    )
    return (
        versions.join(
            end_times.toDF("url", "version", "valid_to"), ["url", "version"], "left"
        )
        .join(contents, ["url", "content"])
        .select(
            "url", "version", *VERSIONED_COLUMNS, "valid_from", "valid_to", "sightings"
        )
    )


def daily_changes(bronze: DataFrame) -> DataFrame:
    """Detect postings that are `new`, `gone` or `edited` since a site's previous snapshot.

    A snapshot holds each posting's latest scrape of the day, so the window has one row per day.
    """
    scrapes = bronze.withColumn("day", utc_day("scraped_at"))
    window = Window.partitionBy("site", "url").orderBy("day")
    postings = join_lookup(
        _daily_snapshots(scrapes), _snapshot_days(scrapes), ["site", "day"]
    )
    postings = postings.withColumns(
        {
            "before": lag("now").over(window),
            "stayed": lag("day").over(window) == col("day_before"),
            "leaves": ~lead("day").over(window).eqNullSafe(col("day_after")),
        }
    )
    changed_fields = F.filter(
        lit(list(COMPARED_COLUMNS)),
        lambda _, i: ~get("now", i).eqNullSafe(get("before", i)),
    )
    edit_event = when(
        col("now") != col("before"), _change_struct("edited", "day", changed_fields)
    )
    events = array(
        when(col("stayed"), edit_event).otherwise(
            _change_struct("new", "day", array())
        ),
        when(col("leaves"), _change_struct("gone", "day_after", array())),
    )
    changes = postings.select("site", "url", inline(array_compact(events)))
    return changes.select("site", "day", "url", "change", "fields")


def _daily_snapshots(scrapes: DataFrame) -> DataFrame:
    """Return the latest compared values per site, posting and day as `now`, hashing long text."""
    values = (
        sha2(name, 256) if name == "descricao_vaga" else name
        for name in COMPARED_COLUMNS
    )
    keys = ["site", "url", "day"]
    contents = scrapes.select(*keys, *SCRAPE_ORDER, array(*values).alias("now"))
    return latest(contents, keys, SCRAPE_ORDER).drop(*SCRAPE_ORDER)


def _snapshot_days(scrapes: DataFrame) -> DataFrame:
    """Return each site's scrape dates, with the previous and next scrape date."""
    window = Window.partitionBy("site").orderBy("day")
    adjacent_days = {
        "day_before": lag("day").over(window),
        "day_after": lead("day").over(window),
    }
    return scrapes.select("site", "day").distinct().withColumns(adjacent_days)


def _change_struct(change_type: str, day_col: str, fields: Column) -> Column:
    return struct(
        col(day_col).alias("day"),
        lit(change_type).alias("change"),
        fields.alias("fields"),
    )


def open_postings_daily(bronze: DataFrame) -> DataFrame:
    """Count open, newly opened and closing postings per site and day."""
    event_counts = (
        _posting_date_ranges(bronze)
        .unpivot("site", ["first_day", "last_day"], "end", "day")
        .groupBy("site", "day")
        .agg(
            count_if(col("end") == "first_day").alias("opened"),
            count_if(col("end") == "last_day").alias("closing"),
        )
    )
    window = Window.partitionBy("site").orderBy("day")
    carried_over = F.sum(col("opened") - col("closing")).over(window)
    fill_until = coalesce(date_sub(lead("day").over(window), 1), "day")
    # Forward-fill the open count across days on which no posting opens or closes.
    is_event_day = (col("offset") == 0).cast("int")
    return (
        event_counts.withColumns(
            {"carried_over": carried_over, "quiet_days": datediff(fill_until, "day")}
        )
        .withColumn("offset", explode(sequence(lit(0), "quiet_days")))
        .withColumns({name: col(name) * is_event_day for name in ("opened", "closing")})
        .select(
            "site",
            date_add("day", "offset").alias("day"),
            (col("carried_over") + col("closing")).alias("open_postings"),
            "opened",
            "closing",
        )
    )


def posting_survival(bronze: DataFrame, grace_days: int = 3) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of posting lifetime in days for each site.

    A posting has ended once it has been absent for `grace_days`; until then it is censored.
    Postings are pre-aggregated by first and last day, so the date range bounds the window size.
    """
    range_counts = (
        _posting_date_ranges(bronze).groupBy("site", "first_day", "last_day").count()
    )
    days_absent = datediff(
        F.max("last_day").over(Window.partitionBy("site")), "last_day"
    )
    survival_window = Window.partitionBy("site").orderBy("days")
    at_risk_window = Window.partitionBy("site").orderBy(desc("days"))
    return (
        range_counts.withColumn("over", days_absent >= grace_days)
        .groupBy("site", (datediff("last_day", "first_day") + 1).alias("days"))
        .agg(
            F.sum(when(col("over"), col("count")).otherwise(0)).alias("ended"),
            F.sum(when(col("over"), 0).otherwise(col("count"))).alias("censored"),
        )
        .withColumn(
            "at_risk", F.sum(col("ended") + col("censored")).over(at_risk_window)
        )
        .withColumn(
            "survival", product(1 - col("ended") / col("at_risk")).over(survival_window)
        )
        .select("site", "days", "at_risk", "ended", "censored", "survival")
    )


def _posting_date_ranges(bronze: DataFrame) -> DataFrame:
    return bronze.groupBy("site", "url").agg(
        utc_day(F.min("scraped_at")).alias("first_day"),
        utc_day(F.max("scraped_at")).alias("last_day"),
    )
