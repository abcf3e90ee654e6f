"""Posting counts by location, contract type, seniority, title, work mode and day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping_id,
    isnotnull,
    isnull,
    lit,
    lower,
    split,
    struct,
    transform,
    trim,
    try_divide,
    unix_date,
    when,
)

from garimpo.analytics.matching import repost_chains
from garimpo.analytics.selection import filter_valid_date, filter_non_empty
from garimpo.functions.fields import (
    normalize_location,
    extract_state_code,
    classify_work_mode,
)
from garimpo.operators.lookup import join_lookup, join_lookup_null_safe
from garimpo.operators.ranking import latest
from garimpo.operators.totals import add_up, count_by
from garimpo.plans.gold import WORK_MODE_COLUMN
from garimpo.plans.silver import (
    deduplicate_records,
    fold_columns,
    filter_data_roles,
    normalize_fields,
)
from garimpo.schema import SCRAPE_ORDER
from garimpo.sources.workspace import checkpoint
from garimpo.vocabulary import UNKNOWN_BENEFITS

DIMENSIONS = ("localizacao", "modelo_contrato", "nivel_experiencia", "nome_vaga")


def demand_counts(
    postings: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Count postings per `dimension` and `value`, for all dimensions in one pass."""
    unpivoted = postings.unpivot([], list(dimensions), "dimension", "value")
    return count_by(unpivoted, "dimension", "value")


def data_jobs_with_work_mode(bronze: DataFrame) -> DataFrame:
    """Filter bronze rows to data roles and replace title and location with the work mode."""
    data_jobs = fold_columns(filter_data_roles(bronze), ["localizacao"])
    mode = classify_work_mode(normalize_location("localizacao"), unaccented_hybrid=True)
    return data_jobs.withColumn(WORK_MODE_COLUMN, mode).drop("nome_vaga", "localizacao")


def work_mode_share(bronze: DataFrame) -> DataFrame:
    """Compute the share of data-job records that are remote, hybrid or on site."""
    records = deduplicate_records(data_jobs_with_work_mode(bronze), WORK_MODE_COLUMN)
    mode_counts = checkpoint(count_by(records, WORK_MODE_COLUMN))
    total_postings = mode_counts.agg(F.sum("postings")).scalar()
    return mode_counts.withColumn("percentual_vagas", col("postings") / total_postings)


def demand_by_state(bronze: DataFrame) -> DataFrame:
    """Count data-job postings per state and work mode, using each posting's latest scrape.

    A missing state is imputed with the city's most frequent state and counted in `inferred`.
    Each distinct location string is parsed once, regardless of how many postings use it.
    """
    location_counts = count_by(
        _latest_data_postings(bronze, "nome_vaga", "localizacao"), "localizacao"
    )
    parsed_cols = {
        "stated": extract_state_code("localizacao"),
        "town": normalize_location("localizacao"),
    }
    locations = checkpoint(fold_columns(location_counts).withColumns(parsed_cols))
    state_counts = add_up(
        filter_non_empty(locations, "town", "stated"), ["town", "stated"], ["postings"]
    )
    top_state = F.min(struct(-col("postings"), "stated"))["stated"].alias("usual")
    mode = classify_work_mode("town", unaccented_hybrid=True).alias(WORK_MODE_COLUMN)
    inferred = when(isnull("stated") & isnotnull("usual"), col("postings")).otherwise(0)
    return (
        join_lookup(locations, state_counts.groupBy("town").agg(top_state), ["town"])
        .groupBy(coalesce("stated", "usual").alias("state"), mode)
        .agg(F.sum("postings").alias("postings"), F.sum(inferred).alias("inferred"))
        .withColumn(
            "share", col("postings") / locations.agg(F.sum("postings")).scalar()
        )
    )


def vacancy_demand(bronze: DataFrame) -> DataFrame:
    """Compare advert counts with vacancy counts to show how reposts inflate demand.

    A vacancy is a repost chain, represented by its latest data-job advert.
    """
    cleaned = normalize_fields(
        fold_columns(_latest_data_postings(bronze, *DIMENSIONS), DIMENSIONS)
    )
    adverts = checkpoint(
        cleaned.join(repost_chains(bronze).select("url", "chain_url"), "url")
    )
    vacancies = latest(adverts, ["chain_url"], SCRAPE_ORDER).withColumn(
        "is_vacancy", lit(True)
    )
    combined = adverts.withColumn("is_vacancy", lit(False)).unionByName(vacancies)
    return (
        combined.unpivot("is_vacancy", list(DIMENSIONS), "dimension", "value")
        .groupBy("dimension", "value")
        .agg(
            count_if(~col("is_vacancy")).alias("adverts"),
            count_if("is_vacancy").alias("vacancies"),
        )
        .withColumn("inflation", try_divide("adverts", "vacancies"))
    )


def _latest_data_postings(bronze: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns from each posting's latest scrape, then filter to data roles."""
    scrapes = bronze.select("url", *SCRAPE_ORDER, *columns)
    return filter_data_roles(latest(scrapes, ["url"], SCRAPE_ORDER))


def market_cube(
    postings: DataFrame, dimensions: Sequence[str] = DIMENSIONS[:3]
) -> DataFrame:
    """Build a cube of posting counts, distinct employers and mean salary over the dimensions.

    `rolled_up` is a bitmask of the aggregated dimensions, which distinguishes subtotal nulls from
    nulls in the data. Rows are pre-aggregated by employer to limit the cube's row expansion.
    """
    employer_totals = postings.groupBy(*dimensions, "empresa").agg(
        count("*").alias("postings"),
        count("salario").alias("salaries"),
        F.sum(col("salario").cast("double")).alias("pay"),
    )
    cube = employer_totals.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("postings").alias("postings"),
        count_distinct("empresa").alias("employers"),
        try_divide(F.sum("pay"), F.sum("salaries")).alias("media_salarial"),
    )
    return cube.select(
        "rolled_up", *dimensions, "postings", "employers", "media_salarial"
    )


def rolling_demand(
    postings: DataFrame, window_sizes: Sequence[int] = (7, 28)
) -> DataFrame:
    """Count daily postings per title, with rolling totals. The window runs over one row per day."""
    window = Window.partitionBy("nome_vaga").orderBy(unix_date("day"))
    rolling_totals = {
        f"last_{days}_days": F.sum("postings").over(window.rangeBetween(1 - days, 0))
        for days in window_sizes
    }
    return count_by(filter_valid_date(postings), "nome_vaga", "day").withColumns(
        rolling_totals
    )


def benefit_frequency(postings: DataFrame) -> DataFrame:
    """Count postings per contract type and benefit, with their share of those listing benefits."""
    items = transform(split(lower("beneficios"), ","), lambda item: trim(item))
    has_benefits = (col("beneficios") != UNKNOWN_BENEFITS) & col("beneficios").rlike(
        "[^, ]"
    )
    benefit_lists = count_by(
        postings.filter(has_benefits), "modelo_contrato", "beneficios"
    )
    # Add an empty-string sentinel to every list; its count is the total for the contract type.
    benefits = benefit_lists.withColumn(
        "benefit", explode(array_union(items, lit([""])))
    )
    counts = checkpoint(add_up(benefits, ["modelo_contrato", "benefit"], ["postings"]))
    is_total = col("benefit") == ""
    totals = counts.filter(is_total).select(
        "modelo_contrato", col("postings").alias("total")
    )
    with_totals = join_lookup_null_safe(
        counts.filter(~is_total), totals, ["modelo_contrato"]
    )
    return with_totals.select(
        *counts.columns, (col("postings") / col("total")).alias("share")
    )


def competing_postings(postings: DataFrame, days: int = 14) -> DataFrame:
    """Per posting, summarize other employers' offers for its title and location within `days`.

    To avoid a self-join of postings, the employer's rolling totals are subtracted from the
    market's, both built from daily aggregates. Salaries are summed as decimals to keep this exact.
    """
    market_keys = ["nome_vaga", "localizacao"]
    measures = ("offers", "salaries", "pay")
    daily_keys = [*market_keys, "empresa", "day"]
    valid_postings = filter_valid_date(
        filter_non_empty(postings, "empresa", "localizacao")
    )
    daily_totals = checkpoint(
        valid_postings.groupBy(daily_keys).agg(
            count("*").alias("offers"),
            count("salario").alias("salaries"),
            F.sum(coalesce("salario", lit(0)).cast("decimal(21,2)")).alias("pay"),
        )
    )

    def sum_over_window(
        totals: DataFrame, keys: list[str], prefix: str = ""
    ) -> DataFrame:
        window = (
            Window.partitionBy(keys).orderBy(unix_date("day")).rangeBetween(-days, days)
        )
        sums = (F.sum(name).over(window).alias(prefix + name) for name in measures)
        return totals.select(*keys, "day", *sums)

    market_totals = sum_over_window(
        add_up(daily_totals, [*market_keys, "day"], measures), market_keys
    )
    employer_totals = sum_over_window(
        daily_totals, [*market_keys, "empresa"], prefix="own_"
    )
    offer_count, salary_count, salary_sum = (
        col(name) - col(f"own_{name}") for name in measures
    )
    competitor_stats = join_lookup(
        employer_totals, market_totals, [*market_keys, "day"]
    ).select(
        *daily_keys,
        offer_count.alias("rivals"),
        try_divide(salary_sum.cast("double"), salary_count).alias("rival_salary"),
    )
    return join_lookup(
        valid_postings.select("id", *daily_keys), competitor_stats, daily_keys
    ).select("id", "rivals", "rival_salary")
