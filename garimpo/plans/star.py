"""Star schema of postings for dashboards: a fact table, five dimensions and a skills bridge table."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    sort_array,
    xxhash64,
)

from garimpo.functions.dates import publication_day
from garimpo.functions.fields import classify_work_mode
from garimpo.functions.skills import skill_set
from garimpo.operators.lookup import join_lookup
from garimpo.plans.gold import WORK_MODE_COLUMN
from garimpo.schema import TABLES, require_columns
from garimpo.sources.tables import read_layer, write_parquet

# Maps each dimension table to its source column in the postings.
DIMENSIONS = {
    "title": "nome_vaga",
    "employer": "empresa",
    "location": "localizacao",
    "contract": "modelo_contrato",
    "seniority": "nivel_experiencia",
}


class ReferentialIntegrityError(RuntimeError):
    """Raised when a key does not match exactly one row in its dimension table."""


@dataclass(frozen=True)
class StarSchema:
    """Manages the `facts`, `skill_links` and dimension Parquet tables under a root directory.

    Surrogate keys are hashes of the dimension values, so they are stable across refreshes without
    stored state, and the fact table is written without joins. `check` detects hash collisions.
    """

    spark: SparkSession
    root: str

    def publish(self, postings: DataFrame) -> None:
        """Rebuild all tables from a silver table with salaries, then check referential integrity."""
        require_columns(postings, TABLES["silver_archive"])
        for name, column in DIMENSIONS.items():
            dimension_df = (
                postings.select(column).distinct().select(_surrogate_key(name), column)
            )
            if name == "location":
                dimension_df = dimension_df.withColumn(
                    WORK_MODE_COLUMN, classify_work_mode(column)
                )
            write_parquet(dimension_df, f"{self.root}/{name}")
        day = publication_day().alias("day")
        facts = postings.select("id", *map(_surrogate_key, DIMENSIONS), day, "salario")
        write_parquet(facts, f"{self.root}/facts")
        skill_links = postings.select("id", explode(skill_set()).alias("skill"))
        write_parquet(skill_links, f"{self.root}/skill_links")
        self.check()

    def check(self) -> None:
        """Raise `ReferentialIntegrityError` unless each stored key has exactly one dimension row."""
        key_columns = [f"{name}_key" for name in DIMENSIONS]
        fact_keys = (
            self._table("facts")
            .unpivot([], key_columns, "name", "key")
            .withColumn("rows", lit(0))
        )
        dimension_keys = (
            self._table(name).select(lit(key), key, lit(1))
            for name, key in zip(DIMENSIONS, key_columns)
        )
        match_counts = (
            reduce(DataFrame.union, dimension_keys, fact_keys)
            .groupBy("name", "key")
            .sum("rows")
        )
        if violation := match_counts.filter(col("sum(rows)") != 1).first():
            raise ReferentialIntegrityError(
                "{} {} matches {} dimension rows".format(*violation)
            )

    def read(self) -> DataFrame:
        """Join the stored tables into one denormalised row per posting."""
        skills = sort_array(collect_list("skill")).alias("skills")
        df = self._table("facts").join(
            self._table("skill_links").groupBy("id").agg(skills), "id", "left"
        )
        dimension_columns = []
        for name in DIMENSIONS:
            dimension_df = self._table(name)
            df = join_lookup(df, dimension_df, [f"{name}_key"])
            dimension_columns += dimension_df.columns
        skills = coalesce("skills", array()).alias("skills")
        return df.select("id", *dimension_columns, "day", "salario", skills)

    def _table(self, name: str) -> DataFrame:
        return read_layer(self.spark, f"{self.root}/{name}")


def _surrogate_key(dimension: str) -> Column:
    return xxhash64(DIMENSIONS[dimension]).alias(f"{dimension}_key")
