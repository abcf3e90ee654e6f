"""Estimates of how much each employer pays above or below the market for the same jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    exp,
    inline,
    lit,
    log,
    struct,
    substr,
    to_json,
)

from garimpo.analytics.selection import filter_positive_salary, filter_non_empty
from garimpo.operators.linear import solve
from garimpo.sources.workspace import checkpoint


def employer_pay_effects(
    postings: DataFrame, penalty: float = 5.0, tolerance: float = 1e-7
) -> DataFrame:
    """Return each employer's `postings` count and `pay_factor`, where 1.1 is 10% above market.

    Models centred log pay as an employer effect plus a job (title and seniority) effect, using
    least squares with a ridge `penalty` on all effects. Each effect is within `tolerance` of the
    exact solution. One coefficient per employer is too many for a vector on a single machine, so
    the normal equations are solved with DataFrames.
    """
    # Employers and jobs are variables in the same linear system. The prefix avoids key collisions.
    employer = concat(lit("@"), "empresa")
    job = to_json(array("nome_vaga", "nivel_experiencia"))

    def to_edge(node: Column, neighbour: Column) -> Column:
        return struct(node.alias("node"), neighbour.alias("neighbour"))

    edges = checkpoint(
        filter_positive_salary(filter_non_empty(postings, "empresa"))
        .groupBy("empresa", "nome_vaga", "nivel_experiencia")
        .agg(count("*").alias("weight"), F.sum(log("salario")).alias("log_pay"))
        .select(
            inline(array(to_edge(employer, job), to_edge(job, employer))),
            "weight",
            "log_pay",
        )
    )
    mean_log_pay = edges.agg(F.sum("log_pay") / F.sum("weight")).first()[0] or 0.0
    equations = edges.groupBy("node").agg(
        (F.sum("weight") + penalty).alias("diagonal"),
        (F.sum("log_pay") - mean_log_pay * F.sum("weight")).alias("target"),
    )
    # Every eigenvalue is at least `penalty`, so this residual bounds the error of every effect.
    effects = solve(equations, edges.drop("log_pay"), max_residual=tolerance * penalty)
    return effects.filter(col("node").startswith("@")).select(
        substr("node", lit(2)).alias("empresa"),
        F.round(col("diagonal") - penalty).cast("long").alias("postings"),
        exp("solution").alias("pay_factor"),
    )
