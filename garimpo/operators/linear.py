"""A distributed solver for sparse linear systems, with one DataFrame row per unknown."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from garimpo.operators.lookup import Lookup, join_lookup
from garimpo.sources.workspace import cached, checkpoint, checkpoint_with_metrics

_STATE_COLUMNS = ("diagonal", "solution", "residual", "direction", "response")
# A node with more edges than this has them salted across several tasks.
_LINKS_PER_CHUNK = 100_000


def solve(
    equations: DataFrame,
    edges: DataFrame,
    max_residual: float,
    max_iterations: int = 2000,
) -> DataFrame:
    """Solve a symmetric positive definite system; return `node`, `diagonal` and `solution`.

    `equations` holds each unknown's `node`, `diagonal` coefficient and `target`. `edges` holds the
    off-diagonal coefficients as `node`, `neighbour` and `weight`, in both directions.

    Uses the conjugate gradient method with a diagonal preconditioner, following Chronopoulos and
    Gear (1989) so that an iteration is one join, one aggregation and one checkpoint. Only three
    sums per iteration reach the driver. Nodes are mapped to numeric ids, and the edges are salted
    and partitioned once, so that an iteration shuffles only vector values.
    """
    salt_counts = edges.groupBy("node").agg(
        ceil(count("*") / _LINKS_PER_CHUNK).alias("pieces")
    )
    nodes = equations.join(salt_counts, "node", "left").fillna({"pieces": 1})
    # Assign ids after a checkpoint, so that task retries read the rows in the same order.
    nodes = Lookup.of(
        checkpoint(nodes).withColumn("number", monotonically_increasing_id())
    )
    src_ids = nodes.part(nodes.table.select("node", "number", "pieces"))
    dst_ids = Lookup(
        src_ids.table.toDF("neighbour", "other", "other_pieces"), src_ids.size
    )
    indexed_edges = join_lookup(
        join_lookup(edges, src_ids, ["node"]), dst_ids, ["neighbour"]
    ).select(
        col("number").alias("node"),
        col("other").alias("neighbour"),
        pmod(xxhash64("number"), "other_pieces").alias("salt"),
        "weight",
    )
    initial_state = nodes.table.select(
        col("number").alias("node"), "pieces", "diagonal", "target"
    )
    edges_df = checkpoint(indexed_edges)
    with cached(
        edges_df if nodes.fits else edges_df.repartition("neighbour", "salt")
    ) as edges_df:
        solution = _conjugate_gradients(
            initial_state, edges_df, nodes.fits, max_residual, max_iterations
        )
    return nodes.table.join(solution.toDF("number", "solution"), "number").select(
        "node", "diagonal", "solution"
    )


def _conjugate_gradients(
    initial_state: DataFrame,
    edges: DataFrame,
    can_broadcast: bool,
    max_residual: float,
    max_iterations: int,
) -> DataFrame:
    diagonal, solution, residual, direction, response = map(col, _STATE_COLUMNS)
    # `product` is the matrix times the scaled residual, of which `pull` is the off-diagonal part.
    # `response` is the matrix times the search direction, updated without a second product.
    scaled_residual = residual / diagonal
    product = residual + col("pull")
    dot_products = (
        F.sum(residual * scaled_residual),
        F.sum(product * scaled_residual),
        F.sum(residual * residual),
    )
    agg_exprs = [
        F.sum(name).alias(name) for name in (*_STATE_COLUMNS, "pieces", "pull")
    ]
    salt = explode(sequence(lit(0), col("pieces") - 1)).alias("salt")

    zeros = dict.fromkeys(("solution", "direction", "response", "pull"), lit(0.0))
    state = initial_state.withColumnRenamed("target", "residual").withColumns(zeros)
    alpha, previous_gamma = 1.0, None
    for _ in range(max_iterations):
        values = state.select(
            col("node").alias("neighbour"), salt, scaled_residual.alias("value")
        )
        values = values.hint("broadcast" if can_broadcast else "shuffle_hash")
        contributions = edges.join(values, ["neighbour", "salt"]).select(
            "node", (col("weight") * col("value")).alias("pull")
        )
        state = (
            state.unionByName(contributions, allowMissingColumns=True)
            .groupBy("node")
            .agg(*agg_exprs)
        )
        state, (gamma, delta, residual_norm_sq) = checkpoint_with_metrics(
            state, *dot_products
        )
        if residual_norm_sq <= max_residual**2:
            return state.select("node", "solution")

        beta = gamma / previous_gamma if previous_gamma else 0.0
        alpha = gamma / (delta - beta * gamma / alpha)
        previous_gamma = gamma
        state = state.withColumns(
            {
                "direction": scaled_residual + beta * direction,
                "response": product + beta * response,
            }
        ).withColumns(
            {
                "solution": solution + alpha * direction,
                "residual": residual - alpha * response,
                "pull": lit(0.0),
            }
        )
    raise ArithmeticError(f"no solution within {max_iterations} steps")
