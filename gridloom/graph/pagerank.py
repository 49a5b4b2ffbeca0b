"""PageRank by power iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from gridloom.functions.numeric import coalesce_zero, safe_divide
from gridloom.graph.structure import directed_degrees
from gridloom.operators.cells import transpose
from gridloom.plans.iteration import add_terms, pinned, step_value
from gridloom.plans.workspace import LoopCheckpoints


def pagerank(edges: DataFrame, steps: int = 20, damping: float = 0.85) -> DataFrame:
    """Return ``(vertex_id, score)`` after ``steps`` iterations from uniform scores; scores sum to 1.

    The score of a dangling vertex (one with no out-edges) is distributed evenly over all vertices.
    """
    if not 0 <= damping <= 1:
        raise ValueError(f"damping must be between 0 and 1, got {damping}")
    dangling_mass = coalesce_zero(F.sum(when(col("out_degree") == 0, col("score"))))
    # Scores have a mean of 1 while iterating, so the vertex count can come from the first checkpoint.
    initial_state = directed_degrees(edges).select(
        "i", "out_degree", lit(1.0).alias("score")
    )
    contribution = safe_divide("score", "out_degree")
    damped_inflow = damping * col("inflow")
    checkpoints = LoopCheckpoints()
    with pinned(transpose(edges)) as in_edges:
        state, metrics = checkpoints.save_measured(
            initial_state, stranded=dangling_mass, n_vertices=count("*")
        )
        n_vertices = metrics["n_vertices"]
        for _ in range(steps if n_vertices else 0):
            base_score = step_value(
                1 - damping + damping * metrics["stranded"] / n_vertices
            )
            inflows = add_terms(
                state.drop("score"), in_edges.multiply(state, contribution, "inflow")
            )
            next_state = inflows.select(
                "i", "out_degree", (base_score + damped_inflow).alias("score")
            )
            state, metrics = checkpoints.save_measured(
                next_state, stranded=dangling_mass
            )
    return state.select("i", safe_divide("score", n_vertices)).toDF(
        "vertex_id", "score"
    )
