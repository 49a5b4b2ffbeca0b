"""Link prediction for vertex pairs that are two hops apart."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_or, col, count, isnotnull, lit, log, log1p

from gridloom.functions.numeric import coalesce_zero
from gridloom.graph.edges import drop_self_loops
from gridloom.graph.structure import join_endpoint_values, directed_degrees
from gridloom.learning.regression import fit_logistic
from gridloom.plans.grouping import repartition_by_keys
from gridloom.plans.joins import pair_join
from gridloom.plans.workspace import materialize, materialize_measured, tidy

_N_FEATURES = 7
_DEGREE_COLUMNS = ("out_degree_i", "in_degree_i", "out_degree_j", "in_degree_j")
# Bit flags for a vertex pair: existing edge, reverse edge, and edge that appears later.
_EDGE, _RETURNED, _JOINED = 1, 2, 4


@tidy
def predict_links(sightings: DataFrame, learn_from: datetime) -> DataFrame:
    """Return ``(i, j, score)`` for vertex pairs connected by a two-hop path but no direct edge.

    The model is trained on a temporal split of the edge observations. The graph snapshot before
    ``learn_from`` provides candidate pairs and features, and edges first seen from then on provide
    the labels. If the labels do not include both classes, no model is fitted and every score is 0.5.
    """
    timestamped_df = sightings.filter(isnotnull("seen_at"))
    edges = materialize(
        timestamped_df.groupBy("i", "j").agg(F.min("seen_at").alias("since"))
    )
    is_before_cutoff = col("since") < learn_from
    training_df = _build_candidate_pairs(
        edges.filter(is_before_cutoff), later=edges.filter(~is_before_cutoff)
    )
    probability = fit_logistic(
        training_df, _N_FEATURES, "joined", penalty=1e-6, tolerance=1e-5
    )
    score = lit(0.5) if probability is None else probability
    return _build_candidate_pairs(edges).select("i", "j", score.alias("score"))


def _build_candidate_pairs(
    edges: DataFrame, later: DataFrame | None = None
) -> DataFrame:
    """Return two-hop pairs with no direct edge, with features ``vals`` and the label ``joined``.

    The label is true if the pair appears in ``later``. Pairs far outnumber edges, so the endpoint
    features are joined onto the edges first and the pairs are shuffled only once.
    """
    degrees, metrics = materialize_measured(
        directed_degrees(edges),
        n_rows=F.sum((col("out_degree") + 2.0) * col("in_degree")),
    )
    edges_with_degrees = materialize(
        join_endpoint_values(edges.select("i", "j"), degrees)
    )
    total_degree = (col("out_degree_i") + col("in_degree_i")).alias("busyness")
    first_hop = edges_with_degrees.select(
        "i", col("j").alias("k"), *_DEGREE_COLUMNS[:2]
    )
    second_hop = edges_with_degrees.select(
        col("i").alias("k"), "j", total_degree, *_DEGREE_COLUMNS[2:]
    )
    edge_flags = edges.select("i", "j", lit(_EDGE)).union(
        edges.select("j", "i", lit(_RETURNED))
    )
    if later is not None:
        edge_flags = edge_flags.union(later.select("i", "j", lit(_JOINED)))
    walks = pair_join(first_hop, second_hop, ["k"]).drop("k")
    walks_and_flags = walks.unionByName(
        edge_flags.toDF("i", "j", "marks"), allowMissingColumns=True
    )

    def has_flag(flag: int) -> Column:
        return coalesce_zero("marks").bitwiseAND(flag) > 0

    pairs = (
        repartition_by_keys(
            drop_self_loops(walks_and_flags), ["i", "j"], metrics["n_rows"] or 0
        )
        .groupBy("i", "j")
        .agg(
            count("busyness").alias("n_walks"),
            # Adamic-Adar weighting: walks through high-degree vertices are less informative.
            F.sum(1 / log1p("busyness")).alias("rarity"),
            bit_or("marks").alias("marks"),
            *(F.max(name).alias(name) for name in _DEGREE_COLUMNS),
        )
        .filter((col("n_walks") > 0) & ~has_flag(_EDGE))
    )
    log_counts = map(log1p, ("n_walks", *_DEGREE_COLUMNS))
    features = array(log("rarity"), has_flag(_RETURNED).cast("double"), *log_counts)
    return pairs.select(
        "i", "j", features.alias("vals"), has_flag(_JOINED).alias("joined")
    )
