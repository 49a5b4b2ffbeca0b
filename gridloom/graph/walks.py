"""Two-hop walk counts, path costs, link suggestions and reachability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    sha2,
    sort_array,
    when,
)

from gridloom import settings
from gridloom.functions.numeric import coalesce_zero
from gridloom.graph.edges import distinct_vertices, drop_self_loops
from gridloom.graph.structure import join_endpoint_values, directed_degrees
from gridloom.operators.algebra import matrix_add, product_terms
from gridloom.operators.cells import transpose
from gridloom.operators.top_cells import product_top_k
from gridloom.plans.iteration import add_terms
from gridloom.plans.joins import lookup_join, pair_join
from gridloom.plans.workspace import materialize, materialize_measured
from gridloom.schemas import Keys


def two_hop_walks(edges: DataFrame, by: Keys = ()) -> DataFrame:
    """Compute A + A @ A, the number of walks of one or two edges between each pair of vertices."""
    terms = product_terms(edges, edges, by).withColumn("v", col("a") * col("b"))
    return matrix_add(edges, terms, by)


def min_cost_two_hop(weighted_edges: DataFrame) -> DataFrame:
    """Return the cheapest one- or two-edge path per pair of distinct vertices; ties go to one edge."""
    one_hop = weighted_edges.select(
        "i", "j", col("v").alias("cost"), col("v").alias("direct_cost")
    )
    two_hop = product_terms(weighted_edges, weighted_edges).select(
        "i", "j", (col("a") + col("b")).alias("cost")
    )
    paths = drop_self_loops(one_hop.unionByName(two_hop, allowMissingColumns=True))
    hops = when(F.min("direct_cost") == F.min("cost"), 1).otherwise(2)
    return paths.groupBy("i", "j").agg(
        F.min("cost").alias("path_cost"), hops.alias("hops")
    )


def link_suggestions(edges: DataFrame, k: int) -> DataFrame:
    """Return each vertex's top ``k`` missing edges by two-edge walk count; ties go to smaller ``j``."""
    self_loops = edges.select("i", col("i").alias("j")).distinct()
    top_k = product_top_k(
        edges, edges, k, excluded=self_loops.union(edges.select("i", "j"))
    )
    return top_k.withColumnRenamed("v", "n_walks")


def two_hop_reach(edges: DataFrame) -> DataFrame:
    """Count the other vertices each vertex reaches (``n_out``) or is reached by (``n_in``) in two hops.

    Counts are exact. A hub with high in-degree and out-degree connects too many pairs to enumerate,
    so those pairs are counted per equivalence class of vertices adjacent to the same hubs. Only the
    remaining pairs are enumerated.
    """
    hub_threshold = settings.HUB_DEGREE.get(edges.sparkSession)
    is_hub = least("out_degree", "in_degree") > hub_threshold
    hubs, metrics = materialize_measured(
        directed_degrees(edges).filter(is_hub).select("i"), n_hubs=count("*")
    )
    second_hop_edges = (
        lookup_join(edges, hubs, ["i"], "left_anti") if metrics["n_hubs"] else edges
    )
    walks = product_terms(edges, second_hop_edges).select("i", "j")
    pairs = drop_self_loops(walks.union(edges.select("i", "j"))).distinct()
    base_counts = distinct_vertices(edges)
    if metrics["n_hubs"]:
        classes, class_pairs = _hub_classes(edges, hubs)
        pairs_with_classes = join_endpoint_values(materialize(pairs), classes, "left")
        class_pair_keys = class_pairs.select("enters", "leaves").toDF(
            "enters_i", "leaves_j"
        )
        pairs = lookup_join(
            pairs_with_classes, class_pair_keys, class_pair_keys.columns, "left_anti"
        )
        hub_reach = _reach_through_hubs(classes, class_pairs)
        base_counts = base_counts.unionByName(hub_reach, allowMissingColumns=True)
    totals = add_terms(base_counts, directed_degrees(pairs))
    return totals.select("i", "out_degree", "in_degree").toDF(
        "vertex_id", "n_out", "n_in"
    )


def _hub_classes(edges: DataFrame, hubs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each vertex's two equivalence classes, and the hub-connected class pairs with sizes.

    Vertices with edges to the same hubs share an ``enters`` class, and vertices with edges from the
    same hubs share a ``leaves`` class. Each class's ID is its smallest vertex ID.
    """

    def group_by_hub_set(
        directed_edges: DataFrame, class_col: str, size_col: str
    ) -> tuple[DataFrame, DataFrame]:
        to_hubs = lookup_join(
            directed_edges, hubs.toDF("j"), ["j"], "left_semi"
        ).groupBy("i")
        hub_sets = to_hubs.agg(sort_array(collect_list("j")).alias("hubs"))
        hub_sets = materialize(
            hub_sets.withColumn("digest", sha2(col("hubs").cast("string"), 256))
        )
        class_aggs = F.min("i").alias(class_col), count("*").alias(size_col)
        class_stats = materialize(hub_sets.groupBy("digest").agg(*class_aggs))
        members = lookup_join(hub_sets, class_stats, ["digest"])
        class_hubs = members.filter(col("i") == col(class_col)).withColumn(
            "hub", explode("hubs")
        )
        return members.select("i", class_col), materialize(
            class_hubs.select(class_col, size_col, "hub")
        )

    sources, source_class_hubs = group_by_hub_set(edges, "enters", "n_sources")
    targets, target_class_hubs = group_by_hub_set(
        transpose(edges), "leaves", "n_targets"
    )
    class_pairs = (
        pair_join(source_class_hubs, target_class_hubs, ["hub"]).drop("hub").distinct()
    )
    return materialize(sources.join(targets, "i", "full")), materialize(class_pairs)


def _reach_through_hubs(classes: DataFrame, class_pairs: DataFrame) -> DataFrame:
    """Count the other vertices each vertex reaches or is reached by via a hub, as degree columns."""
    self_reach_flags = class_pairs.select("enters", "leaves", lit(1).alias("itself"))
    reach_counts = lookup_join(classes, self_reach_flags, ["enters", "leaves"], "left")
    for class_col, count_col in (("enters", "n_targets"), ("leaves", "n_sources")):
        totals = materialize(
            class_pairs.groupBy(class_col).agg(F.sum(count_col).alias(count_col))
        )
        reach_counts = lookup_join(reach_counts, totals, [class_col], "left")
    return reach_counts.select(
        "i",
        (coalesce_zero("n_targets") - coalesce_zero("itself")).alias("out_degree"),
        (coalesce_zero("n_sources") - coalesce_zero("itself")).alias("in_degree"),
    )
