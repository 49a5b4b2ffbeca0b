"""Minimum spanning forest: a minimum-weight spanning tree for each connected component."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    every,
    greatest,
    least,
    lit,
    stack,
    struct,
    when,
)

from gridloom.functions.numeric import is_finite
from gridloom.graph.edges import drop_self_loops
from gridloom.graph.structure import join_endpoint_values
from gridloom.plans.joins import lookup_join
from gridloom.plans.workspace import (
    materialize,
    materialize_measured,
    scratch,
    create_local_frame,
)


def minimum_spanning_forest(edge_list: DataFrame) -> DataFrame:
    """Return the edges ``(i, j, weight)``, with ``i < j``, of the minimum spanning forest.

    Edge direction is ignored, duplicate edges use their minimum finite ``weight``, and ties are
    broken by the smaller ``i``, then ``j``. Uses Boruvka's algorithm: every tree selects its
    minimum-weight edge and the merged trees are contracted into single vertices, so each iteration
    at least halves the number of trees.
    """
    min_endpoint = least("i", "j").alias("i")
    max_endpoint = greatest("i", "j").alias("j")
    link = struct(
        (col("weight") + 0.0).alias("weight"), min_endpoint, max_endpoint
    ).alias("link")
    candidates = edge_list.filter(is_finite("weight")).select("i", "j", link)
    forest = create_local_frame(
        edge_list.sparkSession, [], "i bigint, j bigint, weight double"
    )
    with scratch() as tables:
        while True:
            min_edges = (
                drop_self_loops(candidates)
                .groupBy(min_endpoint, max_endpoint)
                .agg(F.min("link").alias("link"))
            )
            candidates, metrics = materialize_measured(min_edges, n_links=count("*"))
            if metrics["n_links"] == 0:
                forest = materialize(forest)
                tables.keep_only(forest)
                return forest
            tables.keep_only(forest, candidates)

            incident_edges = candidates.select(
                "link", stack(lit(2), "i", "j", "j", "i").alias("i", "label")
            )
            best_edge = F.min(struct("link", "label")).alias("best")
            selected_edges = materialize(
                incident_edges.groupBy("i").agg(best_edge).select("i", "best.*")
            )
            forest = forest.union(
                selected_edges.select("link.i", "link.j", "link.weight").distinct()
            )
            joined = join_endpoint_values(candidates, _find_roots(selected_edges))
            candidates = joined.select("label_i", "label_j", "link").toDF(
                "i", "j", "link"
            )


def _find_roots(selected_edges: DataFrame) -> DataFrame:
    """Return ``(i, label)``, where ``label`` is the root reached by following the selected edges.

    Every such path ends in two vertices that selected each other; the smaller one is the root.
    Pointer jumping doubles the distance covered by each label per iteration.
    """
    link_window = Window.partitionBy("link")
    is_root = (count("*").over(link_window) == 2) & (col("i") < col("label"))
    label = when(is_root, col("i")).otherwise(col("label"))
    labels = materialize(
        selected_edges.select("i", label.alias("label"), is_root.alias("is_final"))
    )
    while True:
        parents = labels.toDF("label", "next", "is_final")
        joined = lookup_join(labels.drop("is_final"), parents, ["label"])
        labels, metrics = materialize_measured(
            joined.select("i", col("next").alias("label"), "is_final"),
            done=every("is_final"),
        )
        if metrics["done"]:
            return labels.drop("is_final")
