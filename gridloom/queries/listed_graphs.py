"""Queries on the collection of graphs stored as edge list files."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.graph import collection, shallow
from gridloom.graph.edges import adjacency_shapes
from gridloom.jobs.graphs import check_shallow, square_row
from gridloom.operators import cells
from gridloom.queries import inputs
from gridloom.queries.cells import SPOT_CHECK_ROW
from gridloom.queries.inputs import BY_GRAPH

WALK_STEPS = 8


def shallow_graph_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check whether each graph is shallow, and write its adjacency matrix and that matrix's square."""
    output_path = inputs.output_folder(spark, output_dir)
    return check_shallow(
        spark,
        lines_path=inputs.table_path(data_dir, "graph_lines"),
        graphs_path=inputs.table_path(data_dir, "graph_files"),
        adjacency_path=f"{output_path}/adjacency",
        square_path=f"{output_path}/square",
        report_path=f"{output_path}/report",
        quarantine_path=f"{output_path}/quarantine",
        line_format="parquet",
    )


SHALLOW_VERDICTS_SQL = f"""
WITH {inputs.LISTED_GRAPHS_SQL},
violations AS (
    SELECT graph_id, count(*) AS n, min([i, j]) AS witness
    FROM listed_pairs ANTI JOIN listed_walks USING (graph_id, i, j)
    WHERE i <> j AND i + j <> n_vertices - 1 GROUP BY ALL
)
SELECT graph_id, (SELECT count(*) FROM listed e WHERE e.graph_id = g.graph_id) AS n_edges,
       (SELECT count(*) FROM listed_walks w WHERE w.graph_id = g.graph_id) AS n_walks,
       coalesce(n, 0) AS n_violations, n IS NULL AS shallow,
       witness[1] AS witness_i, witness[2] AS witness_j
FROM graph_files g LEFT JOIN violations USING (graph_id)
"""


def shallow_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertex pairs unreachable within two hops, flagging antidiagonal ones as exempt."""
    edges = inputs.read_listed_edges(spark, data_dir)
    graphs = inputs.read_graph_list(spark, data_dir)
    return shallow.shallow_violations(edges, graphs)


SHALLOW_VIOLATIONS_SQL = f"""
WITH {inputs.LISTED_GRAPHS_SQL}
SELECT graph_id, i, j, i + j = n_vertices - 1 AS exempt
FROM listed_pairs ANTI JOIN listed_walks USING (graph_id, i, j) WHERE i <> j
"""


def square_row_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute one full row of each graph's squared matrix as a spot check."""
    return square_row(
        spark,
        lines_path=inputs.table_path(data_dir, "graph_lines"),
        graphs_path=inputs.table_path(data_dir, "graph_files"),
        row=SPOT_CHECK_ROW,
        quarantine_path=f"{inputs.output_folder(spark, output_dir)}/quarantine",
        line_format="parquet",
    )


SQUARE_ROW_SQL = f"""
WITH {inputs.LISTED_GRAPHS_SQL},
square AS (
    SELECT p.graph_id, p.i, q.j, sum(p.v * q.v) AS v
    FROM listed p JOIN listed q ON p.graph_id = q.graph_id AND p.j = q.i GROUP BY ALL
)
SELECT graph_id, j, coalesce(v, 0) AS v
FROM listed_pairs LEFT JOIN square USING (graph_id, i, j) WHERE i = {SPOT_CHECK_ROW}
"""


def densify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each graph's matrix in dense form, filling missing cells with zero."""
    lines = inputs.read_listed_lines(spark, data_dir)
    deduplicated_cells = cells.merge_duplicates(lines, "last", "line_no", BY_GRAPH)
    return cells.densify(
        deduplicated_cells,
        adjacency_shapes(inputs.read_graph_list(spark, data_dir)),
        BY_GRAPH,
    )


FULL_GRIDS_SQL = f"""
WITH {inputs.LISTED_GRAPHS_SQL}
SELECT graph_id, i, j, coalesce(v, 0) AS v FROM listed_pairs LEFT JOIN listed USING (graph_id, i, j)
"""


def transitive_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reachable vertex pairs of each graph, with their shortest-path distances."""
    edges = inputs.read_listed_edges(spark, data_dir)
    graphs = inputs.read_graph_list(spark, data_dir)
    return collection.transitive_closure(edges, graphs)


DISTANCES_SQL = f"""
WITH RECURSIVE {inputs.LISTED_GRAPHS_SQL},
paths (graph_id, i, j, hops) USING KEY (graph_id, i, j) AS (
    SELECT graph_id, i, j, 1 FROM listed
    UNION
    SELECT DISTINCT p.graph_id, p.i, e.j, p.hops + 1
    FROM paths p JOIN listed e ON p.graph_id = e.graph_id AND p.j = e.i
    ANTI JOIN recurring.paths known
        ON known.graph_id = p.graph_id AND known.i = p.i AND known.j = e.j
)
SELECT * FROM paths WHERE i <> j
"""


def graph_diameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each graph's diameter, mean distance and number of unreachable pairs."""
    edges = inputs.read_listed_edges(spark, data_dir)
    graphs = inputs.read_graph_list(spark, data_dir)
    return collection.graph_diameter(edges, graphs)


DIAMETERS_SQL = f"""
SELECT graph_id, greatest(n_vertices, 0) * (n_vertices - 1) - count(hops) AS n_unreachable,
       if(n_unreachable = 0, coalesce(max(hops), 0), NULL) AS diameter, avg(hops) AS mean_hops
FROM graph_files LEFT JOIN ({DISTANCES_SQL}) USING (graph_id) GROUP BY graph_id, n_vertices
"""


def vertex_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's betweenness centrality within its graph."""
    edges = inputs.read_listed_edges(spark, data_dir)
    graphs = inputs.read_graph_list(spark, data_dir)
    return collection.betweenness(edges, graphs)


def transition_matrix_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each graph's eight-step random walk transition probabilities."""
    edges = inputs.read_listed_edges(spark, data_dir)
    graphs = inputs.read_graph_list(spark, data_dir)
    return collection.transition_matrix_power(edges, graphs, WALK_STEPS)


# Template that squares each graph's matrix in the {power} relation.
SQUARE_SQL = """
    SELECT p.graph_id, p.i, q.j, sum(p.v * q.v) AS v
    FROM {power} p JOIN {power} q ON p.graph_id = q.graph_id AND p.j = q.i GROUP BY ALL
"""

EIGHT_STEP_WALK_SQL = f"""
WITH {inputs.LISTED_GRAPHS_SQL},
one_step AS (
    SELECT graph_id, i, coalesce(j, i) AS j, 1 / count(*) OVER (PARTITION BY graph_id, i) AS v
    FROM listed_vertices LEFT JOIN listed USING (graph_id, i)
),
two_steps AS ({SQUARE_SQL.format(power="one_step")}),
four_steps AS ({SQUARE_SQL.format(power="two_steps")})
{SQUARE_SQL.format(power="four_steps")}
"""
