"""Streaming jobs over graph edges."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, lit, pmod, unix_micros

from gridloom import schemas
from gridloom.graph.edges import select_valid_edges
from gridloom.graph.shallow import (
    earliest_pairs,
    incremental_two_hop_pairs,
    shallow_verdicts_with_onset,
)
from gridloom.plans.joins import pair_join
from gridloom.plans.workspace import materialize, scratch
from gridloom.sources.graph_files import parse_listed_cells, read_graph_list
from gridloom.sources.versioned import KeyRanges, VersionedTable
from gridloom.streaming import runner

_GRAPHS_PER_RANGE = 1024
# Edge observations are partitioned into time ranges that each span this many join horizons.
_HORIZONS_PER_RANGE = 4


def follow_adjacency(
    spark: SparkSession,
    sightings_path: str,
    output_path: str,
    files_per_batch: int = runner.DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Maintain ``(i, j, n_sightings, first_seen, last_seen)`` for every directed edge.

    Observations are deduplicated by ``edge_id``. Those with a null timestamp are still counted.
    """
    stream = runner.read_stream(
        spark, sightings_path, schemas.EDGE_OBSERVATIONS, files_per_batch
    )
    observations = select_valid_edges(stream).selectExpr(
        "edge_id",
        "i",
        "j",
        "1L AS n_sightings",
        "seen_at AS first_seen",
        "seen_at AS last_seen",
    )
    return runner.summarize_deduplicated(
        observations, "edge_id", _aggregate_edge_totals, output_path
    )


def follow_shallow_verdicts(
    spark: SparkSession,
    lines_path: str,
    graphs_path: str,
    output_path: str,
    files_per_batch: int = runner.DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Maintain ``(graph_id, n_edges, shallow, shallow_at)`` for every listed graph.

    Each vertex pair is stored with the first line that connected it. A batch enumerates only the
    walks that use its new edges, and reads and re-evaluates only the graphs it updated.
    ``shallow_at`` is the line at which a graph became shallow in file order, so a late-arriving
    line can still lower it.
    """
    graphs = read_graph_list(spark, graphs_path)
    pair_table = VersionedTable(
        spark,
        f"{output_path}/pairs",
        "graph_id bigint, i bigint, j bigint, v bigint, since bigint",
        earliest_pairs,
        ranges=KeyRanges("graph_id", _GRAPHS_PER_RANGE),
    )
    verdict_schema = (
        "graph_id bigint, n_edges bigint, shallow boolean, shallow_at bigint"
    )
    verdict_table = runner.open_result_table(
        spark, output_path, verdict_schema, ["graph_id"]
    )
    # Version 0 holds the initial verdicts, before any input, so batch n writes version n + 1.
    if verdict_table.next_version() == 0:
        runner.upsert_batch(
            verdict_table, shallow_verdicts_with_onset(pair_table.read(), graphs), 0
        )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        with scratch() as temp_tables:
            edges = materialize(_first_line_per_edge(parse_listed_cells(lines, graphs)))
            updated_ids = edges.select("graph_id").distinct()
            existing_pairs = pair_table.read(batch_id - 1, matching=updated_ids)
            old_edges = materialize(existing_pairs.filter(isnotnull("v")).drop("since"))
            joined = edges.join(
                old_edges.withColumnRenamed("v", "was"), edges.columns[:3], "left"
            )
            new_edges = materialize(joined.filter("was IS NULL OR v < was").drop("was"))
            pair_table.upsert(incremental_two_hop_pairs(new_edges, old_edges), batch_id)
            updated_graphs = graphs.join(updated_ids, "graph_id", "left_semi")
            runner.upsert_batch(
                verdict_table,
                shallow_verdicts_with_onset(
                    pair_table.read(batch_id, updated_ids), updated_graphs
                ),
                batch_id + 1,
            )
            temp_tables.keep_only()

    stream = runner.read_stream(spark, lines_path, schemas.GRAPH_LINES, files_per_batch)
    runner.process_available_batches(stream, process_batch, output_path)
    return verdict_table.read().drop("batch")


def follow_two_hop_walks(
    spark: SparkSession,
    sightings_path: str,
    output_path: str,
    within_hours: float = 24.0,
    files_per_batch: int = runner.DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a table of time-ordered two-hop walks ``(first_id, second_id, i, k, j)``.

    The second edge must be observed after the first, by at most ``within_hours``. Each walk is
    written once, by the batch that completes it. New observations are joined with stored ones that
    are close in event time, regardless of when those arrived.
    """
    horizon = round(within_hours * 3600 * 10**6)
    if horizon < 1:
        raise ValueError(f"within_hours must be positive, got {within_hours}")
    history_table = VersionedTable(
        spark,
        f"{output_path}/sightings",
        "edge_id bigint, i bigint, j bigint, at bigint",
        ranges=KeyRanges("at", _HORIZONS_PER_RANGE * horizon),
    )
    walk_table = VersionedTable(
        spark,
        f"{output_path}/result",
        "first_id bigint, second_id bigint, i bigint, k bigint, j bigint",
    )

    def process_batch(observations: DataFrame, batch_id: int) -> None:
        time_bounds = explode(array(col("at") - horizon, col("at") + horizon)).alias(
            "at"
        )
        read_history = partial(
            history_table.read_near, batch_id - 1, observations.select(time_bounds)
        )
        history_table.upsert(
            observations.distinct().join(read_history(), "edge_id", "left_anti"),
            batch_id,
        )
        # Re-read the history, because the upsert may have compacted its files.
        old_edges = read_history()
        new_edges = history_table.changes(batch_id)
        join_walks = partial(_join_temporal_walks, horizon=horizon)
        walk_table.upsert(
            join_walks(new_edges, old_edges.union(new_edges)).union(
                join_walks(old_edges, new_edges)
            ),
            batch_id,
        )

    stream = runner.read_stream(
        spark, sightings_path, schemas.EDGE_OBSERVATIONS, files_per_batch
    )
    edge_events = select_valid_edges(stream).select(
        "edge_id", "i", "j", unix_micros("seen_at").alias("at")
    )
    runner.process_available_batches(
        edge_events.filter(isnotnull("at")), process_batch, output_path
    )
    return walk_table.read()


def _aggregate_edge_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("i", "j").agg(
        F.sum("n_sightings").alias("n_sightings"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def _first_line_per_edge(lines: DataFrame) -> DataFrame:
    return lines.groupBy("graph_id", "i", "j").agg(F.min("line_no").alias("v"))


def _join_temporal_walks(
    first: DataFrame, second: DataFrame, horizon: int
) -> DataFrame:
    """Join edges on vertex and time bucket: the second is in the first's bucket or the next one."""
    time_bucket = col("at") - pmod("at", lit(horizon))
    left = first.select("edge_id", "i", "j", "at", time_bucket)
    right = second.select(
        "edge_id", "i", "j", "at", explode(array(time_bucket, time_bucket - horizon))
    )
    pairs = pair_join(
        left.toDF("first_id", "i", "k", "first_at", "period"),
        right.toDF("second_id", "k", "j", "second_at", "period"),
        ["k", "period"],
    )
    is_within_horizon = (col("second_at") - col("first_at")).between(1, horizon)
    return pairs.filter(is_within_horizon).select(
        "first_id", "second_id", "i", "k", "j"
    )
