"""Every streaming job resumes after a stop, and takes in late files, without losing a row."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gridloom import schemas
from gridloom.plans.workspace import create_local_frame
from gridloom.queries import inputs, streams
from gridloom.sources.versioned import VersionedTable
from gridloom.streaming import cells, graphs, runner, tiles
from tests.comparison import assert_matches_sql

# Per job: the table that it streams, its further input tables and arguments, and its result.
JOBS = {
    cells.follow_cells: ("matrix_cells", [], [], streams.CURRENT_CELLS_SQL),
    cells.follow_matvec: (
        "matrix_cells",
        ["vector_entries"],
        ["a"],
        streams.CURRENT_MATVEC_SQL,
    ),
    cells.follow_write_stats: ("matrix_cells", [], [], streams.HOURLY_WRITES_SQL),
    tiles.follow_tile_fullness: ("dense_lines", [], [], streams.TILE_STATES_SQL),
    graphs.follow_adjacency: ("graph_edges", [], [], streams.EDGE_OBSERVATIONS_SQL),
    graphs.follow_shallow_verdicts: (
        "graph_lines",
        ["graph_files"],
        [],
        streams.SHALLOW_SINCE_SQL,
    ),
    graphs.follow_two_hop_walks: ("graph_edges", [], [], streams.TEMPORAL_WALKS_SQL),
}


def inject_failure_at_batch(
    monkeypatch, output_path: str, batch: int, after_writing: bool
) -> None:
    """Make the job fail just before or just after it stores what a batch adds to its result."""

    def failing(write, is_target):
        def attempt(*arguments):
            if after_writing or not is_target(*arguments):
                write(*arguments)
            if is_target(*arguments):
                raise OSError("stopped for the test")

        return attempt

    def is_version(table, changes, number):
        return (table.path, number) == (f"{output_path}/result", batch)

    def is_summary(rows, path):
        return path == f"{output_path}/batches/batch={batch}"

    monkeypatch.setattr(
        VersionedTable, "upsert", failing(VersionedTable.upsert, is_version)
    )
    monkeypatch.setattr(
        runner, "replace_table", failing(runner.replace_table, is_summary)
    )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_survives_stops_and_late_files(spark, odd_dir, tmp_path, monkeypatch, job):
    table, other_tables, arguments, sql = JOBS[job]
    rows = pq.read_table(inputs.table_path(odd_dir, table))
    arrivals = tmp_path / "arrivals"
    arrivals.mkdir()

    def deliver(part: int) -> None:
        pq.write_table(
            rows.take(list(range(part, len(rows), 3))), arrivals / f"{part}.parquet"
        )

    def run():
        paths = [inputs.table_path(odd_dir, name) for name in other_tables]
        return job(
            spark,
            str(arrivals),
            *paths,
            *arguments,
            f"{tmp_path}/out",
            files_per_batch=1,
        )

    deliver(0)
    deliver(1)
    for after_writing in (False, True):
        with monkeypatch.context() as patch:
            inject_failure_at_batch(patch, f"{tmp_path}/out", 1, after_writing)
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                run()
    run()
    deliver(2)
    os.utime(arrivals / "2.parquet", (10**9, 10**9))
    assert_matches_sql(run(), odd_dir, sql)


def test_spark_state_drops_a_redelivery_and_the_table_has_each_edge_once(
    spark, tmp_path
):
    arrivals = f"{tmp_path}/arrivals"
    out = f"{tmp_path}/out"
    for ids, n_sightings in (([1, 1, 2], 2), ([2, 3], 3), ([1], 3)):
        delivery = create_local_frame(
            spark, [(n, 7, 8, 1.0, None) for n in ids], schemas.EDGE_OBSERVATIONS
        )
        delivery.write.mode("append").parquet(arrivals)
        graphs.follow_adjacency(spark.newSession(), arrivals, out)
        assert pq.read_table(f"{out}/result")["n_sightings"].to_pylist() == [
            n_sightings
        ]
    [operator] = spark.read.format("state-metadata").load(f"{out}/progress").collect()
    assert operator.operatorName == "dedupe"


def test_invalid_writes_of_every_batch_are_quarantined(spark, odd_dir, tmp_path):
    streams.stream_cell_upsert(spark, odd_dir, str(tmp_path))
    writes = inputs.table(spark, odd_dir, "matrix_cells")
    n_valid = writes.filter("i >= 0 AND j >= 0 AND abs(v) < double('inf')").count()
    assert (
        spark.read.parquet(f"{tmp_path}/quarantine").count() == writes.count() - n_valid
    )
    assert len(list(tmp_path.glob("progress/commits/[0-9]*"))) == streams.REPLAY_BATCHES


def test_a_table_of_many_files_is_replayed_in_place(spark, tmp_path):
    spark.range(0, 70, numPartitions=7).write.parquet(f"{tmp_path}/t")
    with runner.replay(spark, f"{tmp_path}/t", "id bigint", 3) as offered:
        assert offered == (f"{tmp_path}/t", 3)
