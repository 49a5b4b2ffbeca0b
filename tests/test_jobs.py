"""End-to-end tests for the batch jobs and the CLI, using synthetic input files."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from gridloom import cli, schemas
from gridloom.jobs import documents, graphs, text, write_log
from gridloom.operators.algebra import matmul
from gridloom.operators.documents import from_cell_documents
from gridloom.plans.workspace import create_local_frame
from gridloom.queries import inputs, products
from gridloom.sources import text_archive
from gridloom.sources.document_store import DocumentStore
from gridloom.sources.text_archive import read_archived_matrix, read_index
from tests.frames import collect_rows, read_text_lines, written_tables


@pytest.fixture
def at(tmp_path):
    """Return a helper that builds a path under tmp_path and writes content to it, if given."""

    def make_path(name: str, content: str | None = None) -> str:
        if content is not None:
            (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / name).write_text(content)
        return str(tmp_path / name)

    return make_path


def count_quarantine_reasons(spark, path: str) -> dict[str, int]:
    return Counter(row.reason for row in spark.read.parquet(path).collect())


def test_multiply_by_vector(spark, at, tmp_path):
    matrix_path = at("a.txt", "0 0 9\n0 1 2\noops\n0 0 1\n2 1 4\n2 2 3\n2 7 1\n")
    job_args = (matrix_path, at("x.txt", "[ 1]\n[ nan]\n[ 3]\n"), at("y"), at("bad"))
    assert collect_rows(text.multiply_by_vector(spark, *job_args)) == [
        (0, 1),
        (1, 0),
        (2, 9),
    ]
    for name, expected in (("matrix", (2, "oops")), ("vector", (1, "[ nan]"))):
        quarantined = spark.read.parquet(at(f"bad/{name}"))
        assert collect_rows(quarantined.select("position", "line")) == [expected]

    with pytest.raises(FileExistsError):
        text.multiply_by_vector(spark, *job_args)
    assert sorted(read_text_lines(tmp_path / "y")) == [
        "(0, 1.0)",
        "(1, 0.0)",
        "(2, 9.0)",
    ]


def test_multiply_dense_overwrites_output_of_interrupted_run(spark, at, tmp_path):
    at("c/part-00009-stale.txt", "9 9 9\n")
    left_path = at("a.txt", "0 0 1\n0 1 2\n2 5 1\n")
    right_path = at("b.txt", "0 0 2\n1 0 -1\n1 1 4\n")
    text.multiply_dense(spark, left_path, right_path, at("c"), at("bad"), tile_size=2)
    expected = ["0 0 0.0", "0 1 8.0", "1 0 0.0", "1 1 0.0", "2 0 0.0", "2 1 0.0"]
    assert read_text_lines(tmp_path / "c") == expected


def test_ingest_cells_from_text(spark, at):
    lines = text.ingest_cells(
        spark, at("m.txt", "0 1 2\n\n0 1 2\n"), at("cells"), at("bad")
    )
    assert collect_rows(lines) == [
        (0, True, 0, 1, 2),
        (1, False, None, None, None),
        (2, True, 0, 1, 2),
    ]
    assert spark.read.parquet(at("cells")).count() == 2


@pytest.fixture
def edge_files(spark, at) -> tuple[str, str]:
    at("nets/my ring.txt", "0 1 0\n1 2 2\n2 0 -1\n0 1 5\n0 3 1\nsrc dst w\n")
    at("nets/old/pair.txt", "0 1 1\n")
    at("nets/stray.txt", "0 0 1\n")
    graph_list = [(1, "my ring.txt", 3), (2, "old/pair.txt", 3), (3, "missing.txt", 1)]
    create_local_frame(spark, graph_list, schemas.GRAPH_LIST).write.parquet(at("list"))
    return at("nets"), at("list")


def test_check_shallow_on_directory_of_edge_files(spark, at, tmp_path, edge_files):
    at("a/graph_id=8/part-00000-stale.txt", "0 0 1\n")
    results = graphs.check_shallow(
        spark, *edge_files, at("a"), at("a2"), at("report"), at("bad")
    )
    assert collect_rows(results) == [
        (1, 3, 6, 0, True, None, None),
        (2, 1, 1, 3, False, 1, 0),
        (3, 0, 0, 0, True, None, None),
    ]
    assert read_text_lines(tmp_path / "report") == ["1 true", "2 false 1 0", "3 true"]
    for output_dir, hops in (("a", 1), ("a2", 2)):
        expected = [
            (i, j, int(j == (i + hops) % 3)) for i in range(3) for j in range(3)
        ]
        lines = read_text_lines(tmp_path / output_dir)
        assert (lines[:9], lines[18:]) == (
            [f"{i} {j} {v}" for i, j, v in expected],
            ["0 0 0"],
        )
        assert (
            list(map(tuple, read_archived_matrix(spark, at(output_dir), 1).collect()))
            == expected
        )
    assert read_archived_matrix(spark, at("a"), 8).isEmpty()
    assert not (tmp_path / "a/graph_id=8").exists()
    assert count_quarantine_reasons(spark, at("bad")) == {
        "invalid_line": 1,
        "out_of_range": 1,
        "unlisted_graph": 1,
    }


def test_check_shallow_raises_on_file_that_spark_would_skip(spark, at, edge_files):
    at("nets/_b.txt", "0 1 1\n")
    with pytest.raises(ValueError, match="_b.txt"):
        graphs.check_shallow(
            spark, *edge_files, at("a"), at("a2"), at("report"), at("bad")
        )


def test_archive_compacts_small_graphs_and_splits_large_ones(spark, at, monkeypatch):
    monkeypatch.setattr(text_archive, "_PIECE_LINES", 4000)
    monkeypatch.setattr(text_archive, "_MIN_FILE_LINES", 8000)
    graph_list = spark.range(3000).selectExpr(
        "id", "'' AS name", "if(id = 7, 100L, 2L) AS size"
    )
    graph_list.toDF("graph_id", "file_name", "n_vertices").write.parquet(at("list"))
    lines = graph_list.selectExpr("id AS graph_id", "0L AS line_no", "'1 1 1' AS line")
    lines.write.parquet(at("lines"))
    output_paths = at("a"), at("a2"), at("report"), at("bad")
    graphs.check_shallow(
        spark, at("lines"), at("list"), *output_paths, line_format="parquet"
    )

    assert len(list(Path(at("a2")).glob("part-*"))) <= 2
    assert read_index(spark, at("a2")).count() == 3002
    for graph_id, n in ((2999, 2), (7, 100)):
        cells = read_archived_matrix(spark, at("a2"), graph_id).toPandas()
        assert (cells.i * n + cells.j).tolist() == list(range(n * n))
        assert cells.v.to_numpy().nonzero()[0].tolist() == [n + 1]


def test_multiply_sparse_text(spark, at):
    left_path = at("a.txt", "0 0 1\n0 0 1\n0 1 2\noops\n1 1 0\n9 0 1\n")
    right_path = at("b.txt", "0 0 1\n1 0 -1\n1 2 4\n")
    report = text.multiply_sparse_text(
        spark, left_path, right_path, 3, at("c"), at("bad")
    )
    assert collect_rows(spark.read.parquet(at("c/documents"))) == [("1-3", (1, 3, 8.0))]
    assert collect_rows(report) == [
        ("A", 3, 2, 6, 3 / 9, 8**0.5),
        ("B", 3, 3, 6, 3 / 9, 18**0.5),
        ("C", 1, 1, 8, 1 / 9, 8.0),
    ]
    assert count_quarantine_reasons(spark, at("bad/left")) == {
        "invalid_line": 1,
        "out_of_range": 1,
    }


def test_text_jobs_materialize_matrix_once(spark, at):
    matrix_path = at("a.txt", "".join(f"{n // 100} {n % 100} 1\n" for n in range(1000)))
    with written_tables() as tables:
        text.multiply_by_vector(
            spark, matrix_path, at("x.txt", "[ 1]\n"), at("y"), at("bad")
        )
        text.profile_tiles(spark, matrix_path, at("bad")).collect()
        text.multiply_dense(
            spark, matrix_path, at("b.txt", "0 0 1\n"), at("c"), at("bad"), tile_size=1
        )
    assert [table.n_rows for table in tables if table.n_rows > 100] == [1000] * 3


def test_arbitrary_matrix_names_round_trip_through_every_store(spark, at):
    names = [
        "матрица " * 40,
        "матрица " * 41,
        "A",
        "a",
        "",
        "../x",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    writes = [(n, name, 0, n, 1.0, None) for n, name in enumerate(names)]
    create_local_frame(spark, writes, schemas.WRITE_LOG).write.parquet(at("log"))
    requests = [
        (n, name, f"1-{n + 1}", (1, n + 1, 1.0)) for n, name in enumerate(names)
    ]
    create_local_frame(spark, requests, schemas.DOCUMENT_REQUESTS).write.parquet(
        at("requests")
    )
    for stored_df in (
        write_log.compact_log(spark, at("log"), at("table"), at("bad")),
        write_log.export_text(spark, at("log"), at("text")),
        from_cell_documents(
            documents.load_store(spark, at("requests"), at("store"), at("bad"))
        ),
    ):
        assert collect_rows(stored_df.select("j", "matrix")) == list(enumerate(names))
    assert spark.read.parquet(at("store")).count() == len(names)


def test_incremental_refresh_does_not_rewrite_operands(spark, at):
    written_at = lit(products.LAST_REFRESH - timedelta(days=1)).alias("written_at")
    matrix_expr = "if(id < 5000, 'a', 'b') AS matrix"
    cell_exprs = "id AS write_id", matrix_expr, "id % 5000 AS i", "i AS j", "2D AS v"
    new_write = create_local_frame(
        spark, [(10_000, "a", 3, 4, 5.0, None)], schemas.WRITE_LOG
    )
    spark.range(10_000).selectExpr(*cell_exprs).select("*", written_at).union(
        new_write
    ).write.parquet(at("log"))
    job_args = at("log"), "a", "b", products.LAST_REFRESH, at("c")
    write_log.store_product(spark, *job_args)
    with written_tables() as tables:
        assert collect_rows(write_log.refresh_product(spark, *job_args)) == [
            (3, 4, 0, 10, "insert")
        ]
    assert max(table.n_rows for table in tables) < 10


def test_check_shallow_on_single_edge_file(spark, at, tmp_path):
    path = at("path.txt", "0 1 1\n1 0 1\n1 2 0\n2 1 1\n2 3 1\n3 2 1\n0 4 1\n")
    results = text.check_shallow_file(spark, path, 4, at("a"), at("a2"), at("bad"))
    assert collect_rows(results) == [
        (False, 4, False, 2, 0, 3),
        (True, 4, True, 0, None, None),
    ]
    assert read_text_lines(tmp_path / "a")[4:8] == ["1 0 1", "1 1 0", "1 2 1", "1 3 0"]
    assert read_text_lines(tmp_path / "a2")[4:8] == ["1 0 0", "1 1 2", "1 2 0", "1 3 1"]
    assert count_quarantine_reasons(spark, at("bad")) == {"out_of_range": 1}


def test_square_row_on_single_file(spark, at):
    row = text.square_row_file(
        spark, at("m.txt", "0 1 9\n0 1 2\n1 1 -3\n"), 3, 0, at("bad")
    )
    assert collect_rows(row) == [(0, 0), (1, -6), (2, 0)]


def test_square_row_uses_last_written_values(spark, at, edge_files):
    row = graphs.square_row(spark, *edge_files, 0, at("bad"))
    assert collect_rows(row.where("graph_id = 1")) == [(1, 0, 0), (1, 1, 0), (1, 2, 10)]


def test_generated_stores_can_be_multiplied(spark, at):
    def to_cells(documents_df):
        return from_cell_documents(documents_df).select("i", "j", "v")

    documents.generate_random(spark, at("stores"), "a", 90, 0.5, 10, seed=0)
    a = documents.generate_random(spark, at("stores"), "a", 30, 0.2, 10, seed=1)
    b = documents.generate_random(spark, at("stores"), "b", 30, 0.2, 10, seed=2)
    assert a.agg(F.max("doc.row"), count_distinct("shard")).first() == (30, 8)

    operand_paths = at("stores/a"), at("stores/b")
    report = documents.multiply_sparse(spark, 30, *operand_paths, at("c"), at("bad"))
    expected = collect_rows(matmul(to_cells(a), to_cells(b)))
    assert collect_rows(to_cells(DocumentStore(spark, at("c")).read())) == expected
    assert [row[2] for row in collect_rows(report)] == [
        a.count(),
        b.count(),
        len(expected),
    ]


def test_multiply_sparse_quarantines_out_of_range_documents(spark, at, odd_dir):
    path = inputs.table_path(odd_dir, "cell_docs")
    documents.multiply_sparse(spark, 7, path, path, at("c"), at("bad"))
    assert count_quarantine_reasons(spark, at("bad/left")).keys() == {
        "bad_body",
        "bad_id",
    }
    assert count_quarantine_reasons(spark, at("bad/right")).keys() == {
        "bad_body",
        "out_of_range",
    }


def test_load_overwrites_store_regardless_of_batch_count(spark, at, odd_dir, empty_dir):
    def load(data_dir, batches):
        path = inputs.table_path(data_dir, "cell_docs")
        return collect_rows(
            documents.load_store(spark, path, at("store"), at("bad"), batches=batches)
        )

    assert load(odd_dir, 1) == load(odd_dir, 3) != []
    assert load(empty_dir, 2) == []


def test_invalid_writes_and_edges_are_quarantined(spark, at, odd_dir):
    write_log.compact_log(
        spark, inputs.table_path(odd_dir, "matrix_cells"), at("t"), at("writes")
    )
    assert count_quarantine_reasons(spark, at("writes")).keys() == {
        "bad_index",
        "bad_value",
    }
    graphs.build_adjacency(
        spark, inputs.table_path(odd_dir, "graph_edges"), at("a"), at("edges")
    )
    endpoints = spark.read.parquet(at("edges")).select("src", "dst").distinct()
    assert collect_rows(endpoints) == [(None, 1), (-1, 70), (1, None), (70, -1)]


def test_refresh_product_is_idempotent(spark, at, odd_dir):
    log_path = inputs.table_path(odd_dir, "matrix_cells")
    job_args = (log_path, "a", "b", products.LAST_REFRESH, at("c"))
    expected = collect_rows(products.matmul(spark, odd_dir))
    table = write_log.ProductTable(spark, at("c"))
    assert collect_rows(write_log.store_product(spark, *job_args)) != expected

    changes = write_log.refresh_product(spark, *job_args)
    assert collect_rows(table.read()) == expected
    table.merge(changes)
    assert write_log.refresh_product(spark, *job_args).isEmpty()
    assert collect_rows(table.read()) == expected


def test_cli_runs_job(spark, at, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    matrix_path = at("m.txt", "0 0 1\n0 1 1\n")
    cli.main(
        ["profile-tiles", "--matrix-path", matrix_path, "--quarantine-path", at("bad")]
    )
    header, row = (
        line.replace(" ", "") for line in capsys.readouterr().out.splitlines()[1:4:2]
    )
    assert header.startswith("|n_lines|max_i|max_j|is_square|")
    assert row == "|2|0|1|false|1|2.0|1|true|true|"


def test_cli_requires_matrix_size(capsys):
    path_args = [
        f"--{name}-path=x" for name in ("left", "right", "output", "quarantine")
    ]
    with pytest.raises(SystemExit):
        cli.main(["multiply-sparse", *path_args])
    assert "required: --size" in capsys.readouterr().err
