"""Tests that a document store is a plain table of current documents for any reader or writer."""

import random
import subprocess
import sys
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

import gridloom
from gridloom import schemas, settings
from gridloom.jobs import documents
from gridloom.plans.workspace import create_local_frame
from gridloom.sources.document_store import DocumentStore
from gridloom.sources.folders import list_backups
from tests.frames import collect_rows, written_tables


def make_batch(spark, *requests, matrix="m"):
    """Build a request DataFrame for the first row of a matrix from ``(seq, col, val)`` tuples."""
    rows = [(seq, matrix, f"1-{col}", (1, col, val)) for seq, col, val in requests]
    return create_local_frame(spark, rows, schemas.DOCUMENT_REQUESTS)


def read_stored_rows(path: str) -> list[tuple]:
    """Read sorted ``(seq, col, val)`` rows from all Parquet files under ``path``, even hidden ones."""
    relation = duckdb.connect().read_parquet(
        f"{path.removeprefix('file:')}/**/*.parquet"
    )
    return sorted(relation.project("seq, doc.col, doc.val").fetchall())


@pytest.fixture
def path(tmp_path) -> str:
    return f"{tmp_path}/store"


def test_upsert_is_idempotent_and_order_independent(spark, path):
    early = make_batch(spark, (1, 1, 5.0), (2, 2, 6.0))
    late = make_batch(spark, (3, 1, 7.0), (4, 2, 0.0))
    store = DocumentStore(spark, path)
    for batch in (late, early, late):
        store.upsert(batch)
    assert collect_rows(store.read().drop("shard")) == collect_rows(
        make_batch(spark, (2, 2, 6.0), (3, 1, 7.0))
    )
    assert read_stored_rows(path) == [(2, 2, 6.0), (3, 1, 7.0)]


def test_load_from_another_process_replaces_all_documents(spark, tmp_path, path):
    old_rows = [(100 + col, col, 1.0) for col in range(1, 40)]
    DocumentStore(spark, path).replace(
        make_batch(spark, *old_rows[:20]), make_batch(spark, *old_rows[20:], matrix="n")
    )
    make_batch(spark, (1, 1, 2.0), (2, 50, 3.0), (3, 1, 4.0)).write.parquet(
        f"{tmp_path}/requests"
    )

    paths = {
        "requests": f"{tmp_path}/requests",
        "store": path,
        "quarantine": f"{tmp_path}/bad",
    }
    options = [f"--{name}-path={value}" for name, value in paths.items()]
    command = [
        sys.executable,
        "-m",
        "gridloom",
        "load-store",
        *options,
        "--shards=2",
        "--show=0",
    ]
    subprocess.run(
        command, cwd=Path(gridloom.__file__).parents[1], check=True, timeout=600
    )

    assert read_stored_rows(path) == [(2, 50, 3.0), (3, 1, 4.0)]
    assert collect_rows(spark.read.parquet(path).select("id")) == [("1-1",), ("1-50",)]
    assert [read_stored_rows(backup) for backup in list_backups(spark, path)] == [
        old_rows
    ]


def test_generate_random_overwrites_existing_store(spark, tmp_path):
    documents.generate_random(spark, str(tmp_path), "a", 100, 0.1, 10, seed=0)
    stored_df = documents.generate_random(
        spark, str(tmp_path), "a", 10, 0.1, 10, seed=1
    )
    assert read_stored_rows(f"{tmp_path}/a") == collect_rows(
        stored_df.select("seq", "doc.col", "doc.val")
    )
    assert 0 < stored_df.count() <= 10


def test_failed_load_leaves_store_unchanged_and_cleans_up_staging(
    spark, tmp_path, path
):
    store = DocumentStore(spark, path)
    store.replace(make_batch(spark, (1, 1, 5.0)))
    failing_df = store.read().filter("raise_error('stopped for the test') IS NULL")
    with written_tables() as staged, pytest.raises(
        PySparkException, match="stopped for the test"
    ):
        store.replace(make_batch(spark, (2, 2, 6.0)), failing_df)
    assert read_stored_rows(str(tmp_path)) == [(1, 1, 5.0)]
    assert [table.path.exists() for table in staged] == [False]


def test_multi_batch_load_limits_staged_tables_and_write_amplification(spark, path):
    requests = [(n, n, 1.0) for n in range(1, 10)]
    with written_tables() as tables:
        DocumentStore(spark, path).replace(
            *(make_batch(spark, request) for request in requests)
        )
    assert [table.n_rows for table in tables] == [1, 2, 1, 4, 1, 2, 1, 8, 9]
    assert max(table.n_alive for table in tables) == 3
    assert read_stored_rows(path) == requests


def test_load_with_keep_stored_upserts_into_existing_documents(spark, tmp_path, path):
    DocumentStore(spark, path).replace(
        make_batch(spark, (5, 1, 1.0), (5, 2, 1.0), (5, 3, 1.0))
    )
    make_batch(spark, (4, 1, 2.0), (6, 2, 2.0)).write.parquet(f"{tmp_path}/requests")
    documents.load_store(
        spark, f"{tmp_path}/requests", path, f"{tmp_path}/bad", keep_stored=True
    )
    assert read_stored_rows(path) == [(5, 1, 1.0), (5, 3, 1.0), (6, 2, 2.0)]


def count_documents_per_file(path: str) -> list[int]:
    """Return the sorted document counts of a store's Parquet files."""
    return sorted(
        pq.read_metadata(file).num_rows for file in Path(path).rglob("*.parquet")
    )


def test_small_upsert_shuffles_only_affected_documents(spark, path):
    store = DocumentStore(spark, path, shards=1)
    old_rows = [(5, col, 1.0) for col in range(1, 101)]
    store.replace(make_batch(spark, *old_rows))
    with settings.overriding(spark, {settings.STORE_FILE_BYTES.key: 1}):
        store.upsert(
            make_batch(spark, (4, 1, 2.0), (6, 100, 2.0)),
            make_batch(spark, (7, 101, 3.0)),
        )
    assert count_documents_per_file(path) == [3, 98]
    assert read_stored_rows(path) == [*old_rows[:-1], (6, 100, 2.0), (7, 101, 3.0)]

    store.upsert()
    assert count_documents_per_file(path) == [101]


def test_upsert_too_large_to_broadcast_merges_all_documents(
    spark, path, large_data_plans
):
    store = DocumentStore(spark, path, shards=1)
    store.upsert(make_batch(spark, (1, 1, 1.0), (2, 2, 1.0)))
    store.upsert(make_batch(spark, (3, 2, 5.0)))
    assert (count_documents_per_file(path), read_stored_rows(path)) == (
        [2],
        [(1, 1, 1.0), (3, 2, 5.0)],
    )


def test_incremental_upserts_match_full_load_when_shard_count_changes(spark, tmp_path):
    rng = random.Random(0)
    requests = [
        (seq, rng.randint(1, 20), float(rng.randint(-1, 2))) for seq in range(60)
    ]
    names = ["m", "Матрица", "m", "Матрица"]
    batches = [
        make_batch(spark, *rng.sample(requests, 25), matrix=name) for name in names
    ]
    with settings.overriding(spark, {settings.STORE_FILE_BYTES.key: 1}):
        for batch, shards in zip(batches, (2, 2, 5, 3)):
            DocumentStore(spark, f"{tmp_path}/grown", shards).upsert(batch)
    full_load_store = DocumentStore(spark, f"{tmp_path}/whole", shards=3)
    full_load_store.replace(*batches)
    assert collect_rows(
        DocumentStore(spark, f"{tmp_path}/grown").read()
    ) == collect_rows(full_load_store.read())


def test_load_can_be_diffed_against_backup_and_rolled_back(spark, path):
    store = DocumentStore(spark, path)
    old_rows = [(1, 1, 1.0), (1, 2, 1.0), (1, 3, 1.0)]
    store.replace(make_batch(spark, *old_rows))
    with pytest.raises(ValueError, match="no earlier one"):
        documents.restore_store(spark, path)
    store.replace(make_batch(spark, (2, 2, 1.0), (2, 3, 5.0), (2, 4, 6.0)))
    assert collect_rows(documents.compare_store(spark, path).drop("matrix")) == [
        ("1-1", 1.0, None, "delete"),
        ("1-3", 1.0, 5.0, "update"),
        ("1-4", None, 6.0, "insert"),
    ]
    documents.restore_store(spark, path)
    assert read_stored_rows(path) == old_rows


@pytest.mark.parametrize("name", ["007", "Матрица"])
def test_reading_one_matrix_prunes_other_partitions(spark, path, name):
    store = DocumentStore(spark, path)
    store.replace(
        make_batch(spark, (1, 1, 5.0), matrix=name).union(
            make_batch(spark, (2, 1, 6.0))
        )
    )
    for file in Path(path).glob("matrix_folder=m/*/*.parquet"):
        file.write_text("spoiled for the test")
    assert collect_rows(store.read(name).select("matrix", "doc.val")) == [(name, 5.0)]
