"""Tests for text I/O, output overwrites, sharded tables and versioned tables."""

from functools import partial

import pytest
from pyspark.errors import PySparkException

from gridloom import settings
from gridloom.plans.ranking import keep_highest
from gridloom.plans.workspace import create_local_frame
from gridloom.sources import folders, sharded, text, versioned
from gridloom.sources.versioned import KeyRanges, VersionedTable
from tests.frames import collect_rows, make_sparse_matrix, read_text_lines, make_vector

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": 4000,
    "spark.sql.files.openCostInBytes": 1,
}


def test_read_coo_text_with_index_base(spark, tmp_path):
    (tmp_path / "m.txt").write_bytes(b"1 2 3.5\r\n 2\t1  -1e0 note\n1 2 0")
    cells = text.read_coo_text(spark, f"{tmp_path}/m.txt", index_base=1)
    assert collect_rows(cells) == [(0, 1, 0.0), (0, 1, 3.5), (1, 0, -1.0)]


def test_read_coo_text_fails_on_invalid_line(spark, tmp_path):
    # The malformed line is synthetic test data.
    (tmp_path / "m.txt").write_text("1 2 3\n1 two 3\n")
    with pytest.raises(PySparkException, match="invalid cell line: 1 two 3"):
        text.read_coo_text(spark, str(tmp_path)).count()


@pytest.mark.parametrize("n_broadcast", [1000, 1])
def test_vector_indices_are_independent_of_file_splits(
    spark, tmp_path, monkeypatch, large_data_plans, n_broadcast
):
    monkeypatch.setattr(text, "_BROADCAST_SPLITS", n_broadcast)
    line_counts = {
        "B.txt": 3,
        "a b.txt": 5000,
        "a#.txt": 1,
        "a+b.txt": 0,
        "a-b.txt": 700,
        "b%41.txt": 2,
    }
    values = iter(range(sum(line_counts.values())))
    for name, n_lines in line_counts.items():
        (tmp_path / name).write_text(
            "".join(f"[ {next(values)}]\n" for _ in range(n_lines))
        )
    with settings.overriding(spark, SMALL_SPLITS_CONF):
        entries = collect_rows(text.read_vector_text(spark, str(tmp_path)))
    assert entries == [(i, i) for i in range(sum(line_counts.values()))]


def test_invalid_vector_line_keeps_its_index_and_is_quarantined(spark, tmp_path):
    (tmp_path / "x").mkdir()
    (tmp_path / "x/1.txt").write_text("array([ 0.5])\n7 1.5\n")
    # The malformed line is synthetic test data.
    (tmp_path / "x/2.txt").write_text("(9, 2.5)\n[3]\n[ 4])\n")
    entries = text.read_vector_text(spark, f"{tmp_path}/x", f"{tmp_path}/bad")
    assert collect_rows(entries) == list(enumerate([0.5, 1.5, 2.5, None, 4.0]))
    [bad_record] = spark.read.parquet(f"{tmp_path}/bad").collect()
    assert bad_record.file.endswith("/x/2.txt")
    assert (bad_record.position, bad_record.line, bad_record.reason) == (
        1,
        "[3]",
        "invalid_line",
    )


def test_read_vector_text_rejects_multiple_directories(spark, tmp_path):
    for directory in ("one", "two"):
        (tmp_path / directory).mkdir()
        (tmp_path / directory / "x.txt").write_text("[ 1]\n")
    with pytest.raises(ValueError, match="more than one folder"):
        text.read_vector_text(spark, str(tmp_path))


@pytest.mark.parametrize("name", ["_b.txt", ".b.txt", "old/_b.txt", "_old/b.txt"])
def test_read_vector_text_rejects_hidden_data_files(spark, tmp_path, name):
    for allowed_name in ("a.txt", "_SUCCESS", ".DS_Store"):
        (tmp_path / allowed_name).write_text("[ 1]\n")
    assert text.read_vector_text(spark, str(tmp_path)).count() == 1
    (tmp_path / name).parent.mkdir(exist_ok=True)
    (tmp_path / name).write_text("[ 2]\n")
    with pytest.raises(ValueError, match=name.removesuffix("/b.txt")):
        text.read_vector_text(spark, str(tmp_path))


def test_read_coo_text_rejects_single_hidden_file(spark, tmp_path):
    (tmp_path / "_m.txt").write_text("0 0 1\n")
    with pytest.raises(ValueError, match="_m.txt"):
        text.read_coo_text(spark, f"{tmp_path}/_m.txt")


def test_write_coo_text_sorts_across_files_and_preserves_values(spark, tmp_path):
    cells = spark.range(3000).selectExpr(
        "id % 2 AS g", "id * 37 % 101 AS i", "id AS j", "exp(id / 9 - 150) AS v"
    )
    text.write_coo_text(cells, str(tmp_path), by=["g"])
    for g in (0, 1):
        assert len(list(tmp_path.glob(f"g={g}/part-*"))) > 1
        written = [
            tuple(map(float, line.split(" ")))
            for line in read_text_lines(tmp_path / f"g={g}")
        ]
        assert written == collect_rows(cells.filter(f"g = {g}").drop("g"))


def test_dense_text_is_row_major_across_files(spark, tmp_path):
    cells = spark.range(70).selectExpr(
        "7L AS g", "id AS i", "id * 2 AS j", "id + 1 AS v"
    )
    shapes = create_local_frame(
        spark, [(7, 71, 140)], "g bigint, n_rows bigint, n_cols bigint"
    )
    text.write_dense_text(cells, shapes, str(tmp_path), ["g"])
    expected = [
        f"{i} {j} {(i + 1) * (j == 2 * i)}" for i in range(71) for j in range(140)
    ]
    assert read_text_lines(tmp_path / "g=7") == expected


def test_write_vector_text_does_not_overwrite(spark, tmp_path):
    text.write_vector_text(make_vector(spark, [1.5, -2]), f"{tmp_path}/y")
    with pytest.raises(PySparkException, match="already exists"):
        text.write_vector_text(make_vector(spark, [9]), f"{tmp_path}/y")
    assert sorted(read_text_lines(tmp_path / "y")) == ["(0, 1.5)", "(1, -2.0)"]


def test_write_matrix_table_overwrites_all_partitions(spark, tmp_path):
    with settings.overriding(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for name, array in (("old", [[1] * 30]), ("new", [[5]])):
            cells = make_sparse_matrix(spark, array).selectExpr(
                "*", f"'{name}' AS matrix"
            )
            sharded.write_matrix_table(cells, str(tmp_path), 8, ["matrix"])
    stored = sharded.read_matrix_table(spark, str(tmp_path), ["matrix"])
    assert collect_rows(stored.drop("shard")) == [("new", 0, 0, 5.0)]


@pytest.mark.parametrize("other", ["out [1]", "out [1]/notes.txt", "out [1]/.git/HEAD"])
def test_path_with_unrelated_files_is_not_overwritten(spark, tmp_path, other):
    (tmp_path / other).parent.mkdir(parents=True, exist_ok=True)
    (tmp_path / other).write_text("precious")
    for write in (text.write_coo_text, partial(sharded.write_matrix_table, shards=2)):
        with pytest.raises(FileExistsError):
            write(make_sparse_matrix(spark, [[1]]), f"{tmp_path}/out [1]")
    assert (tmp_path / other).read_text() == "precious"


def test_write_tables_overwrites_only_if_all_writes_succeed(spark, tmp_path):
    folders.write_tables(str(tmp_path), a=spark.range(1), b=spark.range(1))
    failing_df = spark.range(1).selectExpr(
        "bigint(raise_error('stopped for the test')) AS id"
    )
    with pytest.raises(PySparkException, match="stopped for the test"):
        folders.write_tables(str(tmp_path), a=spark.range(5), b=failing_df)
    assert sorted(path.name for path in tmp_path.iterdir()) == ["a", "b"]
    assert collect_rows(spark.read.parquet(f"{tmp_path}/a")) == [(0,)]


class TestVersionedTable:
    SCHEMA = "k int, n int"

    @pytest.fixture
    def table(self, spark, tmp_path):
        merge = partial(keep_highest, keys=["k"], order_by="n")
        return VersionedTable(spark, str(tmp_path), self.SCHEMA, merge, compact_every=2)

    @pytest.fixture
    def rows(self, spark):
        return lambda *pairs: create_local_frame(spark, pairs, self.SCHEMA)

    def test_upsert_is_idempotent_per_version(self, table, rows):
        table.upsert(rows((1, 1)), 0)
        table.upsert(rows((1, 9)), 0)
        assert collect_rows(table.read()) == [(1, 1)]

    def test_uncommitted_write_is_ignored_and_can_be_retried(
        self, table, rows, tmp_path
    ):
        table.upsert(rows((1, 1)), 0)
        table.upsert(rows((2, 1)), 1)
        max(tmp_path.glob("*/_SUCCESS")).unlink()
        assert collect_rows(table.read()) == [(1, 1)]
        table.upsert(rows((3, 1)), 1)
        assert collect_rows(table.read()) == [(1, 1), (3, 1)]

    def test_compaction_retains_last_two_versions_in_two_directories(
        self, table, rows, tmp_path
    ):
        for version in range(6):
            table.upsert(rows((version % 4, version)), version)
        assert collect_rows(table.read()) == [(0, 4), (1, 5), (2, 2), (3, 3)]
        assert collect_rows(table.read(version=4)) == [(0, 4), (1, 1), (2, 2), (3, 3)]
        assert collect_rows(table.changes(5)) == [(1, 5)]
        assert len(list(tmp_path.iterdir())) == 2

    def test_directory_count_stays_bounded_across_appends(self, spark, rows, tmp_path):
        table = VersionedTable(spark, str(tmp_path), self.SCHEMA)
        for version in range(40):
            table.upsert(rows((0, version)), version)
            assert len(list(tmp_path.iterdir())) <= table.compact_every
        assert collect_rows(table.read()) == [(0, version) for version in range(40)]

    def test_replace_removes_all_previous_rows(self, spark, table, rows, tmp_path):
        table.upsert(rows((1, 9)), 0)
        table.replace(rows((2, 1)))
        assert collect_rows(table.read()) == [(2, 1)]
        assert collect_rows(spark.read.parquet(str(tmp_path)).drop("commit")) == [
            (2, 1)
        ]

    def test_commits_from_another_run_are_superseded_but_not_deleted(
        self, table, rows, tmp_path
    ):
        table.upsert(rows((1, 9)), 0)
        [external_commit] = map(str, tmp_path.iterdir())
        versioned._session_commits.remove(external_commit)
        table.replace(rows((2, 1)))
        assert (collect_rows(table.read()), table.superseded()) == (
            [(2, 1)],
            [external_commit],
        )

    def test_lookup_prunes_partitions_by_key_range(self, spark, rows, tmp_path):
        table = VersionedTable(
            spark, str(tmp_path), self.SCHEMA, ranges=KeyRanges("k", 10)
        )
        table.upsert(rows(*((k, 0) for k in range(40))), 0)
        for file in tmp_path.glob("*/key_range=[013]/*.parquet"):
            file.write_text("spoiled for the test")
        assert collect_rows(table.read(matching=rows((25, 0)).select("k"))) == [(25, 0)]
