"""Tests for shared plan utilities: skew-aware joins, grids, ranking, iteration and the workspace."""

from collections import Counter
from contextlib import suppress
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    size,
    spark_partition_id,
    when,
)

from gridloom import settings
from gridloom.plans import joins, sizes, workspace
from gridloom.plans.grids import cell_grid
from gridloom.plans.iteration import add_terms, pinned
from gridloom.plans.packing import BUFFER_VALUES, pack_arrays
from gridloom.plans.ranking import (
    first_missing_index,
    keep_highest,
    with_global_row_number,
    top_per_group,
)
from gridloom.plans.workspace import checkpoint, materialize, create_local_frame
from tests.frames import physical_plan, collect_rows, written_tables

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}


def make_skewed_df(spark, n_rows: int, name: str):
    """Return a DataFrame of sequential IDs in which half the rows have key 0."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    return spark.range(n_rows).select(key.alias("k"), col("id").alias(name))


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, either_plan, how):
    df = make_skewed_df(spark, 200, "a").union(
        create_local_frame(spark, [(None, 1)] * 9, "k bigint, a bigint")
    )
    lookup_df = spark.range(0, 100, 3).select(
        col("id").alias("k"), (-col("id")).alias("b")
    )
    joined = joins.lookup_join(df, lookup_df, ["k"], how)
    assert collect_rows(joined) == collect_rows(df.join(lookup_df, "k", how))


def test_lookup_join_rejects_join_types_unsafe_for_salting(spark):
    with pytest.raises(ValueError, match="full"):
        joins.lookup_join(spark.range(1), spark.range(1), ["id"], "full")


def test_pair_join_emits_each_pair_once(spark, either_plan):
    left = make_skewed_df(spark, 90, "a")
    right = make_skewed_df(spark, 40, "b")
    assert collect_rows(joins.pair_join(left, right, ["k"])) == collect_rows(
        left.join(right, "k")
    )


def test_lookup_join_balances_skewed_key(spark):
    df = make_skewed_df(spark, 1_600_000, "a")
    lookup_df = spark.range(1_600_000).toDF("k")
    with settings.overriding(spark, NO_BROADCAST):
        assert largest_task_share(joins.lookup_join(df, lookup_df, ["k"])) < 0.25


def test_pair_join_balances_key_skewed_on_both_sides(spark):
    with settings.overriding(spark, NO_BROADCAST):
        pairs = joins.pair_join(
            make_skewed_df(spark, 9000, "a"), make_skewed_df(spark, 6000, "b"), ["k"]
        )
        assert largest_task_share(pairs) < 0.3


def test_pair_join_balances_key_skewed_on_broadcast_side(spark):
    sorted_by_key = spark.range(10**6).selectExpr("id div 2000 AS k", "id AS a")
    pairs = joins.pair_join(
        sorted_by_key, spark.range(3000).selectExpr("0L AS k", "id"), ["k"]
    )
    assert "Broadcast" in physical_plan(pairs)
    assert largest_task_share(pairs) < 0.2


def test_join_side_above_threshold_is_not_broadcast(spark):
    df = spark.range(10**5)
    lookup_df = spark.range(10**4)
    for threshold, is_broadcast in (("1mb", True), ("10kb", False)):
        with settings.overriding(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ):
            for join in (joins.lookup_join, joins.pair_join):
                assert (
                    "Broadcast" in physical_plan(join(df, lookup_df, ["id"]))
                ) == is_broadcast


def test_join_side_with_underestimated_size_is_not_broadcast(spark):
    wide_df = materialize(
        spark.range(500).selectExpr("id", "repeat('x', 100000) AS text")
    )
    assert sizes.is_estimated_small(wide_df)
    for sides in ((spark.range(10**7), wide_df), (wide_df, spark.range(10**7))):
        for join in (joins.lookup_join, joins.pair_join):
            assert "Broadcast" not in physical_plan(join(*sides, ["id"]))


def test_fits_broadcast_measures_decoded_size_once(spark, monkeypatch):
    small_df, large_df = (
        materialize(spark.range(n).selectExpr("0L AS k")) for n in (10, 10**6)
    )
    with settings.overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "1mb"}):
        assert sizes.is_estimated_small(large_df) and not sizes.fits_broadcast(large_df)
        assert sizes.fits_broadcast(small_df)
        monkeypatch.setattr(small_df, "coalesce", None)
        assert sizes.fits_broadcast(small_df)


def test_decoded_bytes_includes_nested_values(spark):
    exprs = (
        "id",
        "'abc'",
        "array(1D, 2D)",
        "array(struct('ab'))",
        "map(1, 2)",
        "string(NULL)",
    )
    row_bytes = 8 + 11 + 24 + 18 + 32 + 8
    assert sizes.decoded_bytes(spark.range(2).selectExpr(*exprs)) == 2 * row_bytes


def test_cell_grid_with_multiple_shapes(spark):
    shapes = [(1, 2, 3), (2, 0, 5), (3, -1, -1), (4, 1, 1)]
    grid = cell_grid(
        spark, create_local_frame(spark, shapes, "g int, n_rows int, n_cols int"), ["g"]
    )
    assert collect_rows(grid) == [
        (g, i, j) for g, n, m in shapes for i in range(n) for j in range(m)
    ]


def test_cell_grid_distributes_large_shape_across_partitions(spark):
    shapes = create_local_frame(
        spark, [(1, 3001, 2003)], "g int, n_rows bigint, n_cols bigint"
    )
    grid = cell_grid(spark, shapes, ["g"])
    n_cells = 3001 * 2003
    totals = grid.agg(F.count("*"), F.sum(col("i") * 2003 + col("j")))
    assert collect_rows(totals) == [(n_cells, n_cells * (n_cells - 1) // 2)]
    assert largest_task_share(grid) < 0.25


def test_pack_arrays_emits_long_arrays_in_multiple_batches(spark):
    length = BUFFER_VALUES // 2
    entries = spark.range(5).selectExpr("id", f"{length - 1} - id AS at", "2 AS v")
    arrays = pack_arrays(entries, ["id"], length)
    actual = arrays.select("id", size("vals"), array_position("vals", 2.0))
    assert collect_rows(actual) == [(n, length, length - n) for n in range(5)]


def test_keep_highest_preserves_nulls_in_selected_row(spark):
    df = create_local_frame(
        spark, [(1, 5.0, 1), (1, None, 2), (2, 7.0, -1)], "k int, v double, n int"
    )
    assert collect_rows(keep_highest(df, ["k"], "n")) == [(1, None, 2), (2, 7.0, -1)]


def test_top_per_group_limits_groups_before_shuffle(spark):
    top_rows = top_per_group(make_skewed_df(spark, 100, "a"), ["k"], [desc("a")], 2)
    assert "Partial" in physical_plan(top_rows).split("Exchange")[1]
    assert collect_rows(top_rows.filter("k = 0")) == [(0, 96, 2), (0, 98, 1)]


def test_global_row_number_is_consecutive_across_partitions(spark):
    with settings.overriding(spark, NO_BROADCAST):
        df, count = with_global_row_number(
            spark.range(5000).selectExpr("id * 37 % 5000 AS k"), ["k"], "place"
        )
    assert (collect_rows(df), count) == ([(k, k) for k in range(5000)], 5000)


def test_first_missing_index(spark):
    groups = create_local_frame(spark, [(1,), (2,), (3,)], "g int")
    used_indices = [(1, 0), (1, 1), (1, 1), (1, 3), (2, 10**17)]
    gaps = first_missing_index(
        groups, create_local_frame(spark, used_indices, "g int, n bigint"), "n"
    )
    assert collect_rows(gaps) == [(1, 2), (2, 0), (3, 0)]


def test_iteration_shuffles_only_messages(spark):
    cells = materialize(
        spark.range(100).selectExpr("id AS i", "id * 7 % 100 AS j", "2D AS v")
    )
    with pinned(cells) as matrix:
        state = checkpoint(cells.groupBy("i").agg(F.max("v").alias("x")))
        next_state = add_terms(state, matrix.multiply(state, "x", "y"))
        assert (
            physical_plan(workspace.as_computed(next_state)).count(
                "ENSURE_REQUIREMENTS"
            )
            == 1
        )
        assert collect_rows(next_state) == [(i, 2.0, 4.0) for i in range(100)]


def test_pinned_matrix_balances_skewed_column(spark, large_data_plans):
    cells = spark.range(4000).selectExpr("id AS i", "0L AS j", "1D AS v")
    with pinned(cells, message_bytes=2**18) as matrix:
        terms = matrix.attach(spark.range(1).toDF("i"))
        assert Counter(row.i for row in terms.collect()) == Counter(range(4000))
        assert largest_task_share(terms) < 0.3


def test_pinned_does_not_modify_caller_session(spark):
    original_conf = spark.conf.getAll
    with pinned(spark.range(3).selectExpr("id AS i", "id AS j")) as matrix:
        assert spark.conf.getAll == original_conf
        for save in (checkpoint, materialize):
            assert save(matrix.attach(spark.range(3).toDF("i"))).sparkSession is spark


def test_loop_checkpoints_retain_only_latest_and_held_state(spark):
    def is_readable(state) -> bool:
        with suppress(Py4JJavaError):
            return not state.isEmpty()
        return False

    checkpoints = workspace.LoopCheckpoints()
    saved_states = []
    for step in range(5):
        saved_states.append(checkpoints.save(spark.range(1, numPartitions=1)))
        if step in (0, 2):
            checkpoints.hold()
    assert list(map(is_readable, saved_states)) == [False, False, True, False, True]


def test_cleanup_deletes_only_unreferenced_tables_created_in_scope(spark):
    existing_df = materialize(spark.range(3))

    @workspace.tidy
    def operator():
        with workspace.scratch():
            unused = materialize(existing_df)
            used = materialize(existing_df.filter("id > 9"))
        return used.union(materialize(unused))

    with written_tables() as tables:
        result = operator()
    assert [table.path.exists() for table in tables] == [False, True, True]
    assert collect_rows(result) == collect_rows(existing_df)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_DIR_KEY)
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(5)).inputFiles()
    )


@pytest.mark.parametrize("patience", [10, 0], ids=["observed", "event-lost"])
def test_metrics_are_returned_with_saved_result(spark, monkeypatch, patience):
    monkeypatch.setattr(workspace, "_OBSERVATION_SECONDS", patience)
    for save in (
        workspace.materialize_measured,
        workspace.LoopCheckpoints().save_measured,
    ):
        saved_df, metrics = save(spark.range(5), total=F.sum("id"))
        assert (saved_df.count(), metrics) == (5, {"total": 10})


def session_without_shared_folder(master: str):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_checkpoint_dir_is_optional_only_in_local_mode():
    assert Path(
        workspace.shared_folder(session_without_shared_folder("local[2]"))
    ).is_dir()
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.shared_folder(session_without_shared_folder("yarn"))
