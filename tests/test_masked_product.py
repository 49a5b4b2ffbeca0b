"""Tests for masked products: materialization, skew handling, and null or duplicate cells."""

import numpy as np
import pytest
from pyspark.sql.functions import count, count_distinct

from gridloom import schemas, settings
from gridloom.operators import algebra
from gridloom.operators.cells import transpose
from gridloom.plans.joins import lookup_join
from gridloom.plans.workspace import materialize, create_local_frame
from tests.frames import physical_plan, collect_rows, make_sparse_matrix, written_tables

MASK_SCHEMA = "i bigint, j bigint"


def test_product_with_own_transpose_materializes_matrix_once(spark, either_plan):
    array = np.arange(1.0, 21.0).reshape(4, 5)
    a = materialize(make_sparse_matrix(spark, array))
    mask = create_local_frame(spark, [(0, 3), (2, 2)], MASK_SCHEMA)
    with written_tables() as tables:
        actual = algebra.masked_product(a, transpose(a), mask)
    assert collect_rows(actual) == [
        (i, j, array[i] @ array[j], 5) for i, j in ((0, 3), (2, 2))
    ]
    assert max(table.n_rows for table in tables) == array.size


def test_self_product_distinguishes_rows_from_columns(spark):
    a = materialize(make_sparse_matrix(spark, [[1, 2], [3, 4]]))
    actual = algebra.masked_product(
        a, a, create_local_frame(spark, [(0, 1)], MASK_SCHEMA)
    )
    assert collect_rows(actual) == [(0, 1, 10.0, 2)]


@pytest.mark.parametrize("is_shared", [True, False])
def test_null_and_duplicate_cells(spark, either_plan, is_shared):
    cells = [
        (0, 0, 2.0),
        (0, 0, 2.0),
        (1, 0, 3.0),
        (1, None, 5.0),
        (None, 0, 7.0),
        (2, 0, None),
    ]
    a = materialize(create_local_frame(spark, cells, schemas.MATRIX))
    b = transpose(a) if is_shared else materialize(transpose(a))
    mask = create_local_frame(
        spark, [(0, 1), (1, 1), (1, 1), (None, 1), (0, None), (2, 1)], MASK_SCHEMA
    )
    assert collect_rows(algebra.masked_product(a, b, mask)) == [
        (None, 1, 0.0, 0),
        (0, None, 0.0, 0),
        (0, 1, 12.0, 2),
        (1, 1, 18.0, 2),
        (2, 1, 0.0, 0),
    ]
    assert algebra.masked_product(a, b, mask.limit(0)).isEmpty()


def test_lookup_join_with_bounds_evaluates_input_once(spark, large_data_plans):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    df = spark.range(100).selectExpr("id", "id % 2 AS key")
    counted_df = df.mapInArrow(count_rows, df.schema)
    lookup_df = spark.range(2).toDF("key")
    assert (
        len(lookup_join(counted_df, lookup_df, ["key"], bounds=[df]).collect())
        == rows_read.value
        == 100
    )


def test_key_is_salted_only_if_skewed_in_every_bound(spark, large_data_plans):
    df = spark.range(4000).selectExpr("id", "0L AS line", "if(id < 2000, 0L, id) AS k")
    lookup_df = df.select("line", "k").distinct()
    with settings.overriding(spark, {settings.LOOKUP_CHUNK_ROWS.key: 200}):
        skewed_join = lookup_join(
            df, lookup_df, ["line", "k"], bounds=[df.drop("k"), df.drop("line")]
        )
        uniform_df = df.filter("k > 0")
        bounds = [uniform_df.drop("k"), uniform_df.drop("line")]
        uniform_join = lookup_join(uniform_df, lookup_df, ["line", "k"], bounds=bounds)
    assert "_piece" in physical_plan(skewed_join) and "_piece" not in physical_plan(
        uniform_join
    )
    assert skewed_join.agg(count("*"), count_distinct("id")).first() == (4000, 4000)


def test_hot_key_shared_by_all_mask_cells_is_salted(spark, large_data_plans):
    star_edges = spark.range(1, 60).selectExpr("id AS i", "0L AS j", "1D AS v")
    a = materialize(star_edges.union(make_sparse_matrix(spark, [[2, 1]])))
    actual = algebra.masked_product(a, transpose(a), materialize(star_edges))
    assert "least(" in physical_plan(actual)
    assert collect_rows(actual) == [(i, 0, 2.0, 1) for i in range(1, 60)]
