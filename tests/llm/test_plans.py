"""The plan pieces that the corpus operators share, and which operators run without Python."""

import re

import pytest
from pyspark.sql.functions import col, expr, lit

from gridloom import settings
from gridloom.llm import queries
from gridloom.llm.tables import (
    BROADCAST_ROWS,
    attach,
    store_with_count,
    with_prefix_sum,
)
from gridloom.plans import workspace
from tests.frames import physical_plan
from tests.test_plans import NO_BROADCAST, largest_task_share


def test_sums_within_one_huge_group_are_spread_over_the_tasks(spark):
    rows = spark.range(100_000).withColumn("group", col("id") >= 99_000)
    with settings.overriding(spark, NO_BROADCAST):
        summed = with_prefix_sum(
            rows, lit(2), "sum", ["group"], expr("id div 500"), ["id"]
        )
        assert summed.where("sum <> 2 * (id % 99000)").isEmpty()
        assert largest_task_share(summed) < 0.25


def test_only_a_table_within_the_row_bound_is_broadcast(spark):
    table = store_with_count(spark.range(100))
    for bound, is_broadcast in ((100, True), (99, False)):
        with settings.overriding(spark, {**NO_BROADCAST, BROADCAST_ROWS.key: bound}):
            joined = attach(spark.range(1000), table, ["id"])
            assert ("Broadcast" in physical_plan(joined), joined.count()) == (
                is_broadcast,
                100,
            )


def test_stored_steps_are_compressed_without_touching_the_codec_of_the_session(
    spark, monkeypatch
):
    codecs, as_computed = set(), workspace.as_computed

    def recording(frame):
        codecs.add(spark.conf.get("spark.sql.parquet.compression.codec"))
        return as_computed(frame)

    monkeypatch.setattr(workspace, "as_computed", recording)
    files = store_with_count(spark.range(10)).rows.inputFiles()
    assert codecs == {"snappy"} and {file.split(".")[-2] for file in files} == {"zstd"}


@pytest.mark.parametrize(
    "query",
    [queries.benchmark_contamination, queries.secret_findings, queries.source_mix],
    ids=lambda query: query.__name__,
)
def test_every_step_is_native_and_has_no_cross_join(
    spark, sample_dir, monkeypatch, query
):
    plans, as_computed = [], workspace.as_computed

    def recording(frame):
        if frame.sparkSession is spark:
            plans.append(physical_plan(frame))
        return as_computed(frame)

    monkeypatch.setattr(workspace, "as_computed", recording)
    recording(query(spark, sample_dir))
    assert not re.search("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", "".join(plans))
