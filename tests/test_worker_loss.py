"""Check that iterative jobs return the same result when all executors are lost after every checkpoint."""

from concurrent.futures import wait

import pytest
from numpy.testing import assert_allclose

from gridloom.graph.components import weak_components
from gridloom.graph.pagerank import pagerank
from gridloom.queries import inputs
from tests.frames import collect_rows


@pytest.fixture(autouse=True)
def idle_cluster(query_runs) -> None:
    """Wait for other tests' background queries, which the simulated executor loss would also affect."""
    wait(query_runs.values())


def simulate_executor_loss(spark) -> None:
    """Unregister all shuffle output and drop all cached blocks, as if every executor were lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "job",
    [lambda edges: pagerank(edges, steps=3), weak_components],
    ids=["pagerank", "components"],
)
def test_job_recovers_from_repeated_executor_loss(
    spark, odd_dir, large_data_plans, monkeypatch, job
):
    edges = inputs.read_edges(spark, odd_dir)
    expected = collect_rows(job(edges))
    original_checkpoint = type(edges).checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(type(edges), "checkpoint", checkpoint_with_executor_loss)
    result = job(edges)
    simulate_executor_loss(spark)
    assert_allclose(collect_rows(result), expected, rtol=1e-12)
