"""Test that corpus operators return the same results when executor state is lost after each step."""

from concurrent.futures import wait

import pytest
from pyspark.sql import DataFrameWriter

from gridloom.llm import (
    conversations,
    hard_negatives,
    mixing,
    near_duplicates,
    sharding,
    simhash,
)
from tests.frames import collect_rows
from tests.llm.corpora import (
    documents,
    replace_words,
    make_table_df,
    generate_text,
    words,
)
from tests.test_worker_loss import simulate_executor_loss


@pytest.fixture
def repeated_loss(spark, query_runs, monkeypatch) -> None:
    # Wait for other tests' background queries, which the simulated executor loss would also affect.
    wait(query_runs.values())
    original_write = DataFrameWriter.parquet

    def write_then_simulate_loss(writer, path):
        original_write(writer, path)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_then_simulate_loss)


def test_deduplication_mixing_and_sharding_tolerate_executor_loss(spark, repeated_loss):
    texts = [
        *(generate_text(256, seed) for seed in range(8)),
        generate_text(256, 0),
        replace_words(words(256, 1), [50]),
    ]
    deduplicated_df = near_duplicates.drop_near_duplicates(documents(spark, texts))
    upsampled_df = mixing.mix_documents(
        deduplicated_df, mixing.MixConfig(weights=(1,), share=2.0)
    )
    sharded_rows = sharding.assign_shards(upsampled_df, 8).collect()

    assert sorted(row.doc_id for row in sharded_rows) == sorted(2 * [*range(8)])
    assert {(row.shard, row.slot) for row in sharded_rows} == {
        (n // 2, n % 2) for n in range(16)
    }


def test_simhash_negative_mining_and_conversation_repair_tolerate_executor_loss(
    spark, repeated_loss
):
    fingerprints_df = spark.range(4).selectExpr(
        "id AS doc_id", "if(id < 3, id, -1) AS fingerprint"
    )
    assert [
        row[2] for row in collect_rows(simhash.link_fingerprints(fingerprints_df))
    ] == [0, 0, 0, 3]

    embeddings_df = make_table_df(
        spark, "embeddings", [(0, [1.0], 0), (1, [1.0], 0), (2, [0.875], 1)]
    )
    negatives_df = hard_negatives.mine_hard_negatives(
        embeddings_df.filter("vec_id = 0"), embeddings_df
    )
    assert collect_rows(negatives_df) == [(0, 1, 1, 2, 256 * 256, 256 * 224)]

    # The conversation turns are synthetic test data.
    turns_df = make_table_df(
        spark, "conversations", [(0, turn, "user", f"{turn}.") for turn in range(4)]
    )
    assert (
        conversations.repair_conversations(turns_df, segment_rows=3)
        .report.first()
        .audit
        == "KRKR"
    )
