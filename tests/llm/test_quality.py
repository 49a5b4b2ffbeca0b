"""Test the n-gram model against reference Kneser-Ney and the filter against held-out labels."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridloom import settings
from gridloom.llm import blocks, queries
from gridloom.llm.kneser_ney import (
    REPETITION_WINDOW_BYTES,
    END,
    START,
    compute_perplexities,
    train_ngram_model,
)
from gridloom.llm.quality import rate_quality
from tests.frames import collect_rows
from tests.llm import corpora
from tests.llm.corpora import documents, make_table_df, generate_text

TRUSTED_TEXTS = [
    generate_text(12, seed, language) for seed in range(8) for language in ("xa", "xb")
]


class ReferenceModel:
    def __init__(self, texts: list[str], order: int):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            n1, n2, n3, n4 = (
                list(counts.values()).count(count) for count in range(1, 5)
            )
            self.discounts[n] = 0, 0.5, 1, 1.5
            if n1 and n2 and n3:
                y = n1 / (n1 + 2 * n2)
                estimate = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
                self.discounts[n] = (
                    (0, *estimate) if min(estimate) > 0 else self.discounts[n]
                )
            lower_order_counts = Counter()
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
                lower_order_counts[ngram[1:]] += (
                    count if ngram[1:2] == bytes([START]) else 1
                )
            counts = lower_order_counts

    def grams(self, text: str) -> list[bytes]:
        padded = bytes([START] * (self.order - 1)) + text.encode() + bytes([END])
        return [padded[i : i + self.order] for i in range(len(padded) - self.order + 1)]

    def probability(self, ngram: bytes) -> float:
        if not ngram:
            return 1 / 255
        backoff_prob = self.probability(ngram[1:])
        followers = self.followers.get(ngram[:-1])
        if not followers:
            return backoff_prob
        discount = self.discounts[len(ngram)]
        count = followers.get(ngram[-1], 0)
        backoff_mass = sum(
            discount[min(follower_count, 3)] for follower_count in followers.values()
        )
        return (count - discount[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            followers.values()
        )

    def perplexity(self, text: str) -> float:
        return math.exp(
            -np.mean([math.log(self.probability(g)) for g in self.grams(text)])
        )

    def repetition(self, text: str) -> float:
        ngrams = self.grams(text)
        is_repeat = [
            ngram in ngrams[max(i - REPETITION_WINDOW_BYTES, 0) : i]
            for i, ngram in enumerate(ngrams)
        ]
        return np.average(
            is_repeat, weights=[math.log(self.probability(ngram)) for ngram in ngrams]
        )


@pytest.fixture(scope="module")
def model(spark):
    return train_ngram_model(documents(spark, [*TRUSTED_TEXTS, None, ""]))


def test_perplexities_match_reference_model(spark, model, nothing_is_small):
    reference = ReferenceModel(TRUSTED_TEXTS, 5)
    for context in (b"kaki", b"qqqq", bytes([START] * 4)):
        symbols = (bytes([symbol]) for symbol in range(256) if symbol != START)
        assert sum(
            reference.probability(context + s) for s in symbols
        ) == pytest.approx(1)
    texts = [
        TRUSTED_TEXTS[0],
        "k",
        "$$$ %%%",
        generate_text(50, 99),
        generate_text(30, 98, "xb"),
        generate_text(9, 97, "xc"),
    ]
    _, perplexities, repetitions = zip(
        *collect_rows(compute_perplexities(documents(spark, texts), model, ["doc_id"]))
    )
    assert repetitions == pytest.approx(
        list(map(reference.repetition, texts)), rel=1e-9
    )
    assert perplexities == pytest.approx(
        list(map(reference.perplexity, texts)), rel=1e-9
    )


def test_scores_are_independent_of_input_partitioning(
    spark, model, tmp_path, monkeypatch
):
    monkeypatch.setattr(blocks, "_BLOCK_BYTES", 1500)
    texts = [
        generate_text(50, n, language)
        for language in ("xa", "xb", "xc")
        for n in range(4)
    ]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, tmp_path / "texts.parquet", row_group_size=1)
    with settings.overriding(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        scores_df = compute_perplexities(
            spark.read.parquet(str(tmp_path)), model, ["doc_id"]
        )
    expected = map(ReferenceModel(TRUSTED_TEXTS, 5).perplexity, texts)
    assert dict(collect_rows(scores_df.drop("repetition"))) == pytest.approx(
        dict(enumerate(expected))
    )


def test_files_are_split_into_blocks_by_byte_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(blocks, "_BLOCK_BYTES", 1000)
    for name, texts in (("short", ["a" * 9] * 300), ("long", ["a" * 499] * 10)):
        pq.write_table(pa.table({"text": texts}), tmp_path / f"{name}.parquet")
    blocks_df = blocks.with_file_blocks(spark.read.parquet(str(tmp_path)))
    sizes_df = (
        blocks_df.selectExpr("block", "length(text) + 1 AS size")
        .groupBy("block")
        .sum("size")
    )
    assert collect_rows(sizes_df) == [(block, 1000) for block in range(8)]


def test_edge_case_rows_and_per_language_thresholds(spark, model):
    languages = ["xa", None] * 10
    rows = [
        (n, generate_text(20, n, lang or "xc"), lang, None, 0)
        for n, lang in enumerate(languages)
    ]
    rows += [(20, "kaki", "tie", None, 0)] * 3 + [
        (21, generate_text(400_000, 5), "long", None, 0)
    ]
    rows += [(None, None, "xa", None, None), (22, "", "void", None, 0)]
    docs_df = corpora.with_clashing_columns(make_table_df(spark, "documents", rows))
    rated_rows = rate_quality(docs_df, model, quantile=0.7).collect()

    assert len(rated_rows) == len(rows)
    assert Counter(row.lang for row in rated_rows if row.keep) == {
        "xa": 7,
        None: 7,
        "tie": 3,
        "long": 1,
    }
    assert {row.doc_id for row in rated_rows if row.perplexity is None} == {None, 22}
    for lang in ("xa", None):
        lang_rows = [row for row in rated_rows if row.lang == lang and row.perplexity]
        assert {row.threshold for row in lang_rows} == {
            sorted(row.perplexity for row in lang_rows)[6]
        }


def test_rejects_repetitive_texts(spark, model):
    # The repetitive texts are synthetic test data.
    repetitive = ["kaki " * 200, generate_text(20, 1) + "\nMono" * 50 + " rari" * 50]
    repetitive += ["kaki mono " * 100, f"{generate_text(6, 4)}.\n" * 30]
    clean = [
        generate_text(50, 2),
        "kaki",
        "kaki kaki",
        f"{generate_text(20, 3)} no no no",
        "ka kaki kakiku kiku",
    ]
    rated_df = rate_quality(documents(spark, repetitive + clean), model, quantile=1)
    assert collect_rows(rated_df.select("doc_id", "keep")) == [
        (n, n >= len(repetitive)) for n in range(9)
    ]


def test_empty_tables(spark, model):
    assert rate_quality(documents(spark, []), model).isEmpty()
    empty_model = train_ngram_model(documents(spark, []), order=2)
    assert rate_quality(
        documents(spark, ["a"]), empty_model
    ).first().perplexity == pytest.approx(255)


def test_rejects_sample_documents_labelled_low_quality(spark, sample_dir):
    keep_by_id = dict(
        collect_rows(
            queries.perplexity_ratings(spark, sample_dir).select("doc_id", "keep")
        )
    )
    labels = corpora.read_table_rows(sample_dir, "labels")
    assert len(keep_by_id) == len(corpora.read_table_rows(sample_dir, "documents"))
    assert (
        np.mean([keep_by_id[row["doc_id"]] for row in labels if row["quality"] == 0])
        < 0.35
    )
    # Toxic documents are excluded from training, so the high-quality ones form a held-out set.
    assert (
        np.mean(
            [keep_by_id[r["doc_id"]] for r in labels if r["quality"] and r["toxic"]]
        )
        > 0.95
    )
