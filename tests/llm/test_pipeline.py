"""End-to-end tests of the corpus pipeline on documents with known expected outcomes."""

from collections import Counter

import pytest

import corpus_pipeline
from gridloom.plans.workspace import materialize
from tests.llm import corpora
from tests.llm.corpora import (
    documents,
    replace_words,
    make_table_df,
    generate_text,
    words,
)

PASSAGE = generate_text(20, 1000)
LANGUAGES = ["xa", "xb"] * 30
CLEAN_DOCS = [
    (n, generate_text(200, n, lang), lang, "abc"[n % 3], 0)
    for n, lang in enumerate(LANGUAGES)
]
VALID_EDGE_CASE_DOCS = [
    (60, generate_text(200, 60), None, None, None),
    (61, generate_text(20_000, 61), "xa", "b", 0),
]
NO_LANGUAGE_DOCS = [
    (70, None, "xa", "a", 0),
    (71, "", "xa", "a", 0),
    (72, "1 2 3", None, None, None),
]
# The garbled text is synthetic test data.
NO_LANGUAGE_DOCS += [
    (73, generate_text(50, 0, "xc"), None, "a", 0),
    (74, "qxz vwj " * 9, "xa", "a", 0),
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[2],
    (80, *CLEAN_DOCS[0][1:]),
    (81, replace_words(words(200, 4), [50]), "xa", "c", 0),
]
CONTAMINATED_DOCS = [
    (90, f"{generate_text(99, 90)} {replace_words(PASSAGE.split(), [9])}", "xa", "a", 0)
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    rows = (
        CLEAN_DOCS
        + VALID_EDGE_CASE_DOCS
        + NO_LANGUAGE_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
    )
    make_table_df(spark, "documents", rows).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    make_table_df(spark, "benchmark", [(0, PASSAGE)]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return corpus_dir


def with_shard_columns(columns: list[str]) -> list[str]:
    return [
        *(name for name in columns if name not in ("shard", "slot")),
        "shard",
        "slot",
    ]


def test_each_stage_filters_expected_rows_and_preserves_columns(spark, data_dir):
    docs_df = corpora.with_clashing_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    columns, id_counts = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        id_counts[name] = Counter(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )
        assert docs_df.columns == (
            columns if name != "sharding" else with_shard_columns(columns)
        )

    assert id_counts["language_id"] == Counter([*range(62), 2, 80, 81, 90])
    assert id_counts["near_dedup"] == Counter([*range(62), 90])
    assert id_counts["decontamination"] == Counter(range(62))
    assert {id_counts["mixing"][n] for n in range(0, 60, 3)} == {3}
    assert id_counts["sharding"] == id_counts["mixing"]
    assert (
        docs_df.select("shard", "slot").distinct().count()
        == id_counts["mixing"].total()
    )

    full_run_df = corpus_pipeline.run(spark, data_dir).select("doc_id", "shard", "slot")
    assert sorted(full_run_df.collect()) == sorted(
        docs_df.select("doc_id", "shard", "slot").collect()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_null_empty_long_and_duplicate_rows(
    spark, data_dir, name, stage
):
    texts = [None, "", generate_text(100_000, 0), generate_text(30, 1)]
    rows = [(n, text, "xa", None, None) for n, text in enumerate(texts)]
    docs_df = make_table_df(
        spark,
        "documents",
        [*rows, rows[3], (None, generate_text(30, 2), None, None, None)],
    )
    expected = {"language_id": [2, 3, 3], "near_dedup": [0, 2, 3], "mixing": [2, 3, 3]}
    id_counts = Counter(
        row.doc_id for row in stage(spark, docs_df, data_dir).select("doc_id").collect()
    )
    assert id_counts == Counter([None, *expected.get(name, [0, 1, 2, 3, 3])])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_empty_input(spark, data_dir, name, stage):
    assert stage(spark, documents(spark, []), data_dir).isEmpty()
