"""Test language identification, including accuracy on held-out documents."""

import random
import re
import zlib
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from gridloom.llm import byte_network, queries
from gridloom.llm.language import (
    LanguageModel,
    identify_language,
    filter_by_language,
    train_language_model,
)
from tests.frames import collect_rows
from tests.llm import corpora
from tests.llm.corpora import SYLLABLES, documents, make_table_df, generate_text

LABELLED_DOCS = [
    (n, generate_text(40, n, lang), lang, None, None)
    for lang in SYLLABLES
    for n in range(30)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (0, None, "xd", None, 0),
        (1, "123", "xe", None, 0),
        (2, "ka", None, None, 0),
    ]
    return train_language_model(
        make_table_df(spark, "documents", LABELLED_DOCS + invalid_rows), steps=200
    )


def test_held_out_accuracy_on_sample_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in corpora.read_table_rows(sample_dir, "documents")
    }
    rows = queries.predicted_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    results = []
    for subdir in ("true", "false"):
        rows = [
            (
                n,
                text,
                "xz" if subdir == "false" and zlib.crc32(b"%d" % n) % 4 == 2 else lang,
                "",
                0,
            )
            for n, (_, text, lang, *_) in enumerate(LABELLED_DOCS)
        ]
        make_table_df(spark, "documents", rows).write.parquet(
            f"{tmp_path}/{subdir}/documents.parquet"
        )
        results.append(
            collect_rows(queries.predicted_languages(spark, f"{tmp_path}/{subdir}"))
        )
    assert results[0] == results[1]


def test_handles_edge_case_rows(spark, model):
    lang_by_text = {
        None: "und",
        "": "und",
        "12 ... — \U0001f600": "und",
        "ЖИ": "xc",
        "1234567890 " * 500 + generate_text(5, 1, "xb"): "xb",
        generate_text(2_000, 2, "xa") + " " + generate_text(400_000, 3, "xb"): "xb",
    }
    docs = corpora.with_clashing_columns(documents(spark, lang_by_text))
    predictions_df = identify_language(docs.union(docs), model)
    assert model.languages == ("xa", "xb", "xc")
    assert sorted(predictions_df.columns) == sorted(docs.columns)
    assert collect_rows(predictions_df.select("doc_id", "lang_pred")) == sorted(
        [*enumerate(lang_by_text.values())] * 2
    )
    assert {
        row.score for row in predictions_df.filter("lang_pred = 'und'").collect()
    } == {0.0}
    assert collect_rows(filter_by_language(docs, model)) == collect_rows(
        docs.filter("doc_id >= 3")
    )
    assert collect_rows(filter_by_language(docs, model, ("xc",)).select("doc_id")) == [
        (3,)
    ]


def reference_prediction(model: LanguageModel, text: str) -> tuple[str, float]:
    data = text.lower().encode()
    network = model.network
    totals = 0
    for start in range(0, max(len(data) - 4, 1), 60):
        window, features = data[start : start + 64].ljust(64, b"\xff"), []
        for tables, filter_idx in product(
            network.filters, range(byte_network.FILTERS_PER_WIDTH)
        ):
            ngrams = (window[i : i + len(tables)] for i in range(65 - len(tables)))
            activations = (
                sum(t[byte, filter_idx] for t, byte in zip(tables, ngram))
                for ngram in ngrams
            )
            features.append(max(0, *activations))
        exp_logits = np.exp(np.dot(features, network.output) + network.bias)
        totals += (
            exp_logits / exp_logits.sum() * len(re.findall(rb"[a-z\x80-\xfe]", window))
        )
    return model.languages[totals.argmax()], totals.max() / totals.sum()


def test_predictions_match_reference_implementation(spark, model):
    texts = [
        "K",
        "ka 12345 bör да",
        *(f"{generate_text(n, n)} {generate_text(12, n, 'xb')}!" for n in (3, 18, 40)),
    ]
    predictions = (
        identify_language(documents(spark, texts), model).orderBy("doc_id").collect()
    )
    for row, (language, score) in zip(
        predictions, (reference_prediction(model, text) for text in texts)
    ):
        assert (row.lang_pred, row.score) == (language, pytest.approx(score, rel=1e-4))


def test_ties_are_broken_alphabetically(spark, model):
    uniform_network = replace(
        model.network, output=0 * model.network.output, bias=0 * model.network.bias
    )
    row = identify_language(
        documents(spark, ["да"]), replace(model, network=uniform_network)
    ).first()
    assert (row.lang_pred, row.score) == ("xa", pytest.approx(1 / 3))


@pytest.mark.parametrize("known", [["xa"], ["xa", "xb"]], ids="+".join)
def test_filter_drops_unknown_languages_and_keeps_short_texts(spark, known):
    train_df = make_table_df(
        spark, "documents", [row for row in LABELLED_DOCS if row[2] in known]
    )
    # The unknown-language and gibberish texts are synthetic test data.
    consonants = "".join(random.Random(0).choices("bcdfghjklmnpqrstvwxz  ", k=200))
    unknown_texts = [
        "هذا نص عربي قصير للاختبار",
        "小明每天早上骑车去学校",
        consonants,
        "A" * 99,
    ]
    unknown_texts += [
        generate_text(30, 0, language)
        for language in SYLLABLES
        if language not in known
    ]
    known_texts = [
        generate_text(count, 99, language)
        for language in known
        for count in (1, 2, 5, 500)
    ]
    docs = documents(spark, [*unknown_texts, *known_texts, " ".join(known_texts)])
    filtered_df = filter_by_language(docs, train_language_model(train_df, steps=100))
    assert collect_rows(filtered_df) == collect_rows(
        docs.filter(f"doc_id >= {len(unknown_texts)}")
    )


def test_training_windows_are_sampled_across_entire_long_text(spark):
    parts = [generate_text(3000, 0, language) for language in SYLLABLES]
    model = train_language_model(documents(spark, [" ".join(parts)]), steps=50)
    eval_df = documents(
        spark, [generate_text(50, 1, language) for language in SYLLABLES]
    )
    assert all(row.fit > 0.95 for row in identify_language(eval_df, model).collect())


def test_handles_empty_tables(spark, model):
    assert identify_language(documents(spark, []), model).isEmpty()
    empty_model = train_language_model(documents(spark, []))
    assert (
        identify_language(documents(spark, ["ka"]), empty_model).first().lang_pred
        == "und"
    )
    assert filter_by_language(documents(spark, ["ka"]), empty_model).isEmpty()


def test_sliding_windows_cover_every_byte():
    lengths = [0, 1, 63, 64, 65, 124, 125, 200]
    data = np.concatenate([np.arange(length, dtype=np.uint8) for length in lengths])
    windows, offsets = byte_network.sliding_windows(data, np.cumsum([0, *lengths]))
    for length, doc_windows in zip(lengths, np.split(windows, offsets[1:-1])):
        assert set(doc_windows.ravel().tolist()) - {byte_network.PADDING_BYTE} == set(
            range(length)
        )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [
        (width, 256, byte_network.FILTERS_PER_WIDTH)
        for width in byte_network.FILTER_WIDTHS
    ]
    output = rng.normal(0, 0.1, (len(shapes) * byte_network.FILTERS_PER_WIDTH, 3))
    network = byte_network.ByteNetwork(
        [rng.normal(size=s) for s in shapes], output, np.zeros(3)
    )
    windows = rng.integers(256, size=(6, byte_network.WINDOW_BYTES))
    classes = np.arange(6) % 3

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(6), classes]).mean()

    for parameter, gradient in zip(
        network.parameters, network.gradients(windows, classes)
    ):
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        base_loss = compute_loss()
        parameter += step
        assert compute_loss() - base_loss == pytest.approx(
            (step * gradient).sum(), rel=0.03
        )
        parameter -= step
