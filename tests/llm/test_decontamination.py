"""Test benchmark overlap detection against a brute-force comparison of every alignment."""

import random

import pytest
import regex

from gridloom.llm import queries
from gridloom.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from tests.frames import collect_rows
from tests.llm import corpora
from tests.llm.corpora import (
    documents,
    replace_words,
    make_table_df,
    generate_text,
    words,
)


def split(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower())


def brute_force_overlaps(texts: list[str], items: list[str]) -> list[tuple]:
    overlaps = []
    for doc_id, doc_tokens in enumerate(map(split, texts)):
        for item_id, item_tokens in enumerate(map(split, items)):
            for shift in range(-len(item_tokens), len(doc_tokens)):
                span = range(
                    max(shift, 0), min(len(doc_tokens), len(item_tokens) + shift)
                )
                matches = {i for i in span if doc_tokens[i] == item_tokens[i - shift]}
                width = min(len(item_tokens), 13)
                min_matches = width - 2 * width // 13
                windows = (range(i, i + width) for i in span if i + width <= span.stop)
                if hits := [
                    window
                    for window in windows
                    if len(matches & {*window}) >= min_matches
                ]:
                    start, end = hits[0].start, hits[-1].stop
                    overlaps.append(
                        (
                            doc_id,
                            item_id,
                            start,
                            end,
                            len(matches & {*range(start, end)}),
                        )
                    )
    return sorted(set(overlaps))


def test_overlaps_match_brute_force(spark, nothing_is_small):
    rng = random.Random(1)
    items = [generate_text(rng.randint(13, 40), seed) for seed in range(6)] + [
        "la " * 20
    ]
    texts = ["la " * 30]
    for seed in range(100, 180):
        passage = rng.choice(items).split()[rng.randint(0, 6) :]
        perturbed = replace_words(
            passage, rng.choices(range(len(passage)), k=rng.randint(0, 8))
        )
        prefix = generate_text(rng.randint(0, 9), seed)
        suffix = generate_text(rng.randint(0, 9), -seed)
        texts.append(f"{prefix} {perturbed} {suffix}")
    overlaps_df = find_overlaps(
        documents(spark, texts), make_table_df(spark, "benchmark", enumerate(items))
    )
    expected = brute_force_overlaps(texts, items)
    assert 20 < len({doc_id for doc_id, *_ in expected}) < 75
    assert collect_rows(overlaps_df) == expected


def test_short_items_match_within_length_based_mismatch_limit(spark):
    items = [generate_text(length, length) for length in range(1, 14)]
    substitutions = [[], *([i] for i in range(13)), [0, 3]]
    texts = [
        f"so {replace_words(item.split(), positions)} on"
        for item in items
        for positions in substitutions
    ]
    overlaps_df = find_overlaps(
        documents(spark, texts), make_table_df(spark, "benchmark", enumerate(items))
    )
    expected = brute_force_overlaps(texts, items)
    assert {(item_id + 1, matched) for _, item_id, _, _, matched in expected} == {
        *((length, length) for length in range(1, 14)),
        *((length, length - 1) for length in range(7, 14)),
        (13, 11),
    }
    assert collect_rows(overlaps_df) == expected


def test_handles_edge_case_rows(spark):
    item, short_item = words(13, 1), words(8, 2)
    benchmark = [(1, " ".join(item))] * 2 + [
        (None, " ".join(short_item)),
        (3, None),
        (4, "ka ki ku"),
    ]
    flag_by_text = {
        None: False,
        "": False,
        "ka ki": False,
        ",\n".join(item).upper(): True,
        replace_words(item, [0, 6]): True,
        replace_words(item, [0, 6, 12]): False,
        f"so {' '.join(short_item)}!": True,
        replace_words(short_item, [0, 7]): False,
        f"{generate_text(100_000, 3)} {' '.join(item)}": True,
    }
    docs = documents(spark, flag_by_text)
    null_row_df = make_table_df(spark, "documents", [[None] * 5])
    docs = docs.union(docs.filter("doc_id IN (2, 3)")).union(null_row_df)
    docs = corpora.with_clashing_columns(docs)
    benchmark = make_table_df(spark, "benchmark", benchmark)

    flags = collect_rows(
        flag_contamination(docs, benchmark).select("doc_id", "contaminated")
    )
    assert flags == [
        (None, False),
        *sorted([*enumerate(flag_by_text.values()), (2, False), (3, True)]),
    ]
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert collect_rows(clean_df) == collect_rows(
        docs.filter("doc_id IS NULL OR doc_id IN (0, 1, 2, 5, 7)")
    )


def test_rows_with_null_or_duplicate_ids_are_flagged_independently(spark):
    item = generate_text(20, 1)
    clean_text = generate_text(20, 2)
    rows = [
        (doc_id, text, None, None, None)
        for doc_id in (None, 7)
        for text in (item, clean_text)
    ]
    docs = make_table_df(spark, "documents", rows)
    benchmark = make_table_df(spark, "benchmark", [(0, item)])
    expected_flags = [(None, False, 0), (None, True, 20), (7, False, 0), (7, True, 20)]
    assert collect_rows(flag_contamination(docs, benchmark)) == expected_flags
    clean_df = drop_contaminated(docs, benchmark).select("doc_id", "text")
    assert collect_rows(clean_df) == [(None, clean_text), (7, clean_text)]


def test_finds_overlaps_in_cjk_text(spark):
    # These sentences are synthetic test data.
    chinese = "小明每天早上骑自行车去河边的学校上课"
    japanese = "ねこはまいあさテラスでミルクをのみます"
    texts = [
        f"abc据说{chinese}呢",
        chinese.replace("河", "海"),
        f"うちの{japanese}よ",
        chinese[::-1],
    ]
    benchmark = make_table_df(spark, "benchmark", enumerate([chinese, japanese]))
    overlaps_df = find_overlaps(documents(spark, texts), benchmark)
    assert collect_rows(overlaps_df) == [
        (0, 0, 3, 21, 18),
        (1, 0, 0, 18, 17),
        (2, 1, 3, 22, 19),
    ]


def test_min_words_excludes_short_items(spark):
    texts = ["Yes", "What is the capital of Australia"]
    docs = documents(spark, texts)
    benchmark = make_table_df(spark, "benchmark", enumerate(texts))
    flags_df = flag_contamination(docs, benchmark, OverlapRule(min_words=3))
    assert collect_rows(flags_df) == [(0, False, 0), (1, True, 6)]


def test_handles_empty_tables(spark):
    empty_df, one_item_df = (
        make_table_df(spark, "benchmark", rows)
        for rows in ([], [(0, generate_text(20, 0))])
    )
    assert collect_rows(flag_contamination(documents(spark, ["a"]), empty_df)) == [
        (0, False, 0)
    ]
    assert flag_contamination(documents(spark, []), one_item_df).isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(masks=("1111111",))


def test_flags_sample_documents_containing_a_full_item(spark, sample_dir):
    items = [
        " ".join(split(row["text"]))
        for row in corpora.read_table_rows(sample_dir, "benchmark")
    ]
    rows = corpora.read_table_rows(sample_dir, "documents")
    texts = {row["doc_id"]: " ".join(split(row["text"])) for row in rows}
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    flags_df = queries.benchmark_contamination(spark, sample_dir)
    assert any(expected.values())
    assert dict(collect_rows(flags_df.select("doc_id", "contaminated"))) == expected
