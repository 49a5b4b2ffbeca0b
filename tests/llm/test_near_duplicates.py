"""Test near-duplicate clustering against exact all-pairs weighted Jaccard similarity."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import regex

from gridloom.llm import blocks, near_duplicates, queries
from gridloom.llm.buffers import splitmix64
from gridloom.llm.near_duplicates import (
    MinHashConfig,
    drop_near_duplicates,
    duplicate_classes,
)
from gridloom.llm.weighted_minhash import WeightedSampler
from tests.frames import collect_rows
from tests.llm import corpora
from tests.llm.corpora import (
    documents,
    replace_words,
    make_table_df,
    generate_text,
    words,
)


def term_frequencies(text: str) -> Counter:
    tokens = regex.findall(r"[\p{L}\p{N}\p{M}]+", text.lower())
    return Counter(
        tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
    )


def all_pairs_classes(texts: dict[int, str | None]) -> list[tuple[int, int]]:
    id_by_text = {
        text or "": doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    counts = {doc_id: term_frequencies(text) for text, doc_id in id_by_text.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in counts.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)

    totals, intersections = Counter(), Counter()
    for shingle, doc_ids in inverted_index.items():
        idf = 1 + math.log(len(id_by_text) / len(doc_ids), len(id_by_text))
        totals.update({doc_id: idf * counts[doc_id][shingle] for doc_id in doc_ids})
        for a, b in combinations(doc_ids, 2):
            intersections[a, b] += idf * min(counts[a][shingle], counts[b][shingle])

    classes = {doc_id: {doc_id} for doc_id in counts}
    for (a, b), intersection in intersections.items():
        if intersection / (totals[a] + totals[b] - intersection) >= 0.8 - 1e-9:
            classes.update(dict.fromkeys(merged := classes[a] | classes[b], merged))
    return sorted(
        (doc_id, min(classes[id_by_text[text or ""]])) for doc_id, text in texts.items()
    )


def test_clusters_near_threshold_match_brute_force_across_tiles(
    spark, nothing_is_small
):
    rng, texts = random.Random(0), []
    for cluster, size in enumerate([120, 20, 8, 3, 2, 2]):
        base = words(150, cluster)
        for member in range(size):
            parent = rng.choice(
                [base, *(text.split() for text in texts[-member:] if member)]
            )
            texts.append(
                replace_words(
                    parent, rng.sample(range(150), rng.randint(1, 5)), f"m{member}"
                )
            )
    texts += ["la " * 100, "la " * 110, "la " * 200]
    expected = all_pairs_classes(dict(enumerate(texts)))
    assert 20 < len({class_id for _, class_id in expected}) < 120
    classes_df = duplicate_classes(
        documents(spark, texts), MinHashConfig(tile_shingles=6000)
    )
    assert collect_rows(classes_df) == expected


def test_splitting_large_partitions_into_bounded_blocks_preserves_classes(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "_BLOCK_ROWS", 3)
    texts = [
        replace_words(words(120, n % 12), range(n, 120, 70), f"m{n}") for n in range(72)
    ]
    docs = documents(spark, texts)
    block_rows = blocks.with_partition_blocks(
        docs.repartition(2, "text"), 2, "node"
    ).collect()
    assert max(Counter(row.block for row in block_rows).values()) == 3
    expected = all_pairs_classes(dict(enumerate(texts)))
    assert 12 < len({class_id for _, class_id in expected}) < 72
    assert collect_rows(duplicate_classes(docs)) == expected


def test_templated_texts_just_below_threshold_skip_pairwise_comparison(
    spark, monkeypatch
):
    candidate_counts = []
    original_cross_tiles = near_duplicates._cross_tiles

    def cross_tiles_spy(members, config):
        tiles = original_cross_tiles(members, config)
        candidate_counts.append(
            tiles.filter("side = 0").select("node").distinct().count()
        )
        return tiles

    monkeypatch.setattr(near_duplicates, "_cross_tiles", cross_tiles_spy)
    texts = [f"{generate_text(150, 0)} {generate_text(11, n)}" for n in range(1, 150)]
    texts.append(f"{texts[70]} more")
    actual = collect_rows(duplicate_classes(documents(spark, texts)))
    assert (
        actual
        == all_pairs_classes(dict(enumerate(texts)))
        == list(enumerate([*range(149), 70]))
    )
    assert candidate_counts[0] <= 2


def test_sample_documents_match_brute_force(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in corpora.read_table_rows(sample_dir, "documents")
    }
    assert collect_rows(
        queries.near_duplicate_classes(spark, sample_dir)
    ) == all_pairs_classes(texts)


def test_handles_edge_case_rows(spark):
    long_doc = words(300_000, 1)
    texts = [None, "", "!", "?", "Two words", "two, WORDS…", "two", " ".join(long_doc)]
    texts += [
        replace_words(long_doc, range(0, 300_000, 200)),
        replace_words(long_doc, range(200_000, 300_000)),
    ]
    docs = documents(spark, texts)
    null_id_df = make_table_df(
        spark, "documents", [(None, t, None, None, None) for t in ("two", "x")]
    )
    docs = corpora.with_clashing_columns(
        docs.union(docs.filter("doc_id = 4")).union(null_id_df)
    )

    expected_non_null = sorted([*enumerate([0, 0, 2, 3, 4, 4, 6, 7, 7, 9]), (4, 4)])
    expected = [(None, None), (None, 6), *expected_non_null]
    assert collect_rows(duplicate_classes(docs)) == expected
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [doc_id for doc_id, *_ in collect_rows(deduplicated_df)] == [
        None,
        0,
        2,
        3,
        4,
        6,
        7,
        9,
    ]


def test_detects_near_duplicates_in_cjk_text(spark):
    # The Chinese text is synthetic, generated from random characters.
    rng = random.Random(0)
    clauses = (
        "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(25)) for _ in range(20)
    )
    text = "，".join(clauses)
    texts = [text, f"{text[:250]}龙{text[251:]}", text[::-1]]
    assert collect_rows(duplicate_classes(documents(spark, texts))) == [
        (0, 0),
        (1, 0),
        (2, 2),
    ]


@pytest.mark.parametrize(
    "texts", [[], [None], [generate_text(9, 0)]], ids=["none", "null", "one"]
)
def test_handles_empty_and_single_row_tables(spark, texts):
    assert collect_rows(duplicate_classes(documents(spark, texts))) == [(0, 0)] * len(
        texts
    )


def test_minhash_collision_rate_matches_weighted_jaccard_similarity():
    rng = np.random.default_rng(0)
    shingles = splitmix64(np.arange(600, dtype=np.uint64))
    sampler = WeightedSampler(200, 10, seed=0)
    weights_a = rng.uniform(1, 6, 600)
    for weights_b in (weights_a * 1.25, weights_a * 3, rng.uniform(1, 6, 600)):
        collisions = sampler.samples(shingles, weights_a) == sampler.samples(
            shingles, weights_b
        )
        similarity = (
            np.minimum(weights_a, weights_b).sum()
            / np.maximum(weights_a, weights_b).sum()
        )
        assert collisions.mean() == pytest.approx(similarity, abs=0.035)
