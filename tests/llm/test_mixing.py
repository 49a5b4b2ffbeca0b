"""Test source mixing against a reference implementation that allocates blocks sequentially."""

import heapq
import re
from collections import Counter

import pytest

from gridloom import settings
from gridloom.llm import queries
from gridloom.llm.mixing import MixConfig, mix_documents, plan_mix
from gridloom.plans import workspace
from tests.frames import physical_plan, collect_rows
from tests.llm import corpora
from tests.llm.corpora import documents, make_table_df, generate_text

SOURCES = ["a"] * 3 + ["B"] * 40 + ["é"] * 9 + ["\U0001f600", "￿"] * 6 + [None] * 15
ROWS = [
    (n, generate_text(5 + n * 7 % 31, n), None, source, 0)
    for n, source in enumerate(SOURCES)
]


def count_words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def expected_targets(rows: list[tuple]) -> tuple[Counter, dict]:
    """Return each source's size and target, iteratively redistributing any excess over the cap."""
    sizes = Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += count_words(text)
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights, targets = {name: (5, 2, 1)[n % 3] for n, name in enumerate(names)}, {}
    while True:
        scale = (sizes.total() - sum(targets.values())) / sum(weights.values())
        over_cap = [
            name for name, weight in weights.items() if weight * scale > 3 * sizes[name]
        ]
        if not over_cap:
            targets |= {name: weight * scale for name, weight in weights.items()}
            return sizes, {name: targets[name] for name in names}
        for name in over_cap:
            targets[name] = 3 * sizes[name]
            del weights[name]


def expected_quotas(targets: dict, n_blocks: int, n_shards: int) -> Counter:
    """Return block counts per source and shard, using Sainte-Lague (highest quotient) allocation."""
    queue = sorted(
        (-target, rank, 0, name) for rank, (name, target) in enumerate(targets.items())
    )
    quotas = Counter()
    for shard in range(n_shards):
        for _ in range(
            shard * n_blocks // n_shards, (shard + 1) * n_blocks // n_shards
        ):
            _, rank, n_allocated, name = queue[0]
            heapq.heapreplace(
                queue,
                (-targets[name] / (2 * n_allocated + 3), rank, n_allocated + 1, name),
            )
            quotas[name, shard] += 1
    return quotas


def test_quotas_match_sainte_lague_and_blocks_are_filled(spark, nothing_is_small):
    config = MixConfig((5, 2, 1), block_words=8, min_blocks=1, n_shards=5)
    mix = plan_mix(make_table_df(spark, "documents", ROWS), config)
    sizes, targets = expected_targets(ROWS)
    quotas = expected_quotas(targets, round(sizes.total() / 8), 5)
    assert {
        (r.source, r.shard): r.n_blocks for r in mix.quotas.collect() if r.n_blocks
    } == quotas

    words_by_block = Counter()
    words_by_doc = Counter()
    for piece in mix.pieces().collect():
        assert 0 <= piece.start < piece.stop <= count_words(ROWS[piece.doc_id][1])
        for position in range(
            piece.position, piece.position + piece.stop - piece.start
        ):
            words_by_block[SOURCES[piece.doc_id], piece.shard, position // 8] += 1
        words_by_doc[piece.doc_id] += piece.stop - piece.start
    assert Counter(block[:2] for block in words_by_block) == quotas
    assert all(
        n == min(8, 3 * sizes[name] - 8 * block)
        for (name, _, block), n in words_by_block.items()
    )
    assert {
        row.doc_id: row.taken for row in mix.documents.collect() if row.taken
    } == words_by_doc


@pytest.mark.parametrize(("n_small", "size", "n_large"), [(100, 20, 200), (12, 15, 0)])
def test_small_sources_are_within_tolerance_of_target(spark, n_small, size, n_large):
    rows = [(n, generate_text(size, n), None, f"small {n}", 0) for n in range(n_small)]
    rows += [
        (-n, generate_text(300, n), None, f"large {n % 3}", 0)
        for n in range(1, n_large + 1)
    ]
    words_by_source, (_, targets) = Counter(), expected_targets(rows)
    sources = {doc_id: source for doc_id, _, _, source, _ in rows}
    for row in plan_mix(
        make_table_df(spark, "documents", rows), queries.RECIPE
    ).documents.collect():
        words_by_source[sources[row.doc_id]] += row.taken
    assert words_by_source == pytest.approx(targets, rel=0.03, abs=1)


def test_many_sources_are_apportioned_without_single_partition_shuffle(
    spark, monkeypatch
):
    plans = []
    original_as_computed = workspace.as_computed

    def as_computed_spy(df):
        if df.sparkSession is spark:
            plans.append(physical_plan(df))
        return original_as_computed(df)

    monkeypatch.setattr(workspace, "as_computed", as_computed_spy)
    rows = [(n, "w " * (1 + 20_000 // n), None, f"host {n}", 0) for n in range(1, 3001)]
    config = MixConfig((5, 2, 1), block_words=2, min_blocks=1, n_shards=3)
    with settings.overriding(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        mix = plan_mix(make_table_df(spark, "documents", rows), config)
    sizes, targets = expected_targets(rows)
    quotas = expected_quotas(targets, round(sizes.total() / 2), 3)
    assert {
        (r.source, r.shard): r.n_blocks for r in mix.quotas.collect() if r.n_blocks
    } == quotas
    window_keys = re.findall(r"windowspecdefinition\((\w+)", "".join(plans))
    assert set(window_keys) == {"source_key"} and "SinglePartition" not in "".join(
        plans
    )


def test_oversized_mix_samples_every_weighted_source_up_to_epoch_cap(spark):
    mix = plan_mix(
        make_table_df(spark, "documents", ROWS),
        MixConfig({"a": 0.1, "é": 0.7}, share=50),
    )
    for row in mix.documents.collect():
        epochs = 3 * (SOURCES[row.doc_id] in ("a", "é"))
        assert row.target == epochs * row.source_size
        assert epochs * row.size - mix.block_words <= row.taken <= epochs * row.size


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = make_table_df(spark, "documents", ROWS)
    samples = [
        collect_rows(
            mix_documents(
                df, MixConfig({"B": 1, None: 1}, share=0.3, block_words=4, seed=seed)
            )
        )
        for df, seed in ((docs, 0), (docs.repartition(3), 0), (docs, 1))
    ]
    assert samples[0] == samples[1] != samples[2]
    assert {row[3] for row in samples[0]} == {"B", None}


def test_handles_edge_case_rows(spark):
    rows = [(0, "a b\tc", None, "a", 0)] * 2 + [(None, "d e f", None, "a", None)]
    rows += [
        (1, None, None, "a", 0),
        (2, " ", None, "b", 0),
        (3, generate_text(200_000, 1), None, None, 0),
    ]
    docs = corpora.with_clashing_columns(make_table_df(spark, "documents", rows))
    mixed_df = mix_documents(docs, MixConfig((5, 2, 1), block_words=1))
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == {0: 6, None: 3, 3: 1}


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no words"])
def test_handles_empty_corpus(spark, texts):
    planned_df = plan_mix(documents(spark, texts), MixConfig((1,))).documents
    assert collect_rows(planned_df.select("size", "target", "taken")) == [
        (0, 0.0, 0)
    ] * len(texts)


def test_sample_documents_match_expected_targets(spark, sample_dir):
    rows = {
        row["doc_id"]: (*row.values(),)
        for row in corpora.read_table_rows(sample_dir, "documents")
    }
    (sizes, targets), words_by_source = expected_targets(list(rows.values())), Counter()
    mixed_rows = queries.source_mix(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in mixed_rows) == sorted(rows)
    for row in mixed_rows:
        _, text, _, source, _ = rows[row.doc_id]
        assert (row.size, row.source_size) == (count_words(text), sizes[source])
        assert row.target == pytest.approx(targets[source])
        assert 0 <= row.taken <= 3 * row.size
        words_by_source[source] += row.taken
    assert words_by_source == pytest.approx(targets, abs=queries.RECIPE.block_words)
