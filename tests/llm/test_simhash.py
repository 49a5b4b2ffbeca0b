"""Test SimHash clustering against reference fingerprints and brute-force Hamming distances."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from gridloom.llm import bk_tree, queries, simhash
from gridloom.llm.simhash import SimHashConfig, compute_fingerprints, link_fingerprints
from gridloom.llm.tables import store_with_count
from gridloom.plans.workspace import create_local_frame
from tests.frames import collect_rows, sorted_rows
from tests.llm import corpora

FINGERPRINT_SCHEMA = "doc_id bigint, fingerprint bigint"


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    bits = ["01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)]
    return int("".join(bits) or "0", 2)


def reference_components(
    fingerprints: dict[int, int], radius: int = 3
) -> dict[int, int]:
    component_by_id = {}
    for root_id in sorted(fingerprints):
        queue = [] if root_id in component_by_id else [root_id]
        component_by_id.setdefault(root_id, root_id)
        for doc_id in queue:
            for other_id in fingerprints.keys() - component_by_id.keys():
                if (
                    fingerprints[doc_id] ^ fingerprints[other_id]
                ).bit_count() <= radius:
                    component_by_id[other_id] = root_id
                    queue.append(other_id)
    return component_by_id


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def make_near_duplicates(count: int, seed: int, n_variable_bits: int) -> list[int]:
    rng = random.Random(seed)
    base_fingerprint = rng.getrandbits(64)
    variable_mask = sum(1 << bit for bit in rng.sample(range(64), n_variable_bits))
    return [
        base_fingerprint ^ rng.getrandbits(64) & variable_mask for _ in range(count)
    ]


@given(st.integers(0, 99), st.integers(1, 64), st.integers(0, 63))
def test_bk_tree_search_matches_brute_force(seed, n_variable_bits, radius):
    values = np.unique(
        np.array(
            [0, 2**64 - 1, *make_near_duplicates(80, seed, n_variable_bits)], np.uint64
        )
    )
    tree = bk_tree.build_tree(values)
    assert sorted(tree["fingerprint"]) == list(values)
    probes, nodes, _ = bk_tree.search(tree, values, radius)
    within_radius = np.bitwise_count(values[:, None] ^ tree["fingerprint"]) <= radius
    assert sorted(zip(probes, nodes)) == list(zip(*np.nonzero(within_radius)))


def test_bk_tree_search_prunes_most_nodes():
    values = np.array(make_near_duplicates(1000, 0, 64), np.uint64)
    assert bk_tree.search(bk_tree.build_tree(values), values, 3)[2] < 0.15 * 1000**2


@pytest.mark.parametrize(
    "n_shards, n_masks", [(1, 4), (2**16, 4), (2**24, 10), (2**30, 20)]
)
def test_masks_widen_with_shard_count_without_false_negatives(n_shards, n_masks):
    masks = [mask % 2**64 for mask in simhash._agreement_masks(n_shards, 3)]
    assert len(masks) == n_masks
    assert all(2 ** mask.bit_count() >= n_shards for mask in masks)
    for flipped_bits in combinations([1 << bit for bit in range(64)], 3):
        assert any(mask & sum(flipped_bits) == 0 for mask in masks)


def test_sample_documents_match_reference(spark, sample_dir):
    rows = corpora.read_table_rows(sample_dir, "documents")
    fingerprints = {row["doc_id"]: reference_fingerprint(row["text"]) for row in rows}
    expected = [
        (n, f"{fingerprints[n]:016x}", root_id)
        for n, root_id in reference_components(fingerprints).items()
    ]
    assert collect_rows(queries.fingerprint_components(spark, sample_dir)) == sorted(
        expected
    )


@pytest.mark.parametrize("radius", [0, 3])
def test_components_match_reference_with_skewed_shards_and_long_chains(
    spark, nothing_is_small, radius
):
    chain = [2**length - 1 for length in range(0, 65, 3)]
    values = [
        *make_near_duplicates(500, 1, 20),
        *make_near_duplicates(100, 2, 7),
        *make_near_duplicates(200, 3, 64),
        *chain,
    ]
    fingerprints = dict(enumerate(random.Random(0).sample(values, len(values))))
    fingerprints_df = create_local_frame(
        spark,
        [(doc_id, to_signed_int64(bits)) for doc_id, bits in fingerprints.items()],
        FINGERPRINT_SCHEMA,
    )
    components_df = link_fingerprints(
        fingerprints_df, SimHashConfig(radius=radius, tree_nodes=4)
    )
    assert dict(components_df.drop("fingerprint").collect()) == reference_components(
        fingerprints, radius
    )


def test_dense_near_duplicate_cluster_has_bounded_tree_size_and_edge_count(spark):
    config = SimHashConfig(tree_nodes=256)
    trees = simhash._build_shard_trees(
        store_with_count(spark.range(4096).toDF("fingerprint")), config
    )
    sizes = [
        len(row.tree) // bk_tree.NODE_DTYPE.itemsize for row in trees.rows.collect()
    ]
    assert max(sizes) <= 256 and sum(sizes) == trees.n_rows == 4 * 4096
    n_pairs = 4096 * (12 + 66 + 220) // 2
    assert simhash._find_similar_edges(trees, config).count() < n_pairs / 5


def test_edge_case_rows(spark):
    texts = [
        None,
        "",
        " \t\v\n",
        "One",
        "oNE",
        "a b",
        "A  b\fc",
        "a b c d",
        "É é \x1c\x85 İ K",
    ]
    rows = [
        *enumerate([*texts, corpora.generate_text(70_000, 0)]),
        (3, "One"),
        (None, "one"),
        (None, "x"),
    ]
    docs_df = corpora.with_clashing_columns(
        create_local_frame(spark, rows, "doc_id long, text string")
    )
    first_id_by_fingerprint = {
        reference_fingerprint(text): doc_id for doc_id, text in reversed(rows)
    }
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    expected = [
        (doc_id, to_signed_int64(bits), first_id_by_fingerprint[bits])
        for doc_id, bits in fingerprints
    ]
    assert collect_rows(
        link_fingerprints(compute_fingerprints(docs_df))
    ) == sorted_rows(expected)


def test_empty_input_and_null_fingerprints(spark):
    assert link_fingerprints(
        compute_fingerprints(corpora.documents(spark, []))
    ).isEmpty()
    assert collect_rows(
        link_fingerprints(create_local_frame(spark, [(1, None)], FINGERPRINT_SCHEMA))
    ) == [(1, None, 1)]
