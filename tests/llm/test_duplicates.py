"""Tests for near-duplicate detection, passage deduplication and benchmark decontamination."""

import random

import numpy as np
import pytest

from tallymill.llm.bk_trees import BKForest
from tallymill.llm.components import EDGE_SCHEMA, connected_components
from tallymill.llm.decontamination import find_contamination
from tallymill.llm.simhash import build_key_masks, link_fingerprints
from tallymill.llm.substrings import remove_repeated_passages
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm import brute_force

DOCS_SCHEMA = "doc_id long, text string"


def make_clustered_fingerprints(count: int) -> list[int]:
    """Generate signed 64-bit fingerprints, with about a third in one cluster and the rest in many small ones."""
    rng = random.Random(7)
    centres = [rng.getrandbits(64) for _ in range(count // 6)]
    fingerprints = {
        centres[0] if index % 3 == 0 else rng.choice(centres) for index in range(count)
    }
    for index in range(count):
        centre = centres[0] if index % 3 == 0 else rng.choice(centres)
        fingerprints.add(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()


@pytest.mark.parametrize("radius", [0, 4, 30])
def test_bk_forest_finds_same_key_pairs_within_radius(radius):
    fingerprints = make_clustered_fingerprints(400)
    keys = np.array([value.bit_count() % 3 - 1 for value in fingerprints])
    forest = BKForest.from_bytes(
        BKForest.build(keys[keys < 1], np.array(fingerprints)[keys < 1]).to_bytes()
    )
    actual = [
        (fingerprints[query], int(forest.fingerprints[node]))
        for queries, nodes in forest.search(keys, np.array(fingerprints), radius)
        for query, node in zip(queries, nodes, strict=True)
    ]
    entries = [
        (key, value) for key, value in zip(keys, fingerprints, strict=True) if key < 1
    ]
    expected = [
        (a, b)
        for k, a in entries
        for j, b in entries
        if k == j and ((a ^ b) % 2**64).bit_count() <= radius
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(
    ("size", "n_masks"), [(1_000, 5), (10**8, 15), (3 * 10**10, 35)]
)
def test_near_duplicates_share_a_blocking_key_at_every_corpus_size(size, n_masks):
    masks = build_key_masks(size, 4)
    rng = random.Random(size)
    assert len(masks) == n_masks
    for _ in range(2_000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


@pytest.mark.parametrize(
    "max_broadcast", [0, 1 << 20], ids=["trees shuffled", "trees broadcast"]
)
def test_sharding_skewed_keys_preserves_components(
    table, like_a_cluster, monkeypatch, max_broadcast
):
    monkeypatch.setattr("tallymill.llm.simhash.MAX_BROADCAST_BYTES", max_broadcast)
    fingerprints = make_clustered_fingerprints(600)
    edges = collect_rows(
        link_fingerprints(
            table("fingerprint long", zip(fingerprints)), 4, shard_size=48
        )
    )
    assert brute_force.find_connected_components(
        fingerprints, edges
    ) == brute_force.cluster_by_hamming_distance(fingerprints, 4)


def test_connected_components_handles_long_paths_and_star_graph(table, like_a_cluster):
    shuffled = random.Random(3).sample(range(1_000, 1_400), 400)
    edges = [(n, n + 1) for n in range(-200, 200)] + list(
        zip(shuffled, shuffled[1:], strict=False)
    )
    edges += [(9_999, n) for n in range(5_000, 5_400)] + [(7_000, 7_000), (0, 1)]
    roots = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(table(EDGE_SCHEMA, edges).repartition(8))
    assert_rows_equal(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_passage_dedup_merges_overlaps_and_preserves_whitespace(table):
    rows = [
        ("a", "x\ty  a b c d\n\nz a b c"),
        ("b", "b c d é"),
        ("c", "A b c"),
        ("d", None),
    ]
    deduped_df = remove_repeated_passages(
        table("name string, body string", rows), 3, doc_id="name", text="body"
    )
    assert_rows_equal(
        deduped_df.select("name", "n_removed", "removed", "kept_text"),
        [
            ("a", 7, [(2, 6), (7, 10)], "x\ty  z "),
            ("b", 3, [(0, 3)], "é"),
            ("c", 0, [], "A b c"),
            ("d", 0, [], ""),
        ],
    )


def test_passage_dedup_with_multi_stage_shuffle_matches_reference(
    table, like_a_cluster
):
    rng = random.Random(5)
    rows = [
        (doc_id * 10**12, " ".join(rng.choices("abcde", k=rng.randint(0, 60))))
        for doc_id in range(-60, 60)
    ]
    deduped_df = remove_repeated_passages(
        table(DOCS_SCHEMA, rows).repartition(5), 6, bucket_bytes=200, fan_out=4
    )
    actual = [
        (r.doc_id, r.n_words, r.n_removed, brute_force.sha256(r.kept_text.strip()))
        for r in deduped_df.collect()
    ]
    assert sorted(actual) == brute_force.find_repeated_passages(rows, 6)


def test_hit_spans_map_to_original_text_offsets(table):
    text = "«Über» WHAT is,\n the—x answer? It is... 42! Not 420."
    benchmark_df = table(
        "item_id string, question string, answer string",
        [("q", "What is the—x", "it is 42")],
    )
    result = find_contamination(
        table(DOCS_SCHEMA, [(1, text)]), benchmark_df, item_texts=["question", "answer"]
    ).first()
    assert [text[span.start : span.end] for span in result.hit_spans] == [
        "WHAT is,\n the—x",
        "It is... 42",
    ]
    assert (result.n_hit, result.item_ids) == (6, ["q"])


def test_empty_benchmark_yields_no_contamination(table):
    result_df = find_contamination(
        table(DOCS_SCHEMA, [(1, "a b")]), table("item_id long, text string", [])
    )
    assert_rows_equal(result_df, [(1, "a b", 2, 0, [], [], False)])
