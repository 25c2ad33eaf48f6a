import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cabstand.llm import simhash
from cabstand.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from tests.comparing import assert_rows, rows
from tests.llm.corpus import (
    Doc,
    apply_random_edits,
    make_docs_df,
    lower_ascii,
    edge_case_docs,
    random_text,
    rows_with_extra_columns,
    split_words,
)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(lower_ascii(text or ""))
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or [words] * bool(
        words
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    votes = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(hashes))


def reference_clusters(docs: list[Doc]) -> list[tuple]:
    """Compare all pairs and return (ID, unsigned fingerprint, min ID in cluster) per document."""
    fingerprints = [reference_fingerprint(doc.text) for doc in docs]
    clusters = {fp: {fp} for fp in fingerprints}
    for a, b in combinations(clusters, 2):
        if (a ^ b).bit_count() <= 3 and clusters[a] is not clusters[b]:
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    with_ids = [
        (doc.doc_id, fp)
        for doc, fp in zip(docs, fingerprints)
        if doc.doc_id is not None
    ]
    return [
        (
            doc.doc_id,
            doc_fp,
            min(
                (doc_id for doc_id, fp in with_ids if fp in clusters[doc_fp]),
                default=None,
            ),
        )
        for doc, doc_fp in zip(docs, fingerprints)
    ]


@pytest.fixture(scope="module")
def docs() -> list[Doc]:
    """Build a large near-duplicate cluster, a revision chain, unrelated texts and edge cases."""
    rng = random.Random(1)
    original = random_text(rng, 300)
    texts = [
        apply_random_edits(rng, original, rng.randint(0, 3)) for _ in range(150)
    ] + [random_text(rng, 400)]
    for _ in range(60):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    texts += [random_text(rng, 40) for _ in range(40)] + [
        original.upper().replace("É", "é")
    ]
    rng.shuffle(texts)
    return [*map(Doc, range(len(texts)), texts), *edge_case_docs()]


@pytest.mark.parametrize("max_shard", [4096, 24], ids=["whole shards", "split shards"])
def test_clusters_match_brute_force_reference(spark, docs, max_shard):
    actual = rows(
        find_near_duplicate_clusters(
            make_docs_df(spark, docs), SimHashConfig(max_shard=max_shard)
        )
    )
    expected = reference_clusters(docs)
    assert_rows(
        [(doc_id, fp % 2**64, cluster_id) for doc_id, fp, cluster_id in actual],
        expected,
    )
    assert len({fp for _, fp, _ in expected}) - len({row[2] for row in expected}) > 80


def test_keeps_exactly_one_row_per_cluster(spark):
    text_a, text_b, text_c = (
        random_text(random.Random(seed), 200) for seed in range(3)
    )
    expected = [Doc(3, text_a), Doc(3, text_b), Doc(None, text_c), Doc(8, None)]
    duplicates = [
        Doc(4, text_a.replace("b", "B")),
        Doc(None, text_a),
        Doc(9, " "),
        *expected[1:],
        expected[1],
    ]
    assert_rows(
        drop_near_duplicates(make_docs_df(spark, duplicates + expected)),
        rows_with_extra_columns(expected),
    )


@pytest.mark.parametrize("max_distance", range(8))
def test_pairs_within_max_distance_share_at_least_one_shard(max_distance):
    masks = simhash._initial_masks(SimHashConfig(max_distance=max_distance))
    for positions in combinations(range(8), max_distance):
        assert any(not mask & sum(1 << 8 * pos for pos in positions) for mask in masks)


@pytest.mark.parametrize("mask", [0, 0xFFFFFF, 0xFFFFFFFFFF0F])
def test_count_filter_keeps_only_pairs_with_enough_matching_bytes(mask):
    octets = np.unique(
        np.random.default_rng(1).integers(0, 2, (90, 8), np.uint8), axis=0
    )
    fingerprints = np.array(
        sorted(octets.view(np.int64).ravel().tolist(), key=mask.__and__)
    )
    blocks = simhash._find_candidate_pairs(
        fingerprints, np.full(len(fingerprints), mask), minimum=5
    )
    actual = [frozenset(pair) for left, right in blocks for pair in zip(left, right)]
    expected = {
        frozenset((a, b))
        for a, b in combinations(fingerprints.tolist(), 2)
        if not (a ^ b) & mask and (a ^ b).to_bytes(8, "big").count(0) >= 5
    }
    assert expected and set(actual) == expected and len(actual) == len(expected)


def test_empty_input_returns_no_clusters(spark):
    assert rows(find_near_duplicate_clusters(make_docs_df(spark, []))) == []


def test_config_rejects_out_of_range_max_distance():
    with pytest.raises(ValueError, match="0 to 7"):
        SimHashConfig(max_distance=8)
