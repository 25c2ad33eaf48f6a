"""SimHash near-duplicate detection using a byte-position index and a count filter.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. An
inverted index from (position, byte) to fingerprints counts the matching bytes of each pair, and
the exact distance is computed only for candidate pairs that reach this threshold.

A single index has only 2,048 posting lists, so its cost would be quadratic in the corpus size. The
index is therefore sharded. For any qualifying pair, one half of the fingerprint contains at least
half of the matching bytes (three of four at distance 3). Each combination of that many bytes within
a half is used as a shard key, so every qualifying pair is co-located in at least one shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cabstand.llm.arrays import (
    Batches,
    is_run_start,
    bounded_spans,
    expand_ranges,
    rebatch_by_group,
)
from cabstand.llm.columns import KEY_COLUMN, KEY_FIELD, document_key, select_keyed_texts
from cabstand.llm.components import connected_components, find_local_roots
from cabstand.llm.tables import Materializer, skew_safe_left_join, without, workspace
from cabstand.operators.materialize import broadcast_if_small, checkpoint

HASH_SEED = 42

_SHARD_KEY = ["mask", "shard"]
_SHINGLE_BATCH_SIZE = 2**16 - 1
_MAX_COUNTS_PER_BATCH = 2**19


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. ``max_shard`` caps the fingerprints per shard without affecting results."""

    shingle_words: int = 3
    max_distance: int = 3
    max_shard: int = 4096

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < 8:
            raise ValueError(
                "shingles need a word, and the distance must be 0 to 7 bits"
            )
        if self.max_shard < 2**self.max_distance:
            raise ValueError(
                "max_shard must hold all fingerprints that differ only in given bits"
            )

    @property
    def min_shared_bytes(self) -> int:
        return 8 - self.max_distance


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def compute_fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the SimHash as a signed int64: the bits set in over half of the shingle hashes."""
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _fingerprint_batches(batches: Batches, shingle_words: int) -> Batches:
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        fingerprints = pa.array(
            [compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )
        yield pa.record_batch(
            {KEY_COLUMN: batch[KEY_COLUMN], "fingerprint": fingerprints}
        )


def _initial_masks(settings: SimHashConfig) -> list[int]:
    return [
        _to_signed_int64(sum(0xFF << 8 * position for position in positions))
        for half in (range(4), range(4, 8))
        for positions in combinations(half, math.ceil(settings.min_shared_bytes / 2))
    ]


def _refine_mask(mask: Column, n_blocks: int) -> Column:
    """Split the unset bits evenly into ``n_blocks`` and return ``mask`` extended by each block."""
    bits = F.expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    unset_bits = F.filter(bits, lambda bit: mask.bitwiseAND(bit) == 0)

    def extend_mask(block: int) -> Column:
        block_bits = F.filter(unset_bits, lambda _, index: index % n_blocks == block)
        return F.aggregate(block_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return F.array(*map(extend_mask, range(n_blocks)))


def _assign_shards(
    fingerprints: DataFrame, settings: SimHashConfig, store: Materializer
) -> DataFrame:
    """Assign distinct fingerprints to size-bounded shards, co-locating every near-duplicate pair.

    Large groups of near duplicates produce oversized shards. These are split by dividing the
    unmasked bits into ``max_distance + 1`` blocks, each of which defines a new shard. A
    near-duplicate pair must match on at least one full block, so it still shares a shard.
    """
    refined_masks = _refine_mask(F.col("mask"), settings.max_distance + 1)
    shard = F.col("fingerprint").bitwiseAND(F.col("mask"))

    def explode_to_shards(df: DataFrame) -> DataFrame:
        exploded = df.select("fingerprint", F.explode("masks").alias("mask"))
        return exploded.withColumn("shard", shard)

    masks = F.lit(_initial_masks(settings)).cast("array<long>")
    members = explode_to_shards(fingerprints.withColumn("masks", masks))
    finalized = []
    while True:
        oversized = store(
            members.groupBy(*_SHARD_KEY)
            .count()
            .filter(F.col("count") > settings.max_shard)
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalized, members)
        finalized.append(members.join(oversized, _SHARD_KEY, "left_anti"))
        splits = oversized.withColumn("masks", refined_masks)
        members = store(explode_to_shards(members.join(splits, _SHARD_KEY)).distinct())


def _find_candidate_pairs(
    fingerprints: np.ndarray, masks: np.ndarray, minimum: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield same-shard fingerprint pairs that match in at least ``minimum`` byte positions."""
    # Bytes shared by the entire shard count as matches without being indexed.
    is_implicit_match = masks.view(np.uint8).reshape(-1, 8) == 0xFF
    is_implicit_match &= is_implicit_match.cumsum(axis=1) < minimum
    implicit_matches = is_implicit_match.sum(axis=1)

    shard_ids = np.cumsum(is_run_start(masks, fingerprints & masks))
    rows, positions = np.nonzero(~is_implicit_match)
    terms = (shard_ids[rows] * 8 + positions) * 256 + fingerprints.view(np.uint8)[
        8 * rows + positions
    ]
    term_order = np.argsort(terms, kind="stable")
    postings = rows[term_order]
    posting_starts = terms[term_order].searchsorted(terms)
    n_preceding = np.argsort(term_order) - posting_starts

    for row_span in bounded_spans(
        np.bincount(rows, n_preceding), _MAX_COUNTS_PER_BATCH
    ):
        term_span = slice(*rows.searchsorted([row_span.start, row_span.stop]))
        left = np.repeat(rows[term_span], n_preceding[term_span])
        right = postings[
            expand_ranges(posting_starts[term_span], n_preceding[term_span])
        ]
        pairs, indexed_matches = np.unique(
            left * len(fingerprints) + right, return_counts=True
        )
        left, right = np.divmod(pairs, len(fingerprints))
        is_candidate = indexed_matches + implicit_matches[left] >= minimum
        yield fingerprints[left[is_candidate]], fingerprints[right[is_candidate]]


def _build_edge_batches(batches: Batches, settings: SimHashConfig) -> Batches:
    """Verify candidates by Hamming distance and emit only the edges needed for connectivity."""
    for batch in rebatch_by_group(batches, *_SHARD_KEY):
        fingerprints = batch["fingerprint"].to_numpy()
        masks = batch["mask"].to_numpy()
        for left, right in _find_candidate_pairs(
            fingerprints, masks, settings.min_shared_bytes
        ):
            is_match = (
                np.bitwise_count((left ^ right).view(np.uint64))
                <= settings.max_distance
            )
            nodes, roots = find_local_roots(left[is_match], right[is_match])
            yield pa.record_batch({"left": nodes, "right": roots}).filter(
                nodes != roots
            )


def _assign_components(docs: DataFrame, settings: SimHashConfig) -> DataFrame:
    """Return each row's key, fingerprint and ``keeper``, the key of its cluster's first document."""
    with workspace(docs.sparkSession) as store:
        fingerprints = store(
            select_keyed_texts(docs).mapInArrow(
                partial(_fingerprint_batches, shingle_words=settings.shingle_words),
                f"{KEY_FIELD}, fingerprint long",
            )
        )
        sort_key = F.struct(F.col("key.doc_id").isNull().alias("nameless"), KEY_COLUMN)
        distinct_fingerprints = store(
            fingerprints.groupBy("fingerprint").agg(
                F.min(sort_key).alias("first"), F.count("*").alias("n")
            )
        )
        edges = (
            _assign_shards(distinct_fingerprints, settings, store)
            .repartition(*_SHARD_KEY)
            .sortWithinPartitions(*_SHARD_KEY)
            .mapInArrow(
                partial(_build_edge_batches, settings=settings), "left long, right long"
            )
        )
        roots = connected_components(edges, store).toDF("fingerprint", "root")
        duplicates = store(
            distinct_fingerprints.join(roots, "fingerprint", "left")
            .filter(F.col("root").isNotNull() | (F.col("n") > 1))
            .withColumn("root", F.coalesce("root", "fingerprint"))
        )
        survivors = store(
            duplicates.groupBy("root").agg(
                F.min("first")[KEY_COLUMN].alias("keeper"),
                F.count("*").alias("members"),
            )
        )
        clusters = skew_safe_left_join(duplicates, survivors, "root", "members").select(
            "fingerprint", "keeper", "n"
        )
        clustered = skew_safe_left_join(
            fingerprints, store(clusters), "fingerprint", "n"
        )
        survivor_key = F.coalesce("keeper", KEY_COLUMN).alias("keeper")
        return checkpoint(clustered.select(KEY_COLUMN, "fingerprint", survivor_key))


def find_near_duplicate_clusters(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for each input row.

    ``component_id`` is the smallest ``doc_id`` reachable through fingerprints that differ in at
    most ``max_distance`` bits. Texts are split on ASCII whitespace, with A to Z lowercased, and are
    never truncated. A text shorter than a shingle is treated as a single shingle. Null texts and
    texts with no words have fingerprint zero and are clustered normally. Duplicate rows get
    identical results. A row with a null id joins its cluster but never supplies the component id,
    which is null only if every id in the cluster is null. Empty input produces empty output, and
    other columns are ignored.
    """
    component_id = F.col("keeper.doc_id").alias("component_id")
    return _assign_components(docs, settings).select(
        "key.doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row, with all columns, per :func:`find_near_duplicate_clusters` cluster.

    The row with the smallest id is kept, nulls last. Ties are broken by a hash of the text, then
    by a hash of the entire row.
    """
    clustered = _assign_components(docs, settings)
    is_survivor = F.col(KEY_COLUMN) == F.col("keeper")
    duplicate_keys = (
        clustered.filter(is_survivor)
        .groupBy(KEY_COLUMN)
        .count()
        .filter("count > 1")
        .select(KEY_COLUMN)
    )
    duplicate_keys = broadcast_if_small(duplicate_keys)
    key, row = document_key(docs), F.struct(docs["*"])
    unique_docs = without(
        docs,
        key,
        clustered.filter(~is_survivor).select(KEY_COLUMN).union(duplicate_keys),
    )
    if duplicate_keys.isEmpty():
        return unique_docs
    survivor_row = F.min_by(row, F.xxhash64(row.cast("string"))).alias("row")
    deduplicated = (
        docs.join(duplicate_keys, key == duplicate_keys[KEY_COLUMN], "left_semi")
        .groupBy(key)
        .agg(survivor_row)
    )
    return unique_docs.union(deduplicated.select("row.*"))
