"""Executor-side steps of the line similarity join: token counts, prefixes and filtered probing.

A *posting* records that a token is in a line's prefix. There is about one per five words of the
corpus, too many to shuffle as rows, so they are packed into one binary ``parcel`` per token bucket.
A line is identified by its ``bag``, an order-independent hash of its words.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from cabstand.llm.arrays import (
    Batches,
    is_run_start,
    to_binary_array,
    bounded_spans,
    expand_ranges,
    splitmix64,
    split_batches_by_bytes,
    get_binary_buffers,
    rebatch_by_group,
)
from cabstand.llm.word_hashes import WordBatch, scan_words

# Tokens are counted in a fixed number of hash slots. Collisions only perturb the frequency order,
# and the join is exact under any token order that is consistent across lines.
_SLOT_BITS = 22
NUM_SLOTS = 2**_SLOT_BITS
SLOTS_PER_BUCKET = 2**12
_SLOT_COUNT_DTYPE = np.dtype([("slot", "u4"), ("count", "u4")])
_LEVELS_PER_DOUBLING = 4
_MAX_COUNT_BY_LEVEL = 2.0 ** (np.arange(256) / _LEVELS_PER_DOUBLING) - 1

# Line number, frequency level and token are packed into one 64-bit sort key.
_TOKEN_BITS, _LEVEL_BITS, _LINE_BITS = 44, 8, 12
_BLOCK_BYTES = 2**18

# Signature widths in 64-bit words, chosen by the token count of the shorter line in a pair.
_SIGNATURE_LANES = (2, 8, 32)
_SIZE_LIMITS = (160, 640)

_BUFFERED_LINES = 2**18
_BUFFERED_POSTINGS = 2**19
_PAIR_BATCH_SIZE = 2**17
_MAX_DOC_ID = 2**63 - 1


class IndexPlan(NamedTuple):
    """Prefix index parameters. ``levels`` holds a one-byte, log-scaled token frequency per slot."""

    threshold: Fraction
    levels: Broadcast
    n_buckets: int
    max_list: int

    def least_size(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum size of a set similar to one of ``size`` (length filter)."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def greatest_size(self, size: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return the maximum size of a match first overlapping at ``position`` (positional filter)."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (size - position) * (numerator + denominator) // numerator - size

    def may_differ_in(self, distance: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        numerator, denominator = self.threshold.as_integer_ratio()
        return distance * (numerator + denominator) <= total_size * (
            denominator - numerator
        )

    def salts(self, token: np.ndarray) -> np.ndarray:
        """Return the number of salts needed to keep a token's posting lists within ``max_list``."""
        salts_by_level = (_MAX_COUNT_BY_LEVEL // self.max_list + 1).astype(np.uint64)
        return salts_by_level[self.levels.value[token >> 32 - _SLOT_BITS]]


def _posting_dtype(lanes: int) -> np.dtype:
    fields = [
        ("token", "u4"),
        ("size", "i4"),
        ("position", "i4"),
        ("doc", "i8"),
        ("bag", "u8"),
    ]
    return np.dtype([*fields, ("signature", "u8", (lanes,))])


def _pack_records(records: np.ndarray, buckets: np.ndarray) -> dict[str, pa.Array]:
    """Pack records into one binary value per bucket. The input must be sorted by bucket."""
    starts = np.flatnonzero(is_run_start(buckets))
    packed = to_binary_array(records, np.append(starts, len(records)))
    return {"bucket": pa.array(buckets[starts], pa.int64()), "parcel": packed}


def _build_padded_batch(schema: pa.Schema, columns: dict) -> pa.RecordBatch:
    """Build a batch with ``schema``, filling missing columns with nulls."""
    length = len(next(iter(columns.values())))
    arrays = [columns.get(field.name, pa.nulls(length, field.type)) for field in schema]
    return pa.record_batch(arrays, schema=schema)


def _iter_line_blocks(
    batches: Batches,
) -> Iterator[tuple[pa.Array, np.ndarray, WordBatch]]:
    """Yield document keys, line numbers and words in bounded blocks, skipping lines with no words."""
    for batch in split_batches_by_bytes(batches, 16 * _BLOCK_BYTES):
        doc_lines = pc.split_pattern(batch["text"], "\n")
        lines = doc_lines.flatten()
        rows = pc.list_parent_indices(doc_lines).to_numpy()
        line_numbers = np.arange(len(lines)) - doc_lines.offsets.to_numpy()[rows]
        weights = np.maximum(
            pc.binary_length(lines).to_numpy(), _BLOCK_BYTES >> _LINE_BITS
        )
        for span in bounded_spans(weights, _BLOCK_BYTES):
            words = scan_words(lines[span])
            nonempty_idx = span.start + np.flatnonzero(np.diff(words.bounds))
            if len(nonempty_idx):
                words = words._replace(bounds=np.unique(words.bounds))
                yield batch["key"].take(rows[nonempty_idx]), line_numbers[
                    nonempty_idx
                ], words


def _bag_of_words_hashes(hashes: np.ndarray, words: WordBatch) -> np.ndarray:
    return np.add.reduceat(hashes, words.bounds[:-1])


def _flag_duplicates(buffer: list[pa.RecordBatch]) -> dict[str, pa.Array]:
    """Add a ``repeat`` column flagging lines with the same words as an earlier buffered line."""
    lines = pa.concat_batches(buffer)
    ids, digests = lines["key"].flatten()
    location = ids.is_null(), ids.fill_null(0), digests, lines["line_no"]
    keys = [np.asarray(column) for column in (lines["bag"], lines["check"], *location)]
    order = np.lexsort(keys[::-1])
    keys = [key[order] for key in keys]
    dense_rank = np.cumsum(is_run_start(*keys))
    is_duplicate = np.empty(len(order), dtype=bool)
    is_duplicate[order] = dense_rank > np.maximum.accumulate(
        dense_rank * is_run_start(*keys[:2])
    )
    return dict(zip(lines.column_names, lines.columns), repeat=is_duplicate)


def index_lines(batches: Batches, schema: pa.Schema) -> Batches:
    """Yield one row per line with its ``bag`` and ``check`` hashes, then packed token counts.

    Duplicates found within a task are flagged as ``repeat`` and can skip the shuffle, so a very
    frequent line is shuffled only about once per task.
    """
    counts = np.zeros(NUM_SLOTS, np.uint32)
    buffer = []
    for keys, line_numbers, words in _iter_line_blocks(batches):
        np.add.at(
            counts, (words.hashes >> 64 - _SLOT_BITS).view(np.int64), np.uint32(1)
        )
        bag_hashes = _bag_of_words_hashes(words.hashes, words).view(np.int64)
        checksums = _bag_of_words_hashes(splitmix64(words.hashes), words).view(np.int64)
        buffer.append(
            pa.record_batch(
                {
                    "key": keys,
                    "line_no": line_numbers,
                    "bag": bag_hashes,
                    "check": checksums,
                }
            )
        )
        if sum(map(len, buffer)) >= _BUFFERED_LINES:
            yield _build_padded_batch(schema, _flag_duplicates(buffer))
            buffer = []
    if buffer:
        yield _build_padded_batch(schema, _flag_duplicates(buffer))
    slots = np.flatnonzero(counts)
    records = np.empty(len(slots), _SLOT_COUNT_DTYPE)
    records["slot"], records["count"] = slots, counts[slots]
    yield _build_padded_batch(schema, _pack_records(records, slots // SLOTS_PER_BUCKET))


def sum_counts(batches: Batches) -> Batches:
    """Sum the packed token counts and yield the frequency levels of each bucket's slots."""
    totals = np.zeros(NUM_SLOTS, np.int64)
    buckets = set()
    for batch in batches:
        records = get_binary_buffers(batch["parcel"])[0].view(_SLOT_COUNT_DTYPE)
        np.add.at(
            totals, records["slot"].astype(np.int64), records["count"].astype(np.int64)
        )
        buckets.update(batch["bucket"].to_pylist())
    for bucket in buckets:
        counts = totals.reshape(-1, SLOTS_PER_BUCKET)[bucket]
        levels = np.ceil(np.log2(1 + counts) * _LEVELS_PER_DOUBLING).astype(np.uint8)
        yield pa.record_batch({"bucket": [bucket], "levels": [levels.tobytes()]})


def word_count_upper_bound(levels: np.ndarray) -> int:
    """Return an upper bound on the corpus word count, given its frequency levels."""
    return int(
        np.bincount(levels, minlength=len(_MAX_COUNT_BY_LEVEL)) @ _MAX_COUNT_BY_LEVEL
    )


def _token_sets(words: WordBatch, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's distinct tokens, rarest first, and its distinct token count."""
    packed = words.rows().view(np.uint64) << _LEVEL_BITS
    packed |= levels[(words.hashes >> 64 - _SLOT_BITS).view(np.int64)]
    packed <<= _TOKEN_BITS
    packed |= words.hashes >> 64 - _TOKEN_BITS
    packed.sort()
    distinct = is_run_start(packed)
    sizes = np.add.reduceat(distinct, words.bounds[:-1], dtype=np.int64)
    return (packed[distinct] & 2**_TOKEN_BITS - 1).view(np.int64), sizes


def _compute_signatures(
    tokens: np.ndarray, sizes: np.ndarray, lanes: int
) -> np.ndarray:
    """Compute XOR bitmaps whose Hamming distance is a lower bound on the differing token count."""
    n_bits = 64 * lanes
    bit_idx = np.repeat(np.arange(len(sizes)) * n_bits, sizes) + (tokens & n_bits - 1)
    flip_counts = np.zeros(len(sizes) * n_bits, np.uint8)
    np.add.at(flip_counts, bit_idx, np.uint8(1))
    return np.packbits(flip_counts & 1).view(np.uint64).reshape(-1, lanes)


def _pack_postings(
    buffer: list[tuple[np.ndarray, np.ndarray]], lanes: int, plan: IndexPlan
) -> pa.RecordBatch:
    """Deduplicate lines by ``bag``, keeping the earliest, and pack their prefix postings by bucket."""
    lines, tokens = (np.concatenate(part) for part in zip(*buffer))
    sizes = lines["size"].astype(np.int64)
    prefix_lengths = sizes - plan.least_size(sizes) + 1
    starts = np.cumsum(prefix_lengths) - prefix_lengths
    order = np.lexsort((lines["doc"], lines["bag"]))
    unique_idx = np.sort(order[is_run_start(lines["bag"][order])])
    line_idx = np.repeat(unique_idx, prefix_lengths[unique_idx])
    token_idx = expand_ranges(starts[unique_idx], prefix_lengths[unique_idx])
    salt = lines["bag"][line_idx] % plan.salts(tokens[token_idx])
    buckets = (splitmix64(salt << 32 | tokens[token_idx]) % plan.n_buckets).view(
        np.int64
    )
    order = np.argsort(buckets)
    line_idx = line_idx[order]
    token_idx = token_idx[order]
    records = lines.take(line_idx)
    records["token"], records["position"] = (
        tokens[token_idx],
        token_idx - starts[line_idx],
    )
    packed = _pack_records(records, buckets[order])
    return pa.record_batch({"lanes": np.full(len(packed["bucket"]), lanes), **packed})


def prefix_postings(batches: Batches, plan: IndexPlan) -> Batches:
    """Yield postings for the prefix filter: similar lines must share one of their rarest tokens."""
    buffers = {lanes: [] for lanes in _SIGNATURE_LANES}
    for keys, _, words in _iter_line_blocks(batches):
        tokens, sizes = _token_sets(words, plan.levels.value)
        starts = np.cumsum(sizes) - sizes
        min_sizes = plan.least_size(sizes)
        doc_ids = keys.field("doc_id").fill_null(_MAX_DOC_ID).to_numpy()
        bag_hashes = _bag_of_words_hashes(words.hashes, words)
        min_tier, max_tier = np.searchsorted(_SIZE_LIMITS, [min_sizes, sizes])
        for tier in range(min_tier.min(), max_tier.max() + 1):
            lanes, in_tier = _SIGNATURE_LANES[tier], (min_tier <= tier) & (
                tier <= max_tier
            )
            lines = np.zeros(np.count_nonzero(in_tier), _posting_dtype(lanes))
            lines["size"], lines["doc"], lines["bag"] = (
                sizes[in_tier],
                doc_ids[in_tier],
                bag_hashes[in_tier],
            )
            lines["signature"] = _compute_signatures(
                tokens[np.repeat(in_tier, sizes)], sizes[in_tier], lanes
            )
            prefixes = tokens[
                expand_ranges(starts[in_tier], (sizes - min_sizes + 1)[in_tier])
            ]
            buffers[lanes].append(
                (lines, (prefixes >> _TOKEN_BITS - 32).astype(np.uint32))
            )
            if (
                sum(len(part) for _, part in buffers[lanes]) * lanes
                >= 2 * _BUFFERED_POSTINGS
            ):
                yield _pack_postings(buffers[lanes], lanes, plan)
                buffers[lanes] = []
    yield from (
        _pack_postings(buffer, lanes, plan)
        for lanes, buffer in buffers.items()
        if buffer
    )


class _Lists:
    """Posting lists sorted by token, size and document, and deduplicated by token and ``bag``."""

    def __init__(self, batch: pa.RecordBatch, lanes: int) -> None:
        data, offsets = get_binary_buffers(batch["parcel"])
        records = data.view(_posting_dtype(lanes))
        order = np.argsort(records["doc"])
        _, unique_idx = np.unique(
            (records["bag"] ^ records["token"])[order], return_index=True
        )
        order = order[np.sort(unique_idx)]
        sort_key = records["token"].astype(np.int64) << 31 | records["size"]
        order = order[np.argsort(sort_key[order], kind="stable")]
        self.records = records.take(order)
        self.place = sort_key[order]
        self.token, self.size = np.divmod(self.place, 2**31)
        self.doc, self.bag, self.position, self.signature = (
            self.records[name].copy()
            for name in ("doc", "bag", "position", "signature")
        )
        postings_per_row = np.diff(offsets) // records.itemsize
        self.bucket = np.repeat(batch["bucket"].to_numpy(), postings_per_row)[order]

    def windows(
        self, probes: "_Lists", plan: IndexPlan
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each probe's range of postings with the same token and a compatible size."""
        max_sizes = plan.greatest_size(probes.size, probes.position)
        low = self.place.searchsorted(probes.token << 31 | plan.least_size(probes.size))
        high = self.place.searchsorted(
            probes.token << 31 | max_sizes.clip(0, 2**31 - 1), "right"
        )
        return low, np.maximum(low, high)

    def candidates(
        self,
        probes: "_Lists",
        active: np.ndarray,
        low: np.ndarray,
        counts: np.ndarray,
        plan: IndexPlan,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the probe index, posting index and Hamming distance of pairs passing all filters."""
        for span in bounded_spans(counts, _PAIR_BATCH_SIZE):
            probe_idx = np.repeat(active[span], counts[span])
            posting_idx = expand_ranges(low[span], counts[span])
            keep = np.flatnonzero(self.doc[posting_idx] <= probes.doc[probe_idx])
            probe_idx = probe_idx[keep]
            posting_idx = posting_idx[keep]
            diff_bits = probes.signature.take(probe_idx, 0) ^ self.signature.take(
                posting_idx, 0
            )
            distance = np.bitwise_count(diff_bits) @ np.ones(
                diff_bits.shape[1], np.int64
            )
            keep = np.flatnonzero(
                plan.may_differ_in(
                    distance, probes.size[probe_idx] + self.size[posting_idx]
                )
            )
            probe_idx = probe_idx[keep]
            posting_idx = posting_idx[keep]
            distance = distance[keep]
            keep = (
                plan.greatest_size(self.size[posting_idx], self.position[posting_idx])
                >= probes.size[probe_idx]
            )
            keep &= probes.bag[probe_idx] != self.bag[posting_idx]
            yield probe_idx[keep], posting_idx[keep], distance[keep]


def _iter_complete_buckets(batches: Batches) -> Iterator[tuple[pa.RecordBatch, int]]:
    for batch in rebatch_by_group(
        split_batches_by_bytes(batches, 2**21, "parcel"), "lanes", "bucket"
    ):
        widths = batch["lanes"].to_numpy()
        for lanes in np.unique(widths).tolist():
            yield batch[slice(*widths.searchsorted([lanes, lanes + 1]))], lanes


def _build_pair_columns(
    probe_bags: np.ndarray, candidate_bags: np.ndarray
) -> dict[str, np.ndarray]:
    return {"bag": probe_bags.view(np.int64), "other": candidate_bags.view(np.int64)}


def first_candidates(batches: Batches, plan: IndexPlan, schema: pa.Schema) -> Batches:
    """Probe each posting's list, stopping early once it has a likely match with an earlier line.

    One match is enough to remove a line, so a cluster of near-duplicates costs one pair per posting
    instead of all pairs. Rows with a non-null ``other`` are candidate pairs. The rest are the
    backlog: each ``probe`` with candidates not yet scanned or emitted, and the postings it needs.
    """
    for batch, lanes in _iter_complete_buckets(batches):
        postings = _Lists(batch, lanes)
        low, high = postings.windows(postings, plan)
        cursor = low.copy()
        n_candidates = np.zeros(len(low), np.int64)
        active, step = np.flatnonzero(low < high), 32
        while len(active):
            counts = np.minimum(high[active] - cursor[active], step)
            for probe_idx, posting_idx, distance in postings.candidates(
                postings, active, cursor[active], counts, plan
            ):
                np.add.at(n_candidates, probe_idx, 1)
                order = np.lexsort((distance, probe_idx))
                best = order[is_run_start(probe_idx[order])]
                yield _build_padded_batch(
                    schema,
                    _build_pair_columns(
                        postings.bag[probe_idx[best]], postings.bag[posting_idx[best]]
                    ),
                )
            cursor[active] += counts
            active = active[
                (cursor[active] < high[active]) & (n_candidates[active] == 0)
            ]
            step = 2 * step

        is_salted = plan.salts(postings.token) > 1
        is_pending = is_salted | (n_candidates > 1) | (cursor < high)
        window_starts = np.bincount(low[is_pending], minlength=len(low) + 1)
        window_ends = np.bincount(high[is_pending], minlength=len(low) + 1)
        backlog = np.flatnonzero(
            is_pending | (np.cumsum(window_starts - window_ends)[:-1] > 0)
        )
        yield _build_padded_batch(
            schema,
            {
                "bag": postings.bag[backlog].view(np.int64),
                "probe": is_pending[backlog],
                "token": postings.token[backlog],
                "lanes": np.full(len(backlog), lanes),
                "bucket": postings.bucket[backlog],
                "parcel": to_binary_array(
                    postings.records[backlog], np.arange(len(backlog) + 1)
                ),
            },
        )


def all_candidates(batches: Batches, plan: IndexPlan) -> Batches:
    """Yield all candidate pairs between ``probe`` rows and the other rows in the same bucket."""
    for batch, lanes in _iter_complete_buckets(batches):
        probes = _Lists(batch.filter(batch["probe"]), lanes)
        postings = _Lists(batch.filter(pc.invert(batch["probe"])), lanes)
        low, high = postings.windows(probes, plan)
        for probe_idx, posting_idx, _ in postings.candidates(
            probes, np.arange(len(low)), low, high - low, plan
        ):
            yield pa.record_batch(
                _build_pair_columns(probes.bag[probe_idx], postings.bag[posting_idx])
            )
