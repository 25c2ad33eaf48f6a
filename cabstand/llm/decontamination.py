"""Detect benchmark items in training documents, including edited or paraphrased copies.

Uses seed-and-extend, as in sequence search: passages are joined to items on short word n-grams, and
only the resulting candidates are aligned. Words are case-insensitive runs of letters and digits, so
formatting and punctuation do not affect matching.

Every item n-gram is used as a seed regardless of its frequency, so each document's result is
independent of the other documents. Items that share a seed are joined to passages in groups rather
than individually, and an upper bound on the score prunes chance seed hits before alignment.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.llm.alignment import GAP, MATCH, MISMATCH, align
from cabstand.llm.arrays import (
    Batches,
    bounded_spans,
    expand_ranges,
    splitmix64,
    split_batches_by_bytes,
)
from cabstand.llm.columns import (
    KEY_COLUMN,
    KEY_FIELD,
    document_key,
    select_keyed_texts,
    sanitize_text,
)
from cabstand.llm.tables import Materializer, without, workspace
from cabstand.llm.word_hashes import WordBatch, build_translation_table, scan_words
from cabstand.operators.materialize import broadcast_if_small, checkpoint

_PUNCTUATION_FOLDING = build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"

_ITEM_FIELD = "item struct<digest: long, chars: int>"

_GROUP_CHARS = 2**14
_ALIGNMENT_BATCH_BYTES = 2**18
_PREFILTER_BITS_PER_NGRAM = 512
_MAX_PREFILTER_BITS = 2**28


@dataclass(frozen=True)
class LeakConfig:
    """Match thresholds and seed n-gram length for leak detection.

    An alignment must score at least as high as a verbatim copy of ``min_share`` of the item. The
    requirement is capped at ``enough_words``, with a floor of ``min_words`` (or the whole item, if
    shorter).
    """

    min_share: float = 0.5
    min_words: int = 8
    enough_words: int = 13
    seed_words: int = 3

    def needed_score(self, n_words: np.ndarray) -> np.ndarray:
        required_words = np.minimum(
            np.ceil(self.min_share * n_words), self.enough_words
        )
        return MATCH * np.maximum(required_words, np.minimum(n_words, self.min_words))


def _tokenize(texts: pa.Array) -> WordBatch:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
    )
    return scan_words(normalized, _PUNCTUATION_FOLDING)


def _extract_item_ngrams(batches: Batches, length: int) -> Batches:
    for batch in split_batches_by_bytes(batches, column="item_text"):
        words = _tokenize(batch["item_text"])
        ngram_starts, ngrams = words.ngrams(length)
        items = batch["item"].take(words.rows()[ngram_starts])
        yield pa.record_batch({"item": items, "gram": ngrams.view(np.int64)})


def _build_prefilter(ngrams: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter of at most 32 MB over ``ngrams``."""
    n_cells = (
        min(
            _MAX_PREFILTER_BITS,
            _PREFILTER_BITS_PER_NGRAM << ngrams.count().bit_length(),
        )
        // 64
    )
    nonzero_cells = (
        ngrams.groupBy(F.shiftright("gram", 6).bitwiseAND(n_cells - 1).alias("cell"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(gram & 63))")).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(n_cells, np.int64)
    bitset[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitset


def _probe_prefilter(batches: Batches, sieve: Broadcast, length: int) -> Batches:
    bitset = sieve.value
    for batch in split_batches_by_bytes(batches):
        words = _tokenize(batch["text"])
        ngram_starts, ngrams = words.ngrams(length)
        hashes = ngrams.view(np.int64)
        hits = np.flatnonzero(
            bitset[hashes >> 6 & len(bitset) - 1] >> (hashes & 63) & 1
        )
        rows = words.bounds.searchsorted(ngram_starts[hits], "right") - 1
        offsets = words.characters(rows, words.starts[ngram_starts[hits]])
        yield pa.record_batch(
            {
                KEY_COLUMN: batch[KEY_COLUMN].take(rows),
                "gram": hashes[hits],
                "at": offsets,
            }
        )


def _build_seed_index(ngrams: DataFrame) -> DataFrame:
    """Build an inverted index from n-gram to ``items``, with one row per n-gram and ``group``.

    A group holds items of similar length, totalling about ``_GROUP_CHARS`` characters. N-grams from
    a shared passage or template map to the same groups, so each copy is extracted once per group.
    """
    bucketed = ngrams.withColumn("size", F.floor(F.log2("item.chars")))
    group_counts = bucketed.groupBy("gram", "size").agg(
        F.ceil(F.sum("item.chars") / _GROUP_CHARS).alias("n_parts")
    )
    return (
        bucketed.join(group_counts, ["gram", "size"])
        .groupBy("gram", "size", F.pmod("item.digest", "n_parts"))
        .agg(
            F.sort_array(F.collect_list("item")).alias("items"),
            (2 * F.max("item.chars") + 100).alias("reach"),
        )
        .select("gram", F.xxhash64("items").alias("group"), "items", "reach")
    )


def _collect_group_members(seeds: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per ``group`` with its items and their texts."""
    return (
        seeds.dropDuplicates(["group"])
        .select("group", F.explode("items").alias("item"))
        .join(items, "item")
        .groupBy("group")
        .agg(F.collect_list(F.struct("item", "item_text")).alias("members"))
    )


def _extract_candidate_passages(
    texts: DataFrame, seeds: DataFrame, leak: LeakConfig, store: Materializer
) -> DataFrame:
    """Extract the text around each cluster of a group's seed hits, padded to fit a copy twice as long."""
    prefilter = texts.sparkSession.sparkContext.broadcast(_build_prefilter(seeds))
    hits = store(
        texts.mapInArrow(
            partial(_probe_prefilter, sieve=prefilter, length=leak.seed_words),
            f"{KEY_FIELD}, gram long, at long",
        )
    )
    padding = F.col("reach")
    clusters = (
        hits.join(broadcast_if_small(seeds.drop("items")), "gram")
        .groupBy(KEY_COLUMN, "group", F.floor(F.col("at") / padding).alias("stretch"))
        .agg(
            F.greatest(F.min(F.col("at") - padding), F.lit(0)).alias("start"),
            F.max(F.col("at") + padding).alias("stop"),
        )
        .drop("stretch")
    )
    passage = F.col("text").substr(F.col("start") + 1, F.col("stop") - F.col("start"))
    return texts.join(broadcast_if_small(clusters), KEY_COLUMN).select(
        KEY_COLUMN, "group", "start", passage.alias("text")
    )


def _score_upper_bounds(
    items: WordBatch, passages: WordBatch, passage_rows: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each item's alignment score with its passage in ``passage_rows``.

    The bound is the score of the passage's best contiguous run of words, counting any word that
    occurs in the item as a match. Hash collisions in the item word table can only raise the bound.
    """
    word_counts = np.diff(passages.bounds)[passage_rows]
    pair_ids = np.repeat(np.arange(len(passage_rows)), word_counts)
    salts = splitmix64(np.arange(len(passage_rows), dtype=np.uint64))
    in_item = np.zeros(32 << len(items.hashes).bit_length(), bool)
    in_item[(items.hashes + salts[items.rows()]) & len(in_item) - 1] = True
    word_hashes = passages.hashes[
        expand_ranges(passages.bounds[passage_rows], word_counts)
    ]
    word_scores = np.where(
        in_item[(word_hashes + salts[pair_ids]) & len(in_item) - 1],
        MATCH,
        max(MISMATCH, GAP),
    )
    # Offset each pair below all earlier prefix sums so the running minimum resets per pair.
    prefix_sums = np.cumsum(word_scores) - pair_ids * MATCH * word_counts.max()
    upper_bounds = np.zeros(len(passage_rows), np.int64)
    np.maximum.at(
        upper_bounds,
        pair_ids,
        prefix_sums - np.minimum.accumulate(prefix_sums - word_scores),
    )
    return upper_bounds


def _split_alignment_batches(batches: Batches) -> Batches:
    """Split batches by alignment cost, measured as passage bytes times group size."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        costs = sizes * pc.list_value_length(batch["members"]).to_numpy()
        for span in bounded_spans(costs, _ALIGNMENT_BATCH_BYTES):
            yield batch[span]


def _align_batches(batches: Batches, leak: LeakConfig) -> Batches:
    for batch in _split_alignment_batches(batches):
        members = batch["members"].flatten()
        passage_rows = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["members"]).to_numpy()
        )
        passages = _tokenize(batch["text"])
        items = _tokenize(members.field("item_text"))
        item_lengths = np.diff(items.bounds)
        min_scores = leak.needed_score(item_lengths)
        matches = []
        for pair_id in np.flatnonzero(
            _score_upper_bounds(items, passages, passage_rows) >= min_scores
        ):
            alignment = align(items.of(pair_id), passages.of(passage_rows[pair_id]))
            if alignment.score >= min_scores[pair_id]:
                matches.append((pair_id, *alignment))
        pair_ids, scores, starts, stops = np.array(matches, np.int64).reshape(-1, 4).T
        rows = passage_rows[pair_ids]
        first_word = passages.bounds[rows]
        passage_offsets = batch["start"].to_numpy()[rows]
        yield pa.record_batch(
            {
                KEY_COLUMN: batch[KEY_COLUMN].take(rows),
                "item": members.field("item").take(pair_ids),
                "score": scores / (MATCH * item_lengths[pair_ids]),
                "start": passage_offsets
                + passages.characters(rows, passages.starts[first_word + starts]),
                "stop": passage_offsets
                + passages.characters(rows, passages.ends[first_word + stops - 1]),
            }
        )


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, leak: LeakConfig
) -> DataFrame:
    text = sanitize_text()
    item_key = F.struct(F.xxhash64(text).alias("digest"), F.length(text).alias("chars"))
    keyed_items = benchmark.select(
        "item_id", item_key.alias("item"), text.alias("item_text")
    )
    with workspace(docs.sparkSession) as store:
        items = store(keyed_items.drop("item_id").distinct())
        ngrams = items.mapInArrow(
            partial(_extract_item_ngrams, length=leak.seed_words),
            f"{_ITEM_FIELD}, gram long",
        )
        seeds = store(_build_seed_index(ngrams.distinct()))
        aligned = store(
            _extract_candidate_passages(select_keyed_texts(docs), seeds, leak, store)
            .join(broadcast_if_small(_collect_group_members(seeds, items)), "group")
            .mapInArrow(
                partial(_align_batches, leak=leak),
                f"{KEY_FIELD}, {_ITEM_FIELD}, score double, start long, stop long",
            )
        )
        sort_key = F.struct(-F.col("score"), "start", "stop")
        best_match = F.min_by(F.struct("score", "start", "stop"), sort_key)
        return checkpoint(
            aligned.join(keyed_items.select("item_id", "item").distinct(), "item")
            .groupBy(KEY_COLUMN, "item_id")
            .agg(best_match.alias("best"))
            .select(KEY_COLUMN, "item_id", "best.*")
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, leak: LeakConfig = LeakConfig()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the detected ``leaks`` for each input row.

    ``benchmark`` has ``item_id`` and ``text`` columns and may be of any size. Each leak is the best
    match for one item: its ``item_id``, a ``score`` (1 for a complete verbatim copy), and code point
    offsets ``start`` and ``stop`` (exclusive). Ties go to the earliest match. A match is attempted
    wherever a text shares ``leak.seed_words`` consecutive words with the item.

    Texts are searched without truncation. Documents and items that are null, empty or shorter than
    a seed never match. Null ids pass through, duplicate rows get identical results and duplicate
    items count once. Empty ``docs`` returns no rows, an empty benchmark flags no documents, and
    other columns are ignored.
    """
    leak_struct = F.struct("item_id", "score", "start", "stop")
    leaks = (
        _compute_leaks(docs, benchmark, leak)
        .groupBy(KEY_COLUMN)
        .agg(F.collect_list(leak_struct).alias("leaks"))
    )
    return (
        docs.select(document_key(docs).alias(KEY_COLUMN))
        .join(leaks, KEY_COLUMN, "left")
        .select(
            "key.doc_id",
            F.col("leaks").isNotNull().alias("contaminated"),
            F.coalesce(F.sort_array("leaks"), F.array()).alias("leaks"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, leak: LeakConfig = LeakConfig()
) -> DataFrame:
    """Drop the rows that :func:`find_leaks` flags as contaminated, preserving all columns."""
    return without(docs, document_key(docs), _compute_leaks(docs, benchmark, leak))
