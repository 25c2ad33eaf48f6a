"""Quality rules with per-language, per-source thresholds, using only built-in Spark functions.

An outlier on a news site can be normal on a code forum, and German words are longer than English
ones. Each signal's quartiles are therefore estimated per language and source with a quantile
sketch, and a document fails if it is an outlier within its group. Unlike a percentile cutoff,
interquartile range (IQR) fences remove nothing from a clean source.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.llm.columns import (
    KEY_COLUMN,
    WORD_PATTERN,
    document_key,
    let,
    sanitize_text,
    split_words,
)
from cabstand.llm.sketches import QuantileSketch
from cabstand.llm.tables import skew_safe_left_join, without
from cabstand.operators.materialize import broadcast_if_small, checkpoint

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_GROUP_COLUMNS = ("lang", "source")
_WINDOW_WORDS = 3


class QualitySignal(NamedTuple):
    """A ratio of two counts. ``slack`` adds a margin to the fences, even when the IQR is zero."""

    name: str
    numerator: str
    denominator: str
    slack: float
    two_sided: bool = False

    def value(self) -> Column:
        return F.try_divide(self.numerator, self.denominator)


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", slack=0.9, two_sided=True),
    QualitySignal("symbols", "n_symbols", "n_words", slack=0.1),
    QualitySignal("capitals", "n_capitals", "word_chars", slack=0.2),
    QualitySignal("non_letters", "n_non_letters", "word_chars", slack=0.2),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", slack=0.4),
    QualitySignal("repetition", "n_repeat_words", "n_words", slack=0.4),
)


@dataclass(frozen=True)
class QualityRules:
    """Settings for the base rules and the outlier fences.

    Fences lie ``spreads`` interquartile ranges plus the signal's slack beyond the quartiles. A
    (language, source) group with fewer than ``min_group`` documents falls back to its language's
    fences, or to the corpus-wide fences if the language is also too small.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    spreads: float = 3.0
    min_group: int = 30
    sketch: QuantileSketch = QuantileSketch()
    signals: tuple[QualitySignal, ...] = SIGNALS


def _find_duplicate_items(
    items: Column, key_func: Callable[[Column], Column]
) -> Column:
    """Return the items whose key is not unique. Sorting the items must make equal keys adjacent."""

    def select_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_key, next_key = (
                key_func(F.get(sorted_items, index + offset)) for offset in (-1, 1)
            )
            return (key_func(item) == prev_key) | (key_func(item) == next_key)

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), select_duplicates)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    N-grams are first sorted as integers with the hash in the high bits and the position in the low
    bits. Only those with duplicate hashes are compared as text, giving an exact count in O(n log n).
    """

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(tokens, start + offset) for offset in range(_WINDOW_WORDS)]

    def encode_ngram(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 31).bitwiseOR(start)

    def decode_ngram(code: Column) -> Column:
        start = code.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    codes = F.transform(
        F.sequence(F.lit(0), F.size(tokens) - _WINDOW_WORDS), encode_ngram
    )
    candidates = F.transform(
        _find_duplicate_items(codes, lambda code: F.shiftright(code, 31)), decode_ngram
    )
    starts = _find_duplicate_items(candidates, lambda candidate: candidate["text"])[
        "start"
    ]
    covered_positions = F.transform(
        starts, lambda start: F.sequence(start, start + (_WINDOW_WORDS - 1))
    )
    count = F.size(F.array_distinct(F.flatten(covered_positions)))
    return F.when(F.size(tokens) > _WINDOW_WORDS, count).otherwise(0)


def compute_text_counts(docs: DataFrame) -> DataFrame:
    """Return each row's key, language, source and the counts used by the quality rules."""
    text = F.col("text")
    tokens = F.col("tokens")
    lines = F.col("lines")
    counts = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.array_join(tokens, "")),
        "n_symbols": F.regexp_count("marks", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": let(tokens, _count_repeated_words),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count("marks", F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count("marks", F.lit(r"[^\p{L}\p{M}]")),
    }
    group_columns = [F.col(name).cast("string") for name in _GROUP_COLUMNS]
    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    # Most characters are in none of the counted classes, so strip them first to scan them only once.
    remaining_chars = F.regexp_replace(text, r"[a-z\x20\x09-\x0D]+", "")
    return (
        docs.select(
            document_key(docs, *_GROUP_COLUMNS).alias(KEY_COLUMN),
            *group_columns,
            sanitize_text()
        )
        .withColumns(
            {
                "tokens": split_words(text),
                "lines": nonblank_lines,
                "marks": remaining_chars,
            }
        )
        .select(
            KEY_COLUMN,
            *_GROUP_COLUMNS,
            *(count.cast("long").alias(name) for name, count in counts.items())
        )
    )


def _fences_from_sketches(
    sketches: DataFrame, keys: list[str], rules: QualityRules
) -> DataFrame:
    """Merge sketches by ``keys`` and return each group's ``n_docs`` and ``fences``."""

    def build_fence(signal: QualitySignal) -> Column:
        matches_signal = F.col("signal") == signal.name
        q1, q3 = (
            F.max(F.when(matches_signal, F.col("quantiles")[i])) for i in range(2)
        )
        margin = rules.spreads * (q3 - q1) + signal.slack
        low = q1 - margin if signal.two_sided else F.lit(0.0)
        return F.struct(low.alias("low"), (q3 + margin).alias("high")).alias(
            signal.name
        )

    merged = rules.sketch.merge(sketches, [*keys, "signal"])
    quartiles = rules.sketch.quantiles(merged, [*keys, "signal"], [0.25, 0.75])
    return quartiles.groupBy(*keys).agg(
        F.max("count").alias("n_docs"),
        F.struct(*map(build_fence, rules.signals)).alias("fences"),
    )


def compute_adaptive_fences(
    counts: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute ``n_docs`` and per-signal ``fences`` for each (language, source) ``group``.

    Each task builds sketches locally and only bucket counts are shuffled, so a dominant source
    causes no skew. Language-level and corpus-wide sketches are merged from the group sketches.
    """
    signals = [signal.value().alias(signal.name) for signal in rules.signals]
    values = counts.unpivot(list(_GROUP_COLUMNS), signals, "signal", "value")
    sketches = checkpoint(
        rules.sketch.build(values, [*_GROUP_COLUMNS, "signal"], F.col("value"))
    )
    reliable_fences = F.when(F.col("n_docs") >= rules.min_group, F.col("fences"))
    language_key = F.struct("lang").alias("language")
    group_fences = _fences_from_sketches(sketches, list(_GROUP_COLUMNS), rules).select(
        F.struct(*_GROUP_COLUMNS).alias("group"),
        language_key,
        "n_docs",
        reliable_fences.alias("own"),
    )
    language_fences = _fences_from_sketches(sketches, ["lang"], rules).select(
        language_key, reliable_fences.alias("borrowed")
    )
    corpus_fences = _fences_from_sketches(sketches, [], rules).select("fences").scalar()
    return group_fences.join(broadcast_if_small(language_fences), "language").select(
        "group", "n_docs", F.coalesce("own", "borrowed", corpus_fences).alias("fences")
    )


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    counts = checkpoint(
        compute_text_counts(docs).withColumn("base_failed", base_failed)
    )
    fences = checkpoint(
        compute_adaptive_fences(counts.filter("NOT base_failed"), rules)
    )

    def flag_outlier(signal: QualitySignal) -> Column:
        fence = F.col("fences")[signal.name]
        return F.when(~signal.value().between(fence["low"], fence["high"]), signal.name)

    return (
        skew_safe_left_join(
            counts.withColumn("group", F.struct(*_GROUP_COLUMNS)),
            fences,
            "group",
            "n_docs",
        )
        .withColumn(
            "outliers", F.array_compact(F.array(*map(flag_outlier, rules.signals)))
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, base counts, ``base_failed``, ``kept`` and ``outliers``.

    A document fails the base rules if it is too short or too repetitive. The remaining documents
    determine the fences for their ``lang`` and ``source``, and are kept unless ``outliers`` lists a
    signal outside its fences (bounds are inclusive). Null and empty texts have no words, and long
    texts are not truncated. A null language or source forms its own group. Null ids pass through.
    Duplicate rows are all counted and get the same result. Empty input returns no rows, and other
    columns are ignored.
    """
    return _apply_quality_rules(docs, rules).select(
        "key.doc_id", *BASE_COUNTS, "base_failed", "kept", "outliers"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all columns."""
    return without(
        docs,
        document_key(docs, *_GROUP_COLUMNS),
        _apply_quality_rules(docs, rules).filter("NOT kept"),
    )
