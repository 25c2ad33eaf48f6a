import random
import re
from collections import Counter

import numpy as np
import pytest

from cabstand.llm.quality_rules import evaluate_quality
from cabstand.llm.sketches import QuantileSketch
from cabstand.operators.frames import create_local_df
from tests.comparing import assert_rows, rows
from tests.llm.corpus import Doc, make_docs_df, edge_case_docs, random_text, split_words


def counts_by_hand(doc: Doc) -> tuple:
    text = doc.text or ""
    words = split_words(doc.text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        doc.doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


RNG = random.Random(1)


def make_symbol_heavy_text(length: int) -> str:
    return random_text(RNG, length).replace("a ", "* ").replace("o ", "& ")


def make_long_word_text(length: int) -> str:
    return random_text(RNG, length, syllables=(4, 5))


BASELINE_DOCS = [Doc(100 + n, random_text(RNG, 120)) for n in range(120)]
BASELINE_DOCS += [
    Doc(300 + n, make_symbol_heavy_text(120), source="forum") for n in range(30)
]
BASELINE_DOCS += [Doc(400 + n, make_long_word_text(120), "de") for n in range(30)]

# Document -> signals expected to be outliers for its language and source.
OUTLIER_CASES = {
    Doc(1, make_symbol_heavy_text(120)): ["symbols"],
    Doc(2, make_symbol_heavy_text(120), source="forum"): [],
    Doc(3, make_long_word_text(120)): ["word_length"],
    Doc(4, random_text(RNG, 120), "de"): ["word_length"],
    Doc(5, random_text(RNG, 120).upper()): ["capitals"],
    Doc(
        6, make_long_word_text(120), "de", "a source too small for fences of its own"
    ): [],
    Doc(7, random_text(RNG, 120), "de", None): ["word_length"],
    Doc(8, make_long_word_text(120), "a language too small for fences of its own"): [
        "word_length"
    ],
}

REPEATED_PHRASE = random_text(RNG, 15)
BOUNDARY_TEXTS = [
    "a a a",
    "a a a a",
    "a b c A b c",
    "x\nx\r\nx\n \n \n",
    random_text(RNG, 49),
    random_text(RNG, 50),
]
BOUNDARY_TEXTS += [
    f"{REPEATED_PHRASE} {random_text(RNG, gap)} {REPEATED_PHRASE}" for gap in (29, 30)
]
BOUNDARY_TEXTS += [" ".join(RNG.choices("abcde\n", k=90)) for _ in range(10)]
DOCS = [
    *OUTLIER_CASES,
    *BASELINE_DOCS,
    *map(Doc, range(500, 600), BOUNDARY_TEXTS),
    *edge_case_docs(),
]


@pytest.fixture(scope="module")
def judged(spark) -> list[tuple]:
    return rows(evaluate_quality(make_docs_df(spark, DOCS)))


def test_base_counts_match_reference(judged):
    assert_rows([row[:7] for row in judged], map(counts_by_hand, DOCS))


def test_outlier_thresholds_depend_on_language_and_source(judged):
    results_by_id = {row[0]: row[7:] for row in judged}
    assert [results_by_id[doc.doc_id] for doc in OUTLIER_CASES] == [
        (not outliers, outliers) for outliers in OUTLIER_CASES.values()
    ]


def test_non_outlier_docs_are_kept_unless_they_fail_base_rules(judged):
    exactly_half_repeated = 507, ["repetition"]
    mismatches = [
        (n, outliers)
        for n, *_, failed, is_kept, outliers in judged
        if is_kept == failed
    ]
    assert [row for row in mismatches if row[0] not in range(100)] == [
        exactly_half_repeated
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert rows(evaluate_quality(make_docs_df(spark, []))) == []


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values = [0.0] * 300 + np.random.default_rng(1).lognormal(0, 3, 3000).tolist()
    records = [(i % 7, value) for i, value in enumerate(values)]
    df = create_local_df(spark, records, {"part": "int", "value": "double"})
    sketch = QuantileSketch(relative_error=0.01)
    probs = [0.05, 0.25, 0.5, 0.75, 1.0]
    merged_df = sketch.merge(sketch.build(df, ["part"], df["value"]), [])
    exact = np.quantile(values, probs, method="inverted_cdf")
    assert rows(sketch.quantiles(merged_df, [], probs)) == [
        (3300, pytest.approx(exact, rel=0.01))
    ]
