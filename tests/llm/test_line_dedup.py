import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from cabstand.llm.line_dedup import LineDedupConfig, deduplicate_lines
from cabstand.session import overriding
from tests.comparing import assert_rows, rows
from tests.llm.corpus import (
    Doc,
    apply_random_edits,
    make_docs_df,
    lower_ascii,
    edge_case_docs,
    random_text,
    split_words,
)


def reference_line_dedup(docs: list[Doc], threshold: str = "0.8") -> list[tuple]:
    """Deduplicate lines by Jaccard similarity to every earlier line that shares a token."""
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    sizes = []
    inverted_index = defaultdict(list)
    results = {}
    for doc in sorted(set(docs), key=lambda doc: (doc.doc_id is None, doc.doc_id or 0)):
        retained_lines, removed_indices = [], []
        for line_index, line in enumerate((doc.text or "").split("\n")):
            tokens = set(split_words(lower_ascii(line)))
            overlaps = Counter(
                line_id for token in tokens for line_id in inverted_index[token]
            ).items()
            if any(
                n * denominator >= numerator * (len(tokens) + sizes[other] - n)
                for other, n in overlaps
            ):
                removed_indices.append(line_index)
            else:
                retained_lines.append(line)
            for token in tokens:
                inverted_index[token].append(len(sizes))
            sizes.append(len(tokens))
        results[doc] = (
            doc.doc_id,
            doc.text and "\n".join(retained_lines),
            removed_indices,
        )
    return [results[doc] for doc in docs]


@pytest.fixture(scope="module")
def docs() -> list[Doc]:
    """Build groups of similar lines of varying lengths, above and below the dedup threshold."""
    rng = random.Random(1)
    vocabulary = random_text(rng, 14).split()
    lines = [
        " ".join(rng.choices(vocabulary, k=rng.randint(1, 14))) for _ in range(400)
    ]
    for length, copies in {5: 30, 12: 150, 40: 60, 165: 25, 660: 10, 5000: 3}.items():
        original = random_text(rng, length)
        lines += [
            apply_random_edits(rng, original, rng.randint(0, 1 + length // 5))
            for _ in range(copies)
        ]
    lines += ["", " ", "a b c d e", "D C B A", "a b c x y z"] * 3
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    return [*map(Doc, rng.sample(range(1000), len(texts)), texts), *edge_case_docs()]


@pytest.mark.parametrize(
    "match",
    [LineDedupConfig(), LineDedupConfig(max_list=8), LineDedupConfig(threshold=0.55)],
    ids=str,
)
def test_line_dedup_matches_all_pairs_reference(spark, docs, match):
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}):
        actual = rows(deduplicate_lines(make_docs_df(spark, docs), match))
    expected = reference_line_dedup(docs, str(match.threshold))
    assert_rows(actual, expected)
    assert 200 < sum(len(removed_indices) for _, _, removed_indices in expected) < 650


def test_removed_lines_still_match_later_lines_and_threshold_is_inclusive(spark):
    text = "a b c d\na b c d e\n\na b c d e f\na b c"
    assert rows(deduplicate_lines(make_docs_df(spark, [Doc(1, text)]))) == [
        (1, "a b c d\n\na b c", [1, 3])
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert rows(deduplicate_lines(make_docs_df(spark, []))) == []
