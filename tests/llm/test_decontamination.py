import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabstand.llm.alignment import align
from cabstand.llm.decontamination import drop_contaminated, find_leaks
from cabstand.operators.frames import create_local_df
from tests.comparing import assert_rows, rows
from tests.llm.corpus import (
    Doc,
    apply_random_edits,
    make_docs_df,
    edge_case_docs,
    random_text,
    rows_with_extra_columns,
)

RNG = random.Random(1)
STOCK_PHRASE = "which of the following"
BENCHMARK_ITEMS = {
    1: random_text(RNG, 40),
    2: f"{STOCK_PHRASE} {random_text(RNG, 16)}",
    3: random_text(RNG, 400),
    4: random_text(RNG, 5),
    5: random_text(RNG, 30),
    None: random_text(RNG, 25),
}


def embed_in_prose(passage: str) -> str:
    return f"{random_text(RNG, 120)} 😀 {passage}\n{random_text(RNG, 80)}"


def slice_item_words(item_id: int, *slice_args: int) -> str:
    return " ".join(BENCHMARK_ITEMS[item_id].split()[slice(*slice_args)])


def replace_every_fourth_word(text: str) -> str:
    return " ".join(
        "other" if i % 4 == 3 else word for i, word in enumerate(text.split())
    )


# Case name -> (document text, expected IDs of leaked benchmark items).
CASES = {
    "verbatim": (embed_in_prose(BENCHMARK_ITEMS[1]), [1]),
    "twice": (
        embed_in_prose(BENCHMARK_ITEMS[1]) + " " + embed_in_prose(BENCHMARK_ITEMS[1]),
        [1],
    ),
    "alone": (BENCHMARK_ITEMS[2], [2]),
    "restyled": (
        embed_in_prose("“" + "”,\n— ".join(BENCHMARK_ITEMS[1].upper().split())),
        [1],
    ),
    "edited": (embed_in_prose(apply_random_edits(RNG, BENCHMARK_ITEMS[1], 8)), [1]),
    "paraphrased": (embed_in_prose(replace_every_fourth_word(BENCHMARK_ITEMS[1])), [1]),
    "long excerpt": (embed_in_prose(slice_item_words(3, 100, 150)), [3]),
    "thirteen words": (embed_in_prose(slice_item_words(3, 200, 213)), [3]),
    "twelve words": (embed_in_prose(slice_item_words(3, 300, 312)), []),
    "two items": (
        embed_in_prose(BENCHMARK_ITEMS[4]) + " " + embed_in_prose(BENCHMARK_ITEMS[2]),
        [2, 4],
    ),
    "nameless item": (embed_in_prose(BENCHMARK_ITEMS[None]), [None]),
    "at the far end": (f"{random_text(RNG, 60_000)} {BENCHMARK_ITEMS[1]}", [1]),
    "short excerpt": (embed_in_prose(slice_item_words(1, 8)), []),
    "most of a short item": (embed_in_prose(slice_item_words(4, 4)), []),
    "same words in another order": (
        embed_in_prose(
            slice_item_words(1, 3) + " " + slice_item_words(1, None, None, -1)
        ),
        [],
    ),
}
NEAR_COPY_DOCS = [
    Doc(1000 + n, embed_in_prose(replace_every_fourth_word(BENCHMARK_ITEMS[5])))
    for n in range(150)
]
NEAR_COPY_DOCS += [Doc(1500 + n, embed_in_prose(BENCHMARK_ITEMS[4])) for n in range(30)]
CLEAN_DOCS = [
    Doc(2000 + n, embed_in_prose(STOCK_PHRASE)) for n in range(100)
] + edge_case_docs()
DOCS = (
    [Doc(n, text) for n, (text, _) in enumerate(CASES.values())]
    + NEAR_COPY_DOCS
    + CLEAN_DOCS
)


def make_benchmark_df(spark, items: list[tuple]):
    df = create_local_df(spark, items, {"item_id": "bigint", "text": "string"})
    return df.selectExpr("*", "1 AS item", "2 AS doc_id")


@pytest.fixture(scope="module")
def found(spark) -> list[tuple]:
    edge_cases = [
        (1, BENCHMARK_ITEMS[1]),
        (6, None),
        (7, ""),
        (8, "Two words"),
        (9, "?!"),
    ]
    benchmark_df = make_benchmark_df(spark, [*BENCHMARK_ITEMS.items(), *edge_cases])
    return rows(find_leaks(make_docs_df(spark, [*DOCS, DOCS[0]]), benchmark_df))


@pytest.mark.parametrize("case", CASES)
def test_detects_leaks_without_false_positives(found, case):
    (_, contaminated, leaks), *_ = (
        row for row in found if row[0] == list(CASES).index(case)
    )
    assert [leak["item_id"] for leak in leaks] == CASES[case][1]
    assert contaminated == bool(leaks)


def test_span_is_first_best_match_in_code_point_offsets(found):
    verbatim_rows = [row for row in found if row[0] in (0, 1)]
    assert len(verbatim_rows) == 3
    for doc_id, _, (leak,) in verbatim_rows:
        start = DOCS[doc_id].text.index(BENCHMARK_ITEMS[1])
        assert leak == {
            "item_id": 1,
            "score": 1,
            "start": start,
            "stop": start + len(BENCHMARK_ITEMS[1]),
        }


def test_detects_items_without_rare_seeds_and_ignores_stock_phrases(found):
    actual = [row[:2] for row in found if row[0] not in range(len(CASES))]
    expected = [(doc.doc_id, True) for doc in NEAR_COPY_DOCS]
    assert_rows(actual, expected + [(doc.doc_id, False) for doc in CLEAN_DOCS])


def find_leaked_items(spark, texts: list[str], items: list[str]) -> list[list[int]]:
    """Return the indices of the leaked ``items`` for each text."""
    docs_df = make_docs_df(spark, [Doc(n, text) for n, text in enumerate(texts)])
    leaks_df = find_leaks(docs_df, make_benchmark_df(spark, list(enumerate(items))))
    return [
        list(item_ids)
        for _, item_ids in sorted(rows(leaks_df.select("doc_id", "leaks.item_id")))
    ]


def test_shared_passage_or_template_matches_all_items_containing_it(spark):
    # The questions and their copies are synthetic.
    rng = random.Random(2)
    passage = random_text(rng, 200)
    template = random_text(rng, 10)
    items = [f"{passage} {random_text(rng, 10)}" for _ in range(21)]
    items += [f"{template} {random_text(rng, 8)}" for _ in range(400)]
    thirteen_words, twelve_words = (
        " ".join(passage.split()[50:stop]) for stop in (63, 62)
    )
    texts = [
        embed_in_prose(text)
        for text in (passage, thirteen_words, template, twelve_words)
    ]
    passage_ids = list(range(21))
    template_ids = list(range(21, 421))
    assert find_leaked_items(spark, texts, items) == [
        passage_ids,
        passage_ids,
        template_ids,
        [],
    ]
    docs = [Doc(n, text) for n, text in enumerate(texts)]
    clean_df = drop_contaminated(
        make_docs_df(spark, docs), make_benchmark_df(spark, list(enumerate(items)))
    )
    assert_rows(clean_df, rows_with_extra_columns(docs[3:]))


def test_one_intact_seed_detects_leak_regardless_of_item_frequency(spark):
    # The item and its corrupted copies are synthetic.
    item = random_text(random.Random(3), 45)

    def make_corrupted_copy(*intact_indices: int) -> str:
        words = (
            w if i % 3 < 2 or i in intact_indices else "other"
            for i, w in enumerate(item.split())
        )
        return embed_in_prose(" ".join(words))

    copies = [
        make_corrupted_copy(44),
        make_corrupted_copy(20),
        make_corrupted_copy(2, 38),
    ]
    assert find_leaked_items(spark, copies, [item]) == [[0]] * 3
    assert find_leaked_items(spark, copies + [item] * 30, [item]) == [[0]] * 33


def test_handles_empty_benchmark_or_empty_corpus(spark):
    clean_df = drop_contaminated(
        make_docs_df(spark, DOCS[:3]), make_benchmark_df(spark, [])
    )
    assert_rows(clean_df, rows_with_extra_columns(DOCS[:3]))
    assert (
        rows(
            find_leaks(
                make_docs_df(spark, []),
                make_benchmark_df(spark, [(1, BENCHMARK_ITEMS[1])]),
            )
        )
        == []
    )


def best_alignment_score(item: list[int], passage: list[int]) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal_score = scores[i, j] + (2 if item[i] == passage[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    return scores.max()


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(0, 4), max_size=12), st.lists(st.integers(0, 4), max_size=25)
)
def test_alignment_matches_full_matrix_smith_waterman(item, passage):
    score, start, stop = align(np.array(item, np.uint64), np.array(passage, np.uint64))
    assert (
        score
        == best_alignment_score(item, passage)
        == best_alignment_score(item, passage[start:stop])
    )


def test_leaks_match_brute_force_alignment_of_pairs_sharing_a_seed(spark):
    # The synthetic vocabulary is small enough that every seed is frequent and shared.
    rng = random.Random(4)
    items = [rng.choices(range(5), k=rng.randint(3, 28)) for _ in range(30)]
    texts = [rng.choices(range(7), k=rng.randint(0, 40)) for _ in range(60)]

    def get_seeds(text: list[int]) -> set[tuple]:
        return set(zip(text, text[1:], text[2:]))

    def is_leak(text: list[int], item: list[int]) -> bool:
        min_matches = max(min((len(item) + 1) // 2, 13), min(len(item), 8))
        return (
            bool(get_seeds(text) & get_seeds(item))
            and best_alignment_score(item, text) >= 2 * min_matches
        )

    expected = [
        [n for n, item in enumerate(items) if is_leak(text, item)] for text in texts
    ]
    assert any(expected) and not all(expected)
    string_inputs = (
        [" ".join(map(str, text)) for text in dataset] for dataset in (texts, items)
    )
    assert find_leaked_items(spark, *string_inputs) == expected
