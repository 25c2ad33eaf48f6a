import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from cabstand.llm.mixing import MixConfig, cyclic_weights, mix_sources, plan_mix
from cabstand.operators.frames import create_local_df
from tests.comparing import assert_rows, rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    Doc,
    make_docs_df,
    edge_case_docs,
    split_words,
)

DEEP_TREE_MIX = MixConfig(fan_in=8)


def reference_targets(docs: list[Doc]) -> list[tuple]:
    """Return the expected (ID, size, source size, source target) for each document."""
    sizes = Counter()
    for doc in docs:
        sizes[doc.source] += len(split_words(doc.text))
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([3, 1, 2]))
    )
    targets = dict.fromkeys(sizes, 0.0)
    remaining_budget = 1.5 * sizes.total()
    while remaining_budget:
        for source, weight in weights.items():
            targets[source] += remaining_budget * weight / sum(weights.values())
        capped_sources = [
            source for source in weights if targets[source] > 2 * sizes[source]
        ]
        remaining_budget = sum(
            targets[source] - 2 * sizes[source] for source in capped_sources
        )
        for source in capped_sources:
            targets[source] = 2.0 * sizes[source]
            del weights[source]
    return [
        (d.doc_id, len(split_words(d.text)), sizes[d.source], targets[d.source])
        for d in docs
    ]


def assert_on_target(plan: list[tuple]) -> None:
    by_source = defaultdict(list)
    for _, size, source_size, target, sampled_size, source, copies in plan:
        assert sampled_size == size * copies and copies <= 2
        assert not source_size or abs(copies - target / source_size) < 1
        by_source[source, target].append((size, sampled_size))
    for (_, target), documents in by_source.items():
        assert (
            abs(sum(sampled_size for _, sampled_size in documents) - target)
            <= max(documents)[0] / 2 + 0.01
        )


@pytest.fixture(scope="module")
def docs() -> list[Doc]:
    rng = random.Random(1)
    doc_counts = {
        "Zeta": 5,
        "alpha": 500,
        "beta": 40,
        "gamma": 300,
        "😀": 150,
        "\uffee": 150,
        None: 90,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    baseline_docs = [
        Doc(n, "w " * rng.randint(1, 400), source=name)
        for n, name in enumerate(sources)
    ]
    return [*baseline_docs, *edge_case_docs(), Doc(5000, "", source="wordless")]


@pytest.fixture(scope="module")
def plan(spark, docs) -> list[tuple]:
    docs_df = make_docs_df(spark, docs)
    return rows(plan_mix(docs_df, cyclic_weights(docs_df, [3, 1, 2]), DEEP_TREE_MIX))


def test_targets_match_reference(plan, docs):
    assert_rows([row[:4] for row in plan], reference_targets(docs))
    assert {target == 2 * size for _, _, size, target, *_ in plan if size} == {
        False,
        True,
    }


def test_each_source_is_within_half_a_document_of_its_target(plan):
    assert_on_target(plan)


def test_mix_matches_plan_regardless_of_row_order_and_partitioning(spark, docs, plan):
    docs_df = make_docs_df(spark, docs[::-1], partitions=1)
    mixed_rows = rows(
        mix_sources(docs_df, cyclic_weights(docs_df, [3, 1, 2]), DEEP_TREE_MIX)
    )
    expected = [row[:2] for row in plan for _ in range(row[-1])]
    assert_rows([(row[0], len(split_words(row[1]))) for row in mixed_rows], expected)
    assert {row[4:] for row in mixed_rows} == {tuple(CONFLICTING_COLUMNS)}


def test_sampling_has_no_length_bias_and_excludes_unweighted_sources(spark):
    docs = [Doc(n, "w " * (40 if n % 2 else 2)) for n in range(6000)]
    docs += [Doc(-1, "w", source="unlisted"), Doc(-2, "w", source="zero")]
    weights_df = create_local_df(
        spark, [("web", 1), ("zero", 0)], {"source": "string", "weight": "int"}
    )
    plan_df = plan_mix(make_docs_df(spark, docs), weights_df, MixConfig(budget=0.3))
    sampling_rates = dict(rows(plan_df.groupBy("size").avg("copies")))
    assert sampling_rates == {
        1: 0,
        2: pytest.approx(0.3, abs=0.03),
        40: pytest.approx(0.3, abs=0.003),
    }


def test_source_meets_target_with_many_duplicate_rows(spark):
    docs = [Doc(0, "w " * 10)] * 1000 + [Doc(n, "w " * 7) for n in range(1, 2001)]
    docs_df = make_docs_df(spark, docs)
    weights_df = cyclic_weights(docs_df, [1])
    config = MixConfig(budget=1.4005)
    plan = rows(plan_mix(docs_df, weights_df, config))
    assert_on_target(plan)
    assert sum(copies for doc_id, *_, copies in plan if doc_id == 0) in (1400, 1401)
    expected = [(doc_id,) for doc_id, *_, copies in plan for _ in range(copies)]
    assert_rows(mix_sources(docs_df, weights_df, config).select("doc_id"), expected)


def test_empty_corpus_returns_empty_plan(spark):
    empty_df = make_docs_df(spark, [])
    assert rows(plan_mix(empty_df, cyclic_weights(empty_df, [1]))) == []
