"""Test the predefined queries on the sample tables against results computed without Spark."""

import html
import re

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cabstand.llm import queries
from cabstand.llm.__main__ import main
from cabstand.llm.chunks import get_tokenizer_path
from tests.comparing import assert_rows, rows
from tests.llm.corpus import Doc
from tests.llm.test_line_dedup import reference_line_dedup
from tests.llm.test_mixing import assert_on_target, reference_targets
from tests.llm.test_quality_rules import counts_by_hand
from tests.llm.test_simhash import reference_clusters


def table(folder: str, name: str, *columns: str) -> list[tuple]:
    return rows(pq.read_table(f"{folder}/{name}.parquet", columns=list(columns)))


@pytest.fixture(scope="module")
def docs(small_tables) -> list[Doc]:
    return [Doc(*row) for row in table(small_tables, "documents", *Doc._fields)]


def test_simhash_classes(spark, small_tables, docs):
    expected = [
        (doc_id, f"{fp:016x}", cluster_id)
        for doc_id, fp, cluster_id in reference_clusters(docs)
    ]
    assert_rows(queries.simhash_classes(spark, small_tables), expected)


def test_token_counts(spark, small_tables, docs):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.COUNTING_TOKENIZER))
    counts = [len(tokenizer.encode(doc.text, add_special_tokens=False)) for doc in docs]
    expected = [
        (doc.doc_id, len(doc.text.encode()), n, n > 2048)
        for doc, n in zip(docs, counts)
    ]
    assert_rows(
        queries.token_counts(spark, small_tables).drop("n_whole_tokens"), expected
    )


def test_benchmark_leaks(spark, small_tables, docs):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        (item_id, normalize(text))
        for item_id, text in table(small_tables, "benchmark", "item_id", "text")
    ]
    texts = [(doc.doc_id, normalize(doc.text)) for doc in docs]
    expected = [
        (doc_id, [item_id for item_id, item in items if item in text])
        for doc_id, text in texts
    ]
    assert any(item_ids for _, item_ids in expected)
    assert_rows(
        queries.benchmark_leaks(spark, small_tables).select("doc_id", "item_ids"),
        expected,
    )


def test_page_texts(spark, large_tables):
    expected = []
    for page_id, url, markup in table(large_tables, "pages", "page_id", "url", "html"):
        text_nodes = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(node).split()) for node in text_nodes))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_texts(spark, large_tables), expected)


def test_quality_verdicts(spark, medium_tables):
    docs = [Doc(*row) for row in table(medium_tables, "documents", *Doc._fields)]
    verdicts = rows(queries.quality_verdicts(spark, medium_tables))
    assert_rows([row[:7] for row in verdicts], map(counts_by_hand, docs))
    labels = dict(table(medium_tables, "labels", "doc_id", "quality"))
    matches = [
        pred == labels[doc_id]
        for doc_id, *_, failed, pred, _ in verdicts
        if doc_id in labels and not failed
    ]
    assert sum(matches) >= 0.99 * len(matches) > 0


def test_deduplicated_lines(spark, small_tables, docs):
    expected = [(*row, len(row[2])) for row in reference_line_dedup(docs)]
    assert_rows(queries.deduplicated_lines(spark, small_tables), expected)


def test_source_mix(spark, small_tables, docs):
    plan = rows(queries.source_mix(spark, small_tables))
    assert_rows([row[:4] for row in plan], reference_targets(docs))
    assert_on_target(plan)


def test_cli_writes_scores_and_shards(spark, small_tables, docs, tmp_path):
    for name in ("quality_scores", "training_sequences"):
        main(
            [name, f"--data={small_tables}", f"--output={tmp_path}/{name}.parquet"],
            spark,
        )
    assert_rows(table(tmp_path, "quality_scores", "doc_id"), [doc[:1] for doc in docs])
    index = pq.read_table(f"{tmp_path}/training_sequences.parquet/index")
    assert set(sum(index["doc_ids"].to_pylist(), [])) == {doc.doc_id for doc in docs}
