import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cabstand.llm import tables
from cabstand.llm.arrays import bounded_spans, rebatch_by_group
from cabstand.llm.components import connected_components
from cabstand.llm.word_hashes import scan_words
from cabstand.operators.frames import create_local_df
from cabstand.session import overriding
from tests.comparing import rows
from tests.llm.corpus import lower_ascii, split_words


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbé\x00\u00a0 \n\t", max_size=40), max_size=6))
def test_hashes_are_equal_iff_normalized_words_are_equal(texts):
    scanned = scan_words(pa.array(["left out", *texts], pa.string())[1:])
    words = [split_words(lower_ascii(text)) for text in texts]
    assert np.diff(scanned.bounds).tolist() == list(map(len, words))
    pairs = set(zip(sum(words, []), scanned.hashes.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_spans_respect_size_limit_unless_single_element_exceeds_it():
    spans = bounded_spans(np.array([3, 2, 9, 0, 1, 4, 1]), 5)
    assert [(span.start, span.stop) for span in spans] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]


def test_rebatching_does_not_split_groups():
    batches = [
        pa.record_batch({"n": keys}) for keys in ([1, 1], [1, 2], [2], [2, 3, 4], [5])
    ]
    rebatched = [batch["n"].to_pylist() for batch in rebatch_by_group(batches, "n")]
    assert rebatched == [[1, 1, 1], [2, 2, 2, 3], [4, 5]]


def test_skew_safe_join_distributes_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(tables, "HOT_KEYS", 2)
    skewed_df = spark.range(3000).select(
        "id", F.expr("if(id < 2000, 7, id)").alias("n")
    )
    lookup_df = spark.range(2500).select(
        F.col("id").alias("n"), (F.col("id") * 2).alias("double")
    )
    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overriding(spark, overrides):
        joined_rows = rows(
            tables.skew_safe_left_join(skewed_df, lookup_df, "n").withColumn(
                "task", F.spark_partition_id()
            )
        )
    assert all(
        double == (2 * n if n < 2500 else None) for _, n, double, _ in joined_rows
    )
    assert (
        len(joined_rows) == 3000
        and max(Counter(row[3] for row in joined_rows).values()) < 1200
    )


def test_skew_safe_join_distributes_duplicates_and_matches_nulls_in_struct_keys(
    spark, monkeypatch
):
    monkeypatch.setattr(tables, "HOT_KEYS", 2)
    skewed_df = spark.range(0, 3000, 1, 6).selectExpr(
        "struct(if(id < 2000, NULL, id) AS n) AS key"
    )
    lookup_df = spark.range(2500).selectExpr(
        "struct(nullif(id, 0) AS n) AS key", "id AS value"
    )
    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overriding(spark, overrides):
        joined_rows = rows(
            tables.skew_safe_left_join(skewed_df, lookup_df, "key").select(
                "value", F.spark_partition_id()
            )
        )
    value_counts, partition_sizes = map(Counter, zip(*joined_rows))
    assert value_counts == {0: 2000, None: 500} | dict.fromkeys(range(2000, 2500), 1)
    assert max(partition_sizes.values()) <= 500


def test_finds_connected_components_across_partitions(spark):
    chain = list(range(150))
    star = list(range(-120, -1))
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        (500, 501),
        (501, 500),
    ]
    random.Random(1).shuffle(edges)
    edges_df = create_local_df(spark, edges, {"left": "bigint", "right": "bigint"})
    small_batches = overriding(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    )
    with small_batches, tables.workspace(spark) as store:
        roots = rows(connected_components(edges_df, store, links_per_task=30))
    labels = {root for _, root in roots}
    components = [
        sorted(node for node, root in roots if root == label) for label in labels
    ]
    assert sorted(components) == [star, chain, [500, 501]]
