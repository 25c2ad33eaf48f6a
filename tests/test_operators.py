"""Check generic operators against brute force on data where a third of the rows are duplicates."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cabstand.operators import materialize, quantiles
from cabstand.operators.asof import asof_join
from cabstand.operators.counting import count_by
from cabstand.operators.frames import create_local_df, union_tagged
from cabstand.operators.ordering import partition_by_range, with_row_index
from cabstand.operators.sampling import mark_sample, sample_per_stratum
from cabstand.session import overriding
from tests.comparing import assert_rows, physical_plan, rows

KEY_VALUE_SCHEMA = {"key": "string", "value": "double"}


@pytest.fixture(scope="module")
def pairs() -> list[tuple]:
    rng = random.Random(1)
    keys = ["big"] * 30 + ["small", None]
    random_pairs = [(rng.choice(keys), rng.randrange(3000) / 7) for _ in range(4000)]
    all_pairs = [*random_pairs, *[("big", 50.5)] * 2000, ("single", 1.0)]
    rng.shuffle(all_pairs)
    return all_pairs


def test_row_index_is_contiguous_and_ordered(spark, pairs):
    indexed_df = with_row_index(
        create_local_df(spark, pairs, KEY_VALUE_SCHEMA).drop("key"), ["value"]
    )
    assert sorted(rows(indexed_df)) == list(
        enumerate(sorted(value for _, value in pairs))
    )


def test_row_index_preserves_input_order_without_sort_keys(spark):
    indexed_df = with_row_index(spark.range(0, 300, 3, numPartitions=7))
    assert sorted(rows(indexed_df)) == list(enumerate(range(0, 300, 3)))


def test_duplicate_rows_are_split_across_range_partitions(spark, pairs):
    indexed_df = with_row_index(
        create_local_df(spark, pairs, KEY_VALUE_SCHEMA).coalesce(1), ["value"]
    )
    partition_sizes = Counter(rows(indexed_df.select(F.spark_partition_id())))
    assert max(partition_sizes.values()) < len(pairs) / 5


@pytest.mark.parametrize("ranged", [False, True])
def test_order_statistics_are_exact(spark, pairs, ranged):
    ranks = {
        "lower": quantiles.lower_median_rank,
        "upper": quantiles.upper_middle,
        "p90": quantiles.nearest_rank(9, 10),
    }
    histogram = count_by(
        create_local_df(spark, pairs, KEY_VALUE_SCHEMA), "key", "value"
    )
    if ranged:
        histogram = partition_by_range(histogram, ["key", "value"])
    compute_stats = (
        quantiles.ranged_order_statistics if ranged else quantiles.order_statistics
    )
    expected = []
    for key in {key for key, _ in pairs}:
        values = sorted(value for row_key, value in pairs if row_key == key)
        n = len(values)
        indices = ((n - 1) // 2, n // 2, math.ceil(9 * n / 10) - 1)
        expected.append((key, n, *(values[index] for index in indices)))
    assert_rows(compute_stats(histogram, ["key"], "value", ranks), expected)


@pytest.mark.parametrize(("size", "half"), [(0, 0), (1, 0), (3, 2), (5, 2), (6, 3)])
def test_sample_size_rounds_half_to_even(spark, size, half):
    assert mark_sample(spark.range(size), 0.5, seed=1).filter("drawn").count() == half


def test_sample_depends_only_on_rows_and_seed(spark, pairs):
    def draw_sample(records: list[tuple], num_partitions: int, seed: int) -> Counter:
        df = create_local_df(spark, records, KEY_VALUE_SCHEMA).repartition(
            num_partitions
        )
        return Counter(rows(mark_sample(df, 0.5, seed).filter("drawn").drop("drawn")))

    sample = draw_sample(pairs, 3, seed=1)
    assert (
        sample == draw_sample(pairs[::-1], 11, seed=1) != draw_sample(pairs, 3, seed=2)
    )
    assert sample.total() == 3000 and sample <= Counter(pairs)
    assert sample["big", 50.5] == pytest.approx(1000, abs=2)
    low_value_count = sum(count for (_, value), count in sample.items() if value < 50)
    assert low_value_count == pytest.approx(
        sum(value < 50 for _, value in pairs) / 2, rel=0.15
    )


def test_every_stratum_is_sampled_and_weighted(spark, pairs):
    def draw_sample(records: list[tuple], num_partitions: int) -> Counter:
        df = create_local_df(spark, records, KEY_VALUE_SCHEMA).repartition(
            num_partitions
        )
        return Counter(rows(sample_per_stratum(df, ["key"], 100, seed=1)))

    sample = draw_sample(pairs, 3)
    sizes = Counter(key for key, _ in pairs)
    assert sample == draw_sample(pairs[::-1], 11)
    sample_counts = Counter(row[:2] for row in sample.elements())
    assert sample_counts <= Counter(pairs)
    assert sample_counts["big", 50.5] == pytest.approx(100 * 2000 / sizes["big"], abs=1)
    strata = Counter((key, size, weight) for key, _, size, weight in sample.elements())
    assert strata == {
        (key, n, n / min(n, 100)): min(n, 100) for key, n in sizes.items()
    }


def test_asof_join_matches_latest_row_and_breaks_ties_by_lowest_value(spark):
    rng = random.Random(1)

    def make_event() -> tuple:
        time = datetime(2022, 11, 1) + timedelta(days=9 * rng.randrange(50))
        return (
            rng.choice(["hot"] * 20 + ["rare", "rarer", None]),
            time,
            float(rng.randrange(9)),
        )

    left = [make_event() for _ in range(400)] + [("lonely", datetime(2023, 1, 1), 1.0)]
    right = [make_event() for _ in range(90)]
    right_by_key = defaultdict(list)
    for key, time, value in right:
        right_by_key[key].append((time, value))
    expected = []
    for key, time, value in left:
        candidates = [
            row for row in right_by_key[key] if key is not None and row[0] <= time
        ]
        match = max(candidates, key=lambda row: (row[0], -row[1]), default=(None, None))
        expected.append((key, time, value, *match))

    schema = {"key": "string", "time": "timestamp_ntz", "value": "double"}
    dfs = (create_local_df(spark, side, schema) for side in (left, right))
    assert_rows(asof_join(*dfs, ["key"], "time", "value"), expected)


def test_union_tagged_resolves_columns_by_name(spark):
    dfs = {"one": spark.sql("SELECT 1 a, 2 b"), "two": spark.sql("SELECT 3 b, 4 c")}
    assert_rows(union_tagged(dfs, "tag"), [("one", 1, 2, None), ("two", None, 3, 4)])


@pytest.mark.parametrize(("text_length", "broadcast"), [(1, True), (200, False)])
def test_broadcast_if_small_respects_size_limit(spark, text_length, broadcast):
    right_df = spark.range(100).withColumn("text", F.repeat(F.lit("x"), text_length))
    with overriding(spark, {materialize.BROADCAST_LIMIT_SETTING: "10000"}):
        joined_df = spark.range(1000).join(
            materialize.broadcast_if_small(right_df), "id"
        )
    assert ("BroadcastHashJoin" in physical_plan(joined_df)) == broadcast
    assert joined_df.count() == 100


def test_staging_removes_only_its_own_directory_on_error(spark):
    with pytest.raises(KeyError), materialize.staged(spark.range(5)) as df:
        staging_dir = Path(df.inputFiles()[0].removeprefix("file://")).parents[1]
        assert df.count() == 5 and staging_dir.exists()
        raise KeyError
    assert not staging_dir.exists() and staging_dir.parent.exists()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        materialize.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing so these small shuffles still exercise multiple tasks."""
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
