from functools import partial
from threading import Barrier

import pytest

from cabstand.session import copy_session, meanwhile, overriding, run_concurrently


def test_overriding_restores_config_after_exception(spark):
    original_conf = spark.conf.getAll
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.sql.ansi.enabled": "false"}
    with pytest.raises(KeyError), overriding(spark, overrides):
        assert overrides.items() <= spark.conf.getAll.items()
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_copy_session_preserves_config_and_applies_defaults_to_unset_keys(spark):
    defaults = {"spark.cabstand.chosen": "default", "spark.cabstand.missing": "default"}
    with overriding(
        spark, {"spark.cabstand.chosen": "own", "spark.sql.shuffle.partitions": "3"}
    ):
        session_copy = copy_session(spark, defaults)
    assert [session_copy.conf.get(key) for key in defaults] == ["own", "default"]
    assert session_copy.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.cabstand.missing", None) is None
    assert spark.getActiveSession().conf.getAll == spark.conf.getAll


def test_concurrent_actions_inherit_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)
    properties_by_action = {}

    def record_properties(name: str) -> None:
        sc.setLocalProperty("own", name)
        barrier.wait()
        properties_by_action[name] = (
            sc.getLocalProperty("team"),
            sc.getLocalProperty("own"),
        )

    sc.setLocalProperty("team", "reports")
    run_concurrently(spark, [partial(record_properties, name) for name in "ab"])
    assert properties_by_action == {"a": ("reports", "a"), "b": ("reports", "b")}


def test_background_action_runs_concurrently_and_completes_on_exit(spark):
    barrier = Barrier(2, timeout=30)
    with meanwhile(spark, barrier.wait) as future:
        arrival_index = barrier.wait()
    assert future.done() and {arrival_index, future.result()} == {0, 1}


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: None, lambda: 1 / 0])
