"""Tests for physical plan properties that only affect performance at production scale."""

import re
from unittest.mock import Mock

import pytest

from cabstand.models import forecast
from cabstand.operators import ordering
from cabstand.plans.catalog import all_plans
from tests.comparing import physical_plan

PLANS = all_plans()


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_tables):
    plan = physical_plan(PLANS["high_fare_short_by_day"](spark, small_tables))
    pushed_filters, read_schema = (
        re.search(f"{field}: (.*)", plan)[1]
        for field in ("PushedFilters", "ReadSchema")
    )
    assert (
        "GreaterThanOrEqual(tpep_pickup_datetime,2023-01-01 00:00:00)" in pushed_filters
    )
    assert "GreaterThan(fare_amount,50.0)" in pushed_filters
    assert read_schema.count(":") == 4


def test_solo_model_filters_out_training_trips_at_scan(spark, small_tables):
    plan = physical_plan(PLANS["solo_trip_model"](spark, small_tables))
    assert re.search(r"PushedFilters: .*tpep_pickup_datetime,2023-11-01", plan)


def test_forecast_pushes_down_date_filter(spark, small_tables, monkeypatch):
    monkeypatch.setattr(forecast, "zone_demand_forecast", lambda trips, zones: trips)
    plan = physical_plan(PLANS["zone_demand_forecast"](spark, small_tables))
    assert re.search(r"PushedFilters: .*tpep_pickup_datetime,2023-12-14", plan)


def test_row_numbering_checkpoints_once(spark, small_tables, monkeypatch):
    monkeypatch.setattr(
        ordering, "checkpoint", checkpoint_spy := Mock(wraps=ordering.checkpoint)
    )
    PLANS["fare_per_mile_indexed"](spark, small_tables)
    assert checkpoint_spy.call_count == 1
