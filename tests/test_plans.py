"""Physical plans: filters reach the scan, no Python in the models, bounded shuffles."""

from __future__ import annotations

import pytest

from ridelake.plans import audits, estimates
from ridelake.plans.layers import layers_from_folder


def plan(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def layers(spark, data_root):
    return layers_from_folder(spark, f"{data_root}/sf0.01")


def test_geofence_and_null_filters_reach_the_scan(layers):
    text = plan(layers.silver)
    assert "PushedFilters: [IsNotNull(pickup_datetime)" in text
    assert "GreaterThanOrEqual(pickup_longitude,-74.3)" in text
    assert "LessThanOrEqual(pickup_latitude,40.9)" in text


def test_models_read_only_needed_columns(layers):
    text = plan(layers.fact)
    assert "vendor_id" not in text and "source_file" not in text and "total_amount" not in text


@pytest.mark.parametrize("name,shuffles", [("silver", 1), ("fact", 1), ("location_dim", 2), ("daily", 3)])
def test_models_have_no_python_and_few_shuffles(layers, name, shuffles):
    text = plan(getattr(layers, name))
    assert "EvalPython" not in text
    assert text.count("Arguments: hashpartitioning(") == shuffles


def test_dedup_is_an_aggregation_not_a_window(layers):
    text = plan(layers.base)
    assert "HashAggregate" in text and "Window" not in text


def test_sketches_stay_in_the_jvm(layers):
    for df in (estimates.hot_pickup_points(layers.fact), estimates.daily_distinct_rides(layers.staging),
               audits.trace_to_source(layers.staging)):
        assert "EvalPython" not in plan(df)
