"""Tests for master table maintenance jobs and reports against hand-calculated results."""

import math
from datetime import datetime
from hashlib import sha256

import pytest

from loamline.jobs import JOBS
from tests.building import EVENT_NAME, VISIT_DATE, Inputs
from tests.checking import assert_same_rows, read_output_rows

SITE = "AAAA_001"


@pytest.fixture
def inputs():
    return Inputs.with_lookups()


@pytest.fixture
def expect(spark, inputs, tmp_path):
    return lambda job_name, *expected: assert_same_rows(
        JOBS[job_name](spark, inputs.write(tmp_path)), expected
    )


@pytest.fixture
def maintain(spark, inputs, tmp_path):
    """Return a job runner that asserts the master table differs only by ``changes`` (keyed by row index)."""

    def run_job(job_name, changes):
        result = JOBS[job_name](spark, inputs.write(tmp_path / "in"), str(tmp_path))
        expected = [
            row | changes.get(i, {})
            for i, row in enumerate(inputs.rows["soil_chemistry"])
        ]
        written_rows = read_output_rows(tmp_path, "soil_chemistry", *expected[0])
        assert_same_rows(written_rows, [tuple(row.values()) for row in expected])
        return result

    return run_job


def test_derived_values_are_checked_when_all_inputs_exist(inputs, expect):
    results = [("sand", 40), ("sand", 50), ("silt", 30), ("clay", 30), ("clay", -999)]
    results += [("c_n_ratio", 12), ("total_carbon", 5), ("total_nitrogen", 0.5)]
    results += [
        ("base_saturation", 80),
        *((f"{ion}_saturation", 20) for ion in ("k", "ca", "mg")),
    ]
    for name, value in results:
        inputs.measure(float(value), parameter_dataset=name)
        inputs.measure(float(value), parameter_dataset=name, event_name="TBD")
    for name, value in [
        *results[5:7],
        ("total_nitrogen", 0),
        *results[8:],
        ("na_saturation", 21),
    ]:
        inputs.measure(float(value), parameter_dataset=name, event_name="E2")
    expect(
        "check_derived_values",
        (EVENT_NAME, "particle_sum", 105.0, 100.0, True),
        (EVENT_NAME, "c_n_ratio", 12.0, 10.0, False),
        ("E2", "base_saturation", 80.0, 81.0, True),
    )


def test_outlier_detection_requires_eight_readings_and_nonzero_mad(inputs, expect):
    for site, values in {
        SITE: range(1, 8),
        "few": range(1, 7),
        "flat": [5] * 9,
    }.items():
        for value in (*values, 60, -999):
            inputs.measure(float(value), site_name=site)
    expect(
        "robust_outliers", (SITE, "ph", EVENT_NAME, 60.0, 4.5, 2.0, 0.6745 * 55.5 / 2)
    )


def test_non_detects_are_counted_when_detection_limit_is_unparseable(inputs, expect):
    for limit in ("0.5", "10", "=1"):
        inputs.measure(None, data_flag="<", value_text=limit)
    inputs.measure(20.0)
    inputs.measure(None, data_flag="<", value_text=".5", year_sampled=None)
    inputs.measure(1.0, year_sampled=2020, data_flag="< ")
    expect(
        "non_detect_summary",
        ("ph", 2024, 4, 3, 0.75, 0.5, 10.0),
        ("ph", None, 1, 1, 1.0, None, None),
    )


def test_parameter_is_expected_when_measured_at_80_percent_of_visits(inputs, expect):
    for name, n_visits in {"ph": 5, "zinc": 4, "iron": 3}.items():
        for i in [*range(n_visits), 0]:
            inputs.measure(None, event_name=f"E{i}", parameter_dataset=name)
    inputs.measure(1.0, event_name="TBD")
    inputs.measure(1.0, event_name="E9", year_sampled=2020)
    expect("parameter_completeness", ("VCSS", 2024, "E4", "zinc", 5, 4))


def test_visit_is_compared_with_previous_visit(inputs, expect):
    evening = datetime(2024, 7, 1, 23)
    morning = datetime(2024, 7, 3, 1)
    visits = [
        ("B", evening, 4),
        ("B", VISIT_DATE, 6),
        ("C", morning, 2),
        ("A", morning, 7),
    ]
    for event, start_date, value in [*visits, ("TBD", morning, 1), ("D", None, 1)]:
        inputs.measure(float(value), event_name=event, start_date=start_date)
    expect(
        "revisit_changes",
        (SITE, "ph", "B", evening, 4.0, None, None, None),
        (SITE, "ph", "A", morning, 7.0, "B", 3.0, 2),
        (SITE, "ph", "C", morning, 2.0, "A", -5.0, 0),
    )


def test_trend_is_median_slope_over_all_year_pairs(inputs, expect):
    # The slopes are -0.5, -1/3, 0, 0.25, 1 and 2.
    for year, value in [(2020, 1), (2021, 3), (2021, 9), (2022, 3), (2024, 2)]:
        inputs.measure(float(value), year_sampled=year)
        inputs.measure(
            float(value), year_sampled=min(year, 2022), site_name="three years"
        )
    expect("site_trends", (SITE, "ph", 4, 0.125, 1))


def test_method_change_shift_weights_sites_equally(inputs, expect):
    readings = [
        ("A", 2021, 1),
        ("A", 2022, 1),
        ("A", 2023, 4),
        ("B", 2010, 1),
        ("B", 2022, 8),
    ]
    for site, year, value in [*readings, ("B", 2022, 0), ("C", 2022, 99)]:
        inputs.measure(float(value), site_name=site, year_sampled=year)
        inputs.measure(
            float(value), site_name="A", year_sampled=year, parameter_dataset="alone"
        )
    expect("method_change_shift", ("ph", 2, 4.0, 4 / 2**1.96, 4 * 2**1.96))


def test_correlations_use_log_of_lower_medians(inputs, expect):
    series = {"a": [1, 2, 4], "b": [1, 100, 10], "flat": [5, 5, 5], "short": [1, 2, -3]}
    for name, values in series.items():
        for i, value in enumerate(values):
            inputs.measure(float(value), event_name=f"E{i}", parameter_dataset=name)
    inputs.measure(500.0, event_name="E0", parameter_dataset="a")
    expect(
        "parameter_correlations",
        ("a", "b", 3, 0.5),
        ("a", "flat", 3, None),
        ("b", "flat", 3, None),
    )


def test_review_samples_five_percent_of_each_stratum_by_hash(inputs, expect):
    events = [f"É{number}" for number in range(21)]
    for event in (*events, events[0], "TBD"):
        inputs.measure(1.0, event_name=event)
    inputs.measure(1.0, event_name="reviewed", qc_status=1)
    inputs.measure(1.0, protocol=None)
    sampled_events = sorted(events, key=lambda event: sha256(event.encode()).digest())[
        :2
    ]
    expect(
        "review_sample",
        (None, 2024, EVENT_NAME, 1),
        *(("VCSS", 2024, event, 21) for event in sampled_events),
    )
