"""Test trend lines, confidence bands, robust fits and forecasts against NumPy and known values."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from paperpulse.functions.periods import period_start
from paperpulse.functions.stats import t_critical
from paperpulse.operators import regression
from paperpulse.operators.regression import (
    fit_lines,
    fit_robust_lines,
    compute_trend_band,
    with_trend,
)
from paperpulse.plans.volume import forecast_monthly_volume, robust_volume_trend
from tests import by_hand
from tests.comparing import assert_same_rows, create_df, to_tuples
from tests.tables import paper, read_table


def make_series(spark, **series):
    rows = [
        (name, date(2012 + index // 12, index % 12 + 1, 1), value)
        for name, values in series.items()
        for index, value in enumerate(values)
    ]
    return create_df(spark, "name string, month date, value double", rows)


def test_trend_line_and_confidence_band_match_known_values(spark):
    points = make_series(spark, known=[2, 4, 5, 4, 7])
    assert_same_rows(
        fit_lines(points, ["name"]), [("known", 5, 0.0330877516, -505.171227)]
    )
    band = {row[1]: row[2:] for row in to_tuples(compute_trend_band(points, ["name"]))}
    assert len(band) == 100
    assert band[0] == pytest.approx((15340, 2.394882, -0.162245, 4.952010), abs=1e-6)
    assert band[50] == pytest.approx(
        (15401.111111, 4.416912, 2.943658, 5.890165), abs=1e-6
    )
    assert band[99] == pytest.approx((15461, 6.398500, 3.847008, 8.949992), abs=1e-6)


def test_trend_handles_short_and_constant_series(spark):
    trends = with_trend(
        make_series(spark, one=[3, None], two=[1, 32], flat=[5, 5, 5]), ["name"]
    )
    assert_same_rows(
        trends.select("name", "slope", "fit", "band_low", "band_high"),
        [("one", None, None, None, None)] * 2
        + [("two", 1.0, 1.0, None, None), ("two", 1.0, 32.0, None, None)]
        + [("flat", 0.0, 5.0, 5.0, 5.0)] * 3,
    )


@pytest.mark.parametrize("confidence", [0.8, 0.95, 0.99])
def test_t_critical_values_match_commons_math(spark, confidence):
    actual = dict(
        to_tuples(
            spark.range(-1, 260).select("id", t_critical(F.col("id"), confidence))
        )
    )
    distribution = spark._jvm.org.apache.commons.math3.distribution.TDistribution
    assert actual[-1] is None and actual[0] is None
    for dof in (1, 2, 3, 30, 31, 199, 200, 201, 259):
        probability = distribution(float(dof)).cumulativeProbability(actual[dof])
        assert probability == pytest.approx((1 + confidence) / 2, abs=1e-11)


def test_period_start_parses_labels_to_dates(spark):
    expected = {
        "2012": date(2012, 1, 1),
        "2012-07": date(2012, 7, 1),
        "2012-13": None,
        "soon": None,
    }
    labels = create_df(spark, "label string", [(label,) for label in expected])
    assert (
        dict(to_tuples(labels.select("label", period_start(F.col("label")))))
        == expected
    )


def fit_reweighted_line(x, y):
    residuals = y - np.polyval(np.polyfit(x, y, 1), x)
    threshold = 1.345 * np.sqrt(residuals @ residuals / (len(x) - 2))
    for _ in range(300 if threshold > 1e-9 else 0):
        weights = threshold / np.maximum(np.abs(residuals), threshold)
        residuals = y - np.polyval(np.polyfit(x, y, 1, w=np.sqrt(weights)), x)
    return float(threshold), *map(float, (y - residuals)[[0, -1]])


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_robust_fit_matches_reweighted_least_squares(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    monthly_ids = by_hand.group_into_sets(
        ((row["domain"], row["submission_date"].replace(day=1).toordinal()), row["id"])
        for row in by_hand.read_dated_papers(data_dir)
    )
    series = by_hand.group_into_sets(
        (domain, (x, len(ids))) for (domain, x), ids in monthly_ids.items()
    )
    expected = [
        (domain, len(points), *fit_reweighted_line(*np.array(sorted(points), float).T))
        for domain, points in series.items()
        if len(points) >= 12
    ]
    assert_same_rows(robust_volume_trend(spark, data_dir), expected)


def test_robust_fit_handles_collinear_points(spark):
    lines = fit_robust_lines(
        make_series(spark, flat=[4] * 12, short=[1, 9, 2]), ["name"], 12
    )
    assert_same_rows(lines, [("flat", 12, 0.0, 4.0, 4.0)])


def test_robust_fit_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(regression, "_HUBER_MAX_STEPS", 1)
    with pytest.raises(Exception, match="did not settle"):
        fit_robust_lines(
            make_series(spark, surging=[4] * 11 + [90]), ["name"], 12
        ).collect()


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    rows = forecast_monthly_volume(spark, sample_dir).collect()
    monthly_ids = by_hand.group_into_sets(
        ((family, f"{row['submission_date']:%Y-%m}"), row["id"])
        for family, row in by_hand.iter_family_rows(
            sample_dir, by_hand.read_dated_papers(sample_dir)
        )
    )
    assert len(rows) == 12 * len(
        {family for family, month in monthly_ids if month < "2024"}
    )
    for row in rows:
        assert row.actual == len(monthly_ids[row.family, row.month])
        assert row.last_year == len(
            monthly_ids[row.family, row.month.replace("2024", "2023")]
        )
        assert row.forecast >= 0
    forecast_error = sum(abs(row.forecast - row.actual) for row in rows)
    assert forecast_error < 0.9 * sum(abs(row.last_year - row.actual) for row in rows)


def test_holdout_year_does_not_leak_into_forecast(spark, awkward_dir, tables):
    extra_papers = [
        paper(f"late{n}", "2024-03-01", domain)
        for n in range(50)
        for domain in ("cs.AI", "q")
    ]
    augmented_dir = tables(papers=read_table(awkward_dir, "papers") + extra_papers)
    before, after = (
        forecast_monthly_volume(spark, d).drop("actual")
        for d in (awkward_dir, augmented_dir)
    )
    assert_same_rows(after, to_tuples(before))
