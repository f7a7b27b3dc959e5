"""Test that each model matches or beats a simple baseline on held-out data, without leakage."""

import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from holdlake.analytics.sql import DATED_CHECKOUTS, WAITED_HOLDS
from holdlake.functions.days import DayRange
from holdlake.models import backcast, forecast, queries, segments, unclaimed, wait_days
from holdlake.schema import INTEGER, struct_of
from holdlake.sources.frames import create_local_df
from holdlake.sources.tables import Tables
from tests.support import get_data_folder, make_hold, live_hold, rows, run_sql

KEY_COLUMNS = ["date_inserted", "line_id"]


@pytest.fixture(scope="module")
def sample(spark):
    return Tables(spark, get_data_folder("sf0.01"))


@pytest.fixture(scope="module")
def waits(sample):
    columns = [*KEY_COLUMNS, "item_type", "inactive_reason", "wait_days"]
    records = run_sql(
        sample.folder, f"SELECT {', '.join(columns)} FROM ({WAITED_HOLDS})"
    ).fetchall()
    return pd.DataFrame(records, columns=columns).fillna({"item_type": "(none)"})


def roc_area(labels: pd.Series, scores: pd.Series) -> float:
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


def test_risk_model_beats_wait_only_auc_and_is_calibrated(sample, waits):
    result = unclaimed.evaluate_unclaimed_model(sample.holds, 20180101)
    scored = result.predictions.toPandas().merge(waits, on=KEY_COLUMNS)
    assert len(scored) == (waits.date_inserted >= 20180101).sum() > 2000
    assert (scored.unclaimed == (scored.inactive_reason != "FILLED")).all()
    assert scored.risk.between(0, 1).all()
    auc = roc_area(scored.unclaimed, scored.risk)
    assert auc > roc_area(scored.unclaimed, scored.wait_days)
    assert scored.risk.mean() == pytest.approx(scored.unclaimed.mean(), abs=0.03)
    assert result.quality["roc_area"] == pytest.approx(auc, abs=0.001)


def test_risk_model_has_no_label_leakage_and_scores_unseen_categories(holds_of):
    train = [
        make_hold(date_inserted=20170101, inactive_reason=r)
        for r in ["FILLED"] * 9 + ["LOST"]
    ]
    unseen = {"pickup_library": "NEW", "item_type": None, "hold_type": None}
    test = [
        make_hold(**unseen),
        make_hold(**unseen, line_id=2, inactive_reason="LOST", pickup_notices=9),
    ]
    result = unclaimed.evaluate_unclaimed_model(holds_of(train + test), 20180101)
    (risk,) = {row.risk for row in result.predictions.collect()}
    assert risk == pytest.approx(0.1, abs=0.05)


def test_wait_model_beats_item_type_median_baseline(sample, waits):
    result = wait_days.evaluate_wait_model(sample.holds, 20180101)
    eligible = waits[waits.wait_days <= 730]
    train = eligible[eligible.date_inserted < 20180101]
    scored = result.predictions.toPandas().merge(
        eligible, on=[*KEY_COLUMNS, "wait_days"]
    )
    medians = scored.item_type.map(train.groupby("item_type").wait_days.median())
    baseline_error = (
        (scored.wait_days - medians.fillna(train.wait_days.median())).abs().mean()
    )
    assert len(scored) == len(eligible) - len(train)
    assert (scored.predicted_days >= 0).all()
    assert (
        scored.wait_days - scored.predicted_days
    ).abs().mean() < 0.97 * baseline_error
    assert result.quality["baseline_error"] == pytest.approx(baseline_error)


def test_wait_model_matches_baseline_on_random_noise(holds_of):
    rng = random.Random(5)
    hold_rows = [
        make_hold(
            date_inserted=rng.choice([20170101, 20180101]),
            pickup_library=rng.choice("ABCDEFGH"),
            item_type=rng.choice(["BOOK", None]),
            date_available=20180101 + rng.randrange(30),
        )
        for _ in range(2000)
    ]
    holds = holds_of([*hold_rows, make_hold(item_type="NEW")])
    metrics = wait_days.evaluate_wait_model(holds, 20180101).quality
    assert metrics["mean_absolute_error"] == metrics["baseline_error"]


def test_shelf_hold_risk_matches_branch_unclaimed_rate(
    holds_of, live_holds_of, catalog_of
):
    outcomes = {"SOUTHW": ["LOST"] * 4 + ["FILLED"], "NORTH": ["LOST"] + ["FILLED"] * 9}
    history = [
        make_hold(pickup_library=branch, inactive_reason=reason)
        for branch, reasons in outcomes.items()
        for reason in reasons * 200
    ]
    on_shelf = [
        live_hold(1, pickup_library=branch, date_inactive=0)
        for branch in ("NORTH", "SOUTHWEST")
    ]
    not_on_shelf = [live_hold(1), live_hold(1, date_inactive=None, date_available=0)]
    risks = unclaimed.score_shelf_holds(
        holds_of(history),
        live_holds_of(on_shelf + not_on_shelf),
        catalog_of([(1, "BOOK")]),
    )
    expected = {"NORTH": 0.1, "SOUTHW": 0.8}
    assert risks.count() == 2
    assert dict(rows(risks, "pickup_library", "risk")) == pytest.approx(
        expected, abs=0.02
    )


def test_predicted_arrivals_use_item_type_median_wait(
    holds_of, live_holds_of, catalog_of
):
    history = [make_hold()] * 3 + [make_hold(item_type="CD", date_available=20180131)]
    history += [make_hold(item_type="RARE", date_available=20210101)]
    pending = {"date_inactive": 0, "date_available": 0, "date_hold_placed": 20190420}
    live_rows = [live_hold(item_id, **pending) for item_id in (1, 2, 2, 3, 4, 99, None)]
    live_rows += [
        live_hold(1, date_inactive=0),
        live_hold(1, **{**pending, "date_hold_placed": 190420}),
    ]
    catalog = catalog_of([(1, "BOOK"), (2, "CD"), (3, None), (4, "RARE")])
    arrivals = wait_days.predict_arrivals(
        holds_of(history), live_holds_of(live_rows), catalog, 20190501
    )
    assert rows(arrivals, "item_id", "expected_day", "days_overdue") == [
        (None, 20190427, 4),
        (1, None, None),
        (1, 20190427, 4),
        (2, 20190520, 0),
        (2, 20190520, 0),
        (3, 20190427, 4),
        (4, 20220420, 0),
        (99, 20190427, 4),
    ]


def test_scores_shelf_holds_with_unknown_copy_or_null_wait(sample):
    on_shelf = sample.live_holds.where(
        "coalesce(date_inactive, 0) <= 0 AND date_available > 0"
    )
    risks = unclaimed.score_shelf_holds(
        sample.holds, sample.live_holds, sample.catalog
    ).collect()
    assert len(risks) == on_shelf.count() and all(0 < row.risk < 1 for row in risks)
    assert any(row.item_type is None for row in risks)
    model = unclaimed.UnclaimedModel(
        intercept=-1.0, per_log_wait=0.5, usual_log_wait=2.0
    )
    null_wait_df = sample.holds.limit(1).withColumn(
        "wait_days", F.lit(None).cast("long")
    )
    assert model.score(null_wait_df).first().risk == 0.5


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_error_is_within_tolerance_of_weekday_mean_baseline(spark, scale):
    folder = get_data_folder(scale)
    query = f"""SELECT (branch_code, lent), count(*) FROM ({DATED_CHECKOUTS})
                    WHERE branch_code IS NOT NULL GROUP BY branch_code, lent"""
    counts = defaultdict(int, run_sql(folder, query).fetchall())
    branches = {branch for branch, day in counts if day <= date(2019, 3, 31)}
    forecasts = queries.forecast_branch_checkouts(spark, folder).collect()

    assert len(forecasts) == 28 * len(branches)
    error = baseline_error = 0.0
    for branch, day, actual, predicted in forecasts:
        target_date = date(2019, 4, day % 100)
        anchor_date = date(2019, 4, 1 + target_date.weekday())
        baseline = (
            sum(counts[branch, anchor_date - timedelta(weeks=n)] for n in range(1, 9))
            / 8
        )
        assert actual == counts[branch, target_date] and predicted >= 0
        error += abs(actual - predicted)
        baseline_error += abs(actual - baseline)
    assert error <= 1.1 * baseline_error


def test_forecast_does_not_leak_future_data(sample):
    history = sample.checkouts.where(F.col("checkout_time") < 20190401000000)
    columns = ("branch_code", "forecast_day", "forecast_count")
    without_future = forecast.backtest_checkout_forecast(history, 20190331).predictions
    with_future = forecast.backtest_checkout_forecast(
        sample.checkouts, 20190331
    ).predictions
    assert rows(without_future, *columns) == rows(with_future, *columns)


def make_skewed_checkouts(tables: Tables, checkout_time: int):
    """Append duplicates of one checkout at ``checkout_time``, making up a third of the result."""
    row = tables.checkouts.dropna().join(tables.catalog, "item_id").first()
    duplicates = tables.spark.range(tables.checkouts.count() // 2)
    return tables.checkouts.union(
        duplicates.select(*map(F.lit, [checkout_time, row.branch_code, row.item_id]))
    )


@pytest.mark.parametrize("time", [20180410120000, 20180610120000])
def test_forecast_is_robust_to_single_day_duplicate_spike(sample, time):
    metrics = forecast.backtest_checkout_forecast(
        make_skewed_checkouts(sample, time), 20190331
    ).quality
    assert metrics["mean_absolute_error"] <= 1.1 * metrics["baseline_error"]


def test_backcast_is_robust_to_single_day_duplicate_spike(sample):
    baseline, skewed = (
        backcast.backcast_shares(
            sample.holds, checkouts, sample.catalog, 2015, 2015
        ).first()
        for checkouts in (
            sample.checkouts,
            make_skewed_checkouts(sample, 20180610120000),
        )
    )
    assert skewed.hold_share == pytest.approx(baseline.hold_share, rel=0.02)


def test_each_branch_is_assigned_to_nearest_centroid(spark, sample):
    holds = sample.holds.select("pickup_library", "item_type").toPandas()
    profiles = pd.crosstab(holds.pickup_library, holds.item_type, normalize="index")
    segmented = queries.branch_demand_segments(spark, sample.folder)
    assignments = segmented.toPandas().set_index("pickup_library")
    centroids = profiles.groupby(assignments.segment_code).mean()

    assert len(centroids) == 4 and set(assignments.index) == set(profiles.index)
    assert all(
        code == min(group.index) for code, group in assignments.groupby("segment_code")
    )
    for branch, member in assignments.iterrows():
        distances = np.sqrt(((centroids - profiles.loc[branch]) ** 2).sum(axis=1))
        assert member.centre_distance == pytest.approx(
            distances[member.segment_code], abs=1e-9
        )
        assert member.centre_distance <= distances.min() + 1e-6


def test_branches_with_same_item_type_distribution_share_segment(holds_of):
    types_by_branch = {
        "A": "XY",
        "B": "XXYY",
        "C": "X",
        "D": "XXX",
        "E": "Y",
        "F": [None],
    }
    hold_rows = [
        make_hold(pickup_library=b, item_type=t)
        for b, types in types_by_branch.items()
        for t in types
    ]
    assert rows(segments.cluster_branches_by_demand(holds_of(hold_rows))) == [
        ("A", 2, "A", 0.0),
        ("B", 4, "A", 0.0),
        ("C", 1, "C", 0.0),
        ("D", 3, "C", 0.0),
        ("E", 1, "E", 0.0),
    ]


def test_backcast_recovers_growth_trend_and_ignores_uncovered_months(spark):
    def true_count(year: int, month: int) -> float:
        return 1_000_000 * (1 + month / 20) * 1.1 ** (year - 2017)

    months = [
        (y * 100 + m, 1, int(true_count(y, m)), True)
        for y in (2017, 2018)
        for m in range(1, 13)
    ]
    months += [(201403, 1, None, None), (201511, 1, 12, False)]
    schema = struct_of(month=INTEGER, filled_holds=INTEGER, checkout_count=INTEGER)
    schema.add("covered", BooleanType())
    fitted = backcast.with_estimates(create_local_df(spark, months, schema))
    assert rows(fitted.where("NOT recorded"), "month", "estimate") == [
        (201403, pytest.approx(true_count(2014, 3), rel=1e-4)),
        (201511, pytest.approx(true_count(2015, 11), rel=1e-4)),
    ]


def test_backcast_keeps_recorded_counts_during_library_closure(
    holds_of, checkouts_of, catalog_of
):
    days = [date(2018, 1, 20) + timedelta(n) for n in range(160)]
    checkout_dates = [day for day in days if day.month not in (3, 4)] * 10 + [
        date(2018, 3, 9)
    ]
    months = backcast.compute_monthly_volumes(
        holds_of(
            [make_hold(date_inactive=20180010 + 100 * month) for month in range(1, 7)]
        ),
        checkouts_of(
            [(int(f"{day:%Y%m%d}120000"), "NORTH", 1) for day in checkout_dates]
        ),
        catalog_of([(1, "BOOK")]),
        DayRange.years(2018),
    )
    recorded = rows(
        backcast.with_estimates(months).where("recorded"), "month", "estimate"
    )
    assert recorded == [
        (201802, 280),
        (201803, 1),
        (201804, 0),
        (201805, 310),
        (201806, 280),
    ]


def test_backcast_of_held_out_year_approximates_recorded_share(spark):
    tables = Tables(spark, get_data_folder("sf0.1"))
    without_2017 = tables.checkouts.where(F.col("checkout_time") >= 20180101000000)
    recorded, estimated = (
        backcast.backcast_shares(
            tables.holds, checkouts, tables.catalog, 2017, 2017
        ).first()
        for checkouts in (tables.checkouts, without_2017)
    )
    assert (recorded.basis, estimated.basis) == ("recorded", "backcast")
    assert estimated.hold_share == pytest.approx(recorded.hold_share, rel=0.03)
    assert estimated.share_low < recorded.hold_share < estimated.share_high
