"""Tests for model quality on held-out events and for data leakage from future events."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from shoptally.functions.calendar import midnight
from shoptally.models import logistic, segments
from shoptally.models.automation import score_accounts
from shoptally.models.evaluation import ConvergenceError, QualityLog
from shoptally.models.forecast import forecast_week
from shoptally.models.households import households_per_day
from shoptally.models.recommend import recommend_products
from shoptally.models.segments import MEASURES, segment_users
from shoptally.models.session_purchase import predict_purchases
from shoptally.models.user_return import predict_returns
from shoptally.operators import joins
from shoptally.sources.inputs import stored_events
from tests.rows import at, make_event, make_events_df, values

CUTOFF = date(2019, 12, 22)
CRAWLER, KIOSK = 9001, 9002


@pytest.fixture
def shop(spark, data_root):
    return stored_events(spark, str(data_root / "sf0.1"))


@pytest.fixture
def odd_shop(spark, odd_dir):
    return stored_events(spark, odd_dir)


@pytest.fixture
def day_with_machines(spark):
    """Return events for 300 users (0 and 1 share 50 session tokens), a crawler and a 40-user kiosk."""
    start = at("2019-12-29")
    user_events = [
        make_event(
            start + timedelta(seconds=n),
            user_id,
            user_session=f"own-{max(user_id, 1)}-{n}",
        )
        for user_id in range(300)
        for n in range(50)
    ]
    crawler_events = [
        make_event(start + timedelta(minutes=n), CRAWLER) for n in range(1000)
    ]
    kiosk_events = [
        make_event(
            start + timedelta(minutes=n),
            user_id,
            user_session=f"kiosk-{n}",
            event_type="cart",
        )
        for n in range(100, 140)
        for user_id in (n, KIOSK)
    ]
    return make_events_df(spark, *user_events, *crawler_events, *kiosk_events)


def is_before_cutoff():
    return col("event_time") < midnight(CUTOFF)


def test_forecast_beats_previous_week_baseline(shop):
    model = forecast_week(shop, date(2019, 12, 29))
    predictions = values(model.predictions, "user_count", "forecast")
    assert len(predictions) == 168 and min(forecast for _, forecast in predictions) >= 0
    total_abs_error = sum(abs(actual - forecast) for actual, forecast in predictions)
    assert total_abs_error < model.quality["previous_week_error"]


def test_forecast_ignores_events_after_cutoff(odd_shop):
    full_model, pre_cutoff_model = (
        forecast_week(df, CUTOFF)
        for df in (odd_shop, odd_shop.filter(is_before_cutoff()))
    )
    forecasts = [
        values(model.predictions, "date1", "hour", "forecast")
        for model in (full_model, pre_cutoff_model)
    ]
    assert [row[2] for row in forecasts[0]] == pytest.approx(
        [row[2] for row in forecasts[1]]
    )


def test_user_return_model_meets_auc_and_calibration_thresholds(shop):
    metrics = predict_returns(shop, CUTOFF).quality
    assert metrics["roc_auc"] >= 0.72
    assert metrics["mean_probability"] == pytest.approx(metrics["true_share"], abs=0.1)


def test_events_after_cutoff_affect_return_labels_but_not_probabilities(odd_shop):
    user_events = values(odd_shop, "user_id", "event_time")
    cutoff_ts = at(str(CUTOFF))
    known_users = {user_id for user_id, ts in user_events if ts < cutoff_ts}
    returning_users = {
        user_id
        for user_id, ts in user_events
        if cutoff_ts <= ts < cutoff_ts + timedelta(days=14)
    }
    predictions = values(predict_returns(odd_shop, CUTOFF).predictions)
    pre_cutoff_predictions = values(
        predict_returns(odd_shop.filter(is_before_cutoff()), CUTOFF).predictions
    )
    assert [row[:2] for row in predictions] == sorted(
        (user_id, user_id in returning_users) for user_id in known_users
    )
    assert [row[2] for row in predictions] == pytest.approx(
        [row[2] for row in pre_cutoff_predictions]
    )


def test_purchase_model_meets_auc_threshold(shop):
    assert predict_purchases(shop, CUTOFF).quality["roc_auc"] >= 0.62


def test_purchase_probability_ignores_events_after_session_start(spark, odd_shop):
    def score_session(*event_types):
        start = at("2019-12-24 10:00")
        session_events = (
            make_event(
                start + timedelta(seconds=10 + n),
                7,
                user_session="new",
                event_type=event_type,
            )
            for n, event_type in enumerate(event_types)
        )
        events = (
            odd_shop
            if len(event_types) > 1
            else odd_shop.filter(col("event_time") < start)
        )
        model = predict_purchases(
            events.union(make_events_df(spark, *session_events)), CUTOFF
        )
        return model.predictions.filter("user_session = 'new'").first().probability

    assert score_session("view", "cart", "purchase") == pytest.approx(
        score_session("view")
    )


def test_recommendations_beat_popularity_baseline(shop):
    metrics = recommend_products(shop, CUTOFF).quality
    assert metrics["hit_rate"] > metrics["most_popular_hit_rate"]


def test_recommends_up_to_n_unseen_products_per_user(odd_shop):
    seen_by_user = defaultdict(set)
    recommendations = defaultdict(dict)
    for user_id, product_id in values(
        odd_shop.filter(is_before_cutoff()).select("user_id", "product_id").dropna()
    ):
        seen_by_user[user_id].add(product_id)
    for user_id, position, product_id in values(
        recommend_products(odd_shop, CUTOFF, n=2).predictions
    ):
        recommendations[user_id][position] = product_id
    assert recommendations and recommendations.keys() <= seen_by_user.keys()
    for user_id, seen in seen_by_user.items():
        unseen = set().union(*seen_by_user.values()) - seen
        assert list(recommendations[user_id]) == [1, 2][: len(unseen)]
        assert len(unseen.intersection(recommendations[user_id].values())) == len(
            recommendations[user_id]
        )


def test_segments_are_compact_and_assign_users_to_nearest_centroid(shop):
    rows = np.array(values(segment_users(shop), *MEASURES, "segment"))
    log_features = np.log1p(rows[:, :-1])
    labels = rows[:, -1]
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    centroids = np.array(
        [scaled_features[labels == label].mean(axis=0) for label in range(5)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((scaled_features - centroids[labels]) ** 2).sum() <= 0.45 * (
        scaled_features**2
    ).sum()


def test_users_with_identical_features_share_segment(spark):
    events = make_events_df(
        spark, make_event("2019-12-29", 1), make_event("2019-12-29", 2)
    )
    assert values(segment_users(events)) == [(1, 1, 1, 0, 0, 0), (2, 1, 1, 0, 0, 0)]


def test_flags_crawlers_and_shared_accounts(day_with_machines):
    flagged_df = score_accounts(day_with_machines).filter("is_suspect")
    assert values(flagged_df, "user_id", "partners") == [(CRAWLER, 0), (KIOSK, 40)]


def test_shared_account_does_not_merge_users_into_one_household(day_with_machines):
    assert values(households_per_day(day_with_machines)) == [
        (date(2019, 12, 29), 302, 2, 299)
    ]


@pytest.mark.parametrize(
    ("model", "rows"),
    [
        (forecast_week, 168),
        (predict_returns, 0),
        (predict_purchases, 1),
        (recommend_products, 0),
    ],
)
def test_models_run_without_training_data_and_log_metrics(spark, tmp_path, model, rows):
    events = make_events_df(
        spark, make_event("2019-12-25", 1, user_session="s", product_id=1)
    )
    result = model(events, CUTOFF)
    assert result.report(str(tmp_path)).dropna().count() == rows
    metrics_df = (
        QualityLog(spark, str(tmp_path)).read().filter(col("model") == result.name)
    )
    assert dict(values(metrics_df, "measure", "value")) == result.quality
    assert not result.quality.get("fitted")


@pytest.mark.parametrize("positive", [1, 9])
def test_logistic_model_fits_with_few_positive_examples(spark, positive):
    train_df = spark.range(100)
    probability, is_fitted = logistic.fit_probability_model(
        train_df, ["id", "1"], col("id") < positive
    )
    (_, first_score), *_, (_, last_score) = values(train_df.select("id", probability))
    assert is_fitted and first_score > 10 * last_score


def test_fit_raises_on_non_convergence(spark, odd_shop, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_ITERATIONS", 1)
    monkeypatch.setattr(segments, "MAX_ITERATIONS", 1)
    with pytest.raises(ConvergenceError):
        logistic.fit_probability_model(spark.range(100), ["id"], col("id") < 9)
    with pytest.raises(ConvergenceError):
        segment_users(odd_shop)


def test_salted_and_broadcast_joins_produce_same_recommendations(odd_shop, monkeypatch):
    broadcast_predictions = values(
        recommend_products(odd_shop, CUTOFF, n=2).predictions
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    assert (
        values(recommend_products(odd_shop, CUTOFF, n=2).predictions)
        == broadcast_predictions
    )
