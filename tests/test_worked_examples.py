"""Check reports on small datasets against hand-calculated results."""

from datetime import date, timedelta

from shoptally import schemas
from shoptally.jobs.arguments import CountJobArgs
from shoptally.jobs.mart import ProductMart
from shoptally.jobs.replay import published_counts
from shoptally.reports.audience import rolling_users, weekly_growth, weekly_retention
from shoptally.reports.products import abandoned_carts
from shoptally.reports.sessions import purchase_funnel
from shoptally.reports.traffic import hourly_anomalies, peak_concurrency
from tests.rows import (
    at,
    make_event,
    make_events_df,
    make_df,
    make_raw_event,
    make_raw_df,
    values,
)


def december_date(day):
    """Return the date for ``day``, where day 1 is Sunday, December 1, 2019."""
    return date(2019, 12, 1) + timedelta(days=day - 1)


def build_activity_events(spark, days_by_user):
    events = (
        make_event(str(december_date(n)), user)
        for user, days in days_by_user.items()
        for n in days
    )
    return make_events_df(spark, *events)


def test_funnel_counts_only_steps_completed_in_order(spark):
    sessions = {
        "whole": ["view", "cart", "view", "purchase"],
        "cart first": ["cart", "view", "purchase"],
        "bought too early": ["view", "purchase", "cart"],
        "second cart": ["cart", "view", "cart", "purchase"],
        "other case": ["View", "cart", "purchase"],
        None: ["view", "cart", "purchase"],
    }
    rows = (
        make_event(
            at("2019-12-01 23:00") + timedelta(hours=n),
            user,
            user_session=session_id,
            event_type=event_type,
        )
        for user, (session_id, event_types) in enumerate(sessions.items())
        for n, event_type in enumerate(event_types)
    )
    assert values(purchase_funnel(make_events_df(spark, *rows))) == [
        (december_date(1), 5, 4, 3, 2)
    ]


def test_peak_concurrency_applies_five_minute_timeout_across_midnight(spark):
    rows = [
        make_event("2019-12-01 10:00", 1),
        make_event("2019-12-01 10:01", 1),
        make_event("2019-12-01 10:06", 2),
        make_event("2019-12-01 23:57", 1),
        make_event("2019-12-01 23:58", 2),
        make_event("2019-12-02 09:00", 3),
    ]
    assert values(peak_concurrency(make_events_df(spark, *rows))) == [
        (december_date(1), 2, at("2019-12-01 23:58")),
        (december_date(2), 2, at("2019-12-02 00:00")),
    ]


def test_users_expire_from_rolling_windows_after_7_and_30_days(spark):
    rows = values(
        rolling_users(build_activity_events(spark, {1: [1, 2], 2: [1], 3: [33]}))
    )
    assert len(rows) == 33
    assert [rows[day - 1][1:] for day in (1, 2, 7, 8, 9, 30, 31, 32, 33)] == [
        (2, 2, 2, 1.0),
        (1, 2, 2, 0.5),
        (0, 2, 2, 0.0),
        (0, 1, 2, 0.0),
        (0, 0, 2, 0.0),
        (0, 0, 2, 0.0),
        (0, 0, 1, 0.0),
        (0, 0, 0, None),
        (1, 1, 1, 1.0),
    ]


def test_weekly_cohort_retention_and_growth(spark):
    events_df = build_activity_events(
        spark, {1: [1, 7, 8, 29], 2: [7, 15], 3: [14, 35]}
    )
    assert values(weekly_retention(events_df)) == [
        (december_date(1), 0, 2, 2, 1.0),
        (december_date(1), 1, 2, 1, 0.5),
        (december_date(1), 2, 2, 1, 0.5),
        (december_date(1), 4, 2, 1, 0.5),
        (december_date(8), 0, 1, 1, 1.0),
        (december_date(8), 3, 1, 1, 1.0),
    ]
    assert values(weekly_growth(events_df)) == [
        (december_date(1), 2, 2, 0, 0, 0),
        (december_date(8), 2, 1, 1, 0, 1),
        (december_date(15), 1, 0, 0, 1, 2),
        (december_date(22), 0, 0, 0, 0, 1),
        (december_date(29), 2, 0, 0, 2, 0),
    ]


def test_hourly_anomalies_flag_spike_and_outage_against_four_week_median(spark):
    users_by_hour = {
        "09": [1, 2, 4, 50, 12],
        "10": [24, 24, 24, 24, 0],
        "11": [3, 3, 3, 3, 11],
    }
    rows = (
        make_event(f"{december_date(1 + 7 * week)} {hour}:00", user)
        for hour, counts in users_by_hour.items()
        for week, count in enumerate(counts)
        for user in range(count)
    )
    scored_hours = values(hourly_anomalies(make_events_df(spark, *rows)))
    assert len(scored_hours) == 24 and scored_hours[8:12] == [
        (december_date(29), 8, 0, 0.0, 0.0, False),
        (december_date(29), 9, 12, 3.0, 4.5, True),
        (december_date(29), 10, 0, 24.0, -4.8, True),
        (december_date(29), 11, 11, 3.0, 4.0, False),
    ]


def test_cart_is_abandoned_after_one_day_without_purchase_or_removal(spark):
    event_types_by_user = {
        1: ["purchase", "cart", "view"],
        2: ["cart", "purchase"],
        3: ["cart", "remove_from_cart"],
    }
    rows = [
        make_event(
            f"2019-12-01 0{n}:00",
            user,
            product_id=5,
            event_type=event_type,
            price=float(n),
        )
        for user, event_types in event_types_by_user.items()
        for n, event_type in enumerate(event_types)
    ]
    rows.append(make_event("2019-12-02 12:00:00", 4, product_id=5, event_type="cart"))
    rows.append(make_event("2019-12-02 12:00:01", 5, product_id=5, event_type="cart"))
    assert values(
        abandoned_carts(make_events_df(spark, *rows, make_event("2019-12-03 12:00", 6)))
    ) == [
        (1, 5, at("2019-12-01 01:00"), 1.0),
        (4, 5, at("2019-12-02 12:00"), None),
    ]


def test_count_run_includes_only_previously_loaded_events(spark):
    load_starts = {1: "2019-12-01 12:00", 2: "2019-12-02 12:00", 3: "2019-12-02 18:00"}
    load_runs_df = make_df(
        spark, schemas.LOAD_RUN, [(n, at(start)) for n, start in load_starts.items()]
    )
    rows = [
        make_raw_event(1, "2019-12-01", 1, 1),
        make_raw_event(2, "2019-12-01", 2, 2),
        make_raw_event(3, "2019-12-02", 2, 2),
    ]
    count_runs = [
        (1, "2019-12-01 13:00", "1"),
        (2, "2019-12-01 23:00", "0"),
        (3, "2019-12-02 12:00", "1"),
        (4, "2019-12-02 22:00", "00"),
        (5, "2019-12-02 23:00", "1"),
    ]
    default_args = dict.fromkeys(CountJobArgs.argument_names(), "x")
    run_rows = (
        default_args | {"run_id": n, "started_at": at(t), "incremental_run": m}
        for n, t, m in count_runs
    )
    raw_df = make_raw_df(spark, *rows, make_raw_event(4, "2019-12-02", 3, 3))
    counts_df = published_counts(
        make_df(spark, schemas.COUNT_RUN, run_rows), load_runs_df, raw_df
    )
    assert values(
        counts_df.filter("grain = 'day'"), "run_id", "date1", "user_count"
    ) == [
        (2, december_date(1), 1),
        (3, december_date(2), 1),
        (5, december_date(2), 2),
    ]


def test_mart_uses_latest_non_null_product_attributes(spark, tmp_path):
    mart = ProductMart(spark, str(tmp_path))
    mart.build(make_events_df(spark, make_event("2019-11-01", 1, product_id=9)))
    rows = [
        make_event(
            "2019-12-01",
            1,
            product_id=5,
            category_id=7,
            brand="old",
            event_type="purchase",
        ),
        make_event(
            "2019-12-02",
            1,
            product_id=5,
            brand="tied",
            event_type="purchase",
            price=-1.5,
        ),
        make_event(
            "2019-12-02", 2, product_id=5, brand="new", event_type="Purchase", price=9.0
        ),
        make_event("2019-12-02 01:00", 2, product_id=5),
        make_event("2019-12-02", 3, brand="of no product"),
    ]
    mart.build(make_events_df(spark, *rows))
    assert values(mart.read()) == [
        (december_date(1), 5, 7, None, "new", 1, 1, 1, 0.0),
        (december_date(2), None, None, None, None, 1, 1, 0, 0.0),
        (december_date(2), 5, 7, None, "new", 2, 3, 1, -1.5),
    ]
    assert mart.products.read().count() == 2
