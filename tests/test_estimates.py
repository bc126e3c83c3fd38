"""Compare estimates with exact results, at a cardinality that forces the sketches to approximate."""

import itertools
from datetime import date

import pytest

from shoptally.jobs.summaries import DailyUserSketches
from shoptally.operators.counts import user_counts, user_days
from shoptally.reports import estimates
from shoptally.reports.audience import users_by_period
from shoptally.sources.inputs import stored_events
from shoptally.sources.scratch import temporary_table
from tests.rows import values


@pytest.fixture(scope="module")
def events(spark, odd_dir):
    """Yield the edge-case dataset plus 80,000 users with highly skewed activity around New Year."""
    skewed_df = spark.range(400_000).selectExpr(
        "timestamp_seconds(1577500000 + 2 * id) AS event_time",
        "bigint(80000 * pow(pmod(xxhash64(id), 1000003) / 1000003, 3)) AS user_id",
    )
    with temporary_table(
        skewed_df.union(stored_events(spark, odd_dir).select(*skewed_df.columns))
    ) as events_df:
        yield events_df


def assert_close(estimated, exact):
    """Assert that rows match, allowing 3% relative error in the last column (the user count)."""
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    assert [row[-1] for row in estimated] == pytest.approx(
        [row[-1] for row in exact], rel=0.03
    )


def test_hourly_and_daily_estimates(events):
    estimated_df = estimates.user_count_estimates(events)
    assert_close(values(estimated_df.drop("event_count")), values(user_counts(events)))
    assert (
        sum(count for (count,) in values(estimated_df, "event_count"))
        == 2 * events.count()
    )


def test_merged_sketches_do_not_double_count_users(spark, events, tmp_path):
    sketches = DailyUserSketches(spark, str(tmp_path))
    sketches.build(events.filter("unix_seconds(event_time) < 1578000000"))
    sketches.merge(events.filter("unix_seconds(event_time) > 1577900000"))
    exact_df = users_by_period(events, ("day", "week", "month", "all")).drop(
        "event_count"
    )
    assert_close(values(sketches.estimates()), values(exact_df))


def test_estimates_user_overlap_for_all_week_pairs(events):
    users_by_week = {}
    for user_id, day in values(user_days(events), "user_id", "date1"):
        users_by_week.setdefault(date.fromordinal(day.toordinal() // 7 * 7), set()).add(
            user_id
        )
    overlaps = values(estimates.week_overlaps(events))
    assert [row[:2] for row in overlaps] == list(
        itertools.combinations(sorted(users_by_week), 2)
    )
    for a, b, union_size, intersection_size in overlaps:
        exact = (
            len(users_by_week[a] | users_by_week[b]),
            len(users_by_week[a] & users_by_week[b]),
        )
        assert 0 <= intersection_size <= union_size
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=0.03 * exact[0]
        )


def test_quantile_rank_error_is_within_tolerance(events):
    counts_by_day = {}
    for day, count in values(user_days(events), "date1", "event_count"):
        counts_by_day.setdefault(day, []).append(count)
    actual = values(estimates.activity_quantiles(events))
    assert [row[:2] for row in actual] == [
        (day, len(counts)) for day, counts in counts_by_day.items()
    ]
    for day, num_users, *quantiles in actual:
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            num_below = counts_by_day[day].index(quantile)
            num_equal = counts_by_day[day].count(quantile)
            assert (
                num_below / num_users - 0.005
                <= probability
                <= (num_below + num_equal) / num_users + 0.005
            )


def test_detects_all_heavy_hitters_without_false_positives(spark):
    user_id_expr = """CASE WHEN id % 1000 < 333 THEN 'a third' WHEN id % 1000 < 343 THEN 'one percent'
                   WHEN id % 1000 < 347 THEN 'too few' WHEN id % 1000 < 400 THEN ''
                   WHEN id % 1000 >= 450 THEN string(id) END AS user_id"""
    other_exprs = ("string(id) AS product_id", "string(NULL) AS user_session")
    raw_df = spark.range(300_000).selectExpr(user_id_expr, *other_exprs)
    assert values(estimates.heavy_keys(raw_df)) == [
        ("user_id", "a third", pytest.approx(99_900, abs=600)),
        ("user_id", "one percent", pytest.approx(3_000, abs=600)),
    ]
