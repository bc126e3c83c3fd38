"""Tests for the physical plan properties that the jobs need to scale to large tables."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from shoptally.functions.days import DaySet
from shoptally.jobs.count import read_user_activity
from shoptally.operators import joins, keyed
from shoptally.operators.counts import user_counts
from shoptally.operators.ingest import valid_events
from shoptally.operators.joins import broadcast_if_small
from shoptally.plans.ingest import store_upsert_latest
from shoptally.reports import audience, estimates, products, sessions, traffic
from shoptally.sources.inputs import raw_events, stored_events
from tests.rows import make_event, make_events_df, values

REPORTS_THAT_AGGREGATE_FIRST = [
    user_counts,
    audience.monthly_frequency,
    audience.new_and_returning,
    audience.rolling_users,
    audience.user_activity,
    audience.users_by_category,
    audience.users_by_period,
    audience.users_by_segment,
    audience.weekly_growth,
    audience.weekly_retention,
    estimates.week_overlaps,
    products.abandoned_carts,
    products.daily_revenue,
    products.top_products_by_week,
    sessions.session_summaries,
    sessions.visits,
    traffic.hourly_anomalies,
    traffic.peak_concurrency,
    traffic.unbroken_hourly_series,
]


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_day_read_prunes_partitions_and_columns_and_pushes_down_filters(
    spark, store, plan_of
):
    store.overwrite(make_events_df(spark, make_event("2019-12-29", 1)))
    plan = plan_of(
        read_user_activity(store, DaySet.only(date(2019, 12, 29))), "formatted"
    )
    assert re.search(r"PartitionFilters: .*\(year#\d+ = 2019\), \(week#\d+ = 1\)", plan)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(event_time.*LessThan\(event_time", plan
    )
    assert "ReadSchema: struct<event_time:timestamp,user_id:bigint>" in plan


def test_user_counts_use_one_scan_and_two_shuffles(spark, odd_dir, plan_of):
    plan = plan_of(user_counts(stored_events(spark, odd_dir)))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)


def test_user_counts_on_raw_events_parse_only_key_columns_once(spark, odd_dir, plan_of):
    plan = plan_of(user_counts(valid_events(raw_events(spark, odd_dir))))
    assert (plan.count("gettimestamp"), plan.count("RLIKE")) == (1, 1)


def test_upsert_deduplicates_keys_before_shuffle(spark, odd_dir, plan_of):
    _, before_shuffle = plan_of(store_upsert_latest(spark, odd_dir)).split("Exchange")
    assert re.search(r"WindowGroupLimit .*Partial", before_shuffle)


@pytest.mark.parametrize("report", REPORTS_THAT_AGGREGATE_FIRST)
def test_events_are_aggregated_before_shuffle(spark, odd_dir, plan_of, report):
    plan = plan_of(report(stored_events(spark, odd_dir)))
    for above_scan in plan.split("FileScan")[:-1]:
        assert "HashAggregate" in above_scan.rpartition("Exchange")[2]
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_lookup_is_broadcast_only_below_size_limit(spark, plan_of):
    no_auto_broadcast = spark.newSession()
    no_auto_broadcast.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = no_auto_broadcast.range(1000)
    lookup_df = no_auto_broadcast.range(100)
    assert "Broadcast" in plan_of(df.join(broadcast_if_small(lookup_df), "id"))
    assert "Broadcast" not in plan_of(
        df.join(broadcast_if_small(lookup_df, max_bytes=500), "id")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_shuffle_join_salts_hot_keys_across_partitions(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "8")
    skewed_df = session.range(900).selectExpr("IF(id < 600, id % 2, id) AS key", "id")
    lookup_df = session.range(0, 900, 2).selectExpr("id AS key", "-id AS value")
    joined_df = joins.join_lookup(skewed_df, lookup_df, ["key"], how)
    assert values(joined_df) == values(skewed_df.join(lookup_df, "key", how))
    assert (
        len(
            {
                partition
                for key, partition in values(joined_df, "key", spark_partition_id())
                if key < 2
            }
        )
        > 2
    )


@pytest.mark.parametrize("copies, shuffles", [(2, 1), (30_000, 2)])
def test_only_hot_keys_trigger_deduplication_before_range_partitioning(
    spark, plan_of, copies, shuffles
):
    df = spark.range(50_000).selectExpr(f"IF(id < {copies}, NULL, id) AS key", "id")
    latest_df = keyed.latest_per_key_range_partitioned(df, ["key"], ["id"])
    _, *below_shuffles = plan_of(latest_df).split("Exchange")
    assert len(below_shuffles) == shuffles
    assert all(
        re.search(r"WindowGroupLimit .*Partial", subplan)
        for subplan in below_shuffles[1:]
    )
    assert values(latest_df) == [
        (None, copies - 1),
        *((n, n) for n in range(copies, 50_000)),
    ]
