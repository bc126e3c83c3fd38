"""Reporting and prediction commands that read the event store without modifying it."""

from argparse import Namespace
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from shoptally.cli import options
from shoptally.cli.options import add_output, add_store, command
from shoptally.models.automation import score_accounts
from shoptally.models.forecast import forecast_week
from shoptally.models.households import households_per_day
from shoptally.models.recommend import recommend_products
from shoptally.models.segments import segment_users
from shoptally.models.session_purchase import predict_purchases
from shoptally.models.user_return import predict_returns
from shoptally.reports import (
    audience,
    audits,
    estimates,
    products,
    quality,
    sessions,
    traffic,
)

REPORTS = {
    "hourly_calendar": traffic.hourly_calendar,
    "month_maps_by_day": traffic.month_maps_by_day,
    "month_maps_by_hour": traffic.month_maps_by_hour,
    "hourly_series": traffic.unbroken_hourly_series,
    "peak_hours": traffic.peak_hours,
    "weekday_hour_profile": traffic.weekday_hour_profile,
    "hourly_anomalies": traffic.hourly_anomalies,
    "peak_concurrency": traffic.peak_concurrency,
    "users_by_period": audience.users_by_period,
    "users_by_segment": audience.users_by_segment,
    "users_by_category": audience.users_by_category,
    "rolling_users": audience.rolling_users,
    "new_and_returning": audience.new_and_returning,
    "weekly_retention": audience.weekly_retention,
    "weekly_growth": audience.weekly_growth,
    "monthly_frequency": audience.monthly_frequency,
    "user_activity": audience.user_activity,
    "sessions": sessions.session_summaries,
    "visits": sessions.visits,
    "purchase_funnel": sessions.purchase_funnel,
    "linked_users": sessions.linked_users,
    "daily_revenue": products.daily_revenue,
    "top_products": products.top_products_by_week,
    "abandoned_carts": products.abandoned_carts,
    "price_history": products.price_history,
    "bought_together": products.bought_together,
    "browse_rank": products.browse_rank,
    "user_count_estimates": estimates.user_count_estimates,
    "week_overlaps": estimates.week_overlaps,
    "activity_quantiles": estimates.activity_quantiles,
    "double_id_collisions": quality.double_id_collisions,
    "store_audit": audits.audit_store,
    "user_segments": segment_users,
    "automated_accounts": score_accounts,
    "households": households_per_day,
}
MODELS = {
    "hourly_users": forecast_week,
    "user_return": predict_returns,
    "session_purchase": predict_purchases,
    "products": recommend_products,
}


def add_commands(subparsers: Any) -> None:
    parser = command(subparsers, report, add_store, add_output)
    parser.add_argument(
        "name", choices=REPORTS, metavar="NAME", help=", ".join(REPORTS)
    )

    parser = command(subparsers, predict, add_store, add_output)
    parser.add_argument("model", choices=MODELS)
    parser.add_argument(
        "--cutoff", type=date.fromisoformat, required=True, help="first day ahead"
    )
    parser.add_argument(
        "--quality_log", help="the table to which the model's quality is added"
    )

    parser = command(subparsers, local_counts, add_store, add_output)
    parser.add_argument(
        "--zone", action="append", required=True, help="such as Asia/Kolkata"
    )


def report(spark: SparkSession, args: Namespace) -> None:
    """Compute a report from the whole store."""
    options.write_or_show(REPORTS[args.name](options.store(spark, args).read()), args)


def predict(spark: SparkSession, args: Namespace) -> None:
    """Train on events before the cutoff, predict from that date on and report model metrics."""
    evaluation = MODELS[args.model](options.store(spark, args).read(), args.cutoff)
    options.write_or_show(evaluation.report(args.quality_log), args)


def local_counts(spark: SparkSession, args: Namespace) -> None:
    """Count users per local hour and day in one or more time zones."""
    options.write_or_show(
        traffic.local_user_counts(options.store(spark, args).read(), args.zone), args
    )
