"""Unsupervised anomaly detection for crawlers and shared accounts.

Each signal tends to be unusually high for these accounts. The baseline is the median and 99th
percentile of the log-transformed signal across all users, both robust to a few outliers.
A user's *excess score* for a signal is 0 at the median and 1 at the 99th percentile.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    log1p,
    percentile_approx,
    struct,
)

from shoptally.functions.actions import CART, PURCHASE, is_event_type
from shoptally.operators.counts import with_day_and_hour
from shoptally.reports.sessions import shared_token_edges
from shoptally.sources.scratch import materialize

SIGNALS = (
    "event_count",
    "active_hours",
    "busiest_hour_events",
    "events_per_commitment",
    "partners",
)
SUSPECT_SCORE = 1.5

# A minimum spread prevents small differences in low-variance signals from inflating the score.
# A household of six stays below SUSPECT_SCORE.
_MIN_SPREAD = dict.fromkeys(SIGNALS, 0.7) | {"partners": 1.2}


def score_accounts(
    events: DataFrame, suspect_score: float = SUSPECT_SCORE
) -> DataFrame:
    """Return each user's signals, ``score`` (maximum excess), ``main_signal`` and ``is_suspect``.

    To exclude flagged users from a count, anti-join the events against them on ``user_id``.
    """
    user_signals = materialize(_compute_signals(events))
    return (
        user_signals.withColumn("strongest", greatest(*_excess_scores(user_signals)))
        .select(*user_signals.columns, "strongest.*")
        .withColumn("is_suspect", col("score") > suspect_score)
    )


def _compute_signals(events: DataFrame) -> DataFrame:
    """Aggregate events into per-user anomaly signals.

    ``events_per_commitment`` is events per add-to-cart or purchase, actions crawlers never take.
    Volume is a total rather than a daily average, so a one-day shopping spree isn't an outlier.
    ``partners`` counts distinct linked users, regardless of how many session tokens they share:
    two highly active users sharing tokens have one each, while a shared account has many.
    """
    activity_stats = (
        with_day_and_hour(events)
        .groupBy("user_id", "date1", "hour")
        .agg(
            count("*").alias("events"),
            count_if(is_event_type(CART, PURCHASE)).alias("commitments"),
        )
        .groupBy("user_id")
        .agg(
            expr("sum(events) AS event_count"),
            expr("count(*) AS active_hours"),
            expr("max(events) AS busiest_hour_events"),
            expr("sum(events) / (sum(commitments) + 1) AS events_per_commitment"),
        )
    )
    partner_counts = (
        shared_token_edges(events)
        .select(explode(array("source", "target")).alias("user_id"))
        .groupBy("user_id")
        .agg(count("*").alias("partners"))
    )
    return activity_stats.join(partner_counts, "user_id", "left").fillna(0, "partners")


def _excess_scores(user_signals: DataFrame) -> list[Column]:
    baselines = user_signals.select(
        *(percentile_approx(log1p(name), [0.5, 0.99]) for name in SIGNALS)
    )
    scores = []
    for name, quantiles in zip(SIGNALS, baselines.first()):
        median, p99 = quantiles or (0.0, 0.0)
        spread = max(p99 - median, _MIN_SPREAD[name])
        score = greatest((log1p(name) - median) / spread, lit(0.0))
        scores.append(struct(score.alias("score"), lit(name).alias("main_signal")))
    return scores
