"""Session and visit reports.

A *session* is the rows sharing ``user_id`` and a non-null ``user_session``. A *visit* is a sequence
of a user's events that ends at an inactivity gap, regardless of session tokens.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, min_by

from shoptally.functions.actions import (
    CART,
    PURCHASE,
    VIEW,
    is_event_type,
    revenue,
    event_time_if,
)
from shoptally.functions.calendar import utc_date
from shoptally.operators.components import connected_components
from shoptally.operators.joins import join_lookup
from shoptally.operators.ordered import with_time_slice
from shoptally.operators.spans import VISIT_TIMEOUT_SECONDS, activity_spans
from shoptally.schemas import SESSION_KEY
from shoptally.sources.scratch import materialize

# Sentinel value that the shop sends when the session token is missing.
PLACEHOLDER_SESSION = "00000000-0000-0000-0000-000000000000"


def session_summaries(events: DataFrame) -> DataFrame:
    """Summarize each session: time span, events, products, entry product, purchases and revenue."""
    return (
        events.filter("user_session IS NOT NULL")
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            count("*").alias("event_count"),
            count_distinct("product_id").alias("product_count"),
            min_by("product_id", "event_time").alias("entry_product_id"),
            count_if(is_event_type(PURCHASE)).alias("purchases"),
            revenue().alias("revenue"),
        )
    )


def visits(events: DataFrame, pause_seconds: int = VISIT_TIMEOUT_SECONDS) -> DataFrame:
    """Return each user's visits, numbered in time order, with their time span and event count."""
    return activity_spans(events, pause_seconds).withColumnRenamed(
        "span_no", "visit_no"
    )


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Count the sessions that reach each funnel stage (view, cart, purchase), by start date.

    A session converts if its last purchase follows the first cart event after its first view.
    Within its time slice, that cart event is either the first one or the first after the slice's
    first view. Each slice can therefore be pre-aggregated to one row, so no task has to hold all
    of a very large session.
    """
    slice_window = Window.partitionBy(*SESSION_KEY, "slice")
    slices = (
        with_time_slice(events.filter("user_session IS NOT NULL"))
        .withColumns(
            {
                "viewed_at": F.min(event_time_if(VIEW)).over(slice_window),
                "cart": event_time_if(CART),
            }
        )
        .groupBy(*SESSION_KEY, "slice")
        .agg(
            F.min("event_time").alias("started_at"),
            F.min("viewed_at").alias("viewed_at"),
            F.min("cart").alias("first_cart"),
            expr("min(IF(cart > viewed_at, cart, NULL)) AS cart_after_view"),
            F.max(event_time_if(PURCHASE)).alias("purchased_at"),
        )
    )
    sessions = (
        slices.withColumn(
            "viewed_at", F.min("viewed_at").over(Window.partitionBy(*SESSION_KEY))
        )
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("started_at").alias("started_at"),
            F.min("viewed_at").alias("viewed_at"),
            expr(
                "min(IF(first_cart > viewed_at, first_cart, cart_after_view)) AS carted_at"
            ),
            F.max("purchased_at").alias("purchased_at"),
        )
    )
    return sessions.groupBy(utc_date("started_at").alias("date1")).agg(
        count("*").alias("sessions"),
        count("viewed_at").alias("viewed"),
        count("carted_at").alias("carted"),
        expr("count_if(purchased_at > carted_at) AS purchased"),
    )


def shared_token_edges(events: DataFrame) -> DataFrame:
    """Return distinct ``source, target`` edges between users who share a session token.

    Each user links to the token's lowest user id, giving one edge per user instead of one per pair.
    """
    tokens = events.filter(col("user_session") != PLACEHOLDER_SESSION).select(
        *SESSION_KEY
    )
    shared_tokens = materialize(
        tokens.groupBy("user_session")
        .agg(
            F.min("user_id").alias("lowest_user"),
            F.max("user_id").alias("highest_user"),
        )
        .filter("lowest_user < highest_user")
        .drop("highest_user")
    )
    edges = join_lookup(tokens, shared_tokens, ["user_session"]).filter(
        "user_id != lowest_user"
    )
    return edges.selectExpr("user_id AS source", "lowest_user AS target").distinct()


def linked_user_groups(events: DataFrame) -> DataFrame:
    """Return ``user_id, group_id`` for users connected to others by shared session tokens.

    ``group_id`` is the lowest user id in the connected component.
    """
    return connected_components(shared_token_edges(events)).toDF("user_id", "group_id")


def linked_users(events: DataFrame) -> DataFrame:
    """Return each user's group (e.g. household) id and size; unlinked users form groups of one."""
    groups = linked_user_groups(events)
    group_sizes = materialize(
        groups.groupBy("group_id").agg(count("*").alias("group_size"))
    )
    return (
        events.select("user_id")
        .distinct()
        .join(groups.join(group_sizes, "group_id"), "user_id", "left")
        .selectExpr(
            "user_id",
            "coalesce(group_id, user_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
