"""Product reports: revenue, popularity, price history, abandoned carts and basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    max_by,
    substring_index,
    unix_micros,
)

from shoptally.functions.actions import (
    CART,
    PURCHASE,
    REMOVE_FROM_CART,
    VIEW,
    is_event_type,
    revenue,
)
from shoptally.functions.calendar import DAY_SECONDS, utc_date, week_start
from shoptally.operators.joins import join_lookup
from shoptally.operators.keyed import top_per_key
from shoptally.operators.ordered import value_runs, with_previous
from shoptally.operators.page_rank import page_rank
from shoptally.operators.pairs import co_occurrences
from shoptally.schemas import SESSION_KEY
from shoptally.sources.scratch import materialize


def daily_revenue(events: DataFrame) -> DataFrame:
    """Aggregate visitors, buyers, purchases and revenue per day and top-level category."""
    department = substring_index("category_code", ".", 1).alias("department")
    return (
        events.groupBy(utc_date().alias("date1"), department, "user_id")
        .agg(
            count_if(is_event_type(PURCHASE)).alias("bought"), revenue().alias("spent")
        )
        .groupBy("date1", "department")
        .agg(
            count("*").alias("user_count"),
            count_if(col("bought") > 0).alias("buyers"),
            F.sum("bought").alias("purchases"),
            F.sum("spent").alias("revenue"),
        )
    )


def top_products_by_week(events: DataFrame, n: int = 10) -> DataFrame:
    """Return each week's top ``n`` products by distinct users, breaking ties by lowest id."""
    counts = (
        events.filter("product_id IS NOT NULL")
        .groupBy(week_start(utc_date()).alias("week_start"), "product_id")
        .agg(
            count_distinct("user_id").alias("user_count"),
            count("*").alias("event_count"),
        )
    )
    top_n = top_per_key(
        counts, ["week_start"], [desc("user_count"), asc("product_id")], n
    )
    return top_n.select(
        "week_start", "position", "product_id", "user_count", "event_count"
    )


def abandoned_carts(events: DataFrame, idle_seconds: int = DAY_SECONDS) -> DataFrame:
    """Find products still in a cart, added ``idle_seconds`` or more before the last input event."""
    max_event_us = events.select(unix_micros(F.max("event_time"))).scalar()
    return (
        events.filter(
            isnotnull("product_id") & is_event_type(CART, REMOVE_FROM_CART, PURCHASE)
        )
        .groupBy("user_id", "product_id")
        .agg(
            F.max("event_time").alias("carted_at"),
            max_by("price", "event_time").alias("price"),
            max_by(is_event_type(CART), "event_time").alias("in_cart"),
        )
        .filter(
            col("in_cart")
            & (unix_micros("carted_at") + idle_seconds * 10**6 <= max_event_us)
        )
        .drop("in_cart")
    )


def price_history(events: DataFrame) -> DataFrame:
    """Return each product's prices as numbered versions with validity intervals (SCD Type 2)."""
    priced_events = events.filter("product_id IS NOT NULL AND price IS NOT NULL")
    return value_runs(
        priced_events, key="product_id", value="price", tiebreak="user_id"
    )


def bought_together(events: DataFrame) -> DataFrame:
    """Return pairs of products purchased in the same session, with their basket count and lift."""
    purchases = (
        events.filter(is_event_type(PURCHASE))
        .select(*SESSION_KEY, "product_id")
        .dropna()
    )
    basket_items = materialize(purchases.distinct())
    total_baskets = basket_items.select(count_distinct(*SESSION_KEY)).scalar()
    baskets_per_product = materialize(basket_items.groupBy("product_id").count())
    pairs = co_occurrences(basket_items, SESSION_KEY, "product_id")
    pairs = pairs.toDF("product_a", "product_b", "baskets")
    for side in ("a", "b"):
        basket_counts = baskets_per_product.toDF(f"product_{side}", f"with_{side}")
        pairs = join_lookup(pairs, basket_counts, [f"product_{side}"])
    lift = col("baskets") / col("with_a") * total_baskets / col("with_b")
    return pairs.select("product_a", "product_b", "baskets", lift.alias("lift"))


def browse_rank(events: DataFrame) -> DataFrame:
    """Compute product PageRank over the transitions between consecutive views in a session."""
    views = (
        events.filter(is_event_type(VIEW))
        .select(*SESSION_KEY, "event_time", "product_id")
        .dropna()
    )
    edges = (
        with_previous(views, SESSION_KEY, "product_id", "came_from")
        .selectExpr("nullif(came_from, product_id) AS source", "product_id AS target")
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    return page_rank(edges).toDF("product_id", "score")
