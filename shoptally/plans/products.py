"""Queries on products, carts and revenue."""

from pyspark.sql import DataFrame, SparkSession

from shoptally.plans.sql import STORED_EVENTS
from shoptally.reports import products
from shoptally.sources.inputs import stored_events


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily visitors, buyers, purchases and revenue by top-level category."""
    return products.daily_revenue(stored_events(spark, data_dir))


DAILY_REVENUE_SQL = f"""
WITH {STORED_EVENTS}
SELECT date1, string_split(category_code, '.')[1] AS department,
       count(DISTINCT user_id) AS user_count,
       count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS revenue
FROM stored GROUP BY ALL
"""


def top_products_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten products by distinct user count."""
    return products.top_products_by_week(stored_events(spark, data_dir))


TOP_PRODUCTS_WEEKLY_SQL = f"""
WITH {STORED_EVENTS}
SELECT week_start,
       (row_number() OVER (PARTITION BY week_start ORDER BY user_count DESC, product_id))::INT
           AS "position",
       product_id, user_count, event_count
FROM (
    SELECT sunday AS week_start, product_id, count(DISTINCT user_id) AS user_count,
           count(*) AS event_count
    FROM stored WHERE product_id IS NOT NULL GROUP BY ALL)
QUALIFY "position" <= 10
"""


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that users added to their cart and then neither purchased nor removed."""
    return products.abandoned_carts(stored_events(spark, data_dir))


ABANDONED_CARTS_SQL = f"""
WITH {STORED_EVENTS}
SELECT user_id, product_id, event_time AS carted_at, price
FROM stored
WHERE product_id IS NOT NULL AND event_type IN ('cart', 'remove_from_cart', 'purchase')
QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY event_time DESC) = 1
    AND event_type = 'cart'
    AND event_time + INTERVAL 24 HOUR <= (SELECT max(event_time) FROM stored)
"""


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a versioned (SCD Type 2) price history per product from event prices."""
    return products.price_history(stored_events(spark, data_dir))


PRODUCT_PRICE_HISTORY_SQL = f"""
WITH {STORED_EVENTS},
marked AS (
    SELECT *, price IS DISTINCT FROM
              lag(price) OVER (PARTITION BY product_id ORDER BY event_time, user_id) AS starts
    FROM stored WHERE product_id IS NOT NULL AND price IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (starts)
              OVER (PARTITION BY product_id ORDER BY event_time, user_id) AS version
    FROM marked
)
SELECT product_id, version, price, min(event_time) AS valid_from,
       lead(min(event_time)) OVER (PARTITION BY product_id ORDER BY version) AS valid_to,
       count(*) AS event_count
FROM numbered GROUP BY product_id, version, price
"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products purchased in the same session, with their lift."""
    return products.bought_together(stored_events(spark, data_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holding
    FROM (
        SELECT DISTINCT user_id, user_session, product_id FROM event_store
        WHERE event_type = 'purchase' AND user_session IS NOT NULL AND product_id IS NOT NULL)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
       count(*) * (SELECT count(DISTINCT (user_id, user_session)) FROM items)
           / (a.holding * b.holding) AS lift
FROM items a JOIN items b USING (user_id, user_session)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holding, b.holding
"""


def product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by their centrality in the graph of browsing paths."""
    return products.browse_rank(stored_events(spark, data_dir))
