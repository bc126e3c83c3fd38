"""A reporting mart: a product dimension, and a fact table with one row per product and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    max_by,
    struct,
    when,
)

from shoptally import schemas
from shoptally.functions.actions import PURCHASE, is_event_type, revenue
from shoptally.functions.calendar import utc_date
from shoptally.session import run_concurrently
from shoptally.sources.tables import Table, WeeklyTable

ATTRIBUTES = ("category_id", "category_code", "brand")
MEASURES = {
    "user_count": "bigint",
    "event_count": "bigint",
    "purchases": "bigint",
    "revenue": "double",
}


class ProductMart:
    """The ``products`` dimension and ``product_days`` fact table, stored under one folder.

    Events without a product map to a single unknown product with a null id and null attributes.
    """

    def __init__(self, spark: SparkSession, folder: str):
        product_schema = {
            name: schemas.EVENT[name] for name in ("product_id", *ATTRIBUTES)
        }
        key = {"date1": "date", "product_id": "bigint"}
        self.spark = spark
        self.products = Table(spark, f"{folder}/products", product_schema)
        self.product_days = WeeklyTable(
            spark, f"{folder}/product_days", key | MEASURES, tuple(key)
        )

    def build(self, events: DataFrame) -> None:
        """Rebuild both tables from ``events``."""
        run_concurrently(
            self.spark,
            lambda: self.products.overwrite(_get_latest_attributes(events)),
            lambda: self.product_days.overwrite(_aggregate_daily_measures(events)),
        )

    def read(self) -> DataFrame:
        """Join the facts to the product dimension, returning at most one row per product and day."""
        facts = self.product_days.read().alias("fact")
        products = self.products.read().alias("product")
        joined = facts.join(
            products, expr("fact.product_id <=> product.product_id"), "left"
        )
        return joined.select("date1", "fact.product_id", *ATTRIBUTES, *MEASURES)


def _get_latest_attributes(events: DataFrame) -> DataFrame:
    """Return each attribute's latest non-null value per product; the highest user id breaks ties."""
    latest_attributes = (
        max_by(name, when(isnotnull(name) & isnotnull("product_id"), col("moment")))
        for name in ATTRIBUTES
    )
    by_product = events.withColumn("moment", struct(*schemas.EVENT_KEY)).groupBy(
        "product_id"
    )
    return by_product.agg(*latest_attributes).toDF("product_id", *ATTRIBUTES)


def _aggregate_daily_measures(events: DataFrame) -> DataFrame:
    return events.groupBy(utc_date().alias("date1"), "product_id").agg(
        count_distinct("user_id").alias("user_count"),
        count("*").alias("event_count"),
        count_if(is_event_type(PURCHASE)).alias("purchases"),
        revenue().alias("revenue"),
    )
