"""Constants and expressions for ``event_type``. Matching is case- and whitespace-sensitive."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

VIEW = "view"
CART = "cart"
REMOVE_FROM_CART = "remove_from_cart"
PURCHASE = "purchase"


def is_event_type(*event_types: str) -> Column:
    return col("event_type").isin(*event_types)


def event_time_if(event_type: str) -> Column:
    """Return ``event_time`` for rows of the given event type, otherwise null."""
    return when(is_event_type(event_type), col("event_time"))


def revenue() -> Column:
    """Sum purchase prices, including negative ones, defaulting to 0 if there are none."""
    return coalesce(F.sum(when(is_event_type(PURCHASE), col("price"))), lit(0.0))
