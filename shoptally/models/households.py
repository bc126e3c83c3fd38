"""Daily user counts adjusted for automated accounts and people with multiple accounts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, expr, lit

from shoptally.models.automation import score_accounts
from shoptally.operators.counts import user_days
from shoptally.operators.joins import join_lookup
from shoptally.reports.sessions import linked_user_groups
from shoptally.schemas import SESSION_KEY
from shoptally.sources.scratch import materialize


def households_per_day(
    events: DataFrame, automated: DataFrame | None = None
) -> DataFrame:
    """Return the daily total ``user_count``, ``automated_users`` and non-automated ``households``.

    ``automated`` has one ``user_id`` per account to exclude and defaults to the accounts flagged by
    ``score_accounts``. They are excluded before linking users by session token, since one shared
    account would otherwise merge everyone who used it into a single household.
    """
    if automated is None:
        automated = score_accounts(events).filter("is_suspect")
    automated = materialize(automated.select("user_id", lit(True).alias("automated")))
    human_events = join_lookup(
        events.select(*SESSION_KEY), automated, ["user_id"], "left_anti"
    )
    user_groups = linked_user_groups(human_events)
    return (
        user_days(events)
        .join(automated, "user_id", "left")
        .join(user_groups, "user_id", "left")
        .withColumn(
            "household", expr("IF(automated, NULL, coalesce(group_id, user_id))")
        )
        .groupBy("date1")
        .agg(
            count("*").alias("user_count"),
            count("automated").alias("automated_users"),
            count_distinct("household").alias("households"),
        )
    )
