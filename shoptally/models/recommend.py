"""Top-N recommendations of unseen products, based on category affinity and popularity.

Users tend to revisit the same categories and choose popular products within them. Products belong
to *candidate groups*: one per category, plus a common group containing all products. A user's
affinity for a category is the total weight of their views, add-to-carts and purchases in it, while
affinity for the common group is constant. A product's score is that affinity times its share of the
group's users.

The top N is exact without a user-product cross join: if a user has seen s products in a group, the
n best unseen ones must be among its top s + n.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, expr, when

from shoptally.functions.actions import CART, PURCHASE, is_event_type
from shoptally.functions.calendar import midnight
from shoptally.models.evaluation import EvaluationResult
from shoptally.operators.joins import join_lookup
from shoptally.operators.keyed import top_per_key
from shoptally.operators.ranking import with_rank, explode_ranks
from shoptally.session import run_concurrently
from shoptally.sources.scratch import materialize, temporary_folder

VIEW_WEIGHT = 1.0
CART_WEIGHT = 1.5
PURCHASE_WEIGHT = 2.0
COMMON_INTEREST = 8.0

_CANDIDATE_GROUP_KEY = ["is_common", "category_id"]
_USER_PRODUCT_KEY = ["user_id", "product_id"]


def recommend_products(
    events: DataFrame, cutoff: date, n: int = 10
) -> EvaluationResult:
    """Recommend ``n`` unseen products per user, based on events before ``cutoff``.

    Predictions have the columns ``user_id, position, product_id``. The metrics compare the hit rate
    against a popularity baseline. Among users who later interact with any unseen product, the hit
    rate is the fraction who interact with one recommended to them.
    """
    spark = events.sparkSession
    with temporary_folder(spark, "recommend") as temp_dir:
        interactions = materialize(_aggregate_interactions(events, cutoff), temp_dir)
        history = interactions.filter("weight IS NOT NULL")
        products = materialize(_product_stats(history), temp_dir)
        ranked_products, affinities = run_concurrently(
            spark,
            lambda: materialize(_rank_products_by_group(products, temp_dir), temp_dir),
            lambda: materialize(_user_group_affinities(history, products), temp_dir),
        )
        recommendations = materialize(
            _top_unseen_products(affinities, ranked_products, history, n)
        )
        baseline = _top_unseen_products(
            affinities.filter("is_common"), ranked_products, history, n
        )
        metrics = _hit_rates(
            interactions.filter("weight IS NULL"), recommendations, baseline
        )
    return EvaluationResult("product recommendation", recommendations, metrics)


def _aggregate_interactions(events: DataFrame, cutoff: date) -> DataFrame:
    """Return the maximum pre-cutoff event weight per user and product, or null if there is none."""
    is_before_cutoff = col("event_time") < midnight(cutoff)
    weight = (
        when(is_event_type(PURCHASE), PURCHASE_WEIGHT)
        .when(is_event_type(CART), CART_WEIGHT)
        .otherwise(VIEW_WEIGHT)
    )
    return (
        events.filter("product_id IS NOT NULL")
        .groupBy(*_USER_PRODUCT_KEY)
        .agg(
            F.max(when(is_before_cutoff, weight)).alias("weight"),
            F.max(when(is_before_cutoff, col("category_id"))).alias("category_id"),
        )
    )


def _product_stats(history: DataFrame) -> DataFrame:
    """Return each product's user count and most frequent category, preferring non-null values."""
    return (
        history.groupBy("product_id", "category_id")
        .count()
        .groupBy("product_id")
        .agg(
            F.sum("count").alias("users"),
            expr(
                "max_by(category_id, (isnotnull(category_id), count, category_id)) category_id"
            ),
        )
    )


def _explode_category_groups(df: DataFrame) -> DataFrame:
    """Emit each row once for the common group and once for its category, if it has one."""
    groups = expr("stack(2, true, 0L, false, category) AS (is_common, category_id)")
    return (
        df.withColumnRenamed("category_id", "category")
        .select("*", groups)
        .filter("category_id IS NOT NULL")
        .drop("category")
    )


def _rank_products_by_group(products: DataFrame, temp_dir: str) -> DataFrame:
    """Compute each product's popularity ``rank`` and user ``share`` within each candidate group."""
    candidates = _explode_category_groups(products)
    totals = materialize(
        candidates.groupBy(*_CANDIDATE_GROUP_KEY).agg(F.sum("users").alias("total")),
        temp_dir,
    )
    ranked = with_rank(
        candidates, _CANDIDATE_GROUP_KEY, [desc("users"), asc("product_id")], temp_dir
    )
    with_totals = join_lookup(ranked, totals, _CANDIDATE_GROUP_KEY)
    return with_totals.selectExpr(
        *_CANDIDATE_GROUP_KEY, "rank", "product_id", "users / total AS share"
    )


def _user_group_affinities(history: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the affinity (``interest``) and count of ``seen`` products per user and group."""
    categorised = join_lookup(
        history.drop("category_id"), products.drop("users"), ["product_id"]
    )
    affinity = when(col("is_common"), COMMON_INTEREST).otherwise(F.sum("weight"))
    by_user_group = _explode_category_groups(categorised).groupBy(
        "user_id", *_CANDIDATE_GROUP_KEY
    )
    return by_user_group.agg(affinity.alias("interest"), count("*").alias("seen"))


def _top_unseen_products(
    affinities: DataFrame, ranked_products: DataFrame, history: DataFrame, n: int
) -> DataFrame:
    scored = (
        join_lookup(
            explode_ranks(affinities, col("seen") + n),
            ranked_products,
            [*_CANDIDATE_GROUP_KEY, "rank"],
        )
        .groupBy(*_USER_PRODUCT_KEY)
        .agg(expr("max(interest * share) AS score"))
        .join(history, _USER_PRODUCT_KEY, "left_anti")
    )
    top_products = top_per_key(
        scored, ["user_id"], [desc("score"), asc("product_id")], n
    )
    return top_products.select("user_id", "position", "product_id")


def _hit_rates(
    holdout: DataFrame, recommendations: DataFrame, baseline: DataFrame
) -> dict:
    return (
        holdout.join(
            recommendations.withColumnRenamed("position", "by_model"),
            _USER_PRODUCT_KEY,
            "left",
        )
        .join(
            baseline.withColumnRenamed("position", "by_popularity"),
            _USER_PRODUCT_KEY,
            "left",
        )
        .groupBy("user_id")
        .agg(
            count("by_model").alias("by_model"),
            count("by_popularity").alias("by_popularity"),
        )
        .selectExpr(
            "count(*) AS test_users",
            "avg(sign(by_model)) AS hit_rate",
            "avg(sign(by_popularity)) AS most_popular_hit_rate",
        )
        .first()
        .asDict()
    )
