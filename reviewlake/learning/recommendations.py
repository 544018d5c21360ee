"""Recommend businesses that a user is likely to review next.

Users mostly review near home, but the data has no home location. Each user is assigned a *market*,
a city inferred from their reviews, and is recommended businesses recently popular with users in
that market. Global popularity is the fallback for small markets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    format_string,
    lit,
    log,
    sequence,
    struct,
)

from reviewlake.functions.dates import leading_day
from reviewlake.functions.text import normalise_text
from reviewlake.lake.catalog import Catalog
from reviewlake.learning import DEFAULT_CUTOFF
from reviewlake.operators.ranking import top_k_per_group
from reviewlake.scratch import materialize

# A review of this age has half the weight of a new one.
HALF_LIFE_DAYS = 730

# Weight of a business's global popularity relative to its popularity within the market.
GLOBAL_PRIOR_WEIGHT = 0.1

# Sentinel market shared by all users. Real market names contain a slash, so it cannot collide.
_GLOBAL_MARKET = "everywhere"


def recommend(
    reviews: DataFrame, businesses: DataFrame, cutoff: str, k: int
) -> DataFrame:
    """Return the top ``k`` unseen businesses for each user with a review before the cutoff.

    Businesses are ranked once per market. Each user joins only the top ``k + n_reviewed`` rows of
    a ranking, so the cost scales with the number of reviews rather than users times businesses.
    """
    history = materialize(_build_user_history(reviews, businesses, cutoff))
    totals = materialize(
        history.groupBy("b_id").agg(
            count("*").alias("n_users"), F.sum("weight").alias("overall")
        )
    )
    prior = col("overall") * GLOBAL_PRIOR_WEIGHT / totals.agg(F.sum("overall")).scalar()
    popularity = totals.select("b_id", "n_users", prior.alias("prior"))
    user_markets = materialize(_infer_home_markets(history, popularity))

    scores = _compute_market_scores(history, user_markets, popularity)
    (max_rank,) = user_markets.agg(coalesce(F.max("n_reviewed"), lit(0)) + k).first()
    order_by = [desc("score"), "b_id"]
    rankings = materialize(top_k_per_group(scores, ["market"], order_by, max_rank))
    candidates = (
        user_markets.withColumn("market", explode(array("market", lit(_GLOBAL_MARKET))))
        .withColumn(
            "rank", explode(sequence(lit(1), col("n_reviewed").cast("int") + k))
        )
        .join(rankings, ["market", "rank"])
        .groupBy("user_id", "b_id")
        .agg(F.max("score").alias("score"))
        .join(history, ["user_id", "b_id"], "left_anti")
    )
    return top_k_per_group(candidates, ["user_id"], order_by, k)


def _build_user_history(
    reviews: DataFrame, businesses: DataFrame, cutoff: str
) -> DataFrame:
    """Return ``(user_id, b_id, city, weight)`` per business a user reviewed before the cutoff."""
    age_days = datediff(lit(cutoff).cast("date"), leading_day("date"))
    city = format_string("%s/%s", normalise_text("state"), normalise_text("city"))
    return (
        reviews.filter(col("user_id").isNotNull() & (age_days > 0))
        .groupBy("user_id", col("business_id").alias("b_id"))
        .agg((HALF_LIFE_DAYS / (HALF_LIFE_DAYS + F.min(age_days))).alias("weight"))
        .join(businesses.select("b_id", city.alias("city")), "b_id")
    )


def _infer_home_markets(history: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return ``(user_id, market, n_reviewed)`` with each user's inferred home market.

    Popular businesses are down-weighted because they are a weaker signal of where a user lives.
    """
    return (
        history.join(popularity, "b_id")
        .groupBy("user_id", "city")
        .agg(
            F.sum(1 / log(col("n_users") + 2)).alias("evidence"), count("*").alias("n")
        )
        .groupBy("user_id")
        .agg(
            F.max(struct(F.round("evidence", 9), "city"))["city"].alias("market"),
            F.sum("n").alias("n_reviewed"),
        )
    )


def _compute_market_scores(
    history: DataFrame, users: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Return ``(market, b_id, score)``: the share of a market's review weight plus the prior."""
    weights = materialize(
        history.join(users, "user_id")
        .groupBy("market", "b_id")
        .agg(F.sum("weight").alias("local"))
    )
    market_totals = materialize(
        weights.groupBy("market").agg(F.sum("local").alias("total"))
    )
    score = col("local") / col("total") + col("prior")
    return (
        weights.join(market_totals, "market")
        .join(popularity, "b_id")
        .select("market", "b_id", score.alias("score"))
        .union(popularity.select(lit(_GLOBAL_MARKET), "b_id", "prior"))
    )


def recommend_businesses(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, k: int = 10
) -> DataFrame:
    """Recommend ``k`` businesses per user, excluding those they reviewed before the cutoff."""
    catalog = Catalog(spark, data_dir)
    return recommend(catalog.reviews(), catalog.businesses(), cutoff, k)
