"""Reports on the factors that affect review scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.numbers import fraction_true
from martwright.functions.times import calendar_days_between, days_between
from martwright.operators.grouping import summarize, summarize_non_null_keys
from martwright.plans import entities
from martwright.plans.entities import LOW_SCORE
from martwright.plans.model.tables import review_scores
from martwright.sources.raw_tables import RawTables
from martwright.sources.schemas import ANSWERED_AT, DELIVERED_AT, ESTIMATED_DELIVERY_AT


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order counts and review scores by days from estimated to actual delivery."""
    raw = RawTables.at(spark, data_dir)
    orders = entities.orders(raw).join(
        review_scores(raw.order_reviews), "order_id", "left"
    )
    score = F.col("average_review_score")
    return summarize(
        orders,
        [calendar_days_between(ESTIMATED_DELIVERY_AT, DELIVERED_AT).alias("days_late")],
        n_orders=F.count("*"),
        n_scored=F.count(score),
        mean_score=F.avg(score),
        low_share=fraction_true(score <= LOW_SCORE),
    )


def review_follow_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the first and latest scores of orders that have follow-up reviews."""
    reviews = RawTables.at(spark, data_dir).order_reviews
    scores = summarize_non_null_keys(
        reviews, ["order_id", ANSWERED_AT], score=F.avg("review_score")
    )
    first_score = F.min_by("score", ANSWERED_AT)
    latest_score = F.max_by("score", ANSWERED_AT)
    return summarize(
        scores,
        ["order_id"],
        n_follow_ups=F.count("*") - 1,
        first_score=first_score,
        latest_score=latest_score,
        score_change=latest_score - first_score,
        days_to_latest=days_between(F.min(ANSWERED_AT), F.max(ANSWERED_AT)),
    ).where(F.col("n_follow_ups") > 0)
