"""Models that predict delivery times, low reviews, freight costs and missing categories."""

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.numbers import volume
from martwright.functions.times import calendar_days_between, day_of, days_between
from martwright.operators.grouping import summarize, summarize_non_null_keys
from martwright.operators.joins import lookup, pair_up
from martwright.operators.ordered import running_count, scan
from martwright.operators.profiling import numeric_columns
from martwright.operators.reshape import drop_nulls
from martwright.plans import entities
from martwright.plans.learning import fitting
from martwright.plans.learning.fitting import (
    TEST_START_DATE,
    log_scale,
    split_by_purchase_date,
)
from martwright.plans.model.tables import review_scores
from martwright.sources.raw_tables import RawTables
from martwright.sources.schemas import (
    CATEGORY,
    DELIVERED_AT,
    PRODUCT_SIZE_COLUMNS,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    ROW_SEQ,
    SHIPPED_AT,
)
from martwright.workspace import checkpointed, materialize

# Products whose id ends in one of these suffixes form the category model's test set.
TEST_ID_SUFFIXES = ("0", "1", "2")


def predict_delivery_days(
    spark: SparkSession, data_dir: str, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Predict each order's delivery time in days.

    Fits a linear model on the route and estimated delivery date, then adds group effects for
    payment type, customer state and seller. Only features known at purchase time are used.
    """
    raw = RawTables.at(spark, data_dir)
    item_stats = summarize_non_null_keys(
        entities.items_with_route(raw),
        ["order_id"],
        n_items=F.count("*"),
        longest_km=F.max("distance_km"),
        lead_km=F.min_by("distance_km", F.struct("order_item_id", ROW_SEQ)),
        lead_seller=F.min_by("seller_id", F.struct("order_item_id", ROW_SEQ)),
    )
    first_type = F.min_by("payment_type", F.struct("payment_sequential", ROW_SEQ))
    payments = summarize_non_null_keys(
        raw.order_payments, ["order_id"], payment_type=first_type
    )
    orders = drop_nulls(entities.orders_with_customer(raw), PURCHASED_AT)
    orders = orders.join(item_stats, "order_id", "left").join(
        payments, "order_id", "left"
    )

    days = days_between(PURCHASED_AT, DELIVERED_AT)
    features = {
        "promised_days": days_between(PURCHASED_AT, ESTIMATED_DELIVERY_AT),
        "longest_km": F.col("longest_km"),
        "lead_km": F.col("lead_km"),
        "basket_size": log_scale("n_items"),
        "on_weekend": F.weekday(day_of(PURCHASED_AT)) >= 5,
    }
    group_columns = ["payment_type", "customer_state", "lead_seller"]
    targets = {
        "split": split_by_purchase_date(test_from),
        "actual_days": F.when(days >= 0, days),
    }
    features_df = _materialize_features(
        orders, ["order_id", *group_columns], **targets, **features
    )

    linear_prediction = fitting.fit_linear(features_df, list(features), "actual_days")
    predictions = fitting.with_group_effects(
        features_df.withColumn("days", linear_prediction),
        group_columns,
        "actual_days",
        "days",
    )
    clipped_days = F.greatest("days", F.lit(0.0)).alias("predicted_days")
    return predictions.select("order_id", *targets, clipped_days)


def predict_low_review(
    spark: SparkSession, data_dir: str, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Predict each order's probability of a latest review score <= 2 from its delivery outcome."""
    raw = RawTables.at(spark, data_dir)
    baskets = summarize_non_null_keys(
        raw.order_items,
        ["order_id"],
        n_items=F.count("*"),
        price=F.sum("price"),
        freight=F.sum("freight_value"),
        deadline=F.min("shipping_limit_date"),
    )
    orders = drop_nulls(entities.orders(raw), PURCHASED_AT).join(
        baskets, "order_id", "left"
    )
    orders = orders.join(review_scores(raw.order_reviews), "order_id", "left")

    days_late = calendar_days_between(ESTIMATED_DELIVERY_AT, DELIVERED_AT)
    features = {
        "undelivered": F.isnull(DELIVERED_AT),
        "is_late": F.coalesce(days_late > 0, F.lit(False)),
        "lateness": F.zeroifnull(log_scale(days_late)),
        "wait": log_scale(days_between(PURCHASED_AT, DELIVERED_AT)),
        "late_handover": F.col(SHIPPED_AT) > F.col("deadline"),
        "basket_size": log_scale("n_items"),
        "basket_price": log_scale("price"),
        "basket_freight": log_scale("freight"),
    }
    is_low = F.col("average_review_score") <= entities.LOW_SCORE
    targets = {"split": split_by_purchase_date(test_from), "is_low": is_low}
    features_df = _materialize_features(orders, ["order_id"], **targets, **features)

    probability = fitting.fit_probability(features_df, list(features), "is_low")
    return features_df.select(
        "order_id", *targets, probability.alias("low_probability")
    )


def predict_freight(
    spark: SparkSession, data_dir: str, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Predict each item's freight cost from its weight, volume, price and route."""
    raw = RawTables.at(spark, data_dir)
    items = lookup(entities.items_with_route(raw), entities.products(raw), "product_id")

    weight = F.col("product_weight_g").cast("double")
    volume_cm3 = volume(*PRODUCT_SIZE_COLUMNS)
    distance = F.col("distance_km")
    crosses_states = (F.col("seller_state") != F.col("customer_state")).cast("double")
    features = {
        "weight": weight,
        "size": volume_cm3,
        "distance": distance,
        "weight_by_distance": weight * distance,
        "size_by_distance": volume_cm3 * distance,
        "worth": log_scale("price"),
        "crosses_states": crosses_states,
        "unlocated": distance.isNull(),
        "unlocated_across_states": distance.isNull().cast("double") * crosses_states,
    }
    split = split_by_purchase_date(test_from)
    features_df = _materialize_features(
        items, [ROW_SEQ, "freight_value"], split=split, **features
    )

    freight = F.greatest(
        fitting.fit_linear(features_df, list(features), "freight_value"), F.lit(0.0)
    )
    return features_df.select(
        ROW_SEQ, "split", "freight_value", freight.alias("predicted_freight")
    )


def impute_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its seven numeric attributes to impute missing values.

    Uses Gaussian naive Bayes on the log-scaled attributes, with one class per category.
    """
    products = entities.products(RawTables.at(spark, data_dir))
    features = {name: log_scale(name) for name in numeric_columns(products)}
    split = (
        F.when(F.isnull(CATEGORY), "unlabelled")
        .when(F.substring("product_id", -1, 1).isin(*TEST_ID_SUFFIXES), "test")
        .otherwise("train")
    )
    features_df = _materialize_features(
        products, ["product_id", CATEGORY], split=split, **features
    )
    train_df = fitting.filter_training_rows(features_df, CATEGORY)

    class_counts = summarize(train_df, [CATEGORY], n=F.count("*"))
    classes = scan(class_counts, [], [-F.col("n"), CATEGORY], position=running_count())
    classes = checkpointed(
        classes.select((F.col("position") - 1.0).alias("label"), CATEGORY)
    )

    # Fall back to the most frequent category when there are no usable features.
    predictions = features_df.withColumn("prediction", F.lit(0.0))
    if inputs := fitting.standardize_features(
        fitting.compute_feature_stats(train_df, list(features))
    ):
        vector = fitting.to_feature_vector(inputs)
        labelled = pair_up(train_df, classes, CATEGORY).select(vector, "label")
        model = NaiveBayes(modelType="gaussian").fit(labelled)
        predictions = model.transform(features_df.select("*", vector))

    decoded = lookup(
        predictions, classes.toDF("prediction", "predicted_category"), "prediction"
    )
    return decoded.select("product_id", "split", CATEGORY, "predicted_category")


def _materialize_features(
    df: DataFrame, keep: list[str], **columns: Column
) -> DataFrame:
    """Materialize the ``keep`` and derived columns, since fitting reads them several times."""
    return materialize(
        df.select(*keep, *[expr.alias(name) for name, expr in columns.items()])
    )
