"""Purchase behavior over time, tracked per person across their per-order customer ids."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.numbers import (
    MONEY_TOTAL,
    distinct_sketch,
    money_sum,
    safe_divide,
)
from martwright.functions.times import day_of, days_between, month_of
from martwright.operators.grouping import summarize
from martwright.operators.joins import lookup
from martwright.operators.ordered import (
    group_sum,
    lag,
    running_count,
    running_sum,
    scan,
)
from martwright.operators.reshape import stack_columns
from martwright.operators.temporal import build_scd2_history
from martwright.plans import entities
from martwright.plans.entities import PERSON_KEY
from martwright.plans.model.tables import payment_totals
from martwright.sources.raw_tables import RawTables
from martwright.sources.schemas import CUSTOMER_ADDRESS, PURCHASED_AT
from martwright.workspace import checkpointed

RFM_GRADES = 5


def repeat_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repeat purchase metrics for each person.

    Includes order count, first and last purchase, days to the second order, longest gap and spend.
    """
    orders = _paid_orders(RawTables.at(spark, data_dir))
    orders = scan(
        orders,
        [PERSON_KEY],
        [PURCHASED_AT, "order_id"],
        number=running_count(),
        purchase_before=lag(PURCHASED_AT),
    )
    gap_days = days_between("purchase_before", PURCHASED_AT)
    return summarize(
        orders,
        [PERSON_KEY],
        n_orders=F.count("*"),
        first_purchase=F.min(PURCHASED_AT),
        last_purchase=F.max(PURCHASED_AT),
        days_to_second=F.max(F.when(F.col("number") == 2, gap_days)),
        longest_gap_days=F.max(gap_days),
        total_paid=money_sum("total_payment_value"),
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by each person's first purchase month."""
    orders = entities.person_orders(RawTables.at(spark, data_dir))
    month = month_of(PURCHASED_AT).alias("month")
    active = summarize(orders, [PERSON_KEY, month], n_orders=F.count("*"))
    # Both windows have at most one row per month in each partition, so partitions stay small.
    active = active.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy(PERSON_KEY))
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohorts = summarize(
        active,
        ["cohort_month", months_since],
        n_persons=F.count("*"),
        n_orders=F.sum("n_orders"),
    )
    size = F.min_by("n_persons", "months_since").over(
        Window.partitionBy("cohort_month")
    )
    return cohorts.withColumns(
        {"cohort_size": size, "retention": safe_divide("n_persons", size)}
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each person from 1 to 5 on recency, frequency and monetary value (RFM).

    Scores are quintiles based on the share of persons who rank strictly lower, so ties get the
    same score.
    """
    persons = summarize(
        _paid_orders(RawTables.at(spark, data_dir)),
        [PERSON_KEY],
        last_day=day_of(F.max(PURCHASED_AT)),
        n_orders=F.count("*"),
        total_paid=money_sum("total_payment_value"),
    )
    persons = checkpointed(persons)
    as_of_date = persons.agg(F.max("last_day")).scalar()
    persons = persons.withColumn("recency_days", F.datediff(as_of_date, "last_day"))

    # Negate recency so that higher is better for every metric.
    metrics = {
        "r": -F.col("recency_days"),
        "f": F.col("n_orders"),
        "m": F.col("total_paid"),
    }
    persons = persons.withColumns(
        {name: expr.cast(MONEY_TOTAL) for name, expr in metrics.items()}
    )
    grades = _compute_rfm_grades(stack_columns(persons, list(metrics)))
    for name in metrics:
        grade_lookup = grades.where(F.col("column_name") == name).select(
            "value", "grade"
        )
        persons = lookup(persons, grade_lookup.toDF(name, f"{name}_score"), name)
    return persons.select(
        PERSON_KEY,
        "recency_days",
        "n_orders",
        "total_paid",
        "r_score",
        "f_score",
        "m_score",
    )


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 address history for each person from their consecutive orders."""
    orders = entities.person_orders(RawTables.at(spark, data_dir))
    history = build_scd2_history(
        orders, PERSON_KEY, PURCHASED_AT, CUSTOMER_ADDRESS, ties=["order_id"]
    )
    return history.withColumnRenamed("n_entries", "n_orders")


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily order counts and approximate distinct persons for the day and trailing 30 days.

    Orders are scanned once to build one HyperLogLog sketch per day. Only the sketches are
    replicated across the window.
    """
    orders = entities.person_orders(RawTables.at(spark, data_dir))
    daily_sketches = summarize(
        orders,
        [day_of(PURCHASED_AT).alias("day")],
        n_orders=F.count("*"),
        persons=distinct_sketch(PERSON_KEY),
    )
    exploded = daily_sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(29)))
    )
    is_same_day = F.col("age") == 0
    return summarize(
        exploded,
        [F.date_add("day", "age").alias("purchase_date")],
        n_orders=F.max(F.when(is_same_day, F.col("n_orders"))),
        persons_1d=F.max(F.when(is_same_day, F.hll_sketch_estimate("persons"))),
        persons_30d=F.hll_sketch_estimate(F.hll_union_agg("persons")),
    ).where(F.col("n_orders").isNotNull())


def _paid_orders(raw: RawTables) -> DataFrame:
    totals = payment_totals(raw.order_payments)
    orders = entities.person_orders(raw).join(totals, "order_id", "left")
    return orders.select(PERSON_KEY, "order_id", PURCHASED_AT, "total_payment_value")


def _compute_rfm_grades(metric_values: DataFrame) -> DataFrame:
    """Assign a ``grade`` to each ``column_name`` and ``value`` by the share of smaller values."""
    counts = summarize(metric_values, ["column_name", "value"], n=F.count("*"))
    ranked = scan(
        counts,
        ["column_name"],
        ["value"],
        so_far=running_sum("n"),
        in_all=group_sum("n"),
    )
    grade = 1 + F.expr(f"{RFM_GRADES} * (so_far - n) div in_all")
    return ranked.withColumn("grade", grade.cast("int"))
