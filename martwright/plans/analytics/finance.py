"""Revenue bridge and installment schedule reports. Both reconcile to the cent."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.numbers import MONEY_TOTAL, money_sum
from martwright.functions.times import month_of
from martwright.operators.grouping import summarize, summarize_non_null_keys
from martwright.operators.joins import lookup, pair_up
from martwright.operators.reshape import drop_nulls, union_all
from martwright.plans import entities
from martwright.sources.raw_tables import RawTables
from martwright.sources.schemas import PURCHASED_AT
from martwright.workspace import materialize

MONTH = "purchase_month"
MAX_YEAR = 9999
_CENT = Decimal("0.01")
_CENTS = "decimal(30,0)"


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each category's month-over-month revenue change by driver.

    ``gained`` and ``lost`` cover products sold in only one of the two months. For the rest, the
    baseline separating ``volume_effect`` from ``price_effect`` is the current month's units valued
    at the previous month's average price.
    """
    raw = RawTables.at(spark, data_dir)
    items = pair_up(
        drop_nulls(raw.order_items, "price"), _order_months(raw), "order_id"
    )
    sales = summarize_non_null_keys(
        items, ["product_id", MONTH], units=F.count("*"), revenue=F.sum("price")
    )
    sales = materialize(lookup(sales, entities.product_categories(raw), "product_id"))

    prev_sales = sales.where(F.col(MONTH) < sales.agg(F.max(MONTH)).scalar())
    prev_sales = prev_sales.withColumnsRenamed(
        {"units": "previous_units", "revenue": "previous_revenue"}
    )
    measure_cols = ("units", "revenue", "previous_units", "previous_revenue")
    month_over_month = summarize(
        union_all([sales, prev_sales.withColumn(MONTH, F.add_months(MONTH, 1))]),
        ["product_id", MONTH, "category"],
        **{name: F.max(name) for name in measure_cols},
    )

    units, revenue, prev_units, prev_revenue = map(F.col, measure_cols)
    scaled_cents = (prev_revenue * 100).cast(_CENTS) * units
    # Use integer division for exact rounding, with ties rounded away from zero.
    numerator = 2 * F.abs(scaled_cents) + prev_units
    denominator = 2 * prev_units
    baseline = ((numerator - numerator % denominator) / denominator).cast(
        _CENTS
    ) * _CENT
    baseline = F.when(scaled_cents < 0, -baseline).otherwise(baseline)
    return summarize(
        month_over_month,
        [MONTH, "category"],
        revenue=money_sum(revenue),
        previous_revenue=money_sum(prev_revenue),
        gained=money_sum(F.when(prev_revenue.isNull(), revenue)),
        lost=money_sum(F.when(revenue.isNull(), prev_revenue)),
        price_effect=money_sum(revenue - baseline),
        volume_effect=money_sum(baseline - prev_revenue),
    )


def installment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount due and the outstanding balance by purchase month and due month.

    Each payment is split into equal monthly installments, with remainder cents added to the first.
    A payment that has no purchase timestamp, or would extend past ``MAX_YEAR``, is treated as a
    single installment with both months null.

    Payments are pre-aggregated by term to avoid generating a row for each individual installment.
    """
    raw = RawTables.at(spark, data_dir)
    payments = lookup(
        drop_nulls(raw.order_payments, "payment_value"), _order_months(raw), "order_id"
    )
    n_installments = F.greatest("payment_installments", F.lit(1))
    is_in_date_range = n_installments <= 12 * (MAX_YEAR - F.year(MONTH)) + 13 - F.month(
        MONTH
    )
    payment_plans = payments.select(
        F.when(is_in_date_range, F.col(MONTH)).alias(MONTH),
        F.when(is_in_date_range, n_installments).otherwise(1).cast("int").alias("term"),
        (F.col("payment_value") * 100).cast("long").alias("cents"),
    )
    term_totals = summarize(
        payment_plans,
        [MONTH, "term"],
        n=F.count("*"),
        part=F.sum(F.expr("cents div term").cast(_CENTS)),
        odd=F.sum(F.expr("cents % term").cast(_CENTS)),
    )

    # Once the next shorter term ends, only payments with this term or longer remain active.
    term_desc_window = Window.partitionBy(MONTH).orderBy(F.desc("term"))
    offset_ranges = term_totals.select(
        MONTH,
        F.sequence(
            F.lead("term", 1, 0).over(term_desc_window), F.col("term") - 1
        ).alias("offsets"),
        F.sum("n").over(term_desc_window).alias("n_parts"),
        F.sum("part").over(term_desc_window).alias("part"),
        F.sum("odd").over(Window.partitionBy(MONTH)).alias("odd"),
    )
    amount_due = F.col("part") + F.when(F.col("offset") == 0, F.col("odd")).otherwise(0)
    amount_due = (amount_due.cast(_CENTS) * _CENT).cast(MONEY_TOTAL)
    opening_balance = F.sum(amount_due).over(
        Window.partitionBy(MONTH).orderBy(F.desc("offset"))
    )
    return offset_ranges.withColumn("offset", F.explode("offsets")).select(
        MONTH,
        F.add_months(MONTH, "offset").alias("due_month"),
        "n_parts",
        amount_due.alias("due_total"),
        (opening_balance - amount_due).cast(MONEY_TOTAL).alias("outstanding"),
    )


def _order_months(raw: RawTables) -> DataFrame:
    return entities.orders(raw).select("order_id", month_of(PURCHASED_AT).alias(MONTH))
