"""Pro rata allocation of monetary amounts, with shares that sum exactly to the total."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.numbers import MONEY_TOTAL
from martwright.operators.grouping import summarize_non_null_keys
from martwright.operators.joins import lookup
from martwright.operators.ordered import group_sum, running_count, scan

_CENTS = "decimal(30,0)"


def allocate(
    df: DataFrame,
    totals: DataFrame,
    key: str,
    weight: Column,
    row_id: str,
    output_col: str,
) -> DataFrame:
    """Allocate each key's amount across its rows using the largest remainder method.

    ``totals`` has two columns: a unique key and the amount. Returns ``row_id``, ``key`` and the
    allocated share as ``output_col``, which is null if the key has no amount.

    Each row gets a share proportional to ``weight``, a non-negative monetary amount, rounded down
    to the cent. If all of a key's weights are 0, its rows are weighted equally. Leftover cents go
    one each to the rows with the largest remainders, with ties broken by the lowest ``row_id``.
    """
    weighted = df.select(row_id, key, (weight * 100).cast(_CENTS).alias("_weight"))
    group_totals = summarize_non_null_keys(
        weighted, [key], _all_weight=F.sum("_weight"), _n_rows=F.count("*")
    )
    amounts = totals.select(
        key, (F.col(totals.columns[1]) * 100).cast(_CENTS).alias("_cents")
    )

    all_weights_zero = F.col("_all_weight") == 0
    numerator = F.col("_cents") * F.when(all_weights_zero, 1).otherwise(
        F.col("_weight")
    )
    denominator = F.when(all_weights_zero, F.col("_n_rows")).otherwise(
        F.col("_all_weight")
    )
    remainder = F.pmod(numerator, denominator)
    shares = lookup(weighted, group_totals.join(amounts, key), key).select(
        row_id,
        key,
        "_cents",
        ((numerator - remainder) / denominator).cast(_CENTS).alias("_share"),
        remainder.alias("_lost"),
    )

    order_by = [-F.col("_lost"), row_id]
    ranked = scan(
        shares, [key], order_by, _rank=running_count(), _given=group_sum("_share")
    )
    extra_cent = (F.col("_rank") <= F.col("_cents") - F.col("_given")).cast("int")
    share = ((F.col("_share") + extra_cent) * Decimal("0.01")).cast(MONEY_TOTAL)
    return ranked.select(row_id, key, share.alias(output_col))
