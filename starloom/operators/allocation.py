"""Allocate a header amount across its lines in proportion to their weights."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    lit,
    rint,
    signum,
    try_divide,
    when,
)

from starloom.operators.skew import split_by_hot_keys
from starloom.runtime import with_columns_once

CENTS_TYPE = "decimal(18,2)"
EXACT_AMOUNT_LIMIT = 1e9
_MAX_CENTS = 1e17
_STEP = Decimal("0.00000001")


def join_headers(
    lines: DataFrame,
    headers: DataFrame,
    key: str,
    weight: Column,
    *,
    hot: Sequence = (),
    how: str = "inner",
) -> DataFrame:
    """Join lines to their unique header, adding their ``weight`` and the key's ``total_weight``.

    The join and the total share one shuffle. Lines with a ``hot`` key avoid that shuffle by using
    a broadcast join against one row per hot key.
    """
    regular_lines, hot_lines = split_by_hot_keys(lines, key, hot)
    regular_joined = (
        regular_lines.repartition(key)
        .join(headers, key, how)
        .withColumn("weight", weight)
        .withColumn("total_weight", F.sum("weight").over(Window.partitionBy(key)))
    )
    if not hot:
        return regular_joined
    hot_lines = hot_lines.withColumn("weight", weight)
    hot_totals = hot_lines.groupBy(key).agg(F.sum("weight").alias("total_weight"))
    _, hot_headers = split_by_hot_keys(headers, key, hot)
    hot_lookup = hot_totals.join(hot_headers, key, how)
    return regular_joined.unionByName(hot_lines.join(broadcast(hot_lookup), key))


def prorate(
    lines: DataFrame, amount_col: str, weight_col: str, total_col: str
) -> DataFrame:
    """Add each line's prorated ``share`` of the amount and its ``remainder`` (weight minus share).

    Both are rounded once from their exact values to cents, half away from zero, so the shares may
    not sum to the amount. A total of 0 gives a share of 0; otherwise nulls propagate. Weights may
    have up to eight decimal places. Results are exact while weight and share are below
    ``EXACT_AMOUNT_LIMIT``; larger values are approximate, but never become null or raise an error.
    """
    weight = col(weight_col)
    total = col(total_col)
    amount = col(amount_col)
    quotient = try_divide(
        weight.cast("double") * amount.cast("double"), total.cast("double")
    )
    with_estimate = lines.withColumn(
        "_share", when(total == 0, 0.0).otherwise(quotient)
    )
    estimate = col("_share")
    exact = when(estimate == 0, 0).otherwise(
        _divide_for_rounding(weight * amount, total)
    )
    in_range = F.abs(estimate) < EXACT_AMOUNT_LIMIT
    return with_columns_once(
        with_estimate,
        share=_round_to_cents(estimate, exact, in_range),
        remainder=_round_to_cents(
            weight.cast("double") - estimate, weight - exact, in_range
        ),
    ).drop("_share")


def _round_to_cents(estimate: Column, exact: Column, in_range: Column) -> Column:
    """Round the cheap floating-point estimate, using the exact value near a half-cent tie."""
    cents = rint(estimate * 100)
    is_near_tie = F.abs(estimate * 100 - cents) > 0.499
    clamped = when(F.abs(cents) > _MAX_CENTS, signum(cents) * _MAX_CENTS).otherwise(
        cents
    )
    rounded_estimate = (clamped.cast("long") * lit(Decimal("0.01"))).cast(CENTS_TYPE)
    return when(is_near_tie & in_range, exact.cast(CENTS_TYPE)).otherwise(
        rounded_estimate
    )


def _divide_for_rounding(dividend: Column, divisor: Column) -> Column:
    """Return the quotient truncated to eight places, moved half a step away from zero if inexact.

    The result rounds to the same cent as the true quotient. Spark's built-in decimal division
    rounds to six places, which can turn a near tie into a tie.
    """
    step = divisor.cast("decimal(28,8)") * lit(_STEP)
    num_steps = call_function("div", dividend, step)
    remainder_sign = (signum(dividend % step) * signum(divisor)).cast("byte")
    return (num_steps + remainder_sign * lit(Decimal("0.5"))) * lit(_STEP)
