"""Exact quantiles by selecting digits.

Spark's exact ``percentile`` aggregate buffers every value of a group in one
task, which fails when one group (one column of a huge table, or a device
sending a third of all messages) is very large.  Here a double becomes a
64-bit integer of the same order, which is read as three digits:

1. One scan counts each group's values by first digit.  Tasks add up their own
   counts before anything is shuffled, so a group of any size spreads over all
   tasks.  Running totals show in which digits the wanted ranks lie.
2. A second scan keeps the values with those first digits and counts each
   distinct value.
3. Among these, the second and then the last digit are found the same way.

The order statistics are interpolated linearly at position ``p * (n - 1)`` like
NumPy's default quantile.  Input is a long table: the group columns plus one
double ``value`` column holding no nulls and no NaN.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bits below the first and the second digit.  A last digit has 21 bits, so a task sorts two million values at most.
FIRST_DIGIT, SECOND_DIGIT = 42, 21
_SIZE_BITS = (1 << 63) - 1


def _double_method(name: str, value: Column) -> Column:
    """A static method of the JVM's ``Double``, whose result Spark passes on as text."""
    return F.java_method(F.lit("java.lang.Double"), F.lit(name), value)


def ordered_bits(value: Column) -> Column:
    """A double as a long of the same order: its IEEE bits without the sign, negated for negative numbers."""
    bits = _double_method("doubleToLongBits", value).cast("long")
    return F.when(value < 0, -bits.bitwiseAND(F.lit(_SIZE_BITS))).otherwise(bits.bitwiseAND(F.lit(_SIZE_BITS)))


def from_ordered_bits(bits: Column) -> Column:
    """The double that :func:`ordered_bits` turned into ``bits``."""
    size = _double_method("longBitsToDouble", F.abs(bits)).cast("double")
    return F.when(bits < 0, -size).otherwise(size)


def _holding_ranks(counts: DataFrame, within: Sequence[str], digit: str) -> DataFrame:
    """The rows of ``counts`` in which a wanted rank lies, with ranks that count from the row's own first value.

    ``__wanted`` holds the ranks (``at``, ``rank``) among the values of one
    partition by ``within``, and ``__count`` how many values a row stands for.
    """
    before = Window.partitionBy(*within).orderBy(digit).rowsBetween(Window.unboundedPreceding, -1)
    placed = counts.withColumn("__before", F.coalesce(F.sum("__count").over(before), F.lit(0)))
    start, end = F.col("__before"), F.col("__before") + F.col("__count")
    own = F.transform(
        F.filter("__wanted", lambda x: (x["rank"] >= start) & (x["rank"] < end)),
        lambda x: F.struct(x["at"].alias("at"), (x["rank"] - start).alias("rank")),
    )
    return placed.withColumn("__wanted", own).where(F.size("__wanted") > 0).drop("__before", "__count")


def exact_quantiles(
    long_df: DataFrame,
    group_cols: Sequence[str],
    probs: Sequence[float],
    value_col: str = "value",
    few_groups: bool = False,
) -> DataFrame:
    """Exact linear-interpolated quantiles per group.

    Returns ``group_cols + [n, q]`` where ``q`` is an array of doubles in the
    order of ``probs``.  Groups with no values, or with a null in their key,
    are absent.  ``few_groups`` may be set when the number of groups has a
    known small bound (for example one group per column of a table): the wanted
    digits are then broadcast.  Otherwise adaptive execution measures them
    first.
    """
    groups = list(group_cols)
    cells = long_df.select(*groups, ordered_bits(F.col(value_col)).alias("__bits"))
    cells = cells.withColumn("__first", F.shiftright("__bits", FIRST_DIGIT))

    def rank(prob: float) -> tuple[Column, Column]:
        position = F.lit(float(prob)) * (F.col("__n") - 1).cast("double")
        return F.floor(position), position - F.floor(position)

    wanted = []
    for i, prob in enumerate(probs):
        low = rank(prob)[0]
        wanted += [F.struct(F.lit(2 * i).alias("at"), low.alias("rank"))]
        wanted += [F.struct(F.lit(2 * i + 1).alias("at"), F.least(low + 1, F.col("__n") - 1).alias("rank"))]
    first = cells.groupBy(*groups, "__first").agg(F.count(F.lit(1)).alias("__count"))
    first = first.withColumn("__n", F.sum("__count").over(Window.partitionBy(*groups))).withColumn("__wanted", F.array(*wanted))
    first = _holding_ranks(first, groups, "__first")

    near = cells.join(F.broadcast(first) if few_groups else first, [*groups, "__first"])
    near = near.groupBy(*groups, "__n", "__first", "__wanted", "__bits").agg(F.count(F.lit(1)).alias("__count"))
    # The filter drops nothing; it keeps the two uses of these counts alike, so that Spark shuffles them once.
    near = near.withColumn("__second", F.shiftright("__bits", SECOND_DIGIT)).where("__second is not null")
    second = near.groupBy(*groups, "__n", "__first", "__wanted", "__second").agg(F.sum("__count").alias("__count"))
    second = _holding_ranks(second, [*groups, "__first"], "__second").drop("__first")
    last = near.select(*groups, "__second", "__bits", "__count").join(second, [*groups, "__second"])
    found = _holding_ranks(last, [*groups, "__second"], "__bits").select(
        *groups, "__n", from_ordered_bits(F.col("__bits")).alias("__value"), F.inline("__wanted")
    )

    picked = found.groupBy(*groups, "__n").agg(
        *[F.max(F.when(F.col("at") == at, F.col("__value"))).alias(f"__v{at}") for at in range(2 * len(probs))]
    )

    def interpolated(i: int) -> Column:
        """Written the way NumPy evaluates it."""
        low, high, part = F.col(f"__v{2 * i}"), F.col(f"__v{2 * i + 1}"), rank(probs[i])[1]
        up, down = low + (high - low) * part, high - (high - low) * (1.0 - part)
        return F.when(part == 0, low).when(part >= 0.5, down).otherwise(up)

    return picked.select(*groups, F.col("__n").alias("n"), F.array(*[interpolated(i) for i in range(len(probs))]).alias("q"))


def approx_quantiles(
    long_df: DataFrame,
    group_cols: Sequence[str],
    probs: Sequence[float],
    value_col: str = "value",
    accuracy: int = 1000,
) -> DataFrame:
    """Quantile estimates in one pass: values of the group whose ranks lie
    within ``n / accuracy`` of the target ranks.  Returns ``group_cols + [n, q]``."""
    v = F.col(value_col)
    return long_df.groupBy(*group_cols).agg(
        F.count(v).alias("n"),
        F.percentile_approx(v, list(probs), accuracy).cast("array<double>").alias("q"),
    )
