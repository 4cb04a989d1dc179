"""Scalar column expressions shared by the operators.

All helpers return JVM-side Column expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TWO_POW_53 = float(1 << 53)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: str | Column, places: int) -> Column:
    """Round to `places` decimals, halves away from zero.

    The double is first read as a decimal with 10 places, so a ratio whose
    exact value is a half (1238.79 / 40 = 30.96975) rounds up even when its
    binary double lies just below it. Magnitudes beyond 1e26 keep plain
    double rounding.
    """
    x = col_of(c).cast("double")
    exact = F.round(x.cast("decimal(38,10)"), places).cast("double")
    return F.when(F.abs(x) < F.lit(1e26), exact).otherwise(F.round(x, places))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double, NULL when the divisor is 0 or NULL."""
    num = col_of(numerator).cast("double")
    den = col_of(denominator).cast("double")
    return F.when(den != 0, num / den)


def seeded_unit(seed: int, *cols: str | Column) -> Column:
    """A repeatable uniform draw in [0, 1) from a seed and the given columns.

    The value depends only on the seed and the column values, never on row
    order or partitioning, which makes assignments and samples reproducible.
    """
    h = F.xxhash64(F.lit(int(seed)).cast("long"), *[col_of(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53).cast("long")).cast("double") / F.lit(_TWO_POW_53)


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    """A repeatable 64-bit hash of a seed and the given columns."""
    return F.xxhash64(F.lit(int(seed)).cast("long"), *[col_of(c) for c in cols])


def scalar_literal(one_value: DataFrame) -> Column:
    """The single value of a one-row, one-column aggregate, as a typed literal.

    The aggregate runs once, when the plan is built; as a literal the value
    lets Parquet scans push comparisons on it down to row groups, which a
    subquery in the filter cannot.
    """
    field = one_value.schema.fields[0]
    row = one_value.first()
    return F.lit(None if row is None else row[0]).cast(field.dataType)


MICROS_PER_DOLLAR = 1_000_000


def money_sum(c: str | Column) -> Column:
    """Sum of money amounts, exact to a millionth of a dollar and independent of row order.

    Amounts are summed as whole micro-dollars in 64-bit integers, so a sum of
    cents is exact (a plain double sum drifts, e.g. 1303.1899999999994 for
    1303.19, which can flip a later rounding). NULL amounts are ignored; the
    sum is NULL when every amount is NULL.
    """
    micros = F.rint(col_of(c).cast("double") * MICROS_PER_DOLLAR).cast("long")
    return F.sum(micros).cast("double") / F.lit(float(MICROS_PER_DOLLAR))
