"""Column expressions for win counts and win rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def wins_and_total(total_alias: str = "total") -> list[Column]:
    """Return aggregates for `wins` (the sum of the `won` flag) and the row count, named `total_alias`."""
    return [
        F.expr("sum(CAST(won AS BIGINT)) AS wins"),
        F.expr(f"count(*) AS {total_alias}"),
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name."""
    return [F.sum(column).alias(column) for column in columns]


def percentage(numerator: str, denominator: str) -> Column:
    """Return the unrounded percentage, or null if the denominator is 0."""
    return F.expr(f"try_divide({numerator} * 100.0D, {denominator})")


def win_rate(wins: str = "wins", total: str = "total") -> Column:
    """Return the win percentage, rounded to two decimals.

    The double is scaled before rounding to match binary floating-point arithmetic, so 23 of 4,000 gives 0.57.
    `round(x, 2)` would round the decimal representation and give 0.58.
    """
    return F.round(percentage(wins, total) * 100.0) / 100.0


def to_thousandths(points: str) -> Column:
    """Convert a rate or synergy to integer thousandths of a point, so that sums and comparisons are exact."""
    return F.expr(f"CAST(round({points} * 1000) AS BIGINT)")
