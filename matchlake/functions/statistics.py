"""Confidence intervals and hypothesis tests for proportions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this z-score the normal tail probability is below double precision; up to it SERIES_TERMS terms suffice.
MAX_Z_SCORE = 8.5
SERIES_TERMS = 110


def wilson_interval(wins: str, total: str, z: float) -> tuple[Column, Column]:
    """Return the lower and upper bounds of the Wilson score interval in percent, without continuity correction."""
    centre = f"({wins} + {z * z / 2}D)"
    margin = f"{z}D * sqrt({wins} / {total} * ({total} - {wins}) + {z * z / 4}D)"
    scale = f"100 / ({total} + {z * z}D)"
    return (
        F.expr(f"IF({wins} = 0, 0D, ({centre} - {margin}) * {scale})"),
        F.expr(f"IF({wins} = {total}, 100D, ({centre} + {margin}) * {scale})"),
    )


def two_proportion_z(wins_a: str, total_a: str, wins_b: str, total_b: str) -> Column:
    """Return the pooled z statistic: positive if the first proportion is larger, 0 if all or no matches were won."""
    pooled_rate = f"(({wins_a} + {wins_b}) / ({total_a} + {total_b}))"
    std_error = (
        f"sqrt({pooled_rate} * (1 - {pooled_rate}) * (1 / {total_a} + 1 / {total_b}))"
    )
    return F.expr(
        f"coalesce(try_divide({wins_a} / {total_a} - {wins_b} / {total_b}, {std_error}), 0D)"
    )


def two_sided_p(z: str) -> Column:
    """Return the two-sided normal p-value, accurate to about 1e-15.

    Spark has no `erf` function, so this evaluates the series P(0 < Z < x) = pdf(x) * (x + x^3/3 + x^5/(3*5) + ...)
    in Horner form (Marsaglia 2004, "Evaluating the Normal Distribution").
    """
    x = f"least(abs({z}), {MAX_Z_SCORE}D)"
    series = f"aggregate(sequence({2 * SERIES_TERMS + 1}, 3, -2), 1D, (tail, odd) -> 1 + tail * {x} * {x} / odd)"
    return F.expr(
        f"greatest(0D, 1 - sqrt(2 / pi()) * exp(-{x} * {x} / 2) * {x} * {series})"
    )
