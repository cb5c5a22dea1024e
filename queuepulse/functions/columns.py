"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation.  Calendar fields are computed from epoch microseconds so that
they are UTC whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "MICROS_PER_SECOND", "MICROS_PER_MINUTE", "MICROS_PER_HOUR", "MICROS_PER_DAY",
    "micros", "from_micros", "floor_div", "ceil_div", "utc_hour", "utc_weekday",
    "utc_date", "utc_floor", "calendar_columns", "alert_level", "queue_status",
    "stress_value", "stress_level", "complexity_weight_tenths", "erfc",
    "safe_div", "nan_to_null", "round_to",
]

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(c) -> Column:
    """Epoch microseconds of a timestamp column (long)."""
    return F.unix_micros(_col(c))


def from_micros(c) -> Column:
    return F.timestamp_micros(_col(c))


def floor_div(a, b) -> Column:
    """Integer division rounding toward minus infinity, for longs of either sign."""
    a, b = _col(a), (_col(b) if not isinstance(b, int) else F.lit(b))
    return ((a - F.pmod(a, b)) / b).cast("long")


def ceil_div(a, b) -> Column:
    a, b = _col(a), (_col(b) if not isinstance(b, int) else F.lit(b))
    return floor_div(a + b - F.lit(1), b)


def utc_floor(ts, unit_micros: int) -> Column:
    """Truncate a timestamp to a multiple of ``unit_micros`` since the epoch (UTC)."""
    return from_micros(floor_div(micros(ts), unit_micros) * F.lit(unit_micros))


def utc_hour(ts) -> Column:
    return F.pmod(floor_div(micros(ts), MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_weekday(ts) -> Column:
    """Weekday with Monday = 0; 1970-01-01 was a Thursday (3)."""
    return F.pmod(floor_div(micros(ts), MICROS_PER_DAY) + F.lit(3), F.lit(7)).cast("int")


def utc_date(ts) -> Column:
    return F.date_from_unix_date(floor_div(micros(ts), MICROS_PER_DAY).cast("int"))


def calendar_columns(ts) -> list[Column]:
    """hour_of_day, day_of_week (Monday 0) and is_weekend as doubles."""
    wd = utc_weekday(ts)
    return [
        utc_hour(ts).cast("double").alias("hour_of_day"),
        wd.cast("double").alias("day_of_week"),
        F.when(wd >= 5, 1.0).otherwise(0.0).alias("is_weekend"),
    ]


def alert_level(p) -> Column:
    """Alert level of a breach probability: CRITICAL from 0.85, HIGH from 0.70, MEDIUM from 0.50."""
    p = _col(p)
    return (F.when(p >= 0.85, "CRITICAL").when(p >= 0.70, "HIGH")
            .when(p >= 0.50, "MEDIUM").otherwise("LOW"))


def queue_status(breach_rate) -> Column:
    """critical above a breach rate of 0.20, warning above 0.10, else healthy."""
    b = _col(breach_rate)
    return F.when(b > 0.20, "critical").when(b > 0.10, "warning").otherwise("healthy")


def stress_value(breach_rate, utilization, avg_wait_hours) -> Column:
    """Weighted stress of a queue state from breach rate, utilization and waiting time."""
    b, u, w = _col(breach_rate), _col(utilization), _col(avg_wait_hours)
    return (F.lit(0.4) * F.least(F.lit(1.0), b / 0.3)
            + F.lit(0.4) * F.least(F.lit(1.0), F.greatest(F.lit(0.0), u - 0.7) / 0.3)
            + F.lit(0.2) * F.least(F.lit(1.0), w / 4.0))


def stress_level(score) -> Column:
    s = _col(score)
    return (F.when(s > 0.7, "high").when(s > 0.4, "medium")
            .when(s > 0.2, "low").otherwise("normal"))


def complexity_weight_tenths(complexity) -> Column:
    """Backlog weight in tenths: LOW 0.7, HIGH 1.8, anything else 1.0."""
    c = _col(complexity)
    return F.when(c == "LOW", 7).when(c == "HIGH", 18).otherwise(10)


def safe_div(num, den, default=0.0) -> Column:
    den = _col(den)
    return F.when(den == 0, F.lit(default)).otherwise(_col(num) / den)


def nan_to_null(c) -> Column:
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def erfc(x) -> Column:
    """Complementary error function for x >= 0 (Numerical Recipes erfcc, |error| < 1.2e-7)."""
    z = F.abs(_col(x))
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.5) * z)
    # Chebyshev fit coefficients of erfcc, lowest order first.
    coef = [-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
            0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277]
    poly = F.lit(coef[-1])
    for c in reversed(coef[:-1]):
        poly = F.lit(c) + t * poly
    return t * F.exp(-z * z + poly)


def round_to(c, digits: int) -> Column:
    """Round half away from zero at ``digits`` decimals of the scaled double.

    The value is multiplied by ``10 ** digits``, rounded to a whole number and
    divided back, so 0.5295 * 100 rounds to 53.0 at one decimal as it reads in
    decimal, rather than by the exact binary value just below the midpoint.
    """
    scale = float(10 ** digits)
    return F.round(_col(c) * F.lit(scale), 0) / F.lit(scale)


# Every character that counts as white space in Unicode text.
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def trimmed(text) -> Column:
    """Text without white space of any kind at either end."""
    return F.btrim(text, F.lit(WHITE_SPACE))
