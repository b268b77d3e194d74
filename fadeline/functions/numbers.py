"""Null handling, safe division and unit conversion."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, when

# (multiplier, divisor) to convert each source unit to s, V, A, Ah or °C. Dividing by 1000 is not
# the same as multiplying by 0.001 in floating point, and the gates compare unrounded values.
UNIT_SCALES = {
    "ms": (1, 1000),
    "min": (60, 1),
    "h": (3600, 1),
    "mV": (1, 1000),
    "mA": (1, 1000),
    "mAh": (1, 1000),
    "0.1 °C": (1, 10),
}


def finite(value: Column | str) -> Column:
    """Replace NaN and infinities with null. Spark would sort NaN above every valid reading."""
    if isinstance(value, str):
        return expr(f"if(abs(`{value}`) < double('inf'), `{value}`, null)")
    return when(F.abs(value) < float("inf"), value)


def all_not_null(*columns: str) -> Column:
    """Return true where all columns are non-null. Unlike `dropna`, this pushes down to Parquet."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns) or "true")


def zero_if_missing(value: Column | str) -> Column:
    """Replace null or non-finite values with 0, the cycler convention for unused set points."""
    return coalesce(finite(value), lit(0.0))


def ratio_if_positive(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or null if the denominator is not positive."""
    return numerator / when(denominator > 0, denominator)


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to a range. Unlike `least` and `greatest`, this preserves nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def to_unified_unit(value: Column, unit: str) -> Column:
    """Convert a reading from a unit in `UNIT_SCALES` to the corresponding unified unit."""
    if unit not in UNIT_SCALES:
        raise ValueError(f"unknown unit {unit!r}; choose from {', '.join(UNIT_SCALES)}")
    multiplier, divisor = UNIT_SCALES[unit]
    return value * float(multiplier) / divisor
