"""Column expressions for rates, binning and deterministic sampling."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpanel.functions.names import ColumnOrName, column

UNIT_INTERVAL = (0.0, 1.0)

_DOUBLE_MANTISSA_BITS = 53


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    value = column(value)
    return (value > -math.inf) & (value < math.inf)


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), column(value))


def fill_non_finite(value: ColumnOrName, fill_value: float = 0.0) -> Column:
    """Replace null, NaN and infinite values with ``fill_value``."""
    return finite(value).otherwise(fill_value)


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning null where the denominator is zero."""
    return F.try_divide(numerator, denominator)


def clip(value: ColumnOrName, lower: float = 0.0, upper: float = 1.0) -> Column:
    """Clamp to ``[lower, upper]``. Null and NaN pass through."""
    if lower > upper:
        raise ValueError(f"The lower bound {lower} is above the upper bound {upper}")
    value = column(value)
    return (
        F.when(value <= lower, lower)
        .when((value >= upper) & ~F.isnan(value), upper)
        .otherwise(value)
    )


def bounded_rate(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    bounds: Sequence[float] = UNIT_INTERVAL,
) -> Column:
    """Compute a ratio clamped to ``bounds``, treating undefined ratios as 0. Never returns null."""
    return clip(fill_non_finite(safe_ratio(numerator, denominator)), *bounds)


def equal_width_bin(
    value: ColumnOrName, low: ColumnOrName, high: ColumnOrName, n_bins: int
) -> Column:
    """Return the zero-based bin index among ``n_bins`` equal-width bins from ``low`` to ``high``.

    The last bin includes ``high``. If the range is empty, every value falls in bin 0.
    """
    value, low, high = (column(c).cast("double") for c in (value, low, high))
    bin_index = F.least(
        F.floor(n_bins * (value - low) / (high - low)), F.lit(n_bins - 1)
    )
    return F.when(high > low, bin_index).otherwise(0).cast("int")


def uniform_draw(key_cols: Sequence[ColumnOrName], seed: int) -> Column:
    """Hash the key columns and seed to a deterministic pseudorandom number in [0, 1).

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *key_cols), 64 - _DOUBLE_MANTISSA_BITS
    )
    return bits / float(2**_DOUBLE_MANTISSA_BITS)
