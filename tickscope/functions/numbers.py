"""Column expressions for comparing, rounding and parsing prices.

Prices are decimals stored as doubles, so means and scores often fall within floating-point error
of a threshold or rounding midpoint. Values within `TOLERANCE` of such a point are treated as
equal to it, which keeps results independent of Spark's summation order.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TOLERANCE = 1e-9

_DECIMAL_PATTERN = r"^ *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark sorts above infinity). Nulls propagate."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), value)


def exceeds(value: Column, limit: Column | float) -> Column:
    """Return whether `value` exceeds `limit` by more than the floating-point tolerance."""
    return value > limit + TOLERANCE


def round_half_away(value: Column, places: int = 2) -> Column:
    """Round half away from zero. Values too large for this precision are returned unchanged."""
    scale = 10.0**places
    magnitude = F.abs(value)
    rounded = F.signum(value) * F.floor((magnitude + TOLERANCE) * scale + 0.5) / scale
    # Adding zero turns -0.0 into 0.0.
    return F.when(magnitude < 2**52 / scale, rounded + 0.0).otherwise(value)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal with optional sign, exponent and padding; return null if invalid.

    A plain cast is too lenient: it accepts "NaN", "inf", "1d" and hexadecimal.
    """
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))
