"""Money conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType


def cents(amount: Column) -> Column:
    """Major units to whole cents, rounded half away from zero; NULL gives 0.

    Decimal rounding keeps 1.005 at 101 cents, where a cast of a double
    would truncate.
    """
    return F.coalesce(F.round(amount * F.lit(100), 0).cast(LongType()), F.lit(0).cast(LongType()))


def money_amount(amount_text: Column, precision: int = 18, scale: int = 2) -> Column:
    """Amount text of a message money object as a decimal, rounded half up.

    Text that is not a number gives NULL; float noise such as
    ``59.970000000000006`` becomes 59.97.
    """
    return amount_text.try_cast(DecimalType(precision, scale))
