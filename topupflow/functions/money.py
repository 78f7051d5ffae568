"""Parse fees and sum them without accumulating floating-point error."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

FEE_LIMIT = 1e12

# Lower bounds of the fee bands; each band covers one face value and its discounted prices.
FEE_BAND_EDGES = (15, 25, 40, 75, 150, 250, 400)

_DECIMAL_NUMBER = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"


def is_valid_fee(text: Column) -> Column:
    """Check that the text is an ASCII decimal number with magnitude below ``FEE_LIMIT``. Null input returns null.

    A cast alone would also accept ``NaN``, ``Infinity``, ``12d`` and hexadecimal literals.
    """
    return text.rlike(_DECIMAL_NUMBER) & (F.abs(parse_fee(text)) < FEE_LIMIT)


def parse_fee(text: Column) -> Column:
    """Cast a string that passed ``is_valid_fee`` to double. Adding zero normalizes -0.0 to 0.0."""
    return text.try_cast("double") + 0.0


def to_cents(amount: Column) -> Column:
    """Convert an amount to cents. The result is an exact whole number unless the amount has fractional cents."""
    cents = amount * 100
    whole_cents = F.rint(cents)
    return F.when(whole_cents / 100 == amount, whole_cents).otherwise(cents)


def money_sum(amount: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum amounts over a group or window, returning 0 if there are none.

    Whole cents are summed as integers, which doubles represent exactly up to about 9e13 currency units.
    Totals are therefore independent of row order and batch boundaries, can be re-aggregated, and cancel to
    exactly zero when retracted, at a third of the cost of decimals. Fractional cents are also preserved.
    """
    total = F.sum(to_cents(F.col(amount) if isinstance(amount, str) else amount))
    return F.coalesce(total if over is None else total.over(over), F.lit(0.0)) / 100


def fee_band(fee: Column) -> Column:
    """Bucket a fee into its band and return the label, such as ``40-75``."""
    band = F.when(fee < FEE_BAND_EDGES[0], f"<{FEE_BAND_EDGES[0]}")
    for low, high in zip(FEE_BAND_EDGES, FEE_BAND_EDGES[1:]):
        band = band.when(fee < high, f"{low}-{high}")
    return band.when(fee.isNotNull(), f"{FEE_BAND_EDGES[-1]}+").otherwise("unknown")
