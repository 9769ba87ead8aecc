"""Price text parsing and price bands.

Listing prices are stored as the text shown on the booking site, such as
``$1,200.00``. Parsing strips every ``$`` and ``,`` and reads the rest as a
decimal number. Anything else (``N/A``, empty text, ``€90``) becomes NULL,
whatever the session's ANSI setting, and no row is ever dropped by parsing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band labels, cheapest first, and their default lower bounds for the
# second and third band (nightly price in the listing's currency).
BUDGET = "Budget"
MID_RANGE = "Mid-range"
LUXURY = "Luxury"
BAND_LABELS = (BUDGET, MID_RANGE, LUXURY)
DEFAULT_BAND_BOUNDS = (50.0, 150.0)

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent. Locale forms and currency signs other than '$' fail.
_DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_number(price: Column | str) -> Column:
    """Numeric value of a price text, NULL when it is not a number.

    ``$5,000.00`` gives 5000.0, ``1.234,50`` gives 1.2345 (the comma is a
    thousands separator), ``€90``, ``N/A`` and empty text give NULL. The
    regex gate keeps forms such as ``12d`` or ``Infinity``, which a bare cast
    would accept, out of the result.
    """
    cleaned = F.translate(_col(price), "$,", "")
    return F.when(cleaned.rlike(_DECIMAL_PATTERN), cleaned.try_cast("double"))


def price_band(price_num: Column | str, bounds: tuple[float, float] = DEFAULT_BAND_BOUNDS) -> Column:
    """Band label of a numeric price; lower bounds are inclusive, NULL stays NULL.

    The chain ends with an explicit ``>=`` test rather than ``otherwise`` so
    that a NULL price is not labelled as the top band.
    """
    low, high = bounds
    p = _col(price_num)
    return (
        F.when(p < F.lit(low), F.lit(BUDGET))
        .when(p < F.lit(high), F.lit(MID_RANGE))
        .when(p >= F.lit(high), F.lit(LUXURY))
    )


def band_rank(band: Column | str) -> Column:
    """Sort position of a band label, cheapest first."""
    b = _col(band)
    return F.when(b == BUDGET, 0).when(b == MID_RANGE, 1).when(b == LUXURY, 2)
