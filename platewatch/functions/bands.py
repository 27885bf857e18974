"""Quality bands of a yearly inspection rate; a higher band is better."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cut points of the four-band scale, ascending: below the first is band 4, ... , at or above the last is band 1.
FOUR_BAND_CUTS = (1.456895, 1.994475, 2.990196)
# Cut points of the five-band scale, ascending: below the first is band 5, ... , at or above the last is band 1.
FIVE_BAND_CUTS = (1.354112, 1.749172, 2.184831, 3.434874)


def band(rate: Column | str, cuts: tuple[float, ...]) -> Column:
    """Band of ``rate`` for ascending ``cuts``: below cut i gives len(cuts) + 1 - i.

    A rate equal to a cut point falls in the worse band.  A null rate gives a
    null band (a bare ``otherwise`` would silently make it band 1).
    """
    rate = F.col(rate) if isinstance(rate, str) else rate
    top = len(cuts) + 1
    expr = F.when(rate.isNull(), F.lit(None).cast("int"))
    for i, cut in enumerate(cuts):
        expr = expr.when(rate < F.lit(cut), F.lit(top - i))
    return expr.otherwise(F.lit(1)).cast("int")


def four_band(rate: Column | str) -> Column:
    return band(rate, FOUR_BAND_CUTS)


def five_band(rate: Column | str) -> Column:
    return band(rate, FIVE_BAND_CUTS)
