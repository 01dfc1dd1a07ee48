"""Price bands of the market segment report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band labels: high, medium and low priced adverts.
BAND_LABELS = ("alta", "media", "bassa")
CAPITALISED_LABELS = ("Alta", "Media", "Bassa")
LOW_LIMIT = 20000.0
HIGH_LIMIT = 50000.0


def price_band(
    price: Column | str,
    low: float = LOW_LIMIT,
    high: float = HIGH_LIMIT,
    labels: tuple[str, str, str] = BAND_LABELS,
) -> Column:
    """``labels[0]`` above ``high``, ``labels[1]`` from ``low`` to ``high``
    inclusive, ``labels[2]`` below ``low``; null for a null or NaN price.

    Both limits belong to the middle band, which is why this is a ``when``
    chain rather than ``Bucketizer`` (whose inner buckets exclude the top).
    """
    p = F.col(price) if isinstance(price, str) else price
    return (
        F.when(p.isNull() | F.isnan(p), F.lit(None).cast("string"))
        .when(p > high, labels[0])
        .when(p >= low, labels[1])
        .otherwise(labels[2])
    )
