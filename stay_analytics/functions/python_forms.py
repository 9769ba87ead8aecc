"""Python forms of the price band, sentiment score and day difference.

These are the slow path, kept as a second implementation that the native
expressions are tested against and as an opt-in (``method="udf"`` or
``method="pandas"``) on the jobs that use them. All of them are Arrow-batched
pandas UDFs: Spark ships column batches to Python, never one row at a time.
They are scalar (Series to Series); aggregation stays in Spark, so no group
of rows is ever gathered in one Python worker.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from stay_analytics.functions.prices import BUDGET, DEFAULT_BAND_BOUNDS, LUXURY, MID_RANGE
from stay_analytics.functions.sentiment import NEGATIVE_WORDS, POSITIVE_WORDS

_RUN = re.compile(r"[a-z]+")


def price_band_udf(price_num: Column | str, bounds: tuple[float, float] = DEFAULT_BAND_BOUNDS) -> Column:
    """Price band computed in pandas; NULL stays NULL."""
    low, high = float(bounds[0]), float(bounds[1])

    @F.pandas_udf("string")
    def band(p: pd.Series) -> pd.Series:
        labels = np.select([p < low, p < high, p >= high], [BUDGET, MID_RANGE, LUXURY], default=None)
        return pd.Series(labels, index=p.index, dtype="object").where(p.notna(), None)

    return band(price_num)


def sentiment_score_udf(
    comments: Column | str,
    positive: Iterable[str] = POSITIVE_WORDS,
    negative: Iterable[str] = NEGATIVE_WORDS,
) -> Column:
    """Sentiment score computed in Python per comment of each Arrow batch."""
    pos = frozenset(positive)
    neg = frozenset(negative)

    def score(text):
        if text is None:
            return None
        runs = _RUN.findall(text.lower())
        return float(sum(r in pos for r in runs) - sum(r in neg for r in runs))

    @F.pandas_udf("float")
    def scores(c: pd.Series) -> pd.Series:
        return c.map(score, na_action="ignore").astype("float32")

    return scores(comments)


def days_between_udf(start: Column | str, end: Column | str) -> Column:
    """Whole calendar days from ``start`` to ``end`` computed in pandas."""

    @F.pandas_udf("long")
    def days(s: pd.Series, e: pd.Series) -> pd.Series:
        delta = pd.to_datetime(e) - pd.to_datetime(s)
        return delta.dt.days.astype("Int64")

    return days(start, end)
