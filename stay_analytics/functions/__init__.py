"""Column expressions shared by the analytics jobs."""

from stay_analytics.functions.dates import as_of_date, day_number, month_start
from stay_analytics.functions.prices import (
    BAND_LABELS,
    DEFAULT_BAND_BOUNDS,
    band_rank,
    price_band,
    price_number,
)
from stay_analytics.functions.sentiment import (
    NEGATIVE_WORDS,
    POSITIVE_WORDS,
    sentiment_score,
    vocabulary_matches,
    word_hits,
)
from stay_analytics.functions.text import is_blank, is_not_blank, text_length

__all__ = [
    "BAND_LABELS",
    "DEFAULT_BAND_BOUNDS",
    "NEGATIVE_WORDS",
    "POSITIVE_WORDS",
    "as_of_date",
    "band_rank",
    "day_number",
    "is_blank",
    "is_not_blank",
    "month_start",
    "price_band",
    "price_number",
    "sentiment_score",
    "text_length",
    "vocabulary_matches",
    "word_hits",
]
