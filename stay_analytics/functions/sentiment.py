"""Word-list sentiment of review comments, as native Spark expressions.

A comment is lower-cased with Unicode rules, split into maximal runs of the
ASCII letters ``a``-``z``, and scored as the number of runs that are positive
words minus the number that are negative words. Every occurrence counts and
there is no stemming or negation: ``not good`` scores 1, ``goodness`` 0 and
``café`` holds the run ``caf``. A NULL comment scores NULL; blank text
scores 0.

Everything stays in the JVM: a run equal to a word is a regex match that
touches no other ``a``-``z`` letter, so a score is two regex counts per
comment and no Python worker sits in the plan.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default sentiment vocabularies, alphabetical.
POSITIVE_WORDS = (
    "amazing", "enjoyed", "excellent", "fantastic", "good",
    "great", "lovely", "nice", "pleasant", "wonderful",
)
NEGATIVE_WORDS = (
    "awful", "bad", "dirty", "disappointing", "hate",
    "horrible", "noisy", "poor", "terrible", "unpleasant",
)

# A word can equal a run only if it is made of the letters a-z.
WORD_RUN_PATTERN = "[a-z]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _word_set(words: Iterable[str]) -> list[str]:
    """Distinct words that can equal a run; anything but ``a``-``z`` never can."""
    return sorted({w for w in words if re.fullmatch(WORD_RUN_PATTERN, w)})


def vocabulary_pattern(words: Iterable[str]) -> str | None:
    """Regex matching exactly the runs equal to one of ``words``, or None if none can.

    A run is maximal, so a match must not touch another ``a``-``z`` letter
    on either side. Runs never overlap, so the number of matches is the
    number of runs equal to a word.
    """
    kept = _word_set(words)
    if not kept:
        return None
    return "(?<![a-z])(" + "|".join(kept) + ")(?![a-z])"


def word_hits(comments: Column | str, words: Iterable[str]) -> Column:
    """Number of runs of the lower-cased text equal to one of ``words``; NULL stays NULL."""
    c = _col(comments)
    pattern = vocabulary_pattern(words)
    if pattern is None:
        return F.when(c.isNotNull(), F.lit(0))
    return F.regexp_count(F.lower(c), F.lit(pattern))


def vocabulary_matches(comments: Column | str, words: Iterable[str]) -> Column:
    """Array of the runs of the lower-cased text that equal one of ``words``."""
    c = _col(comments)
    pattern = vocabulary_pattern(words)
    if pattern is None:
        return F.when(c.isNotNull(), F.array().cast("array<string>"))
    return F.regexp_extract_all(F.lower(c), F.lit(pattern), 1)


def sentiment_score(
    comments: Column | str,
    positive: Iterable[str] = POSITIVE_WORDS,
    negative: Iterable[str] = NEGATIVE_WORDS,
) -> Column:
    """Positive minus negative word occurrences, as FLOAT; NULL for NULL text.

    Two regex counts over the lower-cased text: no token array is built and
    no lambda runs per token. A word in both lists counts +1 and -1, so it
    cancels out.
    """
    return (word_hits(comments, positive) - word_hits(comments, negative)).cast("float")
