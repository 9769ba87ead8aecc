"""Judge URLs by host and path rules with a sort-merge range join.

A host written back to front (``org,example,www,``) sorts next to its parent
domain, so a rule for a host and all its subdomains is one interval of keys.
Rules and URLs are dealt to the same key ranges, sorted together and swept
once: the sweep keeps a stack of the nested host rules that are open at the
current key and picks the longest that fits.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Sorts after every character that a key can hold.
AFTER = "\U0010ffff"
# Keys looked at to choose the ranges; any choice gives the same result.
BOUNDARY_KEYS = 20_000

# Verdicts on hosts and path prefixes: (verdict, host, path).
DEFAULT_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
# For URLs that no rule fits: only listed places are blocked.
DEFAULT_VERDICT = "allow"


def url_host(url: Column) -> Column:
    """The part between the first ``://`` and the path, query or fragment; A-Z lower-cased."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels from the last to the first, each closed by a slash, which no host can hold."""
    return F.when(host == "", F.lit("")).otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "/"), F.lit("/")))


def _sweep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Go through rules and URLs in key order, with the host rules that are open on a stack.

    A stack entry holds a host's key and its path rules. Entries above it are
    for its subdomains, so the first that has a fitting path decides.
    """
    stack: list[tuple[str, dict[str, tuple[str, str]]]] = []
    part = None
    for frame in frames:
        rules, verdicts = [], []
        for at, key, path, rule, verdict in zip(frame["part"], frame["key"], frame["path"], frame["rule"], frame["verdict"]):
            if at != part:
                part, stack = at, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if verdict is not None:
                if not stack or stack[-1][0] != key:
                    stack.append((key, {}))
                known = stack[-1][1].setdefault(path, (rule, verdict))
                stack[-1][1][path] = max(known, (rule, verdict), key=lambda x: x[1])
                rules.append(None)
                verdicts.append(None)
                continue
            found = None
            for _, paths in reversed(stack):
                # Look up prefixes or go through the rules, whichever are fewer.
                fits = (p for p in paths if path.startswith(p)) if len(paths) <= len(path) else (path[:n] for n in range(len(path) + 1) if path[:n] in paths)
                longest = max(fits, key=len, default=None)
                if longest is not None:
                    found = paths[longest]
                    break
            rules.append(found[0] if found else None)
            verdicts.append(found[1] if found else None)
        out = frame[["page_id", "host", "path"]].assign(rule=rules, verdict=verdicts)
        yield out[frame["verdict"].isna()]


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """Per page, its URL's host and path, the rule that decides and the verdict.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``. A rule
    fits its host and all subdomains if the URL's path begins with its path.
    The longest host wins, then the longest path; of equal rules, block wins.
    URLs that no rule fits get ``default``.

    A null URL, or one without ``://``, has an empty host and path. Rules with
    a null host, path or verdict are ignored. Repeated pages each get a row,
    and an empty table gives none.
    """
    urls = pages.select("page_id", F.col("url").cast("string").alias("url")).select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
    )
    urls = urls.withColumn("key", host_key(F.col("host")))
    # Ranges hold about as many URLs each; a key with many URLs gets several.
    spot = F.xxhash64("page_id", "key", "path")
    picked = urls.select("key", spot.alias("spot")).orderBy("spot").limit(BOUNDARY_KEYS)
    keys = sorted(r.key for r in picked.collect())
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = [keys[len(keys) * i // parts] for i in range(1, parts)] if keys else []

    @F.pandas_udf("low int, high int")
    def ranges(low: pd.Series, high: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"low": [bisect.bisect_left(bounds, x) for x in low], "high": [bisect.bisect_right(bounds, x) for x in high]})

    at = ranges("key", "key")
    dealt = urls.withColumn("at", at).select(
        (F.col("at.low") + F.pmod(F.xxhash64("page_id", "path"), F.col("at.high") - F.col("at.low") + 1).cast("int")).alias("part"),
        "key", F.lit(1).alias("turn"), "path", "page_id", "host", F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"),
    )
    lower = F.translate("host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    ruled = rules.dropna(subset=["verdict", "host", "path"]).withColumn("key", host_key(lower))
    ruled = ruled.withColumn("at", ranges("key", F.concat("key", F.lit(AFTER)))).select(
        F.explode(F.sequence("at.low", "at.high")).alias("part"),
        "key", F.lit(0).alias("turn"), "path", F.lit(None).cast("long").alias("page_id"), "host",
        F.concat("host", "path").alias("rule"), "verdict",
    )
    swept = dealt.unionByName(ruled).repartition(parts, "part").sortWithinPartitions("part", "key", "turn")
    judged = swept.mapInPandas(_sweep, "page_id long, host string, path string, rule string, verdict string")
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def filter_urls_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the default rules to every page in a folder of tables."""
    rules = spark.createDataFrame(DEFAULT_RULES, "verdict string, host string, path string")
    return filter_urls(spark.read.parquet(f"{base_dir}/pages.parquet"), rules)
