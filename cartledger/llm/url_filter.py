"""Allow and block rules for URLs, matched by hashed host and path expressions.

Every distinct URL is expanded into the ends of its host and the starts of its path.
These expressions meet the rules on a short hash, then the full digests must agree,
and of the rules that fit the longest decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartledger.session import materialize

SHORT = 8  # hex digits of a digest that the join uses
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for NULL or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _expressions(urls: DataFrame, labels: int, lengths: list[int]) -> DataFrame:
    """Each (host, path) with the ends of its host and starts of its path that rules can have."""
    parts = F.split("host", r"\.")
    ends = F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))),
        lambda k: F.array_join(F.slice(parts, F.size(parts) - k + 1, k), "."))
    starts = F.transform(
        F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length("path")),
        lambda n: F.substring(F.col("path"), F.lit(1), n))
    return (urls.withColumn("_end", F.explode(ends)).withColumn("_start", F.explode(starts))
            .select("host", "path", F.sha2(F.concat("_end", "_start"), 256).alias("digest"))
            .withColumn("short", F.substring("digest", 1, SHORT)))


def match_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge every page (page_id, url) by rules (verdict, host, path).

    A rule fits its host and all subdomains where the URL's path starts with the
    rule's. The longest rule wins, of equal ones that with the longer host, then
    ``block``. Returns page_id, host, path, rule (host and path, or NULL) and verdict
    (``default`` where no rule fits). Repeated rows are judged each; a NULL URL and one
    without ``://`` have an empty host and path; rules with a NULL part never fit.
    """
    rules = rules.dropna(subset=["verdict", "host", "path"]).distinct()
    # Rules have few distinct path lengths, as URLs are at most some thousand characters.
    shape = rules.agg(F.max(F.size(F.split("host", r"\."))).alias("labels"),
                      F.sort_array(F.collect_set(F.length("path"))).alias("lengths")).first()
    host, path = url_host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    if not shape["labels"]:
        return parts.select("*", F.lit(None).cast("string").alias("rule"),
                            F.lit(default).alias("verdict"))
    name = F.concat("host", "path")
    hashed = rules.select(name.alias("rule"), F.length("host").alias("size"), "verdict",
                          F.sha2(name, 256).alias("rule_digest"),
                          F.substring(F.sha2(name, 256), 1, SHORT).alias("short"))
    longest = F.struct(F.length("rule"), "size", F.col("verdict") == "block")
    found = (_expressions(parts.select("host", "path").distinct(), shape["labels"], shape["lengths"])
             .join(hashed, "short").where(F.col("digest") == F.col("rule_digest"))
             .groupBy("host", "path")
             .agg(F.max_by(F.struct("rule", "verdict"), longest).alias("best")))
    return parts.join(materialize(found, "judged-urls"), ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
