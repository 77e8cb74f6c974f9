"""Allow or block URLs by host and path rules, using equi-joins instead of pattern matching.

Each URL is expanded into every (host suffix, path prefix) pair that a rule could match. As in Safe
Browsing lists, these candidates are joined to the rules on the first four bytes of their SHA-256,
and each match is verified against the full digest. No Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiletotals.llm.rows import ROW_KEY, row_key, sanitize_text
from tiletotals.llm.words import ascii_lower
from tiletotals.operators.joins import lookup_join

VERDICTS = ("allow", "block")
RULE_SCHEMA = "host string, path string, verdict string"
PREFIX_BYTES = 4

HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Classify each page's `url` against a rules table (`host`, `path`, `verdict`) of any size.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest rule takes precedence; ties prefer a block, then the longer host. Returns one row per
    input row, with `page_id`, `host` (ASCII-lowercased), `path`, `rule` and `verdict`.

    If no rule matches, `rule` is null and the verdict is `default`. A URL that is null or lacks
    '://' has an empty host and path, and matches no rule. A null rule path matches every path.
    Rules with a missing host or an unknown verdict are ignored.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            f"default must be one of {VERDICTS}, and prefix_bytes from 1 to 7"
        )
    urls = pages.select(
        *row_key("page_id", "url"),
        "page_id",
        ascii_lower(F.regexp_extract(sanitize_text("url"), HOST_PATH_PATTERN, 1)).alias(
            "host"
        ),
        F.regexp_extract(sanitize_text("url"), HOST_PATH_PATTERN, 2).alias("path"),
    )
    normalized_rules = rules.select(
        ascii_lower(sanitize_text("host")).alias("host"),
        sanitize_text("path"),
        "verdict",
    )
    valid_rules = normalized_rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(*VERDICTS)
    )
    hashed_rules = _add_hash_columns(valid_rules.distinct(), prefix_bytes).select(
        "prefix", F.col("digest").alias("rule_digest"), "verdict"
    )
    candidates = _add_hash_columns(
        _expand_url_candidates(urls, valid_rules), prefix_bytes
    )
    rule = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule), "verdict", F.length("host"), rule.alias("rule")
    )
    best_matches = (
        lookup_join(candidates, hashed_rules, ["prefix"], ROW_KEY)
        .filter("digest = rule_digest")
        .groupBy(*ROW_KEY)
        .agg(F.max(precedence).alias("winner"))
    )
    verdict = F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
    return urls.join(best_matches, ROW_KEY, "left").select(
        "page_id", "host", "path", "winner.rule", verdict
    )


def _expand_url_candidates(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Expand each URL into host suffixes and path prefixes of the lengths that occur in the rules.

    Only the distinct lengths are collected to the driver, and their count is bounded by the length
    of the longest rule.
    """
    n_labels = F.size(F.split("host", r"\."))
    host_depths, path_lengths = rules.agg(
        F.collect_set(n_labels), F.collect_set(F.length("path"))
    ).first()
    return (
        urls.withColumn(
            "depth", F.explode(F.lit(sorted(host_depths)).cast("array<int>"))
        )
        .filter(F.col("depth") <= n_labels)
        .withColumn("length", F.explode(F.lit(sorted(path_lengths)).cast("array<int>")))
        .filter("length <= length(path)")
        .withColumn("host", F.expr("substring_index(host, '.', -depth)"))
        .selectExpr(*ROW_KEY, "host", "left(path, length) AS path")
    )


def _add_hash_columns(df: DataFrame, prefix_bytes: int) -> DataFrame:
    """Add `digest` and its `prefix`. '#' is a safe delimiter because no URL host contains it."""
    hashed = df.withColumn("digest", F.sha2(F.concat_ws("#", "host", "path"), 256))
    return hashed.withColumns(
        {
            "prefix": _digest_prefix_to_long(2 * prefix_bytes),
            "digest": F.unhex("digest"),
        }
    )


def _digest_prefix_to_long(n_hex_digits: int) -> Column:
    return F.conv(F.substring("digest", 1, n_hex_digits), 16, 10).cast("bigint")
