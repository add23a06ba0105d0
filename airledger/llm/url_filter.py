"""URL allowlist and blocklist filtering by hash prefix lookup.

Each URL is expanded into expressions: every host suffix combined with every path prefix, limited to the host depths
and path lengths in the rules. Expressions are equi-joined to rules on a prefix of their SHA-256 digests. A candidate
match counts only if the full digests are equal, and the most specific matching rule takes precedence.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.joins import salted_join

ALLOW, BLOCK = "allow", "block"
BROADCAST_RULE_BYTES = 64 << 20
_BYTES_PER_RULE = 128
_PAGE_COLUMNS = ["page_id", "host", "path"]


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = 4,
    broadcast_bytes: int = BROADCAST_RULE_BYTES,
) -> DataFrame:
    """Apply ``rules`` (host, path, verdict) to ``pages`` (page_id, url); return page_id, host, path, rule, verdict.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased, and the path runs
    from there to ``?`` or ``#``. A rule matches its host and all subdomains when its path is a prefix of the URL's.
    The longest rule takes precedence, then the longer host, then ``block``. If no rule matches, ``rule`` is null and
    the verdict is ``default``.

    A null URL or one without ``://`` has an empty host and path and matches no rule. A null ``page_id`` is treated
    like any other, and rows are deduplicated on id, host and path. Rules without a host or a verdict are ignored,
    and a rule without a path matches every path. However long a URL is, it expands to at most one expression per
    combination of rule host depth and path length. Other columns are ignored regardless of name, and empty input
    produces empty output.

    Rules are broadcast if their estimated size is at most ``broadcast_bytes``. Otherwise both sides are shuffled,
    and skewed join keys, such as that of ``com/``, are salted.
    """
    if not 1 <= prefix_bytes <= 32:
        raise ValueError("prefix_bytes must be between 1 and 32")
    rules = rules.select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    rules = rules.filter((F.col("host") != "") & F.col("verdict").isNotNull())
    host_depths, path_lengths, rule_bytes = rules.agg(
        F.collect_set(_host_depth()),
        F.collect_set(F.length("path")),
        F.sum(F.octet_length("host") + F.octet_length("path") + _BYTES_PER_RULE),
    ).first()

    prefix = F.substring("digest", 1, prefix_bytes)
    expressions = _expand_url_expressions(
        _parse_urls(pages), host_depths, path_lengths
    ).withColumn("prefix", prefix)
    rules_by_prefix = _group_rules_by_prefix(rules, prefix)
    if (rule_bytes or 0) <= broadcast_bytes:
        candidates = expressions.join(F.broadcast(rules_by_prefix), "prefix", "left")
    else:
        candidates = salted_join(
            expressions, rules_by_prefix, ["prefix"], _PAGE_COLUMNS, "left"
        )

    matched_rule = F.array_max(
        F.filter("rules", lambda rule: rule["digest"] == F.col("digest"))
    )
    best_matches = candidates.groupBy(*_PAGE_COLUMNS).agg(
        F.max(matched_rule).alias("winner")
    )
    return best_matches.select(
        *_PAGE_COLUMNS,
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
    )


def _parse_urls(pages: DataFrame) -> DataFrame:
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return pages.select("page_id", _ascii_lower(host).alias("host"), path.alias("path"))


def _expand_url_expressions(
    urls: DataFrame, host_depths: list[int], path_lengths: list[int]
) -> DataFrame:
    """Return one row per expression with its ``digest``. A URL without expressions gets a row with a null digest."""

    def explode_up_to(values: list[int], max_value: Column) -> Column:
        return F.explode_outer(
            F.filter(
                F.lit(sorted(values)).cast("array<int>"),
                lambda value: value <= max_value,
            )
        )

    expanded = urls.withColumn(
        "depth", explode_up_to(host_depths, _host_depth())
    ).withColumn("length", explode_up_to(path_lengths, F.length("path")))
    suffix = F.expr("substring_index(host, '.', -depth)")
    return expanded.select(
        *_PAGE_COLUMNS,
        _hash_host_and_path(suffix, F.left("path", "length")).alias("digest")
    )


def _group_rules_by_prefix(rules: DataFrame, prefix: Column) -> DataFrame:
    """Group rules by hash prefix, as structs that sort by precedence."""
    name = F.concat("host", "path")
    rule = F.struct(
        F.length(name).alias("rule_length"),
        F.length("host").alias("host_length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        name.alias("rule"),
        "verdict",
        "digest",
    )
    hashed_rules = rules.withColumn(
        "digest", _hash_host_and_path(F.col("host"), F.col("path"))
    )
    return hashed_rules.groupBy(prefix.alias("prefix")).agg(
        F.collect_set(rule).alias("rules")
    )


def _hash_host_and_path(host: Column, path: Column) -> Column:
    # A URL's host and path never contain "#", so distinct pairs cannot concatenate to the same string.
    return F.unhex(F.sha2(F.concat(host, F.lit("#"), path), 256))


def _host_depth() -> Column:
    return F.size(F.split("host", r"\."))


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
