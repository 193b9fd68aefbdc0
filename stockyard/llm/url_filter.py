"""Allow or block URLs based on host and path rules, using only built-in Spark functions.

As in Safe Browsing lookups, each URL is expanded into its host-suffix/path-prefix expressions, so any number of
rules can be evaluated with equi-joins instead of pattern matching.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.functions.columns import ColumnOrName, nested_literal
from stockyard.operators.joins import join_lookup

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_PREFIX_BYTES = 4


class UrlRule(NamedTuple):
    action: str
    host: str
    path: str = ""


def create_rules_df(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Convert a short list of rules into the DataFrame that `evaluate_url_rules` expects."""
    rules_array = nested_literal(
        [rule._asdict() for rule in rules],
        "array<struct<action string, host string, path string>>",
    )
    return spark.range(1, numPartitions=1).select(F.inline(rules_array))


def evaluate_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    prefix_bytes: int = _PREFIX_BYTES,
) -> DataFrame:
    """Add the `host` and `path` parsed from each page's `url`, the best matching `rule`, if any, and the `verdict`.

    The host follows the first `://` and is ASCII-lowercased; the path excludes the query and fragment. Nothing else
    is normalized, so a port is part of the host. A URL that is null or lacks `://` has an empty host and path and
    gets the `default` verdict, as does any URL that matches no rule. Duplicate rows get the same verdict.

    A rule (`action`, `host`, `path`) matches URLs on its host or any subdomain whose path starts with the rule's path.
    Precedence is longest rule, then longest host, then `block` over `allow`. A null path is treated as empty and
    matches every path. Rules with no host or an unknown action are ignored.

    Expressions are prefiltered with a semi-join on the first `prefix_bytes` of the rule digests, which stay small
    enough to broadcast even when the full rules do not. Only the remaining candidates are joined on the full digest.
    """
    rules = rules.select(
        "action",
        _ascii_lower("host").alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    rules = rules.filter("host != '' AND action IN ('allow', 'block')").withColumn(
        "rule", F.concat("host", "path")
    )
    rule_digests = _with_digests(rules, "rule", prefix_bytes).select(
        "prefix",
        "digest",
        F.struct(F.length("rule"), F.length("host"), "action", "rule").alias(
            "precedence"
        ),
    )

    url = F.coalesce("url", F.lit(""))
    parsed = pages.drop("host", "path", "rule", "verdict").select(
        F.struct("*").alias("page"),
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    expressions = _with_digests(
        _expand_url_candidates(parsed.select("host", "path"), rules),
        "expression",
        prefix_bytes,
    )
    matches = expressions.join(
        rule_digests.select("prefix"), "prefix", "left_semi"
    ).join(rule_digests, "digest")
    best_matches = matches.groupBy("host", "path").agg(
        F.max("precedence").alias("winner")
    )
    verdict = F.coalesce("winner.action", F.lit(default)).alias("verdict")
    joined = join_lookup(parsed, best_matches, ["host", "path"], "left")
    return joined.select("page.*", "host", "path", "winner.rule", verdict)


def _ascii_lower(text: ColumnOrName) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _with_digests(df: DataFrame, column_name: str, prefix_bytes: int) -> DataFrame:
    hashed = df.withColumn("digest", F.unhex(F.sha2(column_name, 256)))
    return hashed.withColumn("prefix", F.substring("digest", 1, prefix_bytes))


def _expand_url_candidates(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Expand URLs into host-suffix/path-prefix pairs, using only the label counts and path lengths in `rules`.

    This bounds the fan-out of an adversarial URL. The collected lists are no longer than the longest rule.
    """
    is_directory = F.col("path").endswith("/")
    rule_lengths = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))),
        F.collect_set(F.when(is_directory, F.length("path"))),
        F.collect_set(F.when(~is_directory, F.length("path"))),
    )
    label_counts, directory_lengths, other_lengths = (
        nested_literal(sorted(values), "array<int>") for values in rule_lengths.first()
    )

    host, path = F.col("host"), F.col("path")
    suffixes = F.transform(
        label_counts, lambda n: F.call_function("substring_index", host, F.lit("."), -n)
    )
    prefix_lengths = F.concat(
        F.filter(directory_lengths, lambda n: F.substring(path, n, 1) == "/"),
        other_lengths,
    )
    prefixes = F.array_distinct(F.transform(prefix_lengths, lambda n: F.left(path, n)))
    expanded = urls.withColumn(
        "suffix", F.explode(F.array_distinct(suffixes))
    ).withColumn("start", F.explode(prefixes))
    return expanded.select(
        "host", "path", F.concat("suffix", "start").alias("expression")
    )
