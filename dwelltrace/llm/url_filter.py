"""URL allowlists and blocklists, matched by equi-joins on hashed expressions.

A URL is expanded into *expressions*: each host suffix concatenated with each path prefix, limited
to the host depths and path lengths found in the rules. Expressions are prefiltered by a join on a
short hash prefix, which keeps even very long lists compact. The few remaining candidates are then
verified against the full SHA-256 digest.
"""

from __future__ import annotations

import operator
import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwelltrace.functions.arrays import bind, prefix_scan
from dwelltrace.llm.columns import null_to_empty, pack_columns, unpack_columns
from dwelltrace.plans.skew import Lookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for `apply_url_rules` from a short list of (verdict, host, path)."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(0, 1, 1, 1).select(F.inline(typed_rows))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = 4,
    canonical: bool = False,
) -> DataFrame:
    """Add each `url`'s `host` and `path`, its best matching `rule`, and the `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased; the path
    continues up to `?` or `#`. A rule matches its host and all subdomains when its path is a prefix
    of the URL's path. The longest rule wins; ties go to a block rule, then to the longer host.

    A null or empty URL, or one without `://`, has an empty host and path. If no rule matches, the
    rule is null and the verdict is `default`. URLs are never truncated. Duplicate rows are
    preserved, duplicate rules have no effect, and empty input yields no rows. All input columns
    pass through unless an output column of the same name replaces them.

    Args:
        pages: DataFrame with a `url` column.
        rules: DataFrame of any size with `verdict` (allow or block), `host` and `path`. A null path
            is treated as empty. Rules with no host, an unknown verdict or a non-empty path not
            starting with `/` are ignored.
        default: The verdict when no rule matches.
        prefix_bytes: Hash prefix length in bytes, from 1 to 7. It does not affect the result.
        canonical: Whether to canonicalize URLs so that alternate spellings cannot bypass a rule.
            User info, port and redundant dots are stripped from the host. The path is
            percent-decoded if it is valid UTF-8, and its `.`, `..` and empty segments are resolved.
    """
    rule_lookup = Lookup(
        _hash_rules(rules),
        "digest",
        depths=F.collect_set(F.size(F.split("host", r"\."))),
        lengths=F.collect_set(F.length("path")),
    )
    prefix = F.conv(F.substring("digest", 1, 2 * prefix_bytes), 16, 10).cast("long")
    prefix_lookup = Lookup(
        rule_lookup.rows.select(prefix.alias("prefix")).distinct(), "prefix"
    )

    host, path = (
        F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    if canonical:
        host, path = _normalize_host(host), F.when(
            host != "", _normalize_path(path)
        ).otherwise(path)
    rows = pack_columns(pages, host=_lower_ascii(host), path=path)
    expressions = _hash_url_expressions(rows, **rule_lookup.totals).withColumn(
        "prefix", prefix
    )
    candidates = prefix_lookup.attach(expressions, "left_semi")
    matches = rule_lookup.select(
        "rule", "verdict", F.length("host").alias("reach")
    ).attach(candidates)

    is_block = F.col("verdict") == BLOCK
    precedence = F.struct(F.length("rule"), is_block, "reach", "rule", "verdict")
    best_matches = (
        matches.groupBy("host", "path")
        .agg(F.max(precedence).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    with_verdicts = Lookup(best_matches, "host", "path").attach(rows, "left")
    return unpack_columns(
        with_verdicts.fillna({"verdict": default}), "host", "path", "rule", "verdict"
    )


def _lower_ascii(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_host(host: Column) -> Column:
    without_port = F.regexp_replace(F.substring_index(host, "@", -1), r":\d*\z", "")
    return F.array_join(F.array_remove(F.split(without_port, r"\."), ""), ".")


def _normalize_path(path: Column) -> Column:
    """Resolve the path as a server would, keeping each segment unless a later `..` removes it."""
    decoded = F.coalesce(
        F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path
    )

    def resolve_parent_segments(segments: Column) -> Column:
        deltas = F.transform(
            segments, lambda segment: F.when(segment == "..", 1).otherwise(-1)
        )
        heights = F.transform(
            prefix_scan(deltas, operator.add), lambda total: total + F.size(segments)
        )

        def is_suffix_max(values: Column) -> Column:
            return F.zip_with(
                values,
                F.reverse(prefix_scan(F.reverse(values), F.greatest)),
                operator.eq,
            )

        remaining = F.zip_with(
            segments, bind(heights, is_suffix_max), lambda s, keep: F.when(keep, s)
        )
        return F.concat_ws("/", F.lit(""), F.array_remove(remaining, ".."))

    segments = F.filter(F.split(decoded, "/"), lambda segment: ~segment.isin("", "."))
    is_directory = F.substring_index(decoded, "/", -1).isin("", ".", "..")
    return F.concat(
        bind(segments, resolve_parent_segments), F.when(is_directory, "/").otherwise("")
    )


def _hash_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate and hash the valid rules. If a rule is listed with both verdicts, block wins."""
    return (
        rules.select(
            "verdict",
            _lower_ascii("host").alias("host"),
            null_to_empty("path").alias("path"),
        )
        .where(F.col("verdict").isin(ALLOW, BLOCK))
        .where(F.col("host").rlike(r"\A[^/]+\z") & F.col("path").rlike(r"\A(/|\z)"))
        .groupBy("host", "path")
        .agg(
            F.when(F.bool_or(F.col("verdict") == BLOCK), BLOCK)
            .otherwise(ALLOW)
            .alias("verdict")
        )
        .withColumn("rule", F.concat("host", "path"))
        .withColumn("digest", F.sha2("rule", 256))
    )


def _hash_url_expressions(
    rows: DataFrame, depths: list[int], lengths: list[int]
) -> DataFrame:
    """Hash each host suffix of `depths` labels with each path prefix of `lengths` characters."""

    def transform_distinct(sizes: list[int], func) -> Column:
        return F.array_distinct(
            F.transform(F.lit(sorted(sizes)).cast("array<int>"), func)
        )

    dot = F.lit(".")
    suffixes = transform_distinct(
        depths, lambda n: F.call_function("substring_index", F.col("host"), dot, -n)
    )
    digests = transform_distinct(
        lengths, lambda n: F.sha2(F.concat("suffix", F.left("path", n)), 256)
    )
    return rows.select("host", "path", F.explode(suffixes).alias("suffix")).select(
        "host", "path", F.explode(digests).alias("digest")
    )
