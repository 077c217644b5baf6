"""Tests that hash-based URL rule matching agrees with a brute-force scan of all rules."""

from __future__ import annotations

import itertools
import posixpath
import random
import re

import pytest

from dwelltrace.llm.url_filter import apply_url_rules, create_rules_df
from tests.llm.support import create_df, with_conflicting_columns
from tests.support import rows_of

_RULES_SCHEMA = "verdict string, host string, path string"
_EDGE_CASE_URLS = [
    None,
    "",
    "a.b/x",
    "://",
    "x://A.B",
    "x://a.b?/x",
    "x://a.b#/x",
    "x://É.b/X\n/x?y",
]
_EDGE_CASE_URLS += [
    "x://a.b:80/x",
    "x://a.b./x",
    "?u=x://a.b/x://b/y",
    "x://" + "a." * 50_000 + "b/xy",
]


def _brute_force_match(url: str | None, rules: list[tuple]) -> tuple:
    host, path = re.search(r"://([^/?#]*)([^?#]*)|\Z", url or "").groups("")
    host = host.encode().lower().decode()
    matches = [
        (
            len(rule_host + rule_path),
            verdict == "block",
            len(rule_host),
            rule_host + rule_path,
            verdict,
        )
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return host, path, *max(matches, default=(None, "block"))[-2:]


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_verdicts_match_brute_force_despite_prefix_collisions(
    spark, as_if_huge, prefix_bytes
):
    rng = random.Random(4)
    hosts = [
        ".".join(h)
        for n in (1, 2, 3)
        for h in itertools.product(["a", "b", "ab"], repeat=n)
    ]
    paths = [
        "",
        *(
            "/" + "".join(p)
            for n in range(4)
            for p in itertools.product("xy/", repeat=n)
        ),
    ]
    rules = [
        (rng.choice(["allow", "block"]), rng.choice(hosts), rng.choice(paths))
        for _ in range(300)
    ]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(paths)}?q" for _ in range(400)]
    urls += ["http://a.b/x"] * 200 + _EDGE_CASE_URLS

    pages = create_df(spark, enumerate(urls), "page_id long, url string")
    result = apply_url_rules(
        pages, create_df(spark, rules, _RULES_SCHEMA), "block", prefix_bytes
    )
    assert rows_of(result) == [
        (i, url, *_brute_force_match(url, rules)) for i, url in enumerate(urls)
    ]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    pages = create_df(spark, [(None, "x://m.a.b/c")] * 2, "page_id long, url string")
    result = apply_url_rules(
        with_conflicting_columns(pages), create_rules_df(spark, [("block", "A.B", "/")])
    )
    assert (
        rows_of(result, "page_id", "row", "rule", "verdict")
        == [(None, "mine", "a.b/", "block")] * 2
    )


def test_invalid_rules_never_match(spark):
    invalid_rules = [
        ("block", None, "/"),
        ("block", "", ""),
        (None, "a.bc", ""),
        ("block", "a.b", "c"),
    ]
    pages = create_df(spark, [("x://a.bc",), (None,)], "url string")
    result = apply_url_rules(pages, create_df(spark, invalid_rules, _RULES_SCHEMA))
    assert rows_of(result, "rule", "verdict") == [(None, "allow")] * 2


def test_canonicalization_blocks_obfuscated_urls(spark):
    obfuscated_urls = [
        "x://me@A.b:80/x/y",
        "x://.m..a.b./x/",
        "x://a.b/%78/",
        "x://a.b/ok/%2e%2E//./x/.",
    ]
    allowed_urls = [
        None,
        "",
        "x://a.b@c/x/",
        "x://a.b/x/../y",
        "x://a.b/%zz+",
        "x://a.b",
        "x://a.b/x",
    ]
    pages = create_df(
        spark, enumerate(obfuscated_urls + allowed_urls), "page_id long, url string"
    )
    result = apply_url_rules(
        pages, create_rules_df(spark, [("block", "a.b", "/x/")]), canonical=True
    )
    verdicts = [verdict for _, verdict in rows_of(result, "page_id", "verdict")]
    assert verdicts == ["block"] * len(obfuscated_urls) + ["allow"] * len(allowed_urls)


def test_canonical_paths_match_posix_normpath(spark):
    rng = random.Random(7)
    paths = [
        "/".join(rng.choices(["a", "b+", "", ".", "..", "..."], k=n % 12))
        for n in range(300)
    ]
    paths = [f"/r/{path}/end" for path in [*paths, "a/" * 20_000 + "../" * 19_999]]
    pages = create_df(
        spark, enumerate(f"x://h{path}" for path in paths), "page_id long, url string"
    )
    result = apply_url_rules(pages, create_df(spark, [], _RULES_SCHEMA), canonical=True)
    assert rows_of(result, "page_id", "path") == list(
        enumerate(map(posixpath.normpath, paths))
    )
