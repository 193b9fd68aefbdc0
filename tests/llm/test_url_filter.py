"""All URLs in these tests are synthetic."""

import random

from pyspark.sql import functions as F

from stockyard.llm import queries, queries_sql
from stockyard.llm.url_filter import UrlRule, evaluate_url_rules, create_rules_df
from tests.llm.corpus import assert_matches_sql, assert_no_python_udfs
from tests.support import make_df, rows

PAGES_SCHEMA = "page_id bigint, url string"


def test_longest_matching_rule_takes_precedence(spark):
    deep_host = "a." * 20_000 + "net"
    deep_path = "/es" * 20_000
    expected = {
        "https://WWW.Example.com/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?x=/en/": ("example.com", "", None, "review"),
        "x://É.net/fr/?to=http://example.com/en/": (
            "É.net",
            "/fr/",
            "net/fr/",
            "block",
        ),
        f"http://{deep_host}{deep_path}": (deep_host, deep_path, "net/es/", "block"),
        "example.com/en/": ("", "", None, "review"),
        "": ("", "", None, "review"),
        None: ("", "", None, "review"),
    }
    pages_df = make_df(spark, PAGES_SCHEMA, [(None, url) for url in expected] * 2)
    pages_df = pages_df.withColumns(
        {name: F.lit(name) for name in ("host", "page", "digest", "winner")}
    )
    result_df = evaluate_url_rules(
        pages_df, create_rules_df(spark, queries.URL_RULES), default="review"
    )
    assert_no_python_udfs(result_df)
    actual = result_df.collect()
    assert len(actual) == 2 * len(expected) and {
        (row.page, row.winner) for row in actual
    } == {("page", "winner")}
    assert all(
        (row.host, row.path, row.rule, row.verdict) == expected[row.url]
        for row in actual
    )


def test_matches_brute_force_with_hash_prefix_collisions(spark, spread_out):
    rng = random.Random(9)

    def random_host_and_path(max_length: int) -> tuple[str, str]:
        host = ".".join(rng.choices("abc", k=rng.randint(1, max_length)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(max_length)))

    rules = [
        UrlRule(rng.choice(["allow", "block"]), *random_host_and_path(3))
        for _ in range(90)
    ]
    urls = [random_host_and_path(5) for _ in range(300)]
    expected = []
    for page_id, (host, path) in enumerate(urls):
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        best = max(
            matches,
            key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.action),
            default=None,
        )
        expected.append(
            (page_id, best and best.host + best.path, best.action if best else "allow")
        )
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(urls)
        ],
    )
    assert (
        rows(
            evaluate_url_rules(pages_df, create_rules_df(spark, rules), prefix_bytes=1),
            "page_id",
            "rule",
            "verdict",
        )
        == expected
    )


def test_handles_null_rule_fields_and_empty_inputs(spark):
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(1, "http://a.org"), (2, "http://b.org/"), (3, None)]
    )
    rules_df = create_rules_df(
        spark,
        [
            UrlRule("block", "A.org", None),
            UrlRule("block", None),
            UrlRule(None, "b.org"),
        ],
    )
    assert rows(evaluate_url_rules(pages_df, rules_df), "page_id", "rule") == [
        (1, "a.org"),
        (2, None),
        (3, None),
    ]
    assert (
        rows(evaluate_url_rules(pages_df, create_rules_df(spark, [])), "verdict")
        == [("allow",)] * 3
    )
    assert (
        evaluate_url_rules(make_df(spark, PAGES_SCHEMA, []), rules_df).collect() == []
    )


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, data_dir), data_dir, queries_sql.URL_VERDICTS
    )
