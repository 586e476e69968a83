import random

import pytest

from mentionmill.llm import queries
from mentionmill.llm.url_filter import apply_url_rules
from tests.llm.corpora import assert_matches_sql
from tests.support import assert_same_rows, rows


def run_url_filter(spark, pages, rules, **kwargs):
    schema_with_name_collisions = "page_id bigint, url string, host string, page string"
    pages_df = spark.createDataFrame(
        [(*page, "", "") for page in pages], schema_with_name_collisions
    )
    return rows(
        apply_url_rules(
            pages_df,
            spark.createDataFrame(rules, "verdict string, host string, path string"),
            **kwargs,
        )
    )


def test_url_verdicts_match_sql_on_sample(spark, medium_export):
    assert_matches_sql(
        queries.url_verdicts(spark, medium_export),
        medium_export,
        "pages",
        queries.URL_VERDICTS_SQL,
    )


def test_edge_case_urls(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://example.com?next=http://example.net/es/": (
            "example.com",
            "",
            None,
            "allow",
        ),
        "HTTP://A.Example.COM/en/x#/fr/": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://É.www.example.com/en/\n": (
            "É.www.example.com",
            "/en/\n",
            "www.example.com/en/",
            "allow",
        ),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "://net/fr/": ("net", "/fr/", "net/fr/", "block"),
        f"x://{'a.' * 9000}net/es/{'b/' * 9000}": (
            f"{'a.' * 9000}net",
            f"/es/{'b/' * 9000}",
            "net/es/",
            "block",
        ),
    }
    pages = [(page_id, url) for url in cases for page_id in (None, 1, 1)]
    assert_same_rows(
        run_url_filter(spark, pages, queries.URL_RULES),
        [(page_id, *cases[url]) for page_id, url in pages],
    )


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_many_rules_with_colliding_prefixes_and_no_broadcast(
    spark, without_broadcasts, prefix_bytes
):
    rng = random.Random(12)

    def generate_address():
        path = "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))
        return ".".join(rng.choices("abc", k=rng.randint(1, 4))), rng.choice(
            [path] * 9 + [""]
        )

    rules = [(rng.choice(["allow", "block"]), *generate_address()) for _ in range(300)]
    addresses = [generate_address() for _ in range(600)]
    expected = []
    for page_id, (host, path) in enumerate(addresses):
        matching_rules = [
            (v, h, p)
            for v, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        *_, verdict, rule = max(
            ((len(h + p), len(h), v, h + p) for v, h, p in matching_rules),
            default=("block", None),
        )
        expected.append((page_id, host, path, rule, verdict))
    pages = [
        (page_id, f"https://{host}{path}")
        for page_id, (host, path) in enumerate(addresses)
    ]
    invalid_rules = [(None, "a", "/"), ("block", None, "/"), ("block", "a.", "b")]
    assert_same_rows(
        run_url_filter(
            spark,
            pages,
            rules + invalid_rules,
            default="block",
            prefix_bytes=prefix_bytes,
        ),
        expected,
    )


def test_no_pages_or_no_rules(spark):
    assert run_url_filter(spark, [], queries.URL_RULES) == []
    assert run_url_filter(spark, [(1, "http://a/b")], []) == [
        (1, "a", "/b", None, "allow")
    ]
