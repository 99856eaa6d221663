import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from duebook.llm import bloom_cascade, queries, url_filter
from duebook.llm.queries_sql import URL_VERDICTS
from tests.llm.texts import table

PAGES_SCHEMA = {"page_id": pa.int64(), "url": pa.string()}
RULES_SCHEMA = {"rule": pa.string(), "verdict": pa.string()}

# Synthetic URLs mapped to their expected host, path, rule, verdict and blocklist entry.
EXPECTED = {
    None: ("", "", None, "allow", None),
    "casino.net/no-scheme": ("", "", None, "allow", None),
    "http://a.org": ("a.org", "", None, "allow", None),
    "http://WWW.Éxample.ORG/ES/?u=http://b.com/de/": (
        "www.Éxample.org",
        "/ES/",
        "org/",
        "allow",
        None,
    ),
    "https://example.org/en/12#top": (
        "example.org",
        "/en/12",
        "example.org/en/1",
        "block",
        None,
    ),
    "https://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow", None),
    "http://com/de/": ("com", "/de/", "com/de/", "block", None),
    "http://spam.com/fr/1": ("spam.com", "/fr/1", "com/fr/", "allow", "spam.com"),
    "http://m.casino.net?x=/": ("m.casino.net", "", None, "block", "casino.net"),
    "http://ann@Casino.net.:8080/": (
        "ann@casino.net.:8080",
        "/",
        None,
        "block",
        "casino.net",
    ),
    "http://nocasino.net/bad": (
        "nocasino.net",
        "/bad",
        None,
        "block",
        "nocasino.net/bad",
    ),
    "http://nocasino.net/badge": ("nocasino.net", "/badge", None, "allow", None),
    f"x://{'a.' * 5000}casino.net": (
        f"{'a.' * 5000}casino.net",
        "",
        None,
        "block",
        "casino.net",
    ),
}


def test_cascade_eliminates_first_level_false_positives(spark):
    keys_df = spark.range(60_000).select("id", F.col("id").cast("string").alias("key"))
    universe_df = keys_df.filter("id < 50000").select("key")
    cascade = bloom_cascade.build_cascade(
        keys_df.filter("id % 25 = 0").select("key"), universe_df.union(universe_df)
    )
    known_keys_df = keys_df.filter("id < 50000 or id % 25 = 0")
    is_member = F.col("id") % 25 == 0
    assert len(cascade) >= 3
    assert (
        known_keys_df.filter(cascade[0].passes(F.col("key")) != is_member).count() > 100
    )
    assert known_keys_df.filter(
        bloom_cascade.is_listed(F.col("key"), cascade) != is_member
    ).isEmpty()
    assert 64 * sum(len(level.words) for level in cascade) < 16 * 2400


@pytest.mark.parametrize("max_cascade_keys", [1000, 0])
def test_rules_take_precedence_over_blocklist(spark, max_cascade_keys):
    keys = [
        "casino.net",
        "casino.net",
        "spam.com",
        "nocasino.net/bad",
        "unseen.io",
        "",
        None,
    ]
    blocklist_df = table(spark, {"key": pa.string()}, [(key,) for key in keys])
    pages_df = table(spark, PAGES_SCHEMA, list(enumerate(EXPECTED)))
    result_df = url_filter.judge(
        pages_df,
        blocklist_df,
        url_filter.build_rule_table(spark, queries.URL_RULES),
        max_cascade_keys,
    )
    assert [row[1:] for row in sorted(result_df.collect())] == list(EXPECTED.values())


@pytest.mark.parametrize("max_cascade_keys", [1000, 0])
def test_many_overlapping_rules_match_brute_force(spark, max_cascade_keys):
    rng = random.Random(1)

    def make_host_and_path(num_labels: int, path_length: int) -> tuple[str, str]:
        path = "/" + "".join(rng.choices("x/é ", k=path_length))
        return (
            ".".join(rng.choices(["a", "b", "ab", "ba", "c"], k=num_labels)),
            path[:path_length],
        )

    def find_longest_match(host: str, path: str) -> tuple:
        matches = [
            (domain + path_prefix, verdict)
            for (domain, path_prefix), verdict in rules
            if matches_rule(host, path, domain, path_prefix)
        ]
        return max(
            matches,
            key=lambda match: (len(match[0]), match[1], match[0]),
            default=(None, "allow"),
        )

    def matches_rule(host: str, path: str, domain: str, path_prefix: str) -> bool:
        return f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)

    rules = [
        (
            make_host_and_path(rng.randint(2, 3), rng.randint(0, 5)),
            rng.choice(["allow", "block"]),
        )
        for _ in range(400)
    ]
    url_parts = [
        make_host_and_path(rng.randint(1, 4), rng.randint(0, 7)) for _ in range(2000)
    ]
    invalid_rules = [(None, "block"), ("", "block"), ("a", None), ("b", "list")]
    result_df = url_filter.judge(
        table(
            spark,
            PAGES_SCHEMA,
            [
                (page_id, f"http://{host}{path}")
                for page_id, (host, path) in enumerate(url_parts)
            ],
        ),
        table(spark, {"key": pa.string()}, []),
        table(
            spark,
            RULES_SCHEMA,
            [("".join(rule), verdict) for rule, verdict in rules] + invalid_rules,
        ),
        max_cascade_keys,
    )
    assert [(row.rule, row.verdict) for row in sorted(result_df.collect())] == [
        find_longest_match(*parts) for parts in url_parts
    ]


def test_empty_rules_and_blocklist_allow_all_rows(spark):
    pages_df = table(spark, PAGES_SCHEMA, [(None, "http://casino.net/")] * 2)
    result_df = url_filter.judge(
        pages_df,
        table(spark, {"key": pa.string()}, []),
        url_filter.build_rule_table(spark, {}),
    )
    assert result_df.collect() == [(None, "casino.net", "/", None, "allow", None)] * 2


def test_sample_pages_match_sql_without_joins_or_python_udfs(
    spark, large_book, tmp_path
):
    urls = [*pq.read_table(f"{large_book}/pages.parquet")["url"].to_pylist(), *EXPECTED]
    pages = pa.table([list(range(len(urls))), urls], schema=pa.schema(PAGES_SCHEMA))
    pq.write_table(pages, tmp_path / "pages.parquet")
    result_df = queries.url_verdicts(spark, str(tmp_path))
    assert not re.search(
        "Join|Exchange|Python|Arrow",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    with duckdb.connect() as connection:
        assert sorted(result_df.collect()) == sorted(
            connection.register("pages", pages).sql(URL_VERDICTS).fetchall()
        )
