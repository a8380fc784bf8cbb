"""Tests for URL rules, and for host reputation against PageRank solved as a linear system. All hosts are fictional."""

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col, when

from churnledger.llm.queries import URL_RULES, url_verdicts
from churnledger.llm.queries_sql import RULE_VERDICTS_SQL
from churnledger.llm.url_filter import (
    PropagationConfig,
    compute_host_reputation,
    classify_urls,
)
from churnledger.runtime import create_small_dataframe
from tests.llm.support import LONG_TEXT, with_conflicting_columns
from tests.support import LARGE_TABLE_CONF, assert_rows_equal, settings


def apply_url_rules(spark, pages, rules=URL_RULES):
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, pages, "page_id long, url string, html string")
    )
    return classify_urls(
        pages_df,
        create_small_dataframe(
            spark, rules, "host string, path string, verdict string"
        ),
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.COM/en/x?y=/z#w": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "https://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=http://a.net/es/": ("example.com", "", None, "allow"),
        "x://É.net/es/\n1": ("É.net", "/es/\n1", "net/es/", "block"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "http://tie.org/": ("tie.org", "/", "tie.org/", "block"),
        "a.net/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [
        *URL_RULES,
        ("tie.org", "/", "allow"),
        ("tie.org", "/", "block"),
        (None, "/", "block"),
        ("net", "/", None),
    ]
    result_df = apply_url_rules(spark, [(None, url, None) for url in cases] * 2, rules)
    assert_rows_equal(
        result_df.select("host", "path", "rule", "verdict"), [*cases.values()] * 2
    )


@pytest.mark.parametrize("n_unrelated", [0, 5000])
def test_falls_back_to_host_reputation_when_no_rule_matches(spark, n_unrelated):
    links = {
        "library.com": ["vouched.org"],
        "vouched.org": ["casino.org"],
        "promoter.org": ["casino.org"],
        "feeder.org": ["PROMOTER.org"],
        "casino.org": ["victim.org"],
        "victim.org": [],
        "loner.org": ["loner.org"],
    }
    pages = [
        (
            0,
            f"http://{host}/",
            LONG_TEXT
            + "".join(
                f'<A class="x" href="https://{target}/a">a</A>' for target in targets
            ),
        )
        for host, targets in links.items()
    ]
    pages += [(1, f"http://unrelated-{i}.com/", "") for i in range(n_unrelated)]
    blocked_df = (
        apply_url_rules(spark, pages).filter("verdict = 'block'").select("host")
    )
    assert_rows_equal(blocked_df, [("casino.org",), ("promoter.org",), ("feeder.org",)])


def test_hosts_linking_to_blocked_seeds_are_blocked_despite_diluted_distrust(spark):
    edges = [(f"promoter-{i}", seed) for i in range(40) for seed in "ab"]
    links_df = create_small_dataframe(
        spark, [*edges, ("passer-by", "a")], "source string, target string"
    )
    seeds_df = create_small_dataframe(
        spark, [(seed, "block") for seed in "ab"], "host string, verdict string"
    )
    assert_rows_equal(
        compute_host_reputation(links_df, seeds_df)
        .filter("verdict = 'allow'")
        .select("host"),
        [("passer-by",)],
    )


def test_small_distrust_contributions_accumulate_at_hub(spark):
    relays_df = spark.range(30_000).selectExpr("concat('relay-', id) AS relay")
    links_df = relays_df.selectExpr(
        "stack(2, relay, 'seed', 'hub', relay) AS (source, target)"
    )
    ranks_df = compute_host_reputation(
        links_df,
        create_small_dataframe(
            spark, [("seed", "block")], "host string, verdict string"
        ),
    )
    assert_rows_equal(
        ranks_df.filter("verdict = 'block'").select("host", "distrust"),
        [("seed", 0.15), ("hub", 0.15 * 0.85**2)],
    )


def test_host_reputation_matches_exact_pagerank(spark):
    edges = np.random.default_rng(0).integers(0, 30, (90, 2))
    edges[:30, 1] = 3
    adjacency = np.zeros((30, 30))
    adjacency[edges[:, 0], edges[:, 1]] = edges[:, 0] != edges[:, 1]

    def solve_pagerank(matrix, seeds):
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        return 0.6 * np.linalg.solve(
            np.eye(30) - 0.4 * transition_matrix.T, np.isin(np.arange(30), seeds)
        )

    links_df = create_small_dataframe(
        spark,
        [*edges.astype(str).tolist(), (None, "1")],
        "source string, target string",
    )
    seeds = [
        ("0", "allow"),
        ("1", "allow"),
        ("3", "allow"),
        ("3", "block"),
        (None, "block"),
        ("4", None),
    ]
    with settings(spark, LARGE_TABLE_CONF):
        ranks_df = compute_host_reputation(
            links_df,
            create_small_dataframe(spark, seeds, "host string, verdict string"),
            PropagationConfig(0.4, 1e-3),
        )
        actual = np.zeros((30, 2))
        for row in ranks_df.collect():
            actual[int(row.host)] = row.trust, row.distrust
    assert actual == pytest.approx(
        np.column_stack(
            [solve_pagerank(adjacency, [0, 1]), solve_pagerank(adjacency.T, [3])]
        ),
        abs=5e-4,
    )


def test_handles_empty_pages_and_rules(spark):
    assert apply_url_rules(spark, []).collect() == []
    assert_rows_equal(
        apply_url_rules(spark, [(1, "http://a.org/", "")], rules=[]),
        [(1, "a.org", "/", None, "allow", 0.0, 0.0)],
    )


def test_rule_verdicts_match_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW pages AS FROM '{sample_dir}/pages.parquet'")
    rule_verdict = when(col("rule").isNotNull(), col("verdict"))
    result_df = url_verdicts(spark, sample_dir).select(
        "page_id", "host", "path", "rule", rule_verdict
    )
    assert_rows_equal(result_df, connection.sql(RULE_VERDICTS_SQL).fetchall())
