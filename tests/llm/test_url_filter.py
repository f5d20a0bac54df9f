"""Tests for URL rules and link graph scoring. All hosts are synthetic."""

import random
import re

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import documents, read_table_rows
from tunemart.llm.queries import URL_RULES, url_verdicts
from tunemart.llm.url_filter import RULE_SCHEMA, compute_host_scores, classify_pages

PAGES_SCHEMA = "page_id bigint, url string, html string"


def compute_expected_verdict(page_id, url):
    host, path = (
        match.groups()
        if (match := re.search("://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + path_prefix), domain + path_prefix, verdict)
        for verdict, domain, path_prefix in URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return page_id, host, path, *max(matching_rules, default=(0, None, None))[1:]


def collect_rule_verdicts(verdicts_df):
    return collect_sorted_rows(
        verdicts_df.selectExpr(
            "page_id", "host", "path", "rule", "nvl2(rule, verdict, NULL)"
        )
    )


def test_url_verdicts_match_reference_implementation(spark, corpus_dir):
    expected = [
        compute_expected_verdict(*page)
        for page in read_table_rows(corpus_dir, "pages", "page_id", "url")
    ]
    assert_same_rows(collect_rule_verdicts(url_verdicts(spark, corpus_dir)), expected)


def test_classify_pages_handles_edge_case_urls_and_empty_inputs(spark):
    urls = [
        None,
        "",
        "example.com/en/",
        "http://",
        "http://a.com",
        "HTTP://WWW.Example.COM/en/x?y=/#z",
        "x://com/",
    ]
    urls += [
        "http://notexample.com/en/",
        "http://a.example.com/EN/",
        "http://É.net/es/?u=b://c",
        "http://a.com:80/",
    ]
    pages = [*enumerate(urls), (None, urls[5]), (None, urls[5])]
    pages_df = documents(spark, [(*page, None) for page in pages], PAGES_SCHEMA)
    rules_df = spark.createDataFrame(URL_RULES, RULE_SCHEMA)
    assert_same_rows(
        collect_rule_verdicts(classify_pages(pages_df, rules_df)),
        [compute_expected_verdict(*page) for page in pages],
    )
    assert {
        row.verdict for row in classify_pages(pages_df, rules_df.limit(0)).collect()
    } == {"allow"}
    assert classify_pages(pages_df.limit(0), rules_df).collect() == []


def test_hosts_linking_to_blocked_hosts_are_blocked_unless_trusted(spark):
    links = {"farm": ["SPAM"], "feeder": ["farm"], "news": ["watch"], "watch": ["scam"]}
    links |= {"spam": [], "scam": [], "lone": []}
    pages = [
        (
            page_id,
            f"http://{host}.test/",
            "".join(
                f'<a id="x" href="//{target}.test/a">'
                for target in [*targets, host] * 2
            ),
        )
        for page_id, (host, targets) in enumerate(links.items())
    ]
    rules = [
        ("block", "spam.test", "/"),
        ("block", "scam.test", None),
        ("allow", "news.test", "/"),
    ]
    verdicts_df = classify_pages(
        documents(spark, pages, PAGES_SCHEMA), spark.createDataFrame(rules, RULE_SCHEMA)
    )
    assert collect_sorted_rows(
        verdicts_df.filter("rule IS NULL"), "host", "verdict", "trust", "distrust"
    ) == [
        ("farm.test", "block", 0, 0.85),
        ("feeder.test", "block", 0, 0.7225),
        ("lone.test", "allow", 0, 0),
        ("watch.test", "allow", 0.85, 0.85),
    ]


def test_isolated_allowed_hosts_do_not_affect_verdicts(spark):
    links = {f"spam{i}.bad": [] for i in range(10)}
    links |= {"chain0.test": list(links)} | {
        f"chain{i + 1}.test": [f"chain{i}.test"] for i in range(20)
    }
    links |= {f"lone{i}.good": [] for i in range(40_000)}
    pages = [
        (
            page_id,
            f"http://{host}/",
            "".join(f'<a href="//{target}/">' for target in targets),
        )
        for page_id, (host, targets) in enumerate(links.items())
    ]
    rules_df = spark.createDataFrame(
        [("block", "bad", "/"), ("allow", "good", "/")], RULE_SCHEMA
    )
    chain_rows = sorted(
        classify_pages(documents(spark, pages, PAGES_SCHEMA), rules_df)
        .filter("rule IS NULL")
        .collect()
    )
    assert [row.verdict for row in chain_rows].count("block") == 18
    assert [row.distrust for row in chain_rows] == pytest.approx(
        [10 * 0.85**hops for hops in range(1, 22)], abs=1e-3
    )


def test_convergence_accounts_for_many_small_updates_to_one_host(spark):
    edges = [(f"chain{i}", f"chain{i + 1}") for i in range(9)]
    edges += [
        edge
        for i in range(2000)
        for edge in (("chain9", f"fan{i}"), (f"fan{i}", "sink"))
    ]
    seeds_df = spark.createDataFrame(
        [("allow", "chain0", 1.0), ("allow", "lone", 1e6)], ["verdict", "host", "score"]
    )
    scores_df = compute_host_scores(
        spark.createDataFrame(edges, "host string, target string"), seeds_df
    )
    assert collect_sorted_rows(scores_df.filter("host = 'sink'"), "trust") == [
        (pytest.approx(0.85**11, abs=1e-3),)
    ]


def test_host_scores_match_exact_solution_on_cyclic_graph(spark):
    rng, num_hosts = random.Random(7), 12
    edges = {tuple(rng.sample(range(num_hosts), 2)) for _ in range(30)}
    links_df = spark.createDataFrame(
        [tuple(map(str, edge)) for edge in edges], "host string, target string"
    )
    seeds_df = spark.createDataFrame(
        [("allow", "0", 1.0), ("block", "1", 1.0)], ["verdict", "host", "score"]
    )
    scores = {
        int(row.host): row
        for row in compute_host_scores(links_df, seeds_df, damping=0.5).collect()
    }
    adjacency = np.array(
        [[(src, dst) in edges for dst in range(num_hosts)] for src in range(num_hosts)]
    )
    for seed_host, (column, matrix) in enumerate(
        [("trust", adjacency), ("distrust", adjacency.T)]
    ):
        transition = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(num_hosts) - 0.5 * transition.T, np.eye(num_hosts)[seed_host]
        )
        assert [
            scores[host][column] if host in scores else 0 for host in range(num_hosts)
        ] == pytest.approx(expected, abs=1e-3)
