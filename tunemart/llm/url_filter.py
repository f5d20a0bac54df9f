"""Classify pages by URL using allow/block rules, falling back to the link graph when no rule matches.

Trust is a personalised PageRank over the host link graph, seeded by hosts with allowed pages. Distrust
is the same over the reversed graph, seeded by hosts with blocked pages, so it propagates to the hosts
that link to them (Gyöngyi et al., "Combating Web Spam with TrustRank", 2004; Krishnan and Raj, 2006).
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    inline,
    length,
    lit,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    substring_index,
    when,
)

from tunemart.llm.expressions import ascii_lower, null_to_empty
from tunemart.operators.joins import lookup_join, size_aware_lookup_join
from tunemart.storage.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_and_release,
)

RULE_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_LINKED_HOST = r"""(?i)<a\b[^<>]*?\shref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
_CONVERGENCE_CHECK_INTERVAL = 5


def classify_pages(
    pages: DataFrame,
    rules: DataFrame,
    margin: float = 0.5,
    damping: float = 0.85,
    tolerance: float = 0.001,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and its host's ``trust`` and ``distrust``.

    Pages have ``page_id``, ``url`` and ``html`` columns. A rule assigns a ``verdict`` (allow or block) to a
    ``host``, including its subdomains, and a ``path`` prefix. The longest matching rule applies, and block
    wins ties. If no rule matches, a page is blocked when its host's distrust exceeds its trust by more
    than ``margin``. Each score is seeded with the fraction of the host's pages that have the corresponding
    verdict, so a fully allowed or blocked host has a seed score of 1.

    A URL that is null or lacks ``://`` yields an empty host and path, and no links. Null HTML also yields no
    links. Duplicate rows are preserved, but links between hosts are deduplicated. Other columns are ignored.
    """
    pages_with_rules = materialize(_with_rules(pages, rules))
    scores = compute_host_scores(
        extract_host_links(pages),
        _build_seed_scores(pages_with_rules),
        damping,
        tolerance,
    )
    fallback_verdict = when(col("distrust") - col("trust") > margin, "block").otherwise(
        "allow"
    )
    return (
        size_aware_lookup_join(pages_with_rules, materialize(scores), ["host"])
        .fillna(0.0, ["trust", "distrust"])
        .withColumn("verdict", coalesce("verdict", fallback_verdict))
        .select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct (``host``, ``target``) links between hosts, excluding self-links."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST)))
    links = pages.select(
        _extract_host().alias("host"), explode(targets).alias("target")
    )
    links = links.withColumn("target", ascii_lower("target"))
    return links.filter((col("host") != "") & (col("host") != col("target"))).distinct()


def compute_host_scores(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` reachable from the seeds (``verdict``, ``host``, ``score``).

    Both solve ``score = seed + damping * inflow``, where a host divides its score evenly among its
    neighbours. Iteration stops when every score is guaranteed to be within ``tolerance`` of its limit.

    Scores increase monotonically, and each iteration propagates at most ``damping`` times the previous increase.
    The latest total increase therefore bounds any host's remaining error, even if all of it flows to that host.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and under 1")
    forward_edge = struct(lit("allow").alias("verdict"), "host", "target")
    reverse_edge = struct(
        lit("block").alias("verdict"),
        col("target").alias("host"),
        col("host").alias("target"),
    )
    edges = materialize(links.select(inline(array(forward_edge, reverse_edge))))
    node_keys = ["verdict", "host"]
    edges_with_degree = materialize_and_release(
        edges, lookup_join(edges, edges.groupBy(*node_keys).count(), node_keys)
    )

    seeds, metrics = materialize_with_metrics(
        seeds.select(*node_keys, "score"), total=F.sum("score")
    )
    scores = seeds.select("*")
    total = metrics["total"]
    error_bound = math.inf
    decay = damping**_CONVERGENCE_CHECK_INTERVAL
    while total and error_bound > tolerance:
        next_scores = scores
        for _ in range(_CONVERGENCE_CHECK_INTERVAL):
            scored_edges = lookup_join(
                edges_with_degree, next_scores, node_keys, "inner"
            )
            contributions = scored_edges.select(
                "verdict", "target", damping * col("score") / col("count")
            )
            next_scores = (
                seeds.union(contributions)
                .groupBy(*node_keys)
                .agg(F.sum("score").alias("score"))
            )
        scores = materialize_and_release(scores, next_scores)
        previous_total = total
        total = scores.agg(F.sum("score")).first()[0]
        error_bound = (total - previous_total) * decay / (1 - decay)

    def sum_scores(verdict: str) -> Column:
        return F.round(
            F.sum(when(col("verdict") == verdict, col("score")).otherwise(0.0)), 9
        )

    return scores.groupBy("host").agg(
        sum_scores("allow").alias("trust"), sum_scores("block").alias("distrust")
    )


def _extract_host() -> Column:
    return ascii_lower(regexp_extract(null_to_empty("url"), _HOST_AND_PATH, 1))


def _with_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    path = regexp_extract(null_to_empty("url"), _HOST_AND_PATH, 2)
    parsed_urls = pages.select(
        "page_id", _extract_host().alias("host"), path.alias("path")
    )
    host_rules = materialize(
        _match_host_rules(parsed_urls.select("host").distinct(), rules)
    )
    best_rule = array_max(
        F.filter("rules", lambda rule: col("path").startswith(rule["path"]))
    )
    pages_with_rules = size_aware_lookup_join(
        parsed_urls, host_rules, ["host"]
    ).withColumn("best", best_rule)
    return pages_with_rules.select(*parsed_urls.columns, "best.rule", "best.verdict")


def _match_host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect each host's rules by joining on its parent domains, which scales to any number of rules."""
    name = concat(ascii_lower("host"), null_to_empty("path"))
    verdict_error = raise_error(lit("the verdict of a rule must be allow or block"))
    verdict = when(col("verdict").isin("allow", "block"), col("verdict")).otherwise(
        verdict_error
    )
    rule = struct(
        length(name),
        verdict.alias("verdict"),
        name.alias("rule"),
        null_to_empty("path").alias("path"),
    )
    domain_rules, metrics = materialize_with_metrics(
        rules.select(ascii_lower("host").alias("domain"), rule.alias("rule")),
        labels=F.max(size(split("domain", r"\."))),
    )
    parent_domains = (
        substring_index("host", ".", -num_labels)
        for num_labels in range(1, (metrics["labels"] or 1) + 1)
    )
    domains = hosts.withColumn(
        "domain", explode(array_distinct(array(*parent_domains)))
    )
    return (
        lookup_join(domains, domain_rules, ["domain"], "inner")
        .groupBy("host")
        .agg(collect_set("rule").alias("rules"))
    )


def _build_seed_scores(pages_with_rules: DataFrame) -> DataFrame:
    def build_seed(verdict: str) -> Column:
        fraction = count_if(col("verdict") == verdict) / count("*")
        return struct(lit(verdict).alias("verdict"), fraction.alias("score"))

    host_seeds = pages_with_rules.groupBy("host").agg(
        array(build_seed("allow"), build_seed("block")).alias("seeds")
    )
    return host_seeds.select("host", inline("seeds")).filter(col("score") > 0)
