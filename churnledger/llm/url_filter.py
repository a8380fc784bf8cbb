"""Allow or block web pages using explicit rules, falling back to host reputation.

Trust propagates forward along links from trusted hosts, as in TrustRank. Distrust propagates backward from
blocked hosts, because a host controls its outbound links but not its inbound ones. Both scores are
personalised PageRank over the host graph, computed together with iterative joins.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    flatten,
    get,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    stack,
    struct,
    translate,
    when,
)

from churnledger.operators.joins import lookup_join
from churnledger.runtime import checkpoint

ALLOW, BLOCK = "allow", "block"

# Keywords that flag a host name as gambling, adult, pharmacy spam or advertising.
SUSPECT_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class PropagationConfig:
    """PageRank settings. Seeds start with mass 1; a host retains ``1 - damping`` of its inflow and forwards the rest.

    A non-seed host is blocked if its distrust is at least ``min_distrust`` and exceeds its trust. A
    blocked seed's distrust is split among the hosts that link to it, so with the defaults a single link is
    enough if at most 25 hosts link to that seed.

    Trust and distrust each propagate until their total residual mass is at most ``tolerance`` times
    ``min_distrust``. This bounds the error of every score, even if all remaining mass were to reach one host.
    """

    damping: float = 0.85
    tolerance: float = 0.01
    min_distrust: float = 0.005


DEFAULT_PROPAGATION_CONFIG = PropagationConfig()


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    seeds: DataFrame | None = None,
    config: PropagationConfig = DEFAULT_PROPAGATION_CONFIG,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` for every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches
    its host and all subdomains when its path is a prefix of the URL's path. The longest match takes precedence,
    and ties resolve to block. If no rule matches, ``rule`` is null and the verdict comes from
    ``compute_host_reputation``. ``seeds`` defaults to the hosts with a rule covering all paths, plus the hosts
    whose name contains a word from ``SUSPECT_WORDS``.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Null HTML has no
    links, and rules with a null field are ignored. Duplicate rows are all classified, other columns are
    ignored, and empty input returns no rows.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    parsed = pages.select(
        "page_id",
        _ascii_lower(regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        regexp_extract(url, _URL_PATTERN, 2).alias("path"),
        col("html").cast("string"),
    )
    linked_hosts = array_distinct(
        regexp_extract_all("html", lit(_LINKED_HOST_PATTERN), 1)
    )
    links = parsed.select(
        col("host").alias("source"), explode(linked_hosts).alias("target")
    )
    links = checkpoint(
        links.withColumn("target", _ascii_lower(col("target")))
        .filter("source != ''")
        .distinct()
    )
    hosts = (
        parsed.select("host")
        .union(links.select("target"))
        .filter("host != ''")
        .distinct()
    )
    hosts = checkpoint(_with_rules(hosts, rules))

    reputation = compute_host_reputation(
        links, _default_seeds(hosts) if seeds is None else seeds, config
    )
    enriched = lookup_join(
        parsed.drop("html"),
        checkpoint(hosts.join(reputation, "host", "left")),
        ["host"],
        "left",
    )
    matched_rule = _first_matching_rule(col("path"))
    return enriched.select(
        "page_id",
        "host",
        "path",
        matched_rule["rule"].alias("rule"),
        coalesce(matched_rule["verdict"], "verdict", lit(ALLOW)).alias("verdict"),
        *(coalesce(name, lit(0.0)).alias(name) for name in ("trust", "distrust")),
    )


def compute_host_reputation(
    links: DataFrame,
    seeds: DataFrame,
    config: PropagationConfig = DEFAULT_PROPAGATION_CONFIG,
) -> DataFrame:
    """Return ``host``, ``trust``, ``distrust`` and ``verdict`` for each seed and each host reached by propagation.

    ``links`` has ``source`` and ``target``; links are deduplicated, and self-links and links with a null are
    dropped. ``seeds`` has ``host`` and ``verdict``. A seed keeps its verdict, and conflicts resolve to block.
    """
    if not 0 <= config.damping < 1 or min(config.tolerance, config.min_distrust) <= 0:
        raise ValueError(
            "the damping must be at least 0 and below 1, and the tolerance and min_distrust above 0"
        )
    transitions = checkpoint(_steps(links))
    seeds = seeds.filter(col("host").isNotNull() & col("verdict").isin(ALLOW, BLOCK))
    seeds = checkpoint(seeds.groupBy("host").agg(F.max("verdict").alias("flow")))

    state = seeds.select(
        "flow", "host", lit(1.0).alias("reached"), lit(1.0).alias("moving")
    )
    while active_flows := _find_unconverged_flows(state, config):
        edge_mass = config.damping * col("moving") * col("share")
        frontier = state.filter(col("flow").isin(active_flows) & (col("moving") > 0))
        messages = lookup_join(transitions, frontier.drop("reached"), ["flow", "host"])
        contributions = state.withColumn("moving", lit(0.0)).union(
            messages.select("flow", "next_host", edge_mass, edge_mass)
        )
        sums = (F.sum(name).alias(name) for name in ("reached", "moving"))
        state = checkpoint(contributions.groupBy("flow", "host").agg(*sums))

    def compute_rank(flow: str) -> Column:
        return (1 - config.damping) * F.sum(
            when(col("flow") == flow, col("reached")).otherwise(0.0)
        )

    ranks = state.groupBy("host").agg(
        compute_rank(ALLOW).alias("trust"), compute_rank(BLOCK).alias("distrust")
    )
    is_distrusted = (col("distrust") >= config.min_distrust) & (
        col("distrust") > col("trust")
    )
    verdict = coalesce("flow", when(is_distrusted, BLOCK).otherwise(ALLOW))
    return ranks.join(seeds, "host", "left").select(
        "host", "trust", "distrust", verdict.alias("verdict")
    )


def _find_unconverged_flows(state: DataFrame, config: PropagationConfig) -> list[str]:
    residuals = state.groupBy("flow").agg(F.sum("moving")).collect()
    return sorted(
        flow
        for flow, residual in residuals
        if residual > config.tolerance * config.min_distrust
    )


def _steps(links: DataFrame) -> DataFrame:
    """Return each edge's transition probability (``share``). Trust uses forward links and distrust reversed links."""
    distinct_links = (
        links.select("source", "target")
        .filter(col("source") != col("target"))
        .distinct()
    )
    both_directions = stack(
        lit(2), lit(ALLOW), "source", "target", lit(BLOCK), "target", "source"
    )
    edges = checkpoint(
        distinct_links.select(both_directions.alias("flow", "host", "next_host"))
    )
    edge_weights = edges.groupBy("flow", "host").agg((1 / count("*")).alias("share"))
    return lookup_join(edges, edge_weights, ["flow", "host"])


def _with_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Add a ``rules`` column with the rules for each host and its parent domains, sorted by precedence."""
    rule_name = concat(_ascii_lower(col("host")), "path")
    rule_struct = struct(
        length(rule_name).alias("length"), "verdict", rule_name.alias("rule"), "path"
    )
    valid_rules = rules.filter(
        rule_name.isNotNull() & col("verdict").isin(ALLOW, BLOCK)
    )
    domain_rules = valid_rules.groupBy(_ascii_lower(col("host")).alias("domain")).agg(
        collect_set(rule_struct).alias("rules")
    )

    n_labels = size(split("host", r"\."))
    max_depth = valid_rules.agg(F.max(n_labels)).first()[0] or 1
    host_depths = hosts.withColumn(
        "depth", explode(sequence(lit(1), least(n_labels, lit(max_depth))))
    )
    domains = host_depths.select(
        "host", expr("substring_index(host, '.', -depth)").alias("domain")
    )
    sorted_rules = sort_array(flatten(collect_list("rules")), asc=False)
    return (
        lookup_join(domains, domain_rules, ["domain"], "left")
        .groupBy("host")
        .agg(sorted_rules.alias("rules"))
    )


def _first_matching_rule(path: Column) -> Column:
    return get(F.filter("rules", lambda rule: path.startswith(rule["path"])), 0)


def _default_seeds(hosts: DataFrame) -> DataFrame:
    is_suspect = arrays_overlap(split("host", "[^a-z]+"), lit(list(SUSPECT_WORDS)))
    verdict = when(is_suspect, BLOCK).otherwise(
        _first_matching_rule(lit("/"))["verdict"]
    )
    return hosts.select("host", verdict.alias("verdict"))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
