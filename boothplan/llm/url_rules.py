"""Match URLs against host and path rules, from a hand-maintained list or a table with millions of domains.

A list is inlined into the query plan and scanned linearly. A table is matched with equi-joins instead: a matching
rule's host must be a suffix of the URL's host, and its path must be a prefix of the URL's path, so only the prefix
lengths used by that host's rules are checked. Each distinct URL therefore looks up a few exact join keys, however
many rules a domain has.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    concat,
    endswith,
    expr,
    from_json,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    startswith,
    struct,
    when,
)

from boothplan.operators.joins import join_adaptive_salted
from boothplan.operators.small import broadcast_if_small, small_copy
from boothplan.scratch import materialize

ALLOW, BLOCK = "allow", "block"


class UrlRule(NamedTuple):
    """A ``verdict`` for a host and all its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""


Rules = Sequence[UrlRule] | DataFrame


def _longest_inline_match(rules: Sequence[UrlRule]) -> Column:
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"A rule must {ALLOW} or {BLOCK}, not {', '.join(invalid_verdicts)}."
        )
    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict != BLOCK,
        ),
    )
    rules_json = json.dumps(
        [rule._replace(host=rule.host.lower())._asdict() for rule in sorted_rules]
    )
    rules_array = from_json(
        lit(rules_json), "array<struct<verdict: string, host: string, path: string>>"
    )

    def matches_url(rule: Column) -> Column:
        host_matches = (col("host") == rule.host) | endswith(
            "host", concat(lit("."), rule.host)
        )
        return host_matches & startswith("path", rule.path)

    return get(F.filter(rules_array, matches_url), 0)


def _build_rule_table(rules: DataFrame) -> DataFrame:
    """Validate the rules and deduplicate them to one ``verdict`` per ``place``, a struct of host and path."""
    if invalid_rule := rules.filter(
        isnull("verdict") | ~col("verdict").isin(ALLOW, BLOCK)
    ).first():
        raise ValueError(f"A rule must {ALLOW} or {BLOCK}, not {invalid_rule.verdict}.")
    rule_key = expr("struct(lower(host) AS host, ifnull(path, '') AS path) AS place")
    verdict = (
        when(bool_or(col("verdict") == BLOCK), BLOCK).otherwise(ALLOW).alias("verdict")
    )
    return materialize(
        rules.filter(isnotnull("host")).groupBy(rule_key).agg(verdict), "url-rules"
    )


def _broadcast_or_skew_join(
    df: DataFrame, lookup: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Broadcast ``lookup`` if it is small, to avoid shuffling ``df``. Otherwise, salt hot keys across tasks."""
    if small_copy(lookup) is None:
        return join_adaptive_salted(df, lookup, join_key, how, spread_by=["address"])
    return df.join(broadcast_if_small(lookup), join_key, how)


def _longest_table_match(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` for each distinct ``address``, omitting those with no match."""
    path_lengths = collect_set(length("place.path")).alias("path_lengths")
    domains = materialize(
        rules.groupBy(col("place.host").alias("domain")).agg(path_lengths),
        "url-rule-hosts",
    )
    (max_dots,) = domains.selectExpr(
        "zeroifnull(max(regexp_count(domain, '[.]')))"
    ).first()
    host_suffixes = addresses.selectExpr(
        "address",
        f"explode(sequence(0, least(regexp_count(address.host, '[.]'), {max_dots}))) AS dots",
    ).selectExpr("address", "substring_index(address.host, '.', -dots - 1) AS domain")
    candidate_keys = (
        _broadcast_or_skew_join(host_suffixes, domains, "domain")
        .withColumn(
            "path_length",
            expr("explode(filter(path_lengths, n -> n <= length(address.path)))"),
        )
        .selectExpr(
            "address",
            "struct(domain AS host, left(address.path, path_length) AS path) AS place",
        )
    )
    priority = "struct(length(place.host) + length(place.path), length(place.host))"
    longest_rule = expr(
        f"max_by(struct(verdict, place.host, place.path), {priority}) AS rule"
    )
    return materialize(
        _broadcast_or_skew_join(candidate_keys, rules, "place")
        .groupBy("address")
        .agg(longest_rule),
        "ruled-addresses",
    )


def with_longest_matching_rule(df: DataFrame, rules: Rules) -> DataFrame:
    """Add the longest ``rule`` matching each row's ``host`` and ``path``, as a struct like ``UrlRule``, or null.

    Ties go to the rule with the longer host, then to a block rule. A rules DataFrame has the columns ``verdict``,
    ``host`` and ``path``, where a null path is treated as empty and a null host never matches; it may be empty or
    contain duplicates. ``df`` is shuffled only if a rules DataFrame matches too many of its URLs to broadcast.
    """
    if not isinstance(rules, DataFrame):
        return df.withColumn("rule", _longest_inline_match(rules))
    rule_table = _build_rule_table(rules)
    with_address = df.withColumn("address", struct("host", "path"))
    addresses = materialize(with_address.select("address").distinct(), "addresses")
    return _broadcast_or_skew_join(
        with_address, _longest_table_match(addresses, rule_table), "address", "left"
    ).drop("address")
