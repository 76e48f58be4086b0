"""Short-circuiting filter cascade that orders its rules by selectivity and cost.

Each rule's cost and results are profiled on a sample. Rules are then ordered greedily by rejections per unit cost on
the rows that pass the earlier rules (Babu et al., "Adaptive Ordering of Pipelined Stream Filters", 2004).
All row-level work uses Spark SQL expressions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    java_method,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from boothplan.functions import bind_once

Rules = Mapping[str, Column]


@dataclass(frozen=True)
class RuleProfile:
    """Sample statistics: total nanoseconds per rule, and the row count for each set of rejecting rules."""

    nanoseconds: Mapping[str, int]
    rejections: Mapping[frozenset[str], int]

    def best_order(self) -> list[str]:
        """Order rules by rejections per unit cost. A 0.5 pseudocount sorts rules that reject nothing cheapest first."""
        order: list[str] = []

        def rejections_per_cost(rule: str) -> float:
            marginal_counts = (
                count
                for rules, count in self.rejections.items()
                if rule in rules and rules.isdisjoint(order)
            )
            return (sum(marginal_counts) + 0.5) / max(self.nanoseconds[rule], 1)

        while remaining := [rule for rule in self.nanoseconds if rule not in order]:
            order.append(max(remaining, key=rejections_per_cost))
        return order


def _nano_time() -> Column:
    return java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")


def _timed_rule(rejects: Column) -> Column:
    """Return a rule's result and elapsed time. Nesting fixes the evaluation order and stops rules sharing work."""

    def evaluate_rule(start_time: Column) -> Column:
        return bind_once(
            rejects,
            lambda result: struct(
                result.alias("rejects"), (_nano_time() - start_time).alias("took")
            ),
        )

    return bind_once(_nano_time(), evaluate_rule)


def profile_rules(
    docs: DataFrame, rules: Rules, sample_rows: int = 2_000
) -> RuleProfile:
    """Evaluate and time every rule on about ``sample_rows`` documents, sampled from the whole table by id hash."""
    sample_modulus = max(1, docs.count() // sample_rows)
    sample = docs.filter(pmod(xxhash64("doc_id"), lit(sample_modulus)) == 0)
    trials = sample.select(array(*map(_timed_rule, rules.values())).alias("trials"))
    time_sums = (F.sum(col("trials")[index]["took"]) for index in range(len(rules)))
    outcomes = (
        trials.groupBy(col("trials.rejects").alias("rejects"))
        .agg(F.count("*"), array(*time_sums))
        .collect()
    )
    nanoseconds = dict.fromkeys(rules, 0)
    rejections = {}
    for results, row_count, durations in outcomes:
        rejecting_rules = frozenset(
            name for name, rejected in zip(rules, results) if rejected
        )
        rejections[rejecting_rules] = rejections.get(rejecting_rules, 0) + row_count
        for name, duration in zip(rules, durations):
            nanoseconds[name] += duration
    return RuleProfile(nanoseconds, rejections)


def first_rejecting_rule(rules: Rules, order: Sequence[str]) -> Column:
    """Return the name of the first rule in ``order`` that rejects a row, or null. Later rules are not evaluated."""
    return coalesce(
        *(when(rules[name], name) for name in order), lit(None).cast("string")
    )


def apply_cascade(docs: DataFrame, rules: Rules, sample_rows: int = 2_000) -> DataFrame:
    """Add or replace the ``rejected_by`` and ``kept`` columns without shuffling the documents.

    A row is kept if no rule evaluates to true; a null result does not reject it. The sample only determines rule
    order, so it never affects ``kept``, but ``rejected_by`` may name any rule that rejects the row. Tied rules keep
    their input order. Duplicate rows get the same result, and empty input produces empty output.
    """
    order = profile_rules(docs, rules, sample_rows).best_order() if rules else []
    return docs.withColumn(
        "rejected_by", first_rejecting_rule(rules, order)
    ).withColumn("kept", isnull("rejected_by"))
