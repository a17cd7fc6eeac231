"""Quality rules evaluated as a short-circuit cascade, using only built-in column expressions.

All rules are first profiled on a bounded sample, timing each measure. They are then ordered by cost per
rejected document. In the cascade, each measure is computed lazily when a rule first needs it, and only
for documents that no earlier rule has rejected.
"""

from __future__ import annotations

import statistics
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annalake.llm.columns import columns_except, unique_column_name
from annalake.llm.text_measures import (
    N_CAPITALS,
    N_DUP_LINES,
    N_LINES,
    N_NON_LETTERS,
    N_REPEAT_WORDS,
    N_SYMBOLS,
    N_WORDS,
    WORD_CHARS,
    Measure,
    resolve_dependencies,
)
from annalake.operators.columns import with_columns_once


@dataclass(frozen=True)
class Rule:
    """A quality check that can reject a document. `fails` takes one column per measure in `needs`."""

    name: str
    needs: tuple[Measure, ...]
    fails: Callable[..., Column]


TOO_SHORT = Rule("too_short", (N_WORDS,), lambda words: words < 50)
REPEATED_WORDS = Rule(
    "repeated_words",
    (N_REPEAT_WORDS, N_WORDS),
    lambda repeated, words: repeated > 0.5 * words,
)

# Rules for prose in any language with space-delimited words.
RULES = (
    TOO_SHORT,
    REPEATED_WORDS,
    Rule(
        "repeated_lines",
        (N_DUP_LINES, N_LINES),
        lambda repeated, lines: repeated > 0.5 * lines,
    ),
    Rule("symbols", (N_SYMBOLS, N_WORDS), lambda symbols, words: symbols > 0.2 * words),
    Rule(
        "word_length",
        (WORD_CHARS, N_WORDS),
        lambda chars, words: ~chars.between(3.0 * words, 12.0 * words),
    ),
    Rule(
        "shouting",
        (N_CAPITALS, WORD_CHARS),
        lambda capitals, chars: capitals > 0.4 * chars,
    ),
    Rule(
        "few_letters",
        (N_NON_LETTERS, WORD_CHARS),
        lambda non_letters, chars: non_letters > 0.4 * chars,
    ),
)


@dataclass(frozen=True)
class RuleProfile:
    """Measure costs and rule rejections observed on a sample."""

    # Median cost of each measure in nanoseconds per byte of text, excluding its dependencies.
    costs: Mapping[Measure, float]
    # Indices of the sampled documents that each rule rejects.
    rejections: Mapping[Rule, frozenset[int]]

    def cascade(self, paid_for: Sequence[Measure] = ()) -> list[Rule]:
        """Return the rules in execution order, treating the measures in `paid_for` as already computed.

        Greedily picks the rule whose uncomputed measures cost the least per newly rejected document.
        Rejection counts are smoothed by adding 0.5, so rules with no rejections are ordered by cost.
        """
        computed = set(resolve_dependencies(paid_for))
        rejected = set()
        ordered_rules = []

        def cost_per_rejection(rule: Rule) -> tuple[float, int]:
            new_rejections = len(self.rejections[rule] - rejected)
            cost = sum(
                self.costs[measure]
                for measure in resolve_dependencies(rule.needs)
                if measure not in computed
            )
            return cost / (new_rejections + 0.5), -new_rejections

        while remaining := [
            rule for rule in self.rejections if rule not in ordered_rules
        ]:
            ordered_rules.append(min(remaining, key=cost_per_rejection))
            computed.update(resolve_dependencies(ordered_rules[-1].needs))
            rejected.update(self.rejections[ordered_rules[-1]])
        return ordered_rules


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[Measure] = (),
    sample_size: int = 1000,
) -> DataFrame:
    """Add `kept` (true if no rule fails), `rejected_by`, and a column for each measure in `report`.

    `rejected_by` names the first failing rule in the cascade. Rule order is based on timing about `sample_size`
    documents, so `rejected_by` may vary between runs when several rules fail; `kept` is deterministic. Reported
    measures are computed for all documents. Null text is treated as empty, and a rule whose condition is null
    passes. Rows are evaluated independently, without a shuffle.
    """
    return run_cascade(
        docs, profile_rules(docs, rules, sample_size).cascade(report), report
    )


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_size: int
) -> RuleProfile:
    """Run all rules on a sample of about `sample_size` documents, timing each measure inside the tasks."""
    measures = resolve_dependencies(measure for rule in rules for measure in rule.needs)
    sample = docs.select("text").sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    nano_time = F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
    measured = _MeasuredDocuments(
        sample.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    )
    measured.rows = measured.rows.withColumn("clock_0", nano_time)
    for step, measure in enumerate(measures, 1):
        measured.add([measure], F.lit(True))
        measured.rows = measured.rows.withColumn(f"clock_{step}", nano_time)
    costs = [
        (F.col(f"clock_{step + 1}") - F.col(f"clock_{step}")) / F.col("size")
        for step in range(len(measures))
    ]
    results = measured.rows.select(
        F.array(*costs), F.array(*map(measured.fails, rules))
    ).collect()
    return RuleProfile(
        {
            measure: statistics.median([row[0][i] for row in results] or [0])
            for i, measure in enumerate(measures)
        },
        {
            rule: frozenset(doc for doc, row in enumerate(results) if row[1][i])
            for i, rule in enumerate(rules)
        },
    )


def run_cascade(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[Measure] = ()
) -> DataFrame:
    """Like `evaluate_quality`, but apply the rules in the given order."""
    measured = _MeasuredDocuments(docs)
    reason_column = unique_column_name(docs, "verdict")
    measured.add(report, F.lit(True))
    measured.rows = measured.rows.withColumn(reason_column, F.lit(None).cast("string"))
    for rule in rules:
        measured.add(rule.needs, F.isnull(reason_column))
        reason = F.coalesce(reason_column, F.when(measured.fails(rule), rule.name))
        measured.rows = measured.rows.withColumn(reason_column, reason)
    results = {measure.name: measured.column(measure) for measure in report}
    results |= {"rejected_by": F.col(reason_column), "kept": F.isnull(reason_column)}
    result_columns = (value.alias(name) for name, value in results.items())
    return measured.rows.select(*columns_except(docs, *results), *result_columns)


class _MeasuredDocuments:
    """Documents with measures added incrementally as temporary columns."""

    def __init__(self, docs: DataFrame):
        self.rows = docs
        self._prefix = unique_column_name(docs, "measure_")
        self._computed: set[Measure] = set()

    def column(self, measure: Measure) -> Column:
        return F.col(self._prefix + measure.name)

    def fails(self, rule: Rule) -> Column:
        return rule.fails(*map(self.column, rule.needs))

    def add(self, measures: Sequence[Measure], condition: Column) -> None:
        """Compute any missing measures and their dependencies for the rows matching `condition`."""
        for measure in resolve_dependencies(measures):
            if measure not in self._computed:
                value = F.when(
                    condition, measure.compute(*map(self.column, measure.needs))
                )
                self.rows = with_columns_once(
                    self.rows, **{self._prefix + measure.name: value}
                )
                self._computed.add(measure)
