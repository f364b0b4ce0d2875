"""Quality filtering with a rule cascade, ordered to reject most low-quality documents before expensive rules run.

No Python runs on executors, and the documents are not shuffled.
"""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm import text_measures as measures
from tablewright.llm.documents import (
    text_or_empty,
    select_output_columns,
    to_working_columns,
)
from tablewright.llm.expressions import let
from tablewright.llm.steps import materialize

Measure = Callable[[Column], Column]

SAMPLE_ROWS = 2000
# Timing differences below this threshold are noise.
_MIN_COST_SECONDS = 0.005

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Rule:
    """A quality rule. The ``rejects`` predicate receives the values of the measures listed in ``needs``."""

    name: str
    needs: Sequence[Measure]
    rejects: Callable[..., Column]


TOO_SHORT = Rule("too_short", [measures.n_words], lambda n_words: n_words < 50)
REPETITIVE = Rule(
    "repetitive",
    [measures.n_repeat_words, measures.n_words],
    lambda n_repeats, n_words: 2 * n_repeats > n_words,
)
DEFAULT_RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule(
        "symbols",
        [measures.n_symbols, measures.n_words],
        lambda n_symbols, n_words: 5 * n_symbols > n_words,
    ),
    Rule(
        "shouting",
        [measures.n_capital_runs, measures.n_words],
        lambda n_runs, n_words: 2 * n_runs > n_words,
    ),
    Rule(
        "repeated_lines",
        [measures.n_dup_lines, measures.n_filled_lines],
        lambda n_repeats, n_lines: 2 * n_repeats > n_lines,
    ),
    Rule(
        "word_length",
        [measures.word_chars, measures.n_words],
        lambda n_chars, n_words: ~n_chars.between(2 * n_words, 15 * n_words),
    ),
)


def apply_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    report: Sequence[Measure] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` (the first rule that fired) and a column named after each ``report`` measure.

    Costs and rejections are estimated on about ``sample_rows`` documents, and the rules then run in order of
    rejections per second. Evaluation short-circuits at the first rejection, and each measure is computed lazily on
    first use. The sample affects only the rule order: ``kept`` never depends on it, but ``rejected_by`` may vary
    between runs if a document fails several rules. Reported measures are computed for every document.

    Null text is treated as empty, so the default rules reject it. A rule that evaluates to null does not reject.
    Otherwise the conventions of `tablewright.llm.documents` apply.
    """
    df = to_working_columns(documents)
    sample = materialize(
        df.select("text").sample(min(1.0, sample_rows / max(df.count(), 1)), seed=0)
    )
    unreported_measures = dict.fromkeys(
        measure for rule in rules for measure in rule.needs if measure not in report
    )
    ordered_rules = order_rule_cascade(
        rules,
        _estimate_costs(sample, list(unreported_measures)),
        _count_rejections(sample, rules),
    )
    _log.info(
        "Quality rules run in the order %s",
        ", ".join(rule.name for rule in ordered_rules),
    )

    with_measures = df.withColumns(
        {measure.__name__: _measured(measure) for measure in report}
    )
    report_columns = {measure: F.col(measure.__name__) for measure in report}
    evaluated = with_measures.withColumn(
        "rejected_by", _build_cascade_expression(ordered_rules, report_columns)
    )
    result_columns = {
        "rejected_by": F.col("rejected_by"),
        "kept": F.isnull("rejected_by"),
    }
    return select_output_columns(
        documents,
        evaluated,
        {measure.__name__: value for measure, value in report_columns.items()}
        | result_columns,
    )


def order_rule_cascade(
    rules: Sequence[Rule],
    costs: Mapping[Measure, float],
    rejections: Mapping[frozenset[str], int],
) -> list[Rule]:
    """Order rules greedily by rejections per unit cost. Measures missing from ``costs`` have zero cost.

    ``rejections`` maps each set of failed rule names to a document count. Rejections and costs are marginal: they
    exclude documents already rejected and measures already computed by earlier rules.
    Ties go to the cheaper rule, and then to the one listed first.
    """
    ordered_rules: list[Rule] = []

    def score_rule(rule: Rule) -> tuple[float, float]:
        prior_names = {prior.name for prior in ordered_rules}
        computed = {measure for prior in ordered_rules for measure in prior.needs}
        n_rejected = sum(
            count
            for fired, count in rejections.items()
            if rule.name in fired and fired.isdisjoint(prior_names)
        )
        cost = _MIN_COST_SECONDS + sum(
            costs.get(measure, 0) for measure in set(rule.needs) - computed
        )
        return n_rejected / cost, -cost

    while remaining := [rule for rule in rules if rule not in ordered_rules]:
        ordered_rules.append(max(remaining, key=score_rule))
    return ordered_rules


def _measured(measure: Measure) -> Column:
    return measure(text_or_empty()).cast("bigint")


def _build_cascade_expression(
    rules: Sequence[Rule], computed: Mapping[Measure, Column]
) -> Column:
    """Build the cascade as one nested expression, so Spark evaluates only the branches that a row takes."""
    if not rules:
        return F.lit(None).cast("string")
    rule, *remaining = rules
    if missing := [measure for measure in rule.needs if measure not in computed]:
        return let(
            _measured(missing[0]),
            lambda value: _build_cascade_expression(
                rules, {**computed, missing[0]: value}
            ),
        )
    is_rejected = rule.rejects(*(computed[measure] for measure in rule.needs))
    return F.when(is_rejected, rule.name).otherwise(
        _build_cascade_expression(remaining, computed)
    )


def _count_rejections(
    sample: DataFrame, rules: Sequence[Rule]
) -> dict[frozenset[str], int]:
    fired = F.array_compact(
        F.array(*(_build_cascade_expression([rule], {}) for rule in rules))
    )
    rejection_counts = sample.select(fired.alias("fired")).groupBy("fired").count()
    return {frozenset(names): count for names, count in rejection_counts.collect()}


def _estimate_costs(
    sample: DataFrame, measures_to_time: Sequence[Measure]
) -> dict[Measure, float]:
    """Estimate the seconds each measure adds to a sample scan, taking the best of two runs as the first compiles."""

    def time_scan(measure: Measure) -> float:
        start_time = time.perf_counter()
        sample.select(_measured(measure)).write.format("noop").mode("append").save()
        return time.perf_counter() - start_time

    baseline, *timings = (
        min(time_scan(measure), time_scan(measure))
        for measure in (F.octet_length, *measures_to_time)
    )
    return {
        measure: max(total - baseline, 0)
        for measure, total in zip(measures_to_time, timings, strict=True)
    }
