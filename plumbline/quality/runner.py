"""Run data quality checks and determine whether a warehouse can be published."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame, SparkSession

from plumbline.operators.frames import create_literal_df
from plumbline.plans import Warehouse
from plumbline.quality.terms import (
    CENT,
    Reconciliation,
    ViolationCount,
    EvaluationContext,
    Measure,
    Number,
    Term,
    View,
)
from plumbline.session import parallel_map

STATUS_WHEN_VIOLATED = {"critical": "FAIL", "warn": "WARN", "info": "INFO"}
LAYER_BY_FAMILY = {
    "RAW": "raw",
    "STG": "staging",
    "MRT": "mart",
    "MET": "metrics",
    "BIZ": "metrics",
}


@dataclass(frozen=True)
class Check:
    """A data quality check. Violations are summed across its terms and capped at one if `once` is set."""

    id: str
    name: str
    type: str
    description: str
    terms: Sequence[Term]
    severity: str = "critical"
    once: bool = False


@dataclass(frozen=True)
class CheckResult:
    """The result of running one check. Source and target totals are set only for reconciliation checks."""

    check_id: str
    check_name: str
    layer: str
    check_type: str
    severity: str
    status: str
    rows_affected: int
    rows_checked: int | None
    source_total: Decimal | None
    target_total: Decimal | None
    description: str
    detail: str | None


RESULT_SCHEMA = """
    check_id string, check_name string, layer string, check_type string, severity string, status string,
    rows_affected bigint, rows_checked bigint, source_total decimal(38,2), target_total decimal(38,2),
    description string, detail string
"""


def get_applicable_checks(wh: Warehouse, checks: Iterable[Check]) -> list[Check]:
    """Drop terms that reference missing tables and return the checks that still have terms."""
    pruned = (
        replace(c, terms=[t for t in c.terms if all(name in wh for name in t.tables)])
        for c in checks
    )
    return [check for check in pruned if check.terms]


def get_checked_tables(checks: Iterable[Check]) -> list[str]:
    """Return the distinct table names referenced by the checks."""
    return list(
        dict.fromkeys(
            name for check in checks for term in check.terms for name in term.tables
        )
    )


def run_checks(wh: Warehouse, checks: Iterable[Check]) -> list[CheckResult]:
    """Run the applicable checks, computing all measures for each view in a single aggregation."""
    checks = get_applicable_checks(wh, checks)
    dfs = wh.fetch(get_checked_tables(checks))
    measures = dict.fromkeys(
        measure for check in checks for term in check.terms for measure in term.measures
    )
    context = EvaluationContext(_compute_measures(wh.spark, dfs, measures), dfs)
    return [_evaluate_check(check, context) for check in checks]


def get_failures(results: Iterable[CheckResult]) -> list[CheckResult]:
    """Return the results that block publishing. Warnings and business exceptions are non-blocking."""
    return [result for result in results if result.status == "FAIL"]


def results_to_dataframe(
    spark: SparkSession, results: Iterable[CheckResult]
) -> DataFrame:
    """Return a DataFrame with one row per check result."""
    return create_literal_df(spark, map(astuple, results), RESULT_SCHEMA)


def _compute_measures(
    spark: SparkSession, dfs: Mapping[str, DataFrame], measures: Iterable[Measure]
) -> dict[Measure, Number]:
    by_view: dict[View, list[Measure]] = defaultdict(list)
    for measure in measures:
        by_view[measure.view].append(measure)

    def aggregate_view(view: View) -> list[tuple[Measure, Number | None]]:
        aggregates = (
            f"{measure.aggregate} AS measure_{index}"
            for index, measure in enumerate(by_view[view])
        )
        [values] = view.frame(dfs).selectExpr(*aggregates).collect()
        return list(zip(by_view[view], values, strict=True))

    return {
        measure: value or 0
        for pairs in parallel_map(spark, aggregate_view, by_view)
        for measure, value in pairs
    }


def _evaluate_check(check: Check, context: EvaluationContext) -> CheckResult:
    violations = {term: term.violations(context) for term in check.terms}
    rows_affected = (
        min(sum(violations.values()), 1) if check.once else sum(violations.values())
    )
    row_counts = {
        term.tables[0]: term.measure.view.rows()
        for term in check.terms
        if isinstance(term, ViolationCount)
    }
    recon_terms = [term for term in check.terms if isinstance(term, Reconciliation)]
    return CheckResult(
        check_id=check.id,
        check_name=check.name,
        layer=LAYER_BY_FAMILY[check.id[:3]],
        check_type=check.type,
        severity=check.severity,
        status=STATUS_WHEN_VIOLATED[check.severity] if rows_affected else "PASS",
        rows_affected=rows_affected,
        rows_checked=context.total(tuple(row_counts.values())) if row_counts else None,
        source_total=(
            sum(_round_to_cents(context.total(term.source)) for term in recon_terms)
            if recon_terms
            else None
        ),
        target_total=(
            sum(_round_to_cents(context.total(term.target)) for term in recon_terms)
            if recon_terms
            else None
        ),
        description=check.description,
        detail="; ".join(
            _format_term_result(term, n, context)
            for term, n in violations.items()
            if n or term in recon_terms
        )
        or None,
    )


def _format_term_result(term: Term, violations: int, context: EvaluationContext) -> str:
    if not isinstance(term, Reconciliation):
        return f"{term.tables[0]}: {violations}"
    sides = (
        f"{' with '.join(measure.view.tables[0] for measure in side)} {context.total(side)}"
        for side in (term.source, term.target)
    )
    return (" differs from " if violations else " equals ").join(sides)


def _round_to_cents(value: Number) -> Decimal:
    return Decimal(str(value)).quantize(CENT, ROUND_HALF_UP)
