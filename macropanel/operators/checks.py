"""Data-quality checks. Checks report violations instead of raising, and nulls fail only the null checks."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from macropanel.operators.reshape import filter_complete_cases, union_batches
from macropanel.operators.skew import join_lookup

log = logging.getLogger(__name__)

PASS, WARN, FAIL = "pass", "warn", "fail"
REPORT_SCHEMA = "model string, column_name string, check_name string, severity string, failures bigint, status string"


@dataclass(frozen=True)
class Check:
    """A check on one column. ``broken`` is a predicate matching invalid rows, or a function returning violations."""

    name: str
    column: str
    broken: Column | Callable[[DataFrame], DataFrame]
    severity: str = "error"

    @property
    def is_row_level(self) -> bool:
        """Whether the check evaluates rows independently, so it can share one scan with other row-level checks."""
        return isinstance(self.broken, Column)

    def violations(self, df: DataFrame) -> DataFrame:
        """Return one row per violation. An empty result means the check passes."""
        return df.filter(self.broken) if self.is_row_level else self.broken(df)

    def as_warning(self) -> "Check":
        """Return a copy of this check that warns instead of failing the run."""
        return replace(self, severity=WARN)


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the non-null keys that appear in more than one row, with their ``row_count``."""
    return (
        filter_complete_cases(df, key)
        .groupBy(*key)
        .agg(F.count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def not_null(column: str, where: Column | None = None, name: str = "not_null") -> Check:
    """Check for rows where the column is null, optionally limited to rows matching ``where``."""
    is_null = F.col(column).isNull()
    return Check(name, column, is_null if where is None else where & is_null)


def between(
    column: str,
    low: float | None = None,
    high: float | None = None,
    strict: bool = False,
) -> Check:
    """Check for rows outside the given bounds. Bounds are optional, and inclusive unless ``strict`` is set."""
    value = F.col(column)
    is_out_of_range = (
        (value <= low) | (value >= high) if strict else (value < low) | (value > high)
    )
    return Check("between", column, is_out_of_range)


def unique(column: str) -> Check:
    """Check for duplicates, reporting one violation per duplicated value."""
    return Check("unique", column, lambda df: find_duplicate_keys(df, [column]))


def accepted_values(column: str, accepted: Sequence[str] | DataFrame) -> Check:
    """Check for distinct values that are not in ``accepted``, a list or single-column DataFrame."""

    def find_invalid_values(df: DataFrame) -> DataFrame:
        values = filter_complete_cases(df, [column]).select(column).distinct()
        if isinstance(accepted, DataFrame):
            return values.join(accepted.toDF(column), column, "left_anti")
        return values.filter(~F.col(column).isin(*accepted))

    return Check("accepted_values", column, find_invalid_values)


def relationship(column: str, parent_keys: DataFrame) -> Check:
    """Check referential integrity, reporting rows whose value is not in the single-column ``parent_keys``."""

    def find_orphan_rows(df: DataFrame) -> DataFrame:
        return join_lookup(
            filter_complete_cases(df, [column]),
            parent_keys.toDF(column).distinct(),
            [column],
            "left_anti",
        )

    return Check("relationship", column, find_orphan_rows)


def _aggregate_between(
    name: str, column: str, aggregate: Column, low: float, high: float
) -> Check:
    return Check(
        name,
        column,
        lambda df: df.agg(aggregate.alias(name)).filter(
            ~F.col(name).between(low, high)
        ),
    )


def distinct_ratio(column: str, low: float, high: float) -> Check:
    """Check the ratio of distinct to non-null values, reporting one violation if it is out of range."""
    ratio = F.try_divide(F.count_distinct(column), F.count(column))
    return _aggregate_between("distinct_ratio", column, ratio, low, high)


def max_between(column: str, low: float, high: float) -> Check:
    """Check the column's maximum, reporting one violation if it is out of range. Used to detect stale data."""
    return _aggregate_between("max_between", column, F.max(column), low, high)


def _count_failures(
    model: str, df: DataFrame, checks: Sequence[Check], totals: Sequence[Column]
) -> list[DataFrame]:
    def build_result(check: Check, failures: Column) -> Column:
        metadata = {
            "model": model,
            "column_name": check.column,
            "check_name": check.name,
            "severity": check.severity,
        }
        return F.struct(
            *(F.lit(value).alias(field) for field, value in metadata.items()),
            failures.alias("failures"),
        )

    def build_report(
        source: DataFrame, results: list[Column], *extra_aggs: Column
    ) -> DataFrame:
        return (
            source.agg(F.array(*results).alias("lines"), *extra_aggs)
            .select(F.inline("lines"), "*")
            .drop("lines")
        )

    row_level_results = [
        build_result(check, F.count_if(check.broken))
        for check in checks
        if check.is_row_level
    ]
    table_level_checks = [check for check in checks if not check.is_row_level]
    reports = [
        build_report(check.violations(df), [build_result(check, F.count("*"))])
        for check in table_level_checks
    ]
    return (
        [*reports, build_report(df, row_level_results, *totals)]
        if row_level_results
        else reports
    )


def run_checks(
    models: Mapping[str, DataFrame],
    suite: Mapping[str, Sequence[Check]],
    totals: Callable[[str], Sequence[Column]] = lambda model: (),
) -> list[Row]:
    """Run every model's checks in a single query and return one ``REPORT_SCHEMA`` row per check.

    A model's ``totals`` are computed in the same scan as its row-level checks and added to those checks' rows.
    """
    reports = [
        report
        for name in suite
        for report in _count_failures(name, models[name], suite[name], totals(name))
    ]
    status = (
        F.when(F.col("failures") == 0, PASS)
        .when(F.col("severity") == WARN, WARN)
        .otherwise(FAIL)
    )
    return union_batches(reports).withColumn("status", status).collect()


def overall_status(results: Sequence[Row]) -> str:
    """Return the most severe status in the results: fail, then warn, then pass."""
    statuses = {result.status for result in results}
    return next((status for status in (FAIL, WARN) if status in statuses), PASS)


def log_overall_status(results: Sequence[Row]) -> str:
    """Log the checks that determined the overall status, and return that status."""
    status = overall_status(results)
    if status == PASS:
        log.info("All %d checks passed.", len(results))
    else:
        names = [
            f"{r.model}.{r.column_name} {r.check_name} ({r.failures})"
            for r in results
            if r.status == status
        ]
        level = logging.ERROR if status == FAIL else logging.WARNING
        log.log(
            level,
            "%d of %d checks ended in '%s': %s",
            len(names),
            len(results),
            status,
            "; ".join(names),
        )
    return status
