"""Generic data quality checks. Each check finds violating rows and passes if there are none."""

from __future__ import annotations

import logging
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from enum import StrEnum
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from starloom.operators.joins import skew_aware_join
from starloom.operators.projection import quoted
from starloom.storage.scratch import materialize

log = logging.getLogger(__name__)


def find_duplicates(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values in a column, with their `occurrences`."""
    value_counts = (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("occurrences"))
    )
    return value_counts.filter(col("occurrences") > 1)


def find_nulls(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where `column` is null."""
    return df.filter(col(column).isNull())


def find_negatives(df: DataFrame, key: str, amount_columns: Sequence[str]) -> DataFrame:
    """Return the key and amount columns of rows where any amount is negative."""
    return df.filter(any_negative(amount_columns)).select(key, *amount_columns)


def any_negative(amount_columns: Sequence[str]) -> Column:
    """Return a predicate that is true if any amount is negative, even when others are null."""
    return reduce(operator.or_, [col(column) < 0 for column in amount_columns])


class CheckKind(StrEnum):
    """The constraint that a check applies to its column."""

    UNIQUE = "unique"
    NOT_NULL = "not_null"
    NON_NEGATIVE = "non_negative"


@dataclass(frozen=True)
class Check:
    """A check definition. A non-negative check on several `amounts` is reported under `column`."""

    relation: str
    kind: CheckKind
    column: str
    amounts: tuple[str, ...] = ()

    def offence(self) -> Column:
        """Return the failure predicate for a row-level check."""
        if self.kind == CheckKind.NOT_NULL:
            return col(self.column).isNull()
        return any_negative(self.amounts or [self.column])

    def offending_rows(self, df: DataFrame) -> DataFrame:
        """Return failing rows with all columns. For uniqueness, all rows sharing a value fail."""
        if self.kind != CheckKind.UNIQUE:
            return df.filter(self.offence())
        duplicates = materialize(
            find_duplicates(df, self.column).toDF(self.column, "_rows")
        )
        failures = skew_aware_join(
            df, duplicates, [self.column], "inner", row_count="_rows"
        )
        return failures.select(*map(quoted, df.columns))


def group_checks_by_scan(checks: Sequence[Check]) -> list[list[Check]]:
    """Group row-level checks by relation, and put each uniqueness check in its own group."""
    row_checks: dict[str, list[Check]] = {}
    for check in checks:
        if check.kind != CheckKind.UNIQUE:
            row_checks.setdefault(check.relation, []).append(check)
    return [
        *([check] for check in checks if check.kind == CheckKind.UNIQUE),
        *row_checks.values(),
    ]


def find_candidate_failures(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return a superset of the rows failing a `group_checks_by_scan` group, scanning `df` once."""
    if len(checks) == 1:
        return df
    try:
        candidates = df.filter(
            reduce(operator.or_, [check.offence() for check in checks])
        )
    except AnalysisException:
        # A check that does not match the schema raises when run, and must not block the others.
        return df
    return materialize(candidates)


def build_check_report(
    relations: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check with its failure count and a `pass` or `fail` status.

    All row-level checks on a relation share one scan; each uniqueness check adds an aggregation.
    """
    reports = []
    for name in dict.fromkeys(check.relation for check in checks):
        row_checks = {}
        for check in (check for check in checks if check.relation == name):
            if check.kind == CheckKind.UNIQUE:
                duplicates = find_duplicates(relations[name], check.column)
                reports.append(_count_failures(duplicates, {check: lit(True)}))
            else:
                row_checks[check] = check.offence()
        if row_checks:
            reports.append(_count_failures(relations[name], row_checks))
    status = when(col("failures") == 0, "pass").otherwise("fail")
    return reduce(DataFrame.unionByName, reports).withColumn("status", status)


def build_foreign_key_report(
    fact_name: str, fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Count total, null-key and orphan rows for each foreign key column of a fact table.

    All keys must have the same type. Fact and dimension keys are unioned and aggregated instead of
    joined, so the fact table is scanned once and hot keys are pre-aggregated before the shuffle.
    """
    keys = list(dimensions)
    fact_keys = fact.unpivot([], keys, "column_name", "key").withColumn(
        "in_fact", lit(True)
    )
    # Add null as a known key per column, so nulls are not orphans and empty tables are reported.
    null_keys = fact.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(keys)), lit(None)
    )
    known_keys = reduce(
        DataFrame.union,
        [dim.select(lit(key), key) for key, dim in dimensions.items()],
        null_keys,
    )
    key_counts = (
        fact_keys.union(known_keys.withColumn("in_fact", lit(False)))
        .groupBy("column_name", "key")
        .agg(count_if("in_fact").alias("uses"), bool_and("in_fact").alias("is_unknown"))
    )
    conditions = {"null_rows": col("key").isNull(), "orphan_rows": col("is_unknown")}
    return (
        key_counts.groupBy("column_name")
        .agg(
            F.sum("uses").alias("fact_rows"),
            *[
                F.sum(col("uses") * cond.cast("int")).alias(n)
                for n, cond in conditions.items()
            ],
        )
        .select(lit(fact_name).alias("relation"), "*")
    )


def _count_failures(
    df: DataFrame, failure_predicates: Mapping[Check, Column]
) -> DataFrame:
    results = [
        struct(
            lit(check.relation).alias("relation"),
            lit(check.kind.value).alias("check_name"),
            lit(check.column).alias("column_name"),
            count_if(predicate).alias("failures"),
        )
        for check, predicate in failure_predicates.items()
    ]
    return df.agg(array(*results).alias("results")).select(inline("results"))


class TooFewRowsError(RuntimeError):
    """Raised when an input has fewer rows than a size rule requires."""


@dataclass(frozen=True)
class SizeRule:
    """A minimum row count for an input. `on_fail` selects whether to `skip` it or `raise`."""

    min_rows: int
    on_fail: str = "skip"

    def __post_init__(self) -> None:
        if self.on_fail not in ("skip", "raise"):
            raise ValueError(f"on_fail must be 'skip' or 'raise', not {self.on_fail!r}")

    def admits(self, row_count: Column) -> Column:
        """Return a predicate for meeting the minimum row count, for reports that must not raise."""
        return row_count >= self.min_rows

    def guard(self, name: str, row_count: int) -> bool:
        """Return whether an input has enough rows. If not, warn or raise according to `on_fail`."""
        if row_count >= self.min_rows:
            return True
        message = (
            f"{name} has {row_count} rows, fewer than the {self.min_rows} required"
        )
        if self.on_fail == "raise":
            raise TooFewRowsError(message)
        log.warning("%s; skipped", message)
        return False


@dataclass(frozen=True)
class FreshnessLimits:
    """Warning and error thresholds for the time since a source was last loaded."""

    warn_after: timedelta = timedelta(hours=6)
    error_after: timedelta = timedelta(hours=24)

    def __post_init__(self) -> None:
        if not timedelta(0) < self.warn_after <= self.error_after:
            raise ValueError("warn_after must be positive and at most error_after")

    def status(self, age: Column) -> Column:
        """Map an age interval to `pass`, `warn` or `error`. A never-loaded source is an error."""
        return (
            when(age <= lit(self.warn_after), "pass")
            .when(age <= lit(self.error_after), "warn")
            .otherwise("error")
        )
