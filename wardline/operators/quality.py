"""Declarative data checks.

A table's checks run as one aggregate over the table, so a check report
costs one pass however many checks there are. The result is unpivoted to
one row per check: table_name, column_name, check_name, failures, passed.

Failure counts: ``not_null`` counts NULLs; ``unique`` the non-NULL count
minus the distinct non-NULL count; ``min``/``max`` the values below/above
the bound (NULLs never break a bound); ``has_rows`` is 1 for an empty
table. ``column_name`` of ``has_rows`` is ``'*'``. ``value`` takes any SQL
aggregate in place of a column, such as ``sum(billing_amount) / count(*)``,
and is 1 if the result differs from the expected one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECK_KINDS = ("not_null", "unique", "min", "max", "has_rows", "value")


@dataclass(frozen=True)
class Check:
    column: str
    kind: str
    bound: float | None = None

    def __post_init__(self) -> None:
        if self.kind not in CHECK_KINDS:
            raise ValueError(f"unknown check kind {self.kind!r}")
        if self.kind in ("min", "max", "value") and self.bound is None:
            raise ValueError(f"{self.kind} check on {self.column} needs a bound")

    def failures(self) -> Column:
        if self.kind == "value":
            return F.when(F.expr(self.column).eqNullSafe(F.lit(self.bound)), F.lit(0)).otherwise(F.lit(1))
        c = F.col(self.column) if self.column != "*" else None
        if self.kind == "not_null":
            return F.count_if(c.isNull())
        if self.kind == "unique":
            return F.count(c) - F.count_distinct(c)
        if self.kind == "min":
            return F.count_if(c < F.lit(self.bound))
        if self.kind == "max":
            return F.count_if(c > F.lit(self.bound))
        return F.when(F.count(F.lit(1)) == 0, F.lit(1)).otherwise(F.lit(0))


def not_null(*cols: str) -> list[Check]:
    return [Check(c, "not_null") for c in cols]


def key(col: str) -> list[Check]:
    """A key column: not NULL and unique."""
    return [Check(col, "not_null"), Check(col, "unique")]


def has_rows() -> Check:
    return Check("*", "has_rows")


def run_checks(table_name: str, df: DataFrame, checks: list[Check]) -> DataFrame:
    """Evaluate ``checks`` on ``df`` in one aggregate; one output row per check."""
    exprs = [chk.failures().cast("bigint").alias(f"_c{i}") for i, chk in enumerate(checks)]
    one = df.agg(*exprs)
    rows = F.array(
        *[
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(chk.column).alias("column_name"),
                F.lit(chk.kind).alias("check_name"),
                F.col(f"_c{i}").alias("failures"),
            )
            for i, chk in enumerate(checks)
        ]
    )
    out = one.select(F.inline(rows))
    return out.withColumn("passed", F.col("failures") == 0)


def failed_checks(report: DataFrame) -> DataFrame:
    return report.where(~F.col("passed"))
