"""Checks across tables: an expected and an actual number per check.

Each side is a column of a one-row frame, so any aggregate can be declared.
Missing references are found by joining a table with the distinct keys of the
one it refers to, all of its references in one pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Relative difference up to which two sums agree.
TOLERANCE = 1e-9


def measured(df: DataFrame, references: dict[str, tuple[str, DataFrame, str]], **aggregates: str) -> DataFrame:
    """One row with ``aggregates`` (SQL) over ``df``, and per reference the rows whose value is missing elsewhere.

    ``references`` gives for each name a column, a table and the column there that must hold its non-NULL values.
    """
    for name, (column, table, key) in references.items():
        known = table.select(F.col(key).alias(f"_{name}")).distinct().withColumn(f"_{name}_known", F.lit(True))
        df = df.join(known, df[column] == F.col(f"_{name}"), "left")
    lost = [F.count_if(F.col(column).isNotNull() & F.col(f"_{name}_known").isNull()).alias(name) for name, (column, *_) in references.items()]
    return df.agg(*[F.expr(sql).alias(name) for name, sql in aggregates.items()], *lost)


def reconciled(checks: dict[str, tuple[str, str]], *frames: DataFrame) -> DataFrame:
    """One row per check: ``check_name, expected, actual, passed``.

    A check is a pair of SQL expressions over the columns of the one-row
    ``frames``. NULL, as a sum over no rows gives, counts as 0.
    """
    named = [f.select(F.inline(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in f.columns]))) for f in frames]
    together = reduce(DataFrame.unionAll, named).agg(F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias("all"))  # a few figures
    one = together.select(*[F.col("all")[c].alias(c) for f in frames for c in f.columns])
    rows = [
        F.struct(F.lit(name).alias("check_name"), *[F.coalesce(F.expr(sql).cast("double"), F.lit(0.0)).alias(side) for side, sql in zip(("expected", "actual"), pair)])
        for name, pair in checks.items()
    ]
    apart, size = F.abs(F.col("expected") - F.col("actual")), F.greatest(F.abs("expected"), F.abs("actual"))
    return one.select(F.inline(F.array(*rows))).withColumn("passed", apart <= size * TOLERANCE)
