"""Marked stretches of texts, as arrays of structs with ``start`` and ``end`` in code points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def merged_spans(spans: Column) -> Column:
    """Spans in order, with overlapping ones joined, as ``array<struct<start, end>>``."""
    plain = F.transform(F.array_sort(spans), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))

    def add(done: Column, s: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        overlaps = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= s["start"])
        return F.when(overlaps, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(s)))

    return F.aggregate(plain, F.array().cast("array<struct<start: int, end: int>>"), add)


def replace_spans(text: Column, spans: Column, by: str = "") -> Column:
    """The text with each span replaced; spans are in order and don't overlap."""
    state = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(s: Column, span: Column) -> Column:
        before = F.substring(text, s["at"] + 1, span["start"] - s["at"])
        return F.struct(F.concat(s["out"], before, F.lit(by)).alias("out"), span["end"].alias("at"))

    done = F.aggregate(spans, state, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def with_text(docs: DataFrame, text: Column, changed: Column) -> DataFrame:
    """``docs`` with a new ``text`` and, where it changed, a new ``n_chars`` if there is that column."""
    columns = {"text": F.when(changed, text).otherwise(F.col("text"))}
    out = docs.withColumns({"_changed": changed} | columns)
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", F.when(F.col("_changed"), length).otherwise(F.col("n_chars")))
    return out.drop("_changed")
