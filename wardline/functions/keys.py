"""Row and natural keys.

Natural keys are hex MD5 digests of an unambiguous encoding of their
parts. Row keys come from the position of the record in its source file
(file path and row index of the Parquet scan), so exact repeat rows get
different keys, the keys are the same every time the plan is evaluated,
and no shuffle or window is needed to number duplicates. They are kept as
a digest of the path and the plain index: neighbouring rows then have
similar keys, which compress well wherever a table is shuffled or saved.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITION = "_wl_position"


def md5_key(*parts: Column) -> Column:
    """Hex MD5 of the plain concatenation of ``parts`` (NULL if any is NULL)."""
    return F.md5(F.concat(*parts))


def natural_key(*cols: Column | str) -> Column:
    """Hex MD5 of the parts, each length-prefixed so no two tuples collide."""
    encoded = []
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        s = c.cast("string")
        encoded.append(F.when(s.isNull(), F.lit("-")).otherwise(F.concat(F.length(s).cast("string"), F.lit(":"), s)))
    return F.md5(F.concat_ws("|", *encoded))


def with_position(df: DataFrame) -> DataFrame:
    """Add ``_wl_position``: text naming where each row came from.

    For a file scan this is a digest of the file path and the row index. Other frames
    (built in memory, for instance) fall back to Spark's partition-local
    monotonically increasing id, which is unique within one evaluation.
    """
    try:
        pos = F.concat_ws("-", F.hex(F.xxhash64("_metadata.file_path")), F.col("_metadata.row_index").cast("string"))
        out = df.withColumn(POSITION, pos)
        out.schema  # resolve now, so a frame without file metadata falls back
        return out
    except AnalysisException:
        return df.withColumn(POSITION, F.monotonically_increasing_id().cast("string"))


def position_key(*extra: Column) -> Column:
    """The row position, followed by any extra parts."""
    return F.concat_ws("-", F.col(POSITION), *[F.coalesce(e.cast("string"), F.lit("")) for e in extra])
