"""Line sources: text files read one row per line, or a table of lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logspend.config import prepare_session
from logspend.operators.sizing import join_small

_WHITE_ONLY = r"^[ \t\r]*$"


def keep_lines(raw: Column, skip_blank: bool = False) -> Column:
    """Non-empty lines; with ``skip_blank`` also drop lines of only spaces, tabs and CRs."""
    cond = raw != ""
    return cond & ~raw.rlike(_WHITE_ONLY) if skip_blank else cond


def scan_text_files(spark: SparkSession, paths, skip_blank: bool = False) -> DataFrame:
    """Mixed-format text files as one row per non-empty line: origin, line_no, raw, raw_bytes.

    ``\\n`` is the only separator, so a CR inside or at the end of a line is
    kept and counted. ``line_no`` is the 1-based position in the file;
    compressed files are read whole by one task, plain files in splits. Lines are
    numbered within their split, after the lines counted in the splits before it.
    """
    prepare_session(spark)
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = spark.read.option("lineSep", "\n").text(paths)
    df = df.select(F.col("_metadata.file_path").alias("origin"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_order"), F.col("value").alias("raw"))
    earlier = Window.partitionBy("origin").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = df.groupBy("origin", "_block").agg(F.count(F.lit(1)).alias("_n")) \
        .select("origin", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    in_split = F.row_number().over(Window.partitionBy("origin", "_block").orderBy("_order"))
    numbered = join_small(df, splits, ["origin", "_block"]) \
        .select("origin", (F.col("_before") + in_split).cast("bigint").alias("line_no"), "raw")
    return numbered.filter(keep_lines(F.col("raw"), skip_blank)) \
        .withColumn("raw_bytes", F.octet_length("raw").cast("bigint"))


def scan_lines(lines: DataFrame, skip_blank: bool = False) -> DataFrame:
    """Rows of a line table whose line is not empty (nor white space, with ``skip_blank``), with raw_bytes."""
    return lines.filter(keep_lines(F.col("raw"), skip_blank)) \
        .withColumn("raw_bytes", F.octet_length("raw").cast("bigint"))
