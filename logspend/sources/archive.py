"""The cold archive: gzip text of original lines in hour folders.

Files lie at ``YYYY/MM/DD/HH/name.jsonl.gz``, the layout that range requests
select by. Tasks write them in place. A catalogue beside them lists the files with
their hours, lines and bytes; a write becomes visible when its entries are added
there, in one step, so a failed write leaves nothing behind that a reader could see.

Lines are written and read with ``\\n`` as the only separator, so a carriage
return inside a line survives the round trip byte for byte.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logspend.config import cut_lineage
from logspend.functions import grammar as G
from logspend.functions import json as J
from logspend.functions.timeparse import iso_timestamp
from logspend.operators.sizing import join_small

# Bare layout: exactly five parts, YYYY/MM/DD/HH/name.
_BARE = r"^(\d+)/(\d+)/(\d+)/(\d+)/[^/]+$"
ARCHIVE_SUFFIX = ".jsonl.gz"
MAX_FILE_LINES = 1_000_000
MAX_READ_TASKS = 20_000


class RangeError(ValueError):
    """An invalid rehydration request: bad time, empty range or bad pattern."""


@dataclass(frozen=True)
class TimeRange:
    """A requested range [start, end) as ISO text; no zone means UTC, a trailing z or Z is allowed."""

    start: str
    end: str

    def checked(self, spark: SparkSession) -> tuple[Column, Column]:
        """Literal timestamps of the range; raises RangeError for bad times or start >= end."""
        row = spark.range(1).select(iso_time_text(F.lit(self.start)).alias("s"),
                                    iso_time_text(F.lit(self.end)).alias("e")).first()
        if row["s"] is None or row["e"] is None:
            raise RangeError(f"not an ISO time: {self.start!r} .. {self.end!r}")
        if row["s"] >= row["e"]:
            raise RangeError(f"empty range: {self.start!r} is not before {self.end!r}")
        return F.lit(row["s"]), F.lit(row["e"])


def iso_time_text(text: Column) -> Column:
    """A requested time: ISO text with outer white space ignored."""
    return iso_timestamp(F.regexp_replace(text, r"^\s+|\s+$", ""))


def check_pattern(spark: SparkSession, pattern: str | None) -> str | None:
    """Raise RangeError when the pattern does not compile as a Java regular expression."""
    if pattern is None:
        return None
    ok = spark.range(1).select(pattern_compiles(F.lit(pattern))).first()[0]
    if not ok:
        raise RangeError(f"pattern does not compile: {pattern!r}")
    return pattern


def pattern_compiles(pattern: Column) -> Column:
    """True when the text compiles as a Java regular expression (the syntax ``rlike`` uses)."""
    return F.call_function("try_reflect", F.lit("java.util.regex.Pattern"), F.lit("compile"),
                           pattern).isNotNull()


def bare_path_hour(path: Column) -> Column:
    """Hour of a relative path ``YYYY/MM/DD/HH/name`` with valid numbers; null for other layouts."""
    parts = [F.regexp_extract(path, _BARE, i) for i in range(1, 5)]
    ts = F.try_make_timestamp(*[p.cast("int") for p in parts], F.lit(0), F.lit(0).cast("decimal(8,6)"),
                              F.lit("UTC"))
    return F.when(path.rlike(_BARE), ts)


def hour_overlaps(hour: Column, start: Column, end: Column) -> Column:
    """Hour H is selected when H < end and H + 1 hour > start."""
    return (hour < end) & (hour + F.expr("INTERVAL 1 HOUR") > start)


def select_listed(lines: DataFrame, start: Column, end: Column) -> DataFrame:
    """Lines of a listed archive (path, line_no, raw) in selected files.

    Only ``.jsonl.gz`` files count; a file in the bare hour layout is
    selected when its hour overlaps the range, any other is always selected.
    """
    hour = bare_path_hour(F.col("path"))
    chosen = F.col("path").endswith(ARCHIVE_SUFFIX) & (hour.isNull() | hour_overlaps(hour, start, end))
    return lines.filter(chosen)


def written_hour(raw: Column) -> Column:
    """UTC hour of the time a stored line carries, or null.

    That is the ``ts``, else the ``eventTime`` of a JSON object, the leading time of a
    container line, or the bracketed time of an access line.
    """
    obj = J.single_value(raw, J.parse_listed(raw))
    container = F.when(raw.rlike(G.CRI_LINE), F.regexp_extract(raw, G.CRI_PARTS, 1))
    access = F.when(raw.rlike(G.ACCESS_TIME), F.regexp_extract(raw, G.ACCESS_TIME, 1))
    times = [iso_timestamp(text) for text in (J.string_field(obj, "ts"), J.string_field(obj, "eventTime"), container)]
    return F.date_trunc("hour", F.coalesce(*times, F.try_to_timestamp(access, F.lit("dd/MMM/yyyy:HH:mm:ss Z"))))


def not_blank(raw: Column) -> Column:
    return ~raw.rlike(r"^\s*$")


# ---------------------------------------------------------------------------
# Writing and reading an archive folder.

CATALOGUE = "_catalogue"
_ENTRY = "path string, hour timestamp, lines long, bytes long, change int"
_LINE = "path string, hour timestamp, line_no long, raw string"


def _file_system(spark: SparkSession, path: str):
    """Spark's own file system for a path, the path itself, and the class of further paths."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path
    home = jvm_path(path)
    return home.getFileSystem(spark._jsc.hadoopConfiguration()), home, jvm_path


def _open_folder(root: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a shared folder, for use inside tasks."""
    if "://" not in root:
        return fs.LocalFileSystem(), root.removeprefix("file:")
    return fs.FileSystem.from_uri(root)


def _file_writer(root: str, max_lines: int):
    """Write sorted (folder, name, raw) rows to gzip files and return a catalogue entry for each.

    A task that runs again writes files of new names. Those of the lost try are in no catalogue.
    """
    def write(batches):
        system, home = _open_folder(root)
        key, path, out, lines, size, done = None, None, None, 0, 0, []
        for batch in batches:
            for folder, name, raw in zip(*(column.to_pylist() for column in batch.columns)):
                if (folder, name) != key or (lines >= max_lines and name[-1:] == "-"):
                    if out is not None:
                        out.close()
                        done.append((path, lines, size))
                    key, lines, size = (folder, name), 0, 0
                    path = f"{folder}/{name}{uuid.uuid4().hex if name[-1:] == '-' else ''}{ARCHIVE_SUFFIX}".lstrip("/")
                    system.create_dir(f"{home}/{path}".rpartition("/")[0], recursive=True)
                    out = system.open_output_stream(f"{home}/{path}", compression="gzip")
                line = raw.encode("utf-8", "surrogatepass")
                out.write(line + b"\n")
                lines, size = lines + 1, size + len(line)
        if out is not None:
            out.close()
            done.append((path, lines, size))
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], names=["path", "lines", "bytes"])

    return write


def write_files(lines: DataFrame, root: str, commit: str, replaced: DataFrame | None = None) -> None:
    """Write sorted (folder, name, raw) rows and enter their files in the catalogue, all at once.

    A name that ends in ``-`` gets a unique ending, and a new file every MAX_FILE_LINES lines.
    The files in ``replaced`` (path, hour, lines, bytes) leave the catalogue in the same step, so a
    reader sees either the old files or the new ones. Nothing is deleted. A ``commit`` that is
    there already is complete and is not written again.
    """
    spark = lines.sparkSession
    target = f"{root}/{CATALOGUE}/{commit}"
    files, home, new_path = _file_system(spark, target)
    if files.exists(new_path(home, "_SUCCESS")):
        return
    entries = cut_lineage(lines.select("folder", "name", F.coalesce("raw", F.lit("")).alias("raw"))
                          .mapInArrow(_file_writer(root, MAX_FILE_LINES), "path string, lines long, bytes long"))
    entries = entries.select("path", bare_path_hour(F.col("path")).alias("hour"), "lines", "bytes", F.lit(1).alias("change"))
    if replaced is not None:
        entries = entries.unionByName(replaced.select("path", "hour", "lines", "bytes", F.lit(-1).alias("change")))
    # One small file, so that it appears whole or not at all.
    (entries.coalesce(1).write.mode("overwrite")
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(target))


def write_archive(lines: DataFrame, root: str, name: str | None = None) -> None:
    """Append ``raw`` lines, gzip-compressed, under the hour of their ``hour`` column.

    Lines without an hour go to the folder ``undated``, which every range reads.
    Lines of one hour are clustered before writing with a rebalance, which
    adaptive execution splits when an hour is large, so a busy hour is
    written by many tasks. Tasks write files where they stay.

    ``name`` identifies the write. Repeating a write of the same name after a
    failure finishes it and adds nothing twice, which streams rely on.
    """
    folder = F.coalesce(F.date_format("hour", "yyyy/MM/dd/HH"), F.lit("undated"))
    placed = (lines.select(folder.alias("folder"), F.lit("lines-").alias("name"), "raw")
              .hint("rebalance", "folder").sortWithinPartitions("folder"))
    write_files(placed, root, name or uuid.uuid4().hex)


def catalogue(spark: SparkSession, root: str) -> DataFrame:
    """The files of an archive: path below ``root``, hour (null outside the hour layout), lines and bytes.

    An archive that was never catalogued is listed instead; its line counts are null.
    """
    files, home, new_path = _file_system(spark, f"{root}/{CATALOGUE}")
    if files.exists(home):
        entries = spark.read.schema(_ENTRY).option("recursiveFileLookup", "true").parquet(f"{root}/{CATALOGUE}")
        return (entries.groupBy("path", "hour", "lines", "bytes").agg(F.sum("change").alias("change"))
                .where("change > 0").drop("change"))
    files.mkdirs(new_path(root))
    below = F.substring_index("path", new_path(root).toUri().getRawPath().rstrip("/") + "/", -1)
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", f"*{ARCHIVE_SUFFIX}").load(root))
    return found.select(below.alias("path"), bare_path_hour(below).alias("hour"), F.lit(None).cast("long").alias("lines"),
                        F.lit(None).cast("long").alias("bytes"))


def read_files(files: DataFrame, root: str) -> DataFrame:
    """Every line of the given catalogue entries: path, hour, line_no (from 1) and raw, one task per file or so."""
    def read(batches):
        system, home = _open_folder(root)
        for batch in batches:
            for path, hour in zip(batch.column(0).to_pylist(), batch.column(1)):
                number, rest = 0, b""
                with system.open_input_stream(f"{home}/{path}", compression="gzip") as source:
                    while data := source.read(4 << 20):
                        *lines, rest = (rest + data).split(b"\n")
                        yield rows(path, hour, number, lines)
                        number += len(lines)
                if rest:
                    yield rows(path, hour, number, [rest])

    def rows(path, hour, number, lines):
        count = len(lines)
        return pa.RecordBatch.from_arrays(
            [pa.repeat(path, count), pa.repeat(hour, count), pa.array(range(number + 1, number + count + 1), pa.int64()),
             pa.array(lines, pa.binary()).cast(pa.string())], names=["path", "hour", "line_no", "raw"])

    tasks = max(1, min(files.count(), MAX_READ_TASKS))
    return files.select("path", "hour").repartition(tasks).mapInArrow(read, _LINE)


def read_archive(spark: SparkSession, root: str, start: Column | None = None,
                 end: Column | None = None) -> DataFrame:
    """Lines of an archive folder: path below ``root``, line_no, raw, hour.

    With a range, files are chosen from the catalogue as in ``select_listed``; the others are neither
    listed nor opened.
    """
    files = catalogue(spark, root)
    if start is not None:
        files = files.where(F.col("hour").isNull() | hour_overlaps(F.col("hour"), start, end))
    return read_files(files, root).select("path", "line_no", "raw", "hour")


def refile(spark: SparkSession, root: str) -> DataFrame:
    """Move the dated lines of stray files, whose path names no hour, to the hours they carry.

    Returns every line of the stray files: path, line_no, hour (null if it carries no time) and raw. A
    file that gives up lines is replaced by one with the rest of them; other files stay. Fails, before
    any reader sees a change, if lines would be lost or doubled.
    """
    stray = cut_lineage(catalogue(spark, root).where("hour is null"))
    lines = cut_lineage(read_files(stray, root).withColumn("hour", written_hour(F.col("raw"))))
    emptied = lines.where("hour is not null").select("path").distinct()
    replaced = stray.join(emptied, "path").join(lines.groupBy("path").agg(F.count(F.lit(1)).alias("read")), "path")
    if replaced.where("lines <> read").limit(1).count():
        raise RuntimeError(f"stray files of {root} hold other lines than their catalogue says")
    folder = F.coalesce(F.date_format("hour", "yyyy/MM/dd/HH"), F.regexp_extract("path", "^(.*)/", 1))
    base = F.concat(F.regexp_extract("path", r"([^/]*)\.jsonl\.gz$", 1), F.lit("-rest-"))
    moved = lines.join(emptied, "path").select(
        folder.alias("folder"), F.when(F.col("hour").isNull(), base).otherwise(F.lit("refiled-")).alias("name"), "raw")
    if not emptied.isEmpty():
        write_files(moved.hint("rebalance", "folder", "name").sortWithinPartitions("folder", "name"), root,
                    uuid.uuid4().hex, replaced)
    return lines


MERGED = "merged-"


def compact(spark: SparkSession, root: str) -> DataFrame:
    """Merge the files of every hour into few large ones, and return the lines of all hours with their position.

    Lines keep their order: by old path, then place in the file. Hours without new files since the
    last run stay as they are. Readers change from the old files to the new ones in one step.
    """
    files = cut_lineage(catalogue(spark, root).where("hour is not null"))
    fresh = files.where(~F.substring_index("path", "/", -1).startswith(MERGED)).select("hour").distinct()
    old = files.join(fresh, "hour")
    if not old.isEmpty():
        run = uuid.uuid4().hex[:8]
        ordered = cut_lineage(read_files(old, root)).repartitionByRange("hour", "path", "line_no") \
            .sortWithinPartitions("hour", "path", "line_no")
        # Names ascend with the ranges of lines that the tasks hold.
        name = F.format_string(f"{MERGED}{run}-%06d", F.spark_partition_id())
        write_files(ordered.select(F.date_format("hour", "yyyy/MM/dd/HH").alias("folder"), name.alias("name"), "raw"),
                    root, run, old)
    merged = cut_lineage(catalogue(spark, root).where("hour is not null"))
    before = F.sum("lines").over(Window.partitionBy("hour").orderBy("path").rowsBetween(Window.unboundedPreceding, -1))
    offsets = merged.select("path", F.coalesce(before, F.lit(0)).alias("before"))
    return (join_small(read_files(merged, root), offsets, "path")
            .select("hour", (F.col("before") + F.col("line_no")).alias("position"), "raw"))


def rehydrate_folder(spark: SparkSession, root: str, start: str, end: str,
                     pattern: str | None = None) -> DataFrame:
    """Non-blank lines of the hours overlapping [start, end), optionally matching ``pattern``."""
    s, e = TimeRange(start, end).checked(spark)
    check_pattern(spark, pattern)
    df = read_archive(spark, root, s, e).filter(not_blank(F.col("raw")))
    if pattern is not None:
        df = df.filter(F.col("raw").rlike(pattern))
    return df
