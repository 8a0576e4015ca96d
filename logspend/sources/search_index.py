"""An index of the archive's text: which files can hold a searched text at all.

For every file, the index lists the sequences of three bytes that its lines contain. A file that
lacks one of those of the searched text cannot hold it and is not opened. The index is a table
sorted by sequence, so a search joins with the few sequences it asks for. It grows by the files that
are new in the catalogue; files that left the catalogue are ignored.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logspend.config import cut_lineage
from logspend.operators.sizing import join_small
from logspend.operators.usage import find_terms
from logspend.sources.archive import MAX_READ_TASKS, _file_system, _open_folder, catalogue, read_files

INDEX = "_search_index"
GRAM = 3
_NEWLINE = 10


def _grams_of_files(root: str):
    """The distinct sequences of every file, without those that cross lines."""
    def read(batches):
        system, home = _open_folder(root)
        for batch in batches:
            for path, file in zip(*(column.to_pylist() for column in batch.columns)):
                seen, rest = np.zeros(1 << 8 * GRAM, dtype=bool), b""
                with system.open_input_stream(f"{home}/{path}", compression="gzip") as source:
                    while data := source.read(4 << 20):
                        text = np.frombuffer(rest + data, dtype=np.uint8).astype(np.int32)
                        seen[(text[:-2] << 16) | (text[1:-1] << 8) | text[2:]] = True
                        rest = (rest + data)[1 - GRAM:]
                grams = np.flatnonzero(seen).astype(np.int32)
                inside = (grams >> 16 != _NEWLINE) & (grams >> 8 & 255 != _NEWLINE) & (grams & 255 != _NEWLINE)
                grams = pa.array(grams[inside])
                yield pa.RecordBatch.from_arrays([grams, pa.repeat(pa.scalar(file, pa.int64()), len(grams))], names=["gram", "file"])

    return read


def _keyed(files: DataFrame) -> DataFrame:
    """Files with a short key. Should two share one, both are opened where either could match."""
    return files.withColumn("file", F.xxhash64("path"))


def _indexed(spark: SparkSession, root: str) -> DataFrame:
    files, home, _ = _file_system(spark, f"{root}/{INDEX}/files")
    if not files.exists(home):
        return spark.createDataFrame([], "path string")
    return spark.read.schema("path string").option("recursiveFileLookup", "true").parquet(f"{root}/{INDEX}/files")


def index_archive(spark: SparkSession, root: str) -> int:
    """Index the files of an archive that are not indexed yet, and return how many those were.

    Files count as indexed only after all their sequences are saved, so an interrupted run is simply repeated.
    """
    fresh = cut_lineage(_keyed(catalogue(spark, root).join(_indexed(spark, root), "path", "left_anti")).select("path", "file"))
    count = fresh.count()
    if count:
        run = uuid.uuid4().hex
        grams = fresh.repartition(min(count, MAX_READ_TASKS)).mapInArrow(_grams_of_files(root), "gram int, file long")
        cut_lineage(grams).repartitionByRange("gram", "file").sortWithinPartitions("gram", "file") \
            .write.parquet(f"{root}/{INDEX}/grams/{run}")
        fresh.select("path").coalesce(1).write.parquet(f"{root}/{INDEX}/files/{run}")
    return count


def files_for(spark: SparkSession, root: str, terms: DataFrame) -> DataFrame:
    """Catalogue entries of the files that the index can't rule out for every ``term``.

    Files without an index are among them. A term of under three bytes rules nothing out.
    """
    files = cut_lineage(_keyed(catalogue(spark, root)))
    terms = terms.where("term <> ''").select("term", F.encode("term", "UTF-8").alias("text")).distinct()
    size = F.octet_length("text")
    if not terms.where(size < GRAM).isEmpty():
        return files.drop("file")
    unknown = files.join(_indexed(spark, root), "path", "left_anti")
    if unknown.count() == files.count():
        return files.drop("file")
    pieces = F.transform(F.sequence(F.lit(1), size - GRAM + 1), lambda at: F.conv(F.hex(F.substring("text", at, F.lit(GRAM))), 16, 10).cast("int"))
    wanted = terms.select("term", F.array_distinct(pieces).alias("grams"))
    wanted = cut_lineage(wanted.select("term", F.size("grams").alias("needed"), F.explode("grams").alias("gram")))
    grams = spark.read.schema("gram int, file long").option("recursiveFileLookup", "true").parquet(f"{root}/{INDEX}/grams")
    # An interrupted run may have left a second copy of a file's sequences, so they are counted once.
    held = (join_small(grams, wanted, "gram").select("term", "needed", "file", "gram").distinct()
            .groupBy("term", "needed", "file").count().where("count = needed").select("file").distinct())
    return files.join(held, "file", "left_semi").unionByName(unknown).distinct().drop("file")


def find_in_archive(spark: SparkSession, root: str, terms: DataFrame) -> DataFrame:
    """Per ``term`` and file that holds it literally: term, path, lines with it and the number of the first one.

    Null and empty terms find nothing. Only files that the index can't rule out are opened, each once for all terms.
    """
    terms = terms.select("term").where("term <> ''").distinct()
    found = find_terms(read_files(cut_lineage(files_for(spark, root, terms)), root), terms)
    return (found.select("path", "line_no", F.explode("terms").alias("term")).groupBy("term", "path")
            .agg(F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line")))
