"""WARC archives of web pages, each record compressed with a shared dictionary.

An archive file starts with a skippable Zstandard frame that holds a dictionary
built from records of the crawl. Each record is a frame of its own, so a reader
can start at any record. A payload that several pages share is stored once; the
other pages get ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspend.config import cut_lineage, run_dir
from logspend.llm.ranks import hash_unit

# Magic number of the skippable frame that holds the dictionary of a WARC file.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
# Pages the dictionary is built from, and bytes used of each, at most.
SAMPLE_PAGES = 500
SAMPLE_BYTES = 8 << 10
LEVEL = 3
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder that all executors share."""
    if "://" not in uri:
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One uncompressed WARC record; a revisit keeps the HTTP header and drops the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:x-page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            "Content-Type: application/http;msgtype=response", f"WARC-Payload-Digest: sha1:{digest_of(payload)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:x-page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    block = http + payload if refers_to is None else http
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """Fields of one uncompressed record. A payload that does not match its digest is an error."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    page = lambda urn: int(urn[len("<urn:x-page:"):-1]) if urn and urn != "<urn:x-page:>" else None
    response = fields["WARC-Type"] == "response"
    if response and (len(payload) != size or digest_of(payload) != digest):
        raise ValueError(f"damaged payload of record {fields['WARC-Record-ID']}")
    return {"page_id": page(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "payload_bytes": size,
            "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": page(fields.get("WARC-Refers-To")),
            "html": payload.decode("utf-8", "surrogatepass") if response else None}


def build_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary trained on records, or their plain bytes where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, d=8, k=200).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every page into archive files under ``folder``, one file per task.

    ``pages`` holds page_id, url and html; a null html is an empty payload. Of
    pages with equal payloads the one with the largest page_id holds it, and the
    others revisit it; a page without an id always holds its own. Returns the
    path and record count of every file. A task that is run again writes a new
    file, and only listed files belong to the archive.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    share = min(1.0, SAMPLE_PAGES / max(pages.count(), 1))
    sample = (pages.where(hash_unit("page_id", F.lit("dictionary")) < share)
              .select("page_id", "url", F.substring("html", 1, SAMPLE_BYTES).alias("html")).limit(2 * SAMPLE_PAGES))
    dictionary = build_dictionary([record(*row, None, date) for row in
                                   ((r["page_id"], r["url"], r["html"].encode()) for r in sample.collect())])
    digest = F.sha1(F.col("html").cast("binary"))
    holders = (pages.groupBy(digest.alias("digest")).agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n"))
               .where("n > 1").select("digest", "holder"))
    planned = (pages.withColumn("digest", digest).join(holders, "digest", "left")
               .select("page_id", "url", "html", F.when(F.col("page_id") < F.col("holder"), F.col("holder")).alias("refers_to")))

    def write(batches):
        system, path = open_folder(folder)
        packer, out, name, count = None, None, f"{path}/{uuid.uuid4().hex}.warc.zst", 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    out = system.open_output_stream(name, compression=None)
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                    packer = zstandard.ZstdCompressor(LEVEL, zstandard.ZstdCompressionDict(dictionary))
                out.write(packer.compress(record(page_id, url, html.encode("utf-8", "surrogatepass"), refers_to, date)))
                count += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([name.removeprefix(path + "/")]), pa.array([count], pa.int64())],
                                             names=["file", "records"])

    return cut_lineage(planned.mapInArrow(write, "file string, records long"))


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """Every record of the listed archive files; html is null for revisits."""
    def read(batches):
        system, path = open_folder(folder)
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            with system.open_input_stream(f"{path}/{name}", compression=None) as source:
                magic, size = struct.unpack("<II", source.read(8))
                if magic != DICTIONARY_FRAME:
                    raise ValueError(f"{name} does not start with a dictionary")
                unpacker = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(source.read(size)))
                rows, held, left, frame = [], 0, b"", unpacker.decompressobj()
                parts = []
                while data := left or source.read(1 << 20):
                    parts.append(frame.decompress(data))
                    left = frame.unused_data if frame.eof else b""
                    if frame.eof:
                        rows.append(parse(b"".join(parts)))
                        held += rows[-1]["payload_bytes"]
                        parts, frame = [], unpacker.decompressobj()
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    whole, text = pa.int64(), pa.string()
    schema = pa.schema([("page_id", whole), ("url", text), ("payload_bytes", whole), ("payload_digest", text),
                        ("record_type", text), ("refers_to", whole), ("html", text)])
    return (files.select("file").repartition(max(1, files.rdd.getNumPartitions()))
            .mapInArrow(read, "page_id long, url string, payload_bytes long, payload_digest string, "
                              "record_type string, refers_to long, html string"))


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive all pages and return what the archives hold, read back from the files."""
    folder = folder or run_dir(pages.sparkSession, "warc")
    return read_archives(write_archives(pages, folder), folder)
