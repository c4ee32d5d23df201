"""Web archives with a two-level capture index.

Pages become WARC records, each compressed on its own, so one can be read without
the rest of its file.  The index sorts captures by reversed host and path, cuts
them into compressed blocks and keeps the first key of each block in a sparse
directory.  A lookup searches the directory, unpacks the blocks that can hold its
keys and reads only the byte ranges they name.

Archives are written and read by the tasks themselves with Arrow's file systems,
in the shared folder that the session's ``spark.checkpoint.dir`` names.
"""

from __future__ import annotations

import gzip
import hashlib
import math
import uuid
import zlib
from base64 import b32encode
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.tables import read_table, stored
from stratum.session import scratch_path

CAPTURES = "key string, file string, offset long, length long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload string"
KEY_CHARS = 200  # of a key, in the directory
LEVEL = 1  # compression


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system and path for a folder that Spark names; ``s3a`` and ``s3n`` are Hadoop's words for ``s3``."""
    for hadoop in ("s3a://", "s3n://"):
        uri = uri.replace(hadoop, "s3://", 1) if uri.startswith(hadoop) else uri
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), uri) if "://" not in uri else fs.FileSystem.from_uri(uri)


def url_key(url: Column) -> Column:
    """Host in reverse order, then path and query: ``com,example,www)/a?b``.  A null URL has the key ``-``."""
    bare = F.regexp_replace(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?|#.*$", "")
    host = F.regexp_extract(bare, r"^[^/?]*", 0)
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.substring(bare, F.length(host) + 1, 1 << 30)), F.lit("-"))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, revisit: bool) -> bytes:
    """One WARC record; a revisit names the record that holds its payload instead of repeating it."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (b"" if revisit else payload)
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", "WARC-Date: 1970-01-01T00:00:00Z"]
    if url is not None:
        lines.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{first}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += [f"WARC-Payload-Digest: sha1:{digest}", f"Payload-Length: {len(payload)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple:
    """The fields of RECORDS; length and digest of a stored payload are taken from its bytes."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    number = lambda name: int(n) if (n := fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
    payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    kind = fields["WARC-Type"]
    size, digest, text = int(fields["Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:"), None
    if kind == "response":
        if (len(payload), sha1(payload)) != (size, digest):
            raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
        text = payload.decode("utf-8", "surrogatepass")
    return number("WARC-Record-ID"), fields.get("WARC-Target-URI"), kind, number("WARC-Refers-To"), size, digest, text


def sha1(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0, file_bytes: int = 256_000_000) -> DataFrame:
    """Write a record for every row of page_id, url and html; returns where each lies (key, file, offset, length).

    Of pages with equal html of at least ``least_bytes`` bytes, the one with the
    smallest page_id is stored and the others refer to it.  Null html counts as
    empty.  Rows that repeat a page_id and its html are of the same type.
    A task that runs again writes new files; only those it reports are used.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    known = pages.select("page_id", "url", html.alias("html"), F.unhex(F.sha1(html.cast("binary"))).alias("digest"))
    copies = known.select("page_id", "digest").distinct()
    first = copies.groupBy("digest").agg(F.min("page_id").alias("first"))
    # Only ids and digests meet by digest, so a payload that very many pages share moves little; pages then move by their own id.
    firsts = copies.join(first, "digest").select(F.col("page_id").alias("_id"), F.col("digest").alias("_digest"), "first")
    dealt = known.join(firsts, F.col("page_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest"))).select("page_id", "url", "html", "digest", "first", url_key(F.col("url")).alias("key"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = file_system(folder)
        store.create_dir(path, recursive=True)
        out, name, at = None, "", 0
        for b in batches:
            rows = []
            for page_id, url, text, digest, first, key in b.astype({"page_id": "Int64", "first": "Int64"}).itertuples(index=False):
                if out is None or at > file_bytes:
                    if out:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                page_id, first = (None if pd.isna(x) else int(x) for x in (page_id, first))
                payload = text.encode("utf-8", "surrogatepass")
                revisit = len(payload) >= least_bytes and page_id != first
                data = gzip.compress(record(page_id, url, payload, b32encode(digest).decode(), first, revisit), LEVEL, mtime=0)
                out.write(data)
                rows.append((key, name, at, len(data)))
                at += len(data)
            yield pd.DataFrame(rows, columns=["key", "file", "offset", "length"])
        if out:
            out.close()

    return stored(dealt.mapInPandas(write, CAPTURES), "captures")


@dataclass
class CaptureIndex:
    """``blocks``: number and compressed lines; ``first``: the start of each block's first key, in order."""

    folder: str
    blocks: DataFrame
    first: list[str]


def build_index(captures: DataFrame, folder: str, block_lines: int = 3000, directory_entries: int = 100_000) -> CaptureIndex:
    """Sort captures by key into compressed blocks.

    Blocks grow beyond ``block_lines`` where there would be over about
    ``directory_entries`` of them, so the directory always fits in memory.
    """
    spark = captures.sparkSession
    lines = max(block_lines, math.ceil(captures.count() / directory_entries))

    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, part, number = None, TaskContext.get().partitionId(), count()
        for b in batches:
            waiting = b if waiting is None else pd.concat([waiting, b])
            while len(waiting) >= lines:
                yield block(waiting.iloc[:lines], part, next(number))
                waiting = waiting.iloc[lines:]
        if waiting is not None and len(waiting):
            yield block(waiting, part, next(number))

    def block(rows: pd.DataFrame, part: int, number: int) -> pd.DataFrame:
        text = "\n".join("\t".join(map(str, r)) for r in rows.itertuples(index=False))
        return pd.DataFrame({"first": [rows["key"].iloc[0][:KEY_CHARS]], "part": [part], "number": [number], "lines": [zlib.compress(text.encode("utf-8", "surrogatepass"))]})

    order = ["key", "file", "offset"]
    clean = captures.withColumn("key", F.translate("key", "\t\n", "  "))
    blocks = stored(clean.repartitionByRange(*order).sortWithinPartitions(*order).select("key", "file", "offset", "length").mapInPandas(compress, "first string, part int, number int, lines binary"), "capture-blocks")
    # Directory: one short row per block.  Blocks with the same first key stay in the order of their lines, so the next key is in the last of them.
    directory = sorted(tuple(r) for r in blocks.select("first", "part", "number").collect())
    numbers = spark.createDataFrame([(part, number, i) for i, (_, part, number) in enumerate(directory)], "part int, number int, block int")
    return CaptureIndex(folder, blocks.join(numbers, ["part", "number"]).select("block", "lines"), [k for k, _, _ in directory])


def read_captures(index: CaptureIndex, urls: DataFrame) -> DataFrame:
    """Every record whose URL has the key of one in ``urls`` (column url), once each: the columns of RECORDS."""
    spark = urls.sparkSession
    keys = stored(urls.select(F.translate(url_key(F.col("url")), "\t\n", "  ").alias("key")).distinct(), "asked-keys")
    shared, folder = spark.sparkContext.broadcast(index.first), index.folder

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, hit = shared.value, set()
        for b in batches:
            for key in b["key"]:
                key = key[:KEY_CHARS]
                hit.update(range(max(bisect_left(first, key) - 1, 0), bisect_right(first, key)))
        yield pd.DataFrame({"block": sorted(hit)}, dtype="int32")

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for lines in b["lines"]:
                rows = [r.split("\t") for r in zlib.decompress(lines).decode("utf-8", "surrogatepass").split("\n")]
                yield pd.DataFrame(rows, columns=["key", "file", "offset", "length"]).astype({"offset": "int64", "length": "int64"})

    touched = keys.mapInPandas(search, "block int").distinct()
    ranges = index.blocks.join(touched, "block").select("lines").mapInPandas(unpack, CAPTURES).join(keys, "key", "left_semi")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = file_system(folder)
        name, source = None, None
        for b in batches:
            for start in range(0, len(b), 500):
                rows = []
                for file, offset, length in b.iloc[start : start + 500].itertuples(index=False):
                    if file != name:
                        name, source = file, store.open_input_file(f"{path}/{file}")
                    rows.append(parse(gzip.decompress(source.read_at(length, offset))))
                out = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORDS.split(", ")])
                yield out.astype({"page_id": "Int64", "refers_to": "Int64"})

    # Neighbouring ranges of a file are read together; parts of a file can go to different tasks.
    return ranges.select("file", "offset", "length").repartitionByRange("file", "offset").sortWithinPartitions("file", "offset").mapInPandas(read, RECORDS)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, index the archives, and look every page up again."""
    pages, folder = read_table(spark, root, "pages"), scratch_path(spark, "archive")
    index = build_index(write_archive(pages, folder), folder)
    return read_captures(index, pages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
