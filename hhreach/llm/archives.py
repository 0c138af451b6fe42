"""Web archives (WARC) written in shards whose content does not depend on the cluster.

Pages are sorted by id and cut into ranges by the running total of their bytes, taken over
the whole table, so the same pages always give the same ranges, however the work was split.
Each range is written as shards: every record is compressed on its own, and a new shard
starts when the compressed size is reached.  A shard is written under a temporary name and
then renamed; a manifest written at the end names the shards that count.  Tasks that run
again replace a file by an equal one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hhreach.llm import words
from hhreach.sources.sinks import cut_lineage

#: Compressed bytes after which the next record starts a new shard.
SHARD_BYTES = 64 << 20
#: Bytes of html that one task writes; 100 TB make 800,000 ranges, whose limits fit in 7 MB.
RANGE_BYTES = 128 << 20
#: Equal payloads of at least this many bytes are stored once.
MIN_REVISIT_BYTES = 0
#: Stated as the date of every record, so that a rerun writes the same bytes.
RECORD_DATE = "2024-01-01T00:00:00Z"

_SAFE = "!#$%&'()*+,/:;=?@[]~"
_MEMBER = "part long, page_id long, payload_digest string, member binary"
#: Revisits sent to every task at most; more of them are joined by a shuffle.
BROADCAST_REVISITS = 1_000_000
_MANIFEST = "file string, n_records long, n_bytes long, sha256 string"
_RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(kind: str, page_id: int | None, url: str | None, digest: str, n_bytes: int, block: bytes,
            refers_to: int | None = None) -> bytes:
    """One record as a gzip member of its own."""
    fields = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
              ("WARC-Date", RECORD_DATE), ("WARC-Payload-Digest", f"sha1:{digest}"), ("WARC-Block-Digest", f"sha1:{_digest(block)}"),
              ("X-Payload-Length", str(n_bytes)), ("Content-Type", "application/http; msgtype=response"),
              ("Content-Length", str(len(block)))]
    if url:
        fields.insert(2, ("WARC-Target-URI", quote(url, safe=_SAFE)))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def _http(n_bytes: int) -> bytes:
    return f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}\r\n\r\n".encode()


def _range_limits(pages: DataFrame, range_bytes: int) -> np.ndarray:
    """Smallest page id of each range of about ``range_bytes`` of html, but for the first range."""
    sizes = pages.where("page_id is not null").groupBy("page_id").agg(F.sum(F.octet_length("html")).alias("bytes"))
    ranged = cut_lineage(sizes.repartitionByRange("page_id").withColumn("range", F.spark_partition_id()))
    upto = Window.rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range, so this window holds as many rows as there are partitions.
    ahead = (ranged.groupBy("range").agg(F.sum("bytes").alias("bytes"))
                   .select("range", F.coalesce(F.sum("bytes").over(upto.orderBy("range")), F.lit(0)).alias("ahead")))
    before = F.coalesce(F.sum("bytes").over(upto.partitionBy("range").orderBy("page_id")), F.lit(0))
    limits = (ranged.withColumn("before", before).join(F.broadcast(ahead), "range")
                    .groupBy(F.floor((F.col("before") + F.col("ahead")) / range_bytes).alias("part")).agg(F.min("page_id").alias("first")))
    return np.sort(limits.toPandas()["first"].to_numpy(np.int64))[1:]


def _pack(batches: Iterator[pa.RecordBatch], limits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Every page as a response record, or as a revisit where ``first_id`` names an equal page."""
    for whole in batches:
        for batch in words.slices(whole, "html"):
            ids, digests, members = [], [], []
            for row in batch.to_pylist():
                payload = (row["html"] or "").encode()
                revisit = row["first_id"] is not None
                ids.append(row["page_id"])
                digests.append(_digest(payload))
                members.append(_record("revisit" if revisit else "response", row["page_id"], row["url"], digests[-1], len(payload),
                                       _http(len(payload)) + (b"" if revisit else payload), row["first_id"]))
            parts = np.searchsorted(limits, [0 if x is None else x for x in ids], side="right")
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int64()), pa.array(ids, pa.int64()), pa.array(digests, pa.string()),
                                              pa.array(members, pa.binary())],
                                             names=["part", "page_id", "payload_digest", "member"])


def _revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``page_id``, payload digest ``sha1`` and ``first_id`` of pages that repeat the payload of a smaller id."""
    digests = pages.where(F.octet_length("html") >= min_bytes).select("page_id", F.sha1("html").alias("sha1"))
    first = digests.groupBy("sha1").agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id")).where("first_id < last_id")
    found = cut_lineage(digests.join(first.drop("last_id"), "sha1").where("page_id > first_id").distinct())
    return F.broadcast(found) if found.count() <= BROADCAST_REVISITS else found


def _qualified(spark: SparkSession, directory: str) -> str:
    """URI of a folder in the file system that Spark itself would take for it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(directory)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a URI."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "file:///", uri)))


def write_archive(pages: DataFrame, directory: str, shard_bytes: int = SHARD_BYTES, range_bytes: int = RANGE_BYTES,
                  min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) to ``directory`` and return the manifest.

    ``directory`` must be empty and reachable from all machines.  Of pages with equal
    payloads the one with the smallest id is stored as a response and the others as revisits
    of it; payloads under ``min_revisit_bytes`` are always stored.  Null html is an empty
    payload.  Rows that repeat both id and payload of a response are responses too, as are
    rows without an id.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    limits = _range_limits(pages, range_bytes)
    directory = _qualified(pages.sparkSession, directory)
    records = (pages.withColumn("sha1", F.sha1("html")).join(_revisits(pages, min_revisit_bytes), ["page_id", "sha1"], "left")
                    .select("page_id", "url", "html", "first_id").mapInArrow(lambda batches: _pack(batches, limits), _MEMBER))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open(directory)
        files.create_dir(root, recursive=True)
        part, number, out = None, 0, None
        for batch in batches:
            for own, member in zip(batch.column("part").to_pylist(), batch.column("member").to_pylist()):
                if out and (own != part or out.n_bytes >= shard_bytes):
                    yield out.commit()
                    out = None
                number = 0 if own != part else number
                part = own
                if not out:
                    out = _ShardWriter(files, root, f"part-{part:07d}-{number:04d}.warc.gz")
                    number += 1
                out.write(member)
        if out:
            yield out.commit()

    manifest = (records.repartition(len(limits) + 1, "part").sortWithinPartitions("part", "page_id", "payload_digest", "member")
                       .select("part", "member").mapInArrow(write, _MANIFEST))
    manifest.write.parquet(f"{directory}/manifest")
    return pages.sparkSession.read.schema(_MANIFEST).parquet(f"{directory}/manifest")


class _ShardWriter:
    """A shard under a temporary name until it is complete."""

    def __init__(self, files: fs.FileSystem, root: str, name: str) -> None:
        self.files, self.name, self.n_records, self.n_bytes = files, name, 0, 0
        self.path = f"{root}/{name}"
        self.temporary = f"{self.path}.{uuid.uuid4().hex}.tmp"
        self.stream = files.open_output_stream(self.temporary, compression=None)
        self.sha256 = hashlib.sha256()

    def write(self, member: bytes) -> None:
        self.stream.write(member)
        self.sha256.update(member)
        self.n_records += 1
        self.n_bytes += len(member)

    def commit(self) -> pa.RecordBatch:
        self.stream.close()
        self.files.move(self.temporary, self.path)
        return pa.RecordBatch.from_pydict({
            "file": [self.name], "n_records": [self.n_records],
            "n_bytes": [self.n_bytes], "sha256": [self.sha256.hexdigest()]})


def _records(stream: gzip.GzipFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an uncompressed stream."""
    while line := stream.readline():
        if line.startswith(b"WARC/"):
            fields = {}
            while (line := stream.readline().rstrip(b"\r\n")):
                name, _, value = line.decode().partition(": ")
                fields[name] = value
            yield fields, stream.read(int(fields["Content-Length"]))


def _page_id(reference: str | None) -> int | None:
    number = (reference or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_archive(spark: SparkSession, directory: str) -> DataFrame:
    """Records of all shards that the manifest in ``directory`` names.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to and url.  The
    payload of each response is digested anew; one that doesn't match its header stops the job.
    """
    directory = _qualified(spark, directory)
    shards = spark.read.schema(_MANIFEST).parquet(f"{directory}/manifest")
    count, n_bytes = shards.agg(F.count("*"), F.coalesce(F.sum("n_bytes"), F.lit(0))).first()
    # Stated, as adaptive execution would merge the few bytes of file names into one task.
    tasks = max(1, min(count, max(spark.sparkContext.defaultParallelism, n_bytes // SHARD_BYTES)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open(directory)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows = []
                with files.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for fields, block in _records(stream):
                        digest, n_bytes = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["X-Payload-Length"])
                        if fields["WARC-Type"] == "response":
                            payload = block.partition(b"\r\n\r\n")[2]
                            if (_digest(payload), len(payload)) != (digest, n_bytes):
                                raise ValueError(f"{name}: damaged payload of {fields['WARC-Record-ID']}")
                        rows.append((_page_id(fields["WARC-Record-ID"]), n_bytes, digest, fields["WARC-Type"],
                                     _page_id(fields.get("WARC-Refers-To")), fields.get("WARC-Target-URI")))
                        if len(rows) == 10_000:
                            yield _rows(rows)
                            rows = []
                yield _rows(rows)

    return shards.select("file").repartition(tasks, "file").mapInArrow(read, _RECORD)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=names)
