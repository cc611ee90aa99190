"""Web archives (WARC files) as a Spark data source.

Reading plans one partition for each large file or group of small ones. A record's
headers are parsed first. Filters on them that Spark pushes down decide whether its
payload is decoded; unwanted payloads are passed over, by a seek in plain files.

Writing gives one file for each task, with a compressed member for each record. Files
get their final names only when the whole write succeeds, so repeated and failed tasks
leave nothing that a reader sees.

Paths may lie on any file system that pyarrow reaches: local or mounted folders, or
stores with a URI.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F

from sessionlytics.llm.common import stored
from sessionlytics.sources.workdir import new_run_dir

# Columns read from each record's headers, and the header of each.
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
    "content_type": "content-type",
}
# payload_bytes is the length of the whole payload, also where a revisit leaves it out.
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", headers map<string,string>, payload_bytes long, payload binary"
WRITTEN = ("record_id", "record_type", "target_uri", "date", "refers_to", "payload")

# Bytes of files in one partition, and of payloads in one batch of rows.
PARTITION_BYTES = 64 << 20
BATCH_BYTES = 4 << 20
# Partitions to make at least where there are enough files.
PARTITIONS = 32
# A revisit names the payload's digest only.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PUSHDOWN = "spark.sql.python.filterPushdown.enabled"
# What archived_pages returns for a pages table.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
  SELECT page_id, octet_length(encode(coalesce(html, ''))) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), firsts AS (
  SELECT *, CASE WHEN payload_bytes >= 100 THEN min(page_id) OVER (PARTITION BY payload_digest) ELSE page_id END AS first FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, CASE WHEN first = page_id THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(first, page_id) AS refers_to
FROM firsts
"""


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    local = re.sub(r"^file:/+", "/", path)
    return (fs.LocalFileSystem(), local) if local.startswith("/") else fs.FileSystem.from_uri(path)


def _head(stream: io.BufferedIOBase, where: str) -> dict[str, str]:
    """Header lines up to the empty line, by lower-case name. A line that begins with
    white space continues the one before.
    """
    found, name = {}, None
    while line := stream.readline():
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if not text:
            return found
        if text[0] in " \t" and name:
            found[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            found[name] = value.strip()
    raise ValueError(f"{where} ends within a record's headers")


def _take(stream: io.BufferedIOBase, n: int, where: str) -> bytes:
    data = stream.read(n)
    if len(data) < n:
        raise ValueError(f"{where} ends within a record")
    return data


def read_records(stream: io.BufferedIOBase, wanted, where: str = "the archive") -> Iterator[dict]:
    """The records of an open archive for which ``wanted(row)`` holds, as dictionaries
    of the columns of SCHEMA. ``wanted`` sees the columns of HEADERS.

    For HTTP content the payload is what follows the HTTP headers, as transferred; a
    revisit has none. Anything but records, or a record cut short, is an error.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{where} holds {line[:40]!r} where a record should begin")
        headers = _head(stream, where)
        length = int(headers["content-length"])
        row = {column: headers.get(name) for column, name in HEADERS.items()}
        if not wanted(row):
            at = stream.seek(length, io.SEEK_CUR) if length else None
            if at is not None and len(stream.read(1)) != 1:
                raise ValueError(f"{where} ends within a record")
            continue
        block, payload = _take(stream, length, where), None
        http = {}
        if (row["content_type"] or "").startswith("application/http"):
            lines = io.BytesIO(block)
            lines.readline()
            http = _head(lines, where)
            block = block[lines.tell() :]
        size = len(block)
        if row["record_type"] == "revisit":
            size = int(http["content-length"]) if http.get("content-length", "").isdigit() else None
        else:
            payload = block
        yield row | {"headers": list(headers.items()), "payload_bytes": size, "payload": payload}


def write_record(row: dict, digest: str) -> bytes:
    """One record in archive form. A revisit keeps the HTTP headers, with the payload's
    length, but not the payload.
    """
    payload, revisit = row["payload"] or b"", row["record_type"] == "revisit"
    http = row["record_type"] in ("response", "revisit")
    block = b"" if revisit else payload
    if http:
        block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + block
    headers = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": row["record_id"] or f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": row["date"],
        "WARC-Target-URI": row["target_uri"],
        "WARC-Refers-To": row["refers_to"],
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response" if http else "application/octet-stream",
        "Content-Length": str(len(block)),
    }
    # A line break in a value would end the header.
    lines = [f"{name}: {' '.join(value.split())}" for name, value in headers.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


@dataclass
class Files(ds.InputPartition):
    """Files that one task reads."""

    paths: list[str]


class WarcReader(ds.DataSourceReader):
    def __init__(self, path: str, partition_bytes: int):
        self.path, self.partition_bytes, self.filters = path, partition_bytes, []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterator[ds.Filter]:
        """Keep the filters that headers can answer, and return the others to Spark."""
        for f in filters:
            inner = f.child if isinstance(f, ds.Not) else f
            kinds = (ds.EqualTo, ds.EqualNullSafe, ds.In, ds.IsNull, ds.IsNotNull, ds.StringStartsWith, ds.StringEndsWith, ds.StringContains)
            if isinstance(inner, kinds) and len(inner.attribute) == 1 and inner.attribute[0] in HEADERS:
                self.filters.append(f)
            else:
                yield f

    def wanted(self, row: dict) -> bool:
        """Whether the headers pass the filters, where a comparison with null is false."""
        for f in self.filters:
            inner, negated = (f.child, True) if isinstance(f, ds.Not) else (f, False)
            value = row[inner.attribute[0]]
            if isinstance(inner, ds.IsNull):
                passes = value is None
            elif isinstance(inner, ds.IsNotNull):
                passes = value is not None
            elif isinstance(inner, ds.EqualNullSafe):
                passes = value == inner.value
            elif value is None or isinstance(inner, ds.EqualTo) and inner.value is None:
                return False
            elif isinstance(inner, ds.EqualTo):
                passes = value == inner.value
            elif isinstance(inner, ds.In):
                passes = value in inner.value
                if not passes and None in inner.value:
                    return False
            elif isinstance(inner, ds.StringStartsWith):
                passes = value.startswith(inner.value)
            elif isinstance(inner, ds.StringEndsWith):
                passes = value.endswith(inner.value)
            else:
                passes = inner.value in value
            if passes == negated:
                return False
        return True

    def partitions(self) -> list[Files]:
        system, root = _file_system(self.path)
        if system.get_file_info(root).type == fs.FileType.File:
            return [Files([root])]
        found = system.get_file_info(fs.FileSelector(root, recursive=True))
        files = [f for f in found if f.type == fs.FileType.File and re.search(r"(^|/)[^/_.][^/]*\.warc(\.gz)?$", f.path)]
        most = min(self.partition_bytes, sum(f.size for f in files) // PARTITIONS)
        groups, size = [], 0
        for f in sorted(files, key=lambda f: f.path):
            if not groups or size + f.size > most:
                groups.append([])
                size = 0
            groups[-1].append(f.path)
            size += f.size
        return [Files(paths) for paths in groups]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system, _ = _file_system(self.path)
        text = pa.string()
        schema = pa.schema(
            [*[(c, text) for c in HEADERS], ("headers", pa.map_(text, text)), ("payload_bytes", pa.int64()), ("payload", pa.binary())]
        )
        rows, size = [], 0
        for path in partition.paths if partition else []:
            with system.open_input_file(path) as raw:
                file = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw
                for row in read_records(io.BufferedReader(file, 1 << 16), self.wanted, path):
                    rows.append(row)
                    size += len(row["payload"] or b"") + 1000
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class Written(ds.WriterCommitMessage):
    """The file that a task has written, still under its temporary name."""

    path: str | None


class WarcWriter(ds.DataSourceArrowWriter):
    def __init__(self, path: str, level: int):
        self.path, self.level = path, level

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, root = _file_system(self.path)
        system.create_dir(root)
        path, out = f"{root}/_part-{uuid.uuid4().hex}.warc.gz", None
        for batch in iterator:
            out = out or system.open_output_stream(path, compression=None)
            columns = {c: batch[c] if c in batch.schema.names else pa.nulls(len(batch)) for c in WRITTEN}
            for i in range(len(batch)):
                row = {c: values[i].as_py() for c, values in columns.items()}
                digest = hashlib.sha256(row["payload"] or b"").hexdigest()
                out.write(gzip.compress(write_record(row, digest), self.level))
        if out:
            out.close()
        return Written(path if out else None)

    def commit(self, messages: list[Written | None]) -> None:
        system, _ = _file_system(self.path)
        for path in [m.path for m in messages if m and m.path]:
            folder, _, name = path.rpartition("/")
            system.move(path, f"{folder}/{name[1:]}")

    def abort(self, messages: list[Written | None]) -> None:
        system, _ = _file_system(self.path)
        for path in [m.path for m in messages if m and m.path]:
            system.delete_file(path)


class WarcSource(ds.DataSource):
    """``spark.read.format("warc")`` and ``df.write.format("warc").mode("append")``.

    Options: ``path``; for reading ``partitionBytes``; for writing ``compressionLevel``
    (1 to 9). Writing takes the columns of WRITTEN; absent ones count as null.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], int(self.options.get("partitionBytes", PARTITION_BYTES)))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to: write to a new folder in append mode")
        return WarcWriter(self.options["path"], int(self.options.get("compressionLevel", 3)))


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to the session, and let Spark push filters into
    data sources written in Python.
    """
    spark.conf.set(PUSHDOWN, "true")
    spark.dataSource.register(WarcSource)


def mark_revisits(records: DataFrame, order_col: str, least_bytes: int = 100) -> DataFrame:
    """``records`` (with ``record_id`` and ``payload``) with ``record_type`` and
    ``refers_to``: of records with equal payloads of ``least_bytes`` or more, the one with
    the smallest ``order_col`` is a response, and the others revisit it. Others are all
    responses, and so is each record that shares the smallest order. Null orders come
    last; where all are null, all are responses.
    """
    digest = F.sha2(F.coalesce("payload", F.lit(b"")), 256)
    keys = records.where(F.length("payload") >= least_bytes).select(digest.alias("_digest"), F.col(order_col).alias("_order"), "record_id")
    # Groups are combined before the shuffle, and only those of several records are joined.
    first = F.min(F.when(F.col("_order").isNotNull(), F.struct("_order", F.col("record_id").alias("id"))))
    groups = keys.groupBy("_digest").agg(first.alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    joined = records.withColumn("_own", digest).join(stored(groups, "equal-payloads"), F.col("_own") == F.col("_digest"), "left")
    again = F.col("_first").isNotNull() & ~F.col(order_col).eqNullSafe(F.col("_first._order"))
    return joined.select(
        *[F.col(f"`{c}`") for c in records.columns],
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.when(again, F.col("_first.id")).alias("refers_to"),
    )


def archive_pages(pages: DataFrame, path: str) -> None:
    """Write ``page_id``, ``url`` and ``html`` of each page as a record, its payload the
    html in UTF-8, to the new folder ``path``. Null html is empty. Repeated rows each
    give a record. The date is that of the run. Other columns are not read.
    """
    register(pages.sparkSession)
    records = pages.select(
        "page_id",
        F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">")).alias("record_id"),
        F.col("url").alias("target_uri"),
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"),
    )
    mark_revisits(records, "page_id").select(*WRITTEN).write.format("warc").mode("append").save(path)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, payload_bytes, payload_digest`` (SHA-256 in hex), ``record_type`` and
    ``refers_to`` (a page id) of each archived page. Digests are computed from the
    payloads; those of revisits come from their headers.
    """
    register(spark)

    def page(record_id: str):
        return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    stated = F.regexp_replace("payload_digest", "^sha256:", "")
    return spark.read.format("warc").load(path).select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.when(F.col("payload").isNull(), stated).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"),
    )


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the pages table, and describe each page from the archives."""
    path = new_run_dir(spark, "archives")
    archive_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    return archived_pages(spark, path)
