"""Dictionary-compressed WARC archives (.warc.zst).

Every archive starts with a skippable frame that holds a Zstandard dictionary
built from records of the same crawl. Each record is a frame of its own, so
records can be read singly and small ones still compress well.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import os
import struct

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.files import new_file, open_path
from eventlens.llm.staging import hashed_sample, prepare_workers, staged
from eventlens.session import new_work_dir
from eventlens.sources.tables import read_table

DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 110_000
SAMPLE_RECORDS = 1_000
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
RECORD_COLUMNS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def build_dictionary(records: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A Zstandard dictionary from sample records; their bare bytes if they are too few to train on."""
    import zstandard

    try:
        return zstandard.train_dictionary(size, records).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[:size]


def with_revisits(pages: DataFrame, key: str, payload: str, min_bytes: int) -> DataFrame:
    """Add ``payload_digest`` (hex SHA-1) and ``refers_to``, the smallest key with an equal payload.

    ``refers_to`` is null for that record itself and for payloads under
    ``min_bytes``. A null payload counts as empty.
    """
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    pages = pages.withColumn(payload, body).withColumn("payload_digest", F.sha1(payload))
    large = pages.filter(F.octet_length(payload) >= min_bytes)
    firsts = staged(
        large.groupBy("payload_digest").agg(F.min(key).alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n"),
        "repeated-payloads",
    )
    joined = pages.join(firsts, "payload_digest", "left")
    return joined.withColumn("refers_to", F.when(F.col("refers_to") != F.col(key), F.col("refers_to")))


def record_bytes(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP head, with the length, and no body."""
    sha1 = base64.b32encode(bytes.fromhex(digest)).decode()
    block = HTTP_HEAD.format(len(payload)).encode() + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{sha1}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + " ".join(url.split()))
    if refers_to is not None:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Archive (``page_id``, ``url``, ``html``) rows; return ``path`` and ``records`` of each archive.

    The dictionary is built from at most ``SAMPLE_RECORDS`` pages. Every row
    gives one record, rows with equal page ids too.
    """
    prepare_workers(pages.sparkSession)
    rows = with_revisits(pages.select("page_id", "url", "html"), "page_id", "html", min_revisit_bytes)
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    sample = hashed_sample(pages.select("page_id", "url", "html"), "page_id", SAMPLE_RECORDS).toPandas()
    dictionary = build_dictionary([record_bytes(0, url, (html or "").encode(), "00" * 20, None, date) for url, html in zip(sample["url"], sample["html"])])

    def write(batches):
        import zstandard

        trained = zstandard.ZstdCompressionDict(dictionary)
        compress = zstandard.ZstdCompressor(level=3, dict_data=trained, write_content_size=True).compress
        path, out, count = new_file(folder, ".warc.zst"), None, 0
        for batch in batches:
            if out is None and batch.num_rows:
                system, name = open_path(path)
                system.create_dir(os.path.dirname(name), recursive=True)
                out = system.open_output_stream(name)
                out.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
            for i in range(batch.num_rows):
                page_id, url, html, digest, refers_to = (column[i].as_py() for column in batch.columns)
                out.write(compress(record_bytes(page_id, url, html, digest, refers_to, date)))
            count += batch.num_rows
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    columns = rows.select("page_id", "url", "html", "payload_digest", "refers_to")
    return staged(columns.mapInArrow(write, "path string, records long"), "archives")


def read_records(path: str):
    """(headers, block) of every record of an archive, in order."""
    import zstandard

    system, name = open_path(path)
    with system.open_input_stream(name) as file:
        magic, size = struct.unpack("<II", file.read(8))
        if magic != DICTIONARY_MAGIC:
            raise ValueError(f"{path} does not start with a dictionary frame")
        trained = zstandard.ZstdCompressionDict(file.read(size))
        plain = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=trained).stream_reader(file, read_across_frames=True))
        while plain.readline():
            headers = {}
            while line := plain.readline().strip():
                field, _, value = line.decode().partition(": ")
                headers[field] = value
            yield headers, plain.read(int(headers["Content-Length"]))
            plain.read(4)


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of archives listed by ``path``, one row each.

    Length and digest are those of the payload read back. A revisit has none
    and reports what its headers say of the payload it stands for.
    """
    prepare_workers(archives.sparkSession)

    def page(uri: str | None) -> int | None:
        return int(uri.rpartition(":")[2][:-1]) if uri else None

    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                for headers, block in read_records(path):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    if headers["WARC-Type"] == "revisit":
                        size = int(http.decode().rpartition("Content-Length: ")[2])
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    rows.append((
                        page(headers["WARC-Record-ID"]),
                        size,
                        digest,
                        headers["WARC-Type"],
                        page(headers.get("WARC-Refers-To")),
                    ))
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

    parts = max(1, archives.count())
    return archives.select("path").repartition(parts).mapInArrow(read, RECORD_COLUMNS)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, repeated payloads as revisits, and list the records read back."""
    pages = read_table(spark, tables_dir, "pages")
    return read_archives(write_archives(pages, new_work_dir(spark, "warc")))
