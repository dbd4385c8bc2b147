"""WARC archives: write pages, index the records, read selected records back by byte range.

Archives are written by Spark's text sink, whose row end is the two line ends
that close a WARC record, so they can lie on any file system that Spark
writes to.  The index holds place, length, URL and digest of every record.
Reads go through it: records are sorted by place, near ones are fetched in one
byte-range read, and nothing else of an archive is touched.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.staging import new_folder, staged

LEAST_SHARED_BYTES = 1000
CHUNK = 1 << 20
RANGE_BYTES = 8 << 20
GAP_BYTES = 64 << 10
TASK_BYTES = 64 << 20
END = "\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "archive string, offset long, length long, record string, url string, digest string, kind string, refers_to string"
RECORDS = "record string, url string, digest string, kind string, refers_to string, http_length long, payload binary"


def lines(*fields: tuple[str, Column | str]) -> Column:
    """Header lines; a field with a null value is left out."""
    return F.concat_ws("\r\n", *(F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value) for name, value in fields))


def record_name(id_value: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(id_value.cast("string"), F.lit("")), F.lit(">"))


def page_id(record: str) -> Column:
    return F.regexp_extract(record, r"<urn:page:(-?\d+)>", 1).try_cast("long")


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html") -> None:
    """Write one record per row of ``pages``; null bodies are empty.

    Among equal bodies of at least ``LEAST_SHARED_BYTES`` bytes the row with the
    largest id is a response with the body, and the others are revisits that
    name it.  Rows that repeat the largest id are responses too, and so are
    equal bodies that all lack an id.
    """
    body = F.coalesce(F.col(body_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), body.alias("body")).select(
        "*", F.octet_length("body").alias("bytes"), F.sha1("body").alias("digest")
    )
    shared = (
        rows.where(F.col("bytes") >= LEAST_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.max("id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1 AND original IS NOT NULL")
        .select("digest", "original")
    )
    rows = rows.join(staged(shared, "warc-shared"), "digest", "left")
    revisit = F.col("original").isNotNull() & ~F.col("id").eqNullSafe(F.col("original"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"), lines(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.col("bytes").cast("string"))), F.lit(END)
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "body"))
    header = lines(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", record_name(F.col("id"))),
        ("WARC-Date", datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Refers-To", F.when(revisit, record_name(F.col("original")))),
        ("WARC-Profile", F.when(revisit, IDENTICAL)),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", F.octet_length("block").cast("string")),
    )
    records = rows.withColumn("block", block).select(F.concat(F.lit("WARC/1.1\r\n"), header, F.lit(END), "block"))
    records.write.option("lineSep", END).text(folder)


class Archive:
    """Byte ranges of one archive file, fetched at least ``CHUNK`` bytes at a time."""

    def __init__(self, uri: str):
        system, path = pyarrow.fs.FileSystem.from_uri(uri)
        self.file = system.open_input_file(path)
        self.size = self.file.size()
        self.start, self.data = 0, b""

    def read(self, offset: int, length: int) -> bytes:
        if not self.start <= offset <= offset + length <= self.start + len(self.data):
            self.start, self.data = offset, self.file.read_at(min(max(length, CHUNK), self.size - offset), offset)
        return self.data[offset - self.start : offset - self.start + length]

    def header(self, offset: int) -> tuple[dict[str, str], int]:
        """Fields of the record at ``offset``, and the length of its header."""
        length = 1024
        while True:
            data = self.read(offset, min(length, self.size - offset))
            end = data.find(END.encode())
            if end >= 0:
                return parse_fields(data[:end]), end + len(END)
            if length >= self.size - offset:
                raise ValueError(f"no record at byte {offset}")
            length *= 8


def parse_fields(header: bytes) -> dict[str, str]:
    """Header fields by lower-case name; the first line is the version or status."""
    pairs = (line.partition(":") for line in header.decode("utf-8").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Index of every record of every archive in a folder, written as a table of its own."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri in batch["path"]:
                archive, offset, rows = Archive(uri), 0, []
                while offset < archive.size:
                    fields, head = archive.header(offset)
                    length = head + int(fields["content-length"])
                    names = ("warc-record-id", "warc-target-uri", "warc-payload-digest", "warc-type", "warc-refers-to")
                    rows.append((uri, offset, length, *map(fields.get, names)))
                    offset += length + len(END)
                    if len(rows) == 10_000 or offset >= archive.size:
                        yield pd.DataFrame(rows, columns=[c.split()[0] for c in INDEX.split(", ")])
                        rows = []

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).where("length > 0").select("path")
    return staged(files.mapInPandas(run, INDEX), "warc-index")


def byte_ranges(offsets: list[int], lengths: list[int]) -> list[tuple[int, int, int]]:
    """Reads (first record, end record, end byte) that cover sorted records: small gaps are read over, long reads are cut."""
    reads: list[tuple[int, int, int]] = []
    for i, (offset, length) in enumerate(zip(offsets, lengths, strict=True)):
        end = offset + length
        if reads and offset - reads[-1][2] <= GAP_BYTES and end - offsets[reads[-1][0]] <= RANGE_BYTES:
            reads[-1] = (reads[-1][0], i + 1, max(end, reads[-1][2]))
        else:
            reads.append((i, i + 1, end))
    return reads


def read_records(index: DataFrame) -> DataFrame:
    """Records that the rows of ``index`` name; ``payload`` is null for revisits, ``http_length`` its full size."""

    def record(archive: Archive, offset: int, length: int) -> tuple:
        fields, head = archive.header(offset)
        http, _, payload = archive.read(offset + head, length - head).partition(END.encode())
        kind = fields["warc-type"]
        names = ("warc-record-id", "warc-target-uri", "warc-payload-digest", "warc-type", "warc-refers-to")
        return (*map(fields.get, names), int(parse_fields(http)["content-length"]), payload if kind == "response" else None)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri, rows in batch.groupby("archive", sort=False):
                archive, offsets, lengths = Archive(uri), rows["offset"].tolist(), rows["length"].tolist()
                for first, end, last_byte in byte_ranges(offsets, lengths):
                    archive.read(offsets[first], last_byte - offsets[first])
                    found = [record(archive, offsets[i], lengths[i]) for i in range(first, end)]
                    yield pd.DataFrame(found, columns=[c.split()[0] for c in RECORDS.split(", ")])

    places = index.select("archive", "offset", "length", F.floor(F.col("offset") / TASK_BYTES).alias("part"))
    # A fixed number of tasks: the index is small, but what it points to is not.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return places.repartition(tasks, "archive", "part").sortWithinPartitions("archive", "offset").mapInPandas(run, RECORDS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives and read every record back: size, digest and kind of each page."""
    folder = new_folder(spark, "warc")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return read_records(index_archives(spark, folder)).select(
        page_id("record").alias("page_id"),
        F.coalesce(F.octet_length("payload"), F.col("http_length")).cast("long").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.substring_index("digest", ":", -1)).alias("payload_digest"),
        F.col("kind").alias("record_type"),
        page_id("refers_to").alias("refers_to"),
    )
