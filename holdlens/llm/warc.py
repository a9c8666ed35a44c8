"""WARC archives as a Spark data source.

``register(spark)`` makes the format ``warc`` known. Reading plans one
partition per archive file. Filters on record type and other header columns
are pushed down: a record's header is parsed first, and the block of a record
that is not wanted is skipped without being read or decoded. A read with the
option ``payload`` set to ``false`` skips all blocks but for HTTP headers.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In
from pyspark.sql.datasource import InputPartition, StringStartsWith, WriterCommitMessage

from holdlens.llm.tables import probably_in

SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, date string, "
    "payload_digest string, payload_bytes long, payload binary"
)
# Header fields of the text columns.
FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
}
BRACKETED = {"record_id", "refers_to"}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def header_block(first: str, fields: dict[str, str | None]) -> bytes:
    lines = [f"{name}: {' '.join(str(value).split())}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first, *lines, "", ""]).encode()


def record_bytes(row) -> bytes:
    """One record; a revisit keeps the HTTP header and leaves out the payload."""
    payload = bytes(row["payload"] or b"")
    http = header_block("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": row["payload_bytes"]})
    revisit = row["record_type"] == "revisit"
    block = http if revisit else http + payload
    fields = {name: f"<{row[c]}>" if c in BRACKETED and row[c] else row[c] for c, name in FIELDS.items()}
    fields |= {"WARC-Profile": SAME_PAYLOAD if revisit else None, "Content-Type": "application/http; msgtype=response"}
    return header_block("WARC/1.1", fields | {"Content-Length": str(len(block))}) + block + b"\r\n\r\n"


def read_header(file) -> dict[str, str] | None:
    """Fields of the header that begins here, by lower-case name; None at the end."""
    line = file.readline()
    while line in (b"\r\n", b"\n"):
        line = file.readline()
    if not line:
        return None
    fields = {}
    while (line := file.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def records(file, wanted: list[Filter], with_payload: bool) -> Iterator[tuple]:
    while (fields := read_header(file)) is not None:
        values = {c: fields.get(name.lower()) for c, name in FIELDS.items()}
        values |= {c: values[c].strip("<>") for c in BRACKETED if values[c]}
        size = int(fields.get("content-length") or 0)
        if not all(matches(f, values) for f in wanted):
            file.seek(size, io.SEEK_CUR)
            continue
        payload, length = None, size
        begin = file.tell()
        if "application/http" in fields.get("content-type", ""):
            http = read_header(file) or {}
            inside = begin + size - file.tell()
            length = int(http.get("content-length") or inside)
            size = inside
        if with_payload and values["record_type"] != "revisit":
            payload = file.read(size)
        else:
            file.seek(size, io.SEEK_CUR)
        yield (*values.values(), length, payload)


def matches(condition: Filter, values: dict[str, str | None]) -> bool:
    value = values[condition.attribute[0]]
    if isinstance(condition, StringStartsWith):
        return value is not None and value.startswith(condition.value)
    return value is not None and value in (condition.value if isinstance(condition, In) else (condition.value,))


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path, self.wanted = options["path"], []
        self.with_payload = options.get("payload", "true").lower() != "false"

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for condition in filters:
            if isinstance(condition, (EqualTo, In, StringStartsWith)) and condition.attribute[0] in FIELDS:
                self.wanted.append(condition)
            else:
                yield condition

    def partitions(self) -> list[InputPartition]:
        store, path = opened(self.path)
        found = store.get_file_info(fs.FileSelector(path)) if store.get_file_info(path).type == fs.FileType.Directory else [store.get_file_info(path)]
        names = sorted(f.path for f in found if f.is_file and f.base_name.endswith((".warc", ".warc.gz")) and f.base_name[0] not in "._")
        return [InputPartition(name) for name in names] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        if partition.value is None:
            return
        with opened(self.path)[0].open_input_file(partition.value) as raw:
            file = gzip.GzipFile(fileobj=raw) if partition.value.endswith(".gz") else io.BufferedReader(raw, 1 << 20)
            yield from records(file, self.wanted, self.with_payload)


@dataclass
class Written(WriterCommitMessage):
    name: str


class WarcWriter(DataSourceWriter):
    """Every task writes a file of its own, which gets its name at the commit."""

    def __init__(self, path: str):
        self.path = path

    def write(self, rows: Iterator) -> Written:
        store, path = opened(self.path)
        store.create_dir(path)
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc"
        with store.open_output_stream(f"{path}/.{name}", buffer_size=1 << 20) as out:
            for row in rows:
                out.write(record_bytes(row))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        store, path = opened(self.path)
        for message in filter(None, messages):
            store.move(f"{path}/.{message.name}", f"{path}/{message.name}")

    def abort(self, messages: list[Written | None]) -> None:
        store, path = opened(self.path)
        for message in filter(None, messages):
            store.delete_file(f"{path}/.{message.name}")


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format known to a session and let Spark push filters down to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def archive_records(
    df: DataFrame, id_column: str = "page_id", uri_column: str = "url", text_column: str = "html", least_bytes: int = 100
) -> DataFrame:
    """Records to write for some pages, each payload stored once.

    A page's payload is its text in UTF-8, empty for null. Of pages with equal
    payloads of at least ``least_bytes`` bytes, that with the smallest id
    becomes a ``response`` and the others a ``revisit`` that refers to it; all
    others are responses. Record ids are ``urn:record:<id>``. A row that
    repeats the smallest id is a response too. Other columns are ignored. An
    empty table gives no records. Only payloads that may have a copy are shuffled.
    """
    name = lambda c: F.concat(F.lit("urn:record:"), F.col(c).cast("string"))
    payload = F.encode(F.coalesce(F.col(text_column).cast("string"), F.lit("")), "UTF-8")
    pages = df.select(F.col(id_column).alias("id"), F.col(uri_column).cast("string").alias("target_uri"), payload.alias("payload"))
    pages = pages.withColumns({"digest": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload").cast("long")})
    same = pages.where(F.col("payload_bytes") >= least_bytes).groupBy("digest")
    same = same.agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    maybe_same = probably_in(same.select("digest"), F.col("digest"))
    pages = pages.where(~maybe_same).unionByName(pages.where(maybe_same).join(same, "digest", "left"), allowMissingColumns=True)
    revisit = F.col("first").isNotNull() & (F.col("id") != F.col("first"))
    return pages.select(
        name("id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.when(revisit, name("first")).alias("refers_to"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.concat(F.lit("sha256:"), F.col("digest")).alias("payload_digest"),
        "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )
