"""Indexed WARC archives that support reading any subset of records with a few byte-range requests.

An archive is a folder with WARC files under ``records`` and a Parquet table under ``index``. The index is written by
the same job as the files and is the source of truth for the archive's contents. Each task attempt writes its own files,
so orphaned files from a lost executor are never indexed or read.

Each page row becomes one record. A null page has an empty payload, and a null URL stays null in the index. Payloads are
deduplicated: the page with the smallest id (nulls last), then the smallest URL, is stored as a ``response`` and the
others as ``revisit`` records. Exact duplicate rows produce duplicate records. Pages are never truncated, extra columns
are ignored, and empty input produces an archive with an empty index.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, struct
from pyspark.sql.pandas.types import from_arrow_schema

from homeward.llm.rows import adaptive_left_join
from homeward.llm.warc_format import (
    DIGEST_PREFIX,
    REVISIT_PROFILE,
    serialize_record,
    encode_target_uri,
    parse_record,
)
from homeward.runtime.folders import Folder, escape_glob
from homeward.runtime.lineage import pin
from homeward.runtime.settings import MAX_PARTITIONS
from homeward.runtime.skew import skew_join

MIN_REVISIT_BYTES = 100
TARGET_FILE_BYTES = 1 << 30
GZIP_LEVEL = 3
# In bytes: the maximum gap between coalesced records, the maximum request size, and the target read size per task.
MAX_GAP = 256 << 10
MAX_REQUEST = 8 << 20
TASK_BYTES = 256 << 20
# The same record can be selected any number of times, so also cap the number of index entries per request.
MAX_REQUEST_ENTRIES = 1 << 15
OUTPUT_BATCH_BYTES = 8 << 20

_PAGE_FIELDS = {"page_id": pa.int64(), "url": pa.string()}
_RECORD_FIELDS = dict.fromkeys(
    ["record_id", "record_type", "refers_to", "payload_digest"], pa.string()
)
INDEX_SCHEMA = pa.schema(
    _PAGE_FIELDS
    | _RECORD_FIELDS
    | {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
RECORD_SCHEMA = pa.schema(_PAGE_FIELDS | _RECORD_FIELDS | {"payload": pa.binary()})


@dataclass(frozen=True)
class WarcArchive:
    """A WARC archive. Its folder must be accessible to both Spark and Arrow on every executor."""

    spark: SparkSession
    folder: str

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        captured_at: datetime | None = None,
        target_file_bytes: int = TARGET_FILE_BYTES,
    ) -> None:
        """Write ``(page_id, url, html)`` rows to a new archive, failing if it already exists.

        Payloads smaller than ``min_revisit_bytes`` are not deduplicated.
        """
        date = (
            (captured_at or datetime.now(timezone.utc))
            .astimezone(timezone.utc)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        payloads = pages.selectExpr(
            "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
        )
        payloads = payloads.selectExpr(
            "*", "sha2(payload, 256) AS payload_digest", "length(payload) AS size"
        )
        originals = (
            payloads.where(col("size") >= min_revisit_bytes)
            .groupBy("payload_digest")
            .agg(
                expr("min(struct(isnull(page_id) AS unnamed, page_id, url)) AS first"),
                count("*").alias("pages"),
            )
            .where("pages > 1")
            .drop("pages")
        )
        revisit_expr = (
            "IF((first.page_id, first.url) = (page_id, url), NULL, first) AS revisited"
        )
        records = (
            adaptive_left_join(payloads, originals, "payload_digest")
            .selectExpr("*", revisit_expr)
            .drop("first")
        )
        records = records.withColumn(
            "payload", expr("IF(revisited IS NULL, payload, X'')")
        )
        uri = self._records_uri()

        def write_records(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _write_files(batches, uri, date, target_file_bytes)

        records.mapInArrow(
            write_records, from_arrow_schema(INDEX_SCHEMA)
        ).write.parquet(f"{self.folder}/index")

    @property
    def index(self) -> DataFrame:
        """One ``INDEX_SCHEMA`` row per record. For a revisit, ``refers_to`` is the id of the original record."""
        return self.spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
            escape_glob(f"{self.folder}/index")
        )

    def read(
        self, selected: DataFrame | None = None, max_gap: int = MAX_GAP
    ) -> DataFrame:
        """Read the records for the ``selected`` index rows (all by default) as ``RECORD_SCHEMA`` rows.

        All columns except ``page_id`` and ``url`` come from the WARC files, and each payload is verified against its
        digest. A revisit has a null payload. A corrupt record fails the job.
        """
        locations = (self.index if selected is None else selected).select(
            *_PAGE_FIELDS, "file", "offset", "length"
        )
        total_bytes = locations.agg(F.sum("length")).first()[0] or 0
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            min(MAX_PARTITIONS, math.ceil(total_bytes / TASK_BYTES)),
        )
        uri = self._records_uri()

        def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            entries = (entry for batch in batches for entry in batch.to_pylist())
            return _batch_records(_read_files(entries, uri, max_gap))

        sorted_locations = locations.repartitionByRange(
            num_partitions, "file", "offset", "page_id"
        ).sortWithinPartitions("file", "offset")
        return sorted_locations.mapInArrow(
            read_records, from_arrow_schema(RECORD_SCHEMA)
        )

    def pages(self, selected: DataFrame | None = None) -> DataFrame:
        """Return the archived ``(page_id, url, html)`` for the ``selected`` index rows (all by default).

        A revisit resolves to the payload of its response, even if that response is not selected. A null page is
        returned as an empty string.
        """
        response_id = coalesce("refers_to", "record_id").alias("record_id")
        requested = pin(
            (self.index if selected is None else selected).select(
                *_PAGE_FIELDS, response_id
            )
        )
        responses = self.index.where("record_type = 'response'").groupBy("record_id")
        locations = responses.agg(
            F.min(struct("file", "offset", "length")).alias("place")
        )
        records = self.read(
            pin(
                skew_join(requested, locations, ["record_id"]).select(
                    *_PAGE_FIELDS, "place.*"
                )
            )
        )
        return records.select(
            *_PAGE_FIELDS, col("payload").cast("string").alias("html")
        )

    def _records_uri(self) -> str:
        uri = (Folder(self.spark, self.folder) / "records").uri()
        return "s3:" + uri.removeprefix("s3a:") if uri.startswith("s3a:") else uri


def coalesce_reads(
    entries: Iterable[dict], max_gap: int, max_request_bytes: int = MAX_REQUEST
) -> Iterator[list[dict]]:
    """Group nearby index entries into single range requests. Entries must be from one file and sorted by offset."""
    group = []
    for entry in entries:
        exceeds_limit = group and (
            entry["offset"] - _end(group[-1]) > max_gap
            or _end(entry) - group[0]["offset"] > max_request_bytes
        )
        if exceeds_limit or len(group) == MAX_REQUEST_ENTRIES:
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _end(entry: dict) -> int:
    return entry["offset"] + entry["length"]


def _write_files(
    batches: Iterator[pa.RecordBatch], uri: str, date: str, target_file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write the pages and yield their index entries, which the task commits only after closing its last file."""
    fs, folder = FileSystem.from_uri(uri)
    stream, file_name, offset = None, "", 0
    try:
        for batch in batches:
            entries = []
            for page, payload in zip(
                batch.drop_columns("payload").to_pylist(), batch["payload"]
            ):
                if stream is None:
                    fs.create_dir(folder)
                    file_name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    stream = fs.open_output_stream(
                        f"{folder}/{file_name}", compression=None, buffer_size=1 << 20
                    )
                headers = _build_headers(page, date)
                length = stream.write(
                    serialize_record(headers, page["size"], payload.as_py(), GZIP_LEVEL)
                )
                metadata = _record_metadata(
                    {field.lower(): value for field, value in headers.items()}
                )
                entries.append(
                    page
                    | metadata
                    | {"file": file_name, "offset": offset, "length": length}
                )
                offset += length
                if offset >= target_file_bytes:
                    stream.close()
                    stream = None
            yield pa.RecordBatch.from_pylist(entries, INDEX_SCHEMA)
    finally:
        if stream is not None:
            stream.close()


def _build_headers(page: dict, date: str) -> dict[str, str]:
    digest = page["payload_digest"]
    original = page["revisited"]

    def make_record_id(row: dict) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((row['page_id'], row['url'], digest, date))).urn}>"

    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": encode_target_uri(page["url"]),
        "WARC-Payload-Digest": DIGEST_PREFIX + digest,
    }
    if original:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = make_record_id(original)
        headers["WARC-Refers-To-Target-URI"] = encode_target_uri(original["url"])
        headers["WARC-Refers-To-Date"] = date
    return headers


def _record_metadata(headers: dict[str, str]) -> dict[str, str | None]:
    return {
        "record_id": headers["warc-record-id"],
        "record_type": headers["warc-type"],
        "refers_to": headers.get("warc-refers-to"),
        "payload_digest": headers["warc-payload-digest"].removeprefix(DIGEST_PREFIX),
    }


def _read_files(entries: Iterable[dict], uri: str, max_gap: int) -> Iterator[dict]:
    fs, folder = FileSystem.from_uri(uri)
    for file_name, file_entries in groupby(entries, itemgetter("file")):
        with fs.open_input_file(f"{folder}/{file_name}") as file:
            for group in coalesce_reads(file_entries, max_gap):
                start = group[0]["offset"]
                buffer = memoryview(file.read_at(_end(group[-1]) - start, start))
                for entry in group:
                    headers, payload = parse_record(
                        buffer[entry["offset"] - start : _end(entry) - start]
                    )
                    record = entry | _record_metadata(headers)
                    is_revisit = record["record_type"] == "revisit"
                    if (
                        not is_revisit
                        and hashlib.sha256(payload).hexdigest()
                        != record["payload_digest"]
                    ):
                        raise ValueError(
                            f"the payload at {entry['offset']} of {file_name} does not match its digest"
                        )
                    yield record | {"payload": None if is_revisit else payload}


def _batch_records(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += record["length"] + len(record["payload"] or b"")
        if batch_bytes >= OUTPUT_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, RECORD_SCHEMA)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, RECORD_SCHEMA)
