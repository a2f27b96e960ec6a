"""Python data source providing the ``warc`` format for ``spark.read`` and ``DataFrame.write``.

The reader packs the files under a path into partitions by size. Filters on the header columns are
pushed down: a record's headers are parsed first, and its block is decoded only if they match.

Read options: ``payloads`` (false reads headers only) and ``maxPartitionBytes``.
Write options: ``compression`` (gzip or none), ``compressionLevel`` and ``maxFileBytes``.
Paths are opened with pyarrow, which supports local and mounted directories, HDFS, S3, GCS and Azure.
"""

import io
import os
import posixpath
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.warc.predicates import evaluate_filter, is_supported
from tillbook.llm.warc.records import (
    CorruptArchiveError,
    build_gzip_member,
    read_records,
    serialize_record,
    split_payload,
)

# Maps each header column to its field name in the WARC standard.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
_FILTER_COLUMNS = {*HEADER_FIELDS, "content_length", "file"}
_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in HEADER_FIELDS),
        ("content_length", pa.int64()),
        ("file", pa.string()),
        ("headers", pa.map_(pa.string(), pa.string())),
        ("http_status", pa.int32()),
        ("payload", pa.binary()),
    ]
)
_BATCH_BYTES, _BATCH_ROWS = 8 << 20, 4_096


def read_warc(
    spark: SparkSession, path: str, where: Column | str = "true", **options: object
) -> DataFrame:
    """Read the records matching ``where`` from a WARC file or from all files under a directory.

    Missing headers are null, and ``headers`` contains all fields keyed by lowercase name. A corrupt
    file fails the read with an error that includes its path.

    Only ``where`` is pushed down. Spark 4.1 reuses one reader per load, so a filter pushed down by
    a later query would also drop rows from every other query on the same DataFrame.
    """
    register(spark)
    partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    records = (
        spark.read.format("warc")
        .options(**{"maxPartitionBytes": partition_bytes, **options})
        .load(path)
    )
    # Pushdown barrier: the optimizer never moves a filter past a nondeterministic one.
    return records.where(where).where(spark_partition_id() >= 0)


def write_warc(records: DataFrame, path: str, **options: object) -> None:
    """Append WARC files to a directory, writing one record per row.

    Each row has a binary ``block``, any of the columns in ``HEADER_FIELDS``, and optionally a map
    of extra ``headers``. Null header values are omitted, and a null block is written as empty.
    """
    register(records.sparkSession)
    records.write.format("warc").options(**options).mode("append").save(path)


def register(spark: SparkSession) -> None:
    """Register the ``warc`` format with a session and enable filter pushdown for Python sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


class WarcDataSource(ds.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(_SCHEMA)

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, schema.names)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "Archives are only added to. Append, or write to a new folder."
            )
        return WarcWriter(self.options)


@dataclass
class FileGroup(ds.InputPartition, ds.WriterCommitMessage):
    """The files read or written by a single task."""

    paths: list[str]


class WarcReader(ds.DataSourceReader):
    def __init__(self, options: dict[str, str], columns: list[str]):
        self._path = options["path"]
        self._columns = columns
        self._partition_bytes = int(options.get("maxPartitionBytes", 128 << 20))
        self._payloads = options.get("payloads", "true").lower() == "true"
        self._payloads &= bool({"payload", "http_status"} & set(columns))
        self._filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        self._filters = [
            condition
            for condition in filters
            if is_supported(condition, _FILTER_COLUMNS)
        ]
        return [
            condition
            for condition in filters
            if not is_supported(condition, _FILTER_COLUMNS)
        ]

    def partitions(self) -> list[FileGroup]:
        """Pack whole files into partitions, largest first.

        Files are not splittable, because record boundaries cannot be located without an index.
        """
        partitions, current_bytes = [FileGroup([])], 0
        for file in sorted(
            _list_visible_files(self._path), key=lambda file: (-file.size, file.path)
        ):
            if current_bytes and current_bytes + file.size > self._partition_bytes:
                partitions.append(FileGroup([]))
                current_bytes = 0
            partitions[-1].paths.append(file.path)
            current_bytes += file.size
        return partitions

    def read(self, partition: FileGroup) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in (row for path in partition.paths for row in self._rows(path)):
            rows.append(row)
            batch_bytes += len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES or len(rows) == _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, _SCHEMA).select(self._columns)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _SCHEMA).select(self._columns)

    def _rows(self, path: str) -> Iterator[dict]:
        def build_header_row(headers: dict[str, str]) -> dict:
            row = {
                name: headers.get(field.lower())
                for name, field in HEADER_FIELDS.items()
            }
            return row | {
                "content_length": int(headers["content-length"]),
                "file": path,
            }

        def matches_filters(headers: dict[str, str]) -> bool:
            row = build_header_row(headers)
            return all(evaluate_filter(condition, row) for condition in self._filters)

        with io.BufferedReader(
            _resolve_path(self._path)[0].open_input_file(path), 1 << 20
        ) as file:
            try:
                for headers, block in read_records(
                    file, lambda h: self._payloads and matches_filters(h)
                ):
                    if block is not None:
                        payload_fields = dict(
                            zip(
                                ("http_status", "payload"),
                                split_payload(headers, block),
                            )
                        )
                        yield build_header_row(headers) | {
                            "headers": headers
                        } | payload_fields
                    elif matches_filters(headers):
                        yield build_header_row(headers) | {"headers": headers}
            except CorruptArchiveError as error:
                raise CorruptArchiveError(f"{path}: {error}") from error


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes hidden files in each task, and renames those of successful attempts on commit."""

    def __init__(self, options: dict[str, str]):
        self._path = options["path"]
        self._file_bytes = int(options.get("maxFileBytes", 128 << 20))
        self._level = int(options.get("compressionLevel", 3))
        self._gzip = {"gzip": True, "none": False}[
            options.get("compression", "gzip").lower()
        ]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> FileGroup:
        file_system, output_dir = _resolve_path(self._path)
        records = (self._record(row) for batch in iterator for row in _iter_rows(batch))
        written_files = FileGroup([])
        for first_record in records:
            file_system.create_dir(output_dir)
            written_files.paths.append(
                f"{output_dir}/.part-{uuid4().hex}.warc{'.gz' * self._gzip}"
            )
            with file_system.open_output_stream(
                written_files.paths[-1], None, 1 << 20
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self._file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return written_files

    def commit(self, messages: list[FileGroup | None]) -> None:
        file_system, output_dir = _resolve_path(self._path)
        file_system.create_dir(output_dir)
        for path in (path for message in messages if message for path in message.paths):
            file_system.move(
                path, f"{output_dir}/{posixpath.basename(path).lstrip('.')}"
            )

    def abort(self, messages: list[FileGroup | None]) -> None:
        file_system, _ = _resolve_path(self._path)
        for path in (path for message in messages if message for path in message.paths):
            file_system.delete_file(path)

    def _record(self, row: dict) -> bytes:
        standard_fields = [
            (field, row.get(name)) for name, field in HEADER_FIELDS.items()
        ]
        fields = {name: value for name, value in standard_fields if value is not None}
        reserved_names = {"content-length", *map(str.lower, fields)}
        for name, value in row.get("headers") or []:
            if value is not None and name.lower() not in reserved_names:
                fields[name] = value
        record = serialize_record(fields, row["block"] or b"")
        return build_gzip_member(record, self._level) if self._gzip else record


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for start in range(0, len(batch), 256):
        yield from batch.slice(start, 256).to_pylist()


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    has_scheme = ":" in path.partition("/")[0]
    file_system, fs_path = fs.FileSystem.from_uri(
        path if has_scheme else os.path.abspath(path)
    )
    return file_system, fs_path.rstrip("/")


def _list_visible_files(path: str) -> list[fs.FileInfo]:
    file_system, root = _resolve_path(path)
    if (root_info := file_system.get_file_info(root)).is_file:
        return [root_info]
    return [
        file
        for file in file_system.get_file_info(fs.FileSelector(root, recursive=True))
        if file.is_file
        and not any(prefix in file.path[len(root) :] for prefix in ("/.", "/_"))
    ]
