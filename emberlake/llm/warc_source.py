"""The ``warc`` data source: web archives as a table with one row per record.

The reader packs whole files into partitions. Filters on the header columns are pushed down to the scan. WARC header
filters are applied before a record's block is decoded, and ``http_status`` and ``media_type`` filters before its
payload is decoded. Payloads are never decoded if the schema omits ``payload``.
A loaded DataFrame supports only one set of filters; ``warc.read_warc`` returns one without this restriction.

The writer appends compressed files. They stay hidden until every task has succeeded, so a lost executor never
exposes partial files or duplicate records.

The ``path`` option is a file or directory on any filesystem that pyarrow supports. The reader also accepts
``partitionBytes``, ``minPartitions`` and ``maxDecodedBytes`` (see ``warc.read_warc``), and the writer accepts
``fileBytes`` and ``compressionLevel``.
"""

import io
import operator
import os
import re
import zlib
from collections.abc import Callable, Container, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from urllib.parse import urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from emberlake.llm.http_messages import decoded, media_type, status_code
from emberlake.llm.warc_records import (
    Record,
    compress_record,
    format_head,
    format_record,
    read_records,
)

PARTITION_BYTES = 128 << 20
FILE_BYTES = 128 << 20
COMPRESSION_LEVEL = 1

# Columns that map to a WARC header. All headers are also in the ``headers`` map, keyed by lower-case name.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
# Columns derived from the start line and headers of the HTTP message in a record's block.
HTTP_COLUMNS = {"http_status": IntegerType(), "media_type": StringType()}
_FIELD_MAP = MapType(StringType(), StringType())
_COLUMN_TYPES = {
    **dict.fromkeys(HEADER_COLUMNS, StringType()),
    "content_length": LongType(),
    "headers": _FIELD_MAP,
    "file": StringType(),
    **HTTP_COLUMNS,
    "http_line": StringType(),
    "http_headers": _FIELD_MAP,
    "payload": BinaryType(),
}
SCHEMA = StructType(
    [StructField(name, data_type) for name, data_type in _COLUMN_TYPES.items()]
)

_REQUIRED_COLUMNS = ("record_type", "record_id", "date")
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1_000
_COMPARISONS: dict[type, Callable] = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


class WarcDataSource(ds.DataSource):
    """Implements ``spark.read.format("warc")`` and ``write.format("warc")``. Must be registered before use."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        partition_bytes = int(self.options.get("partitionBytes", PARTITION_BYTES))
        min_partitions = int(self.options.get("minPartitions", 1))
        max_decoded_bytes = int(self.options.get("maxDecodedBytes", 0))
        return WarcReader(
            self.options["path"],
            schema,
            partition_bytes,
            min_partitions,
            max_decoded_bytes,
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are only appended to; write to a new folder instead"
            )
        if unknown_columns := [
            name for name in schema.names if name not in SCHEMA.names
        ]:
            raise ValueError(
                f"a record has no place for {', '.join(unknown_columns)}; put such values into headers"
            )
        file_bytes = int(self.options.get("fileBytes", FILE_BYTES))
        level = int(self.options.get("compressionLevel", COMPRESSION_LEVEL))
        return WarcWriter(self.options["path"], file_bytes, level)


class WarcReader(ds.DataSourceReader):
    """Reads the columns in ``schema`` from WARC files."""

    def __init__(
        self,
        location: str,
        schema: StructType,
        partition_bytes: int = PARTITION_BYTES,
        min_partitions: int = 1,
        max_decoded_bytes: int = 0,
    ):
        self.file_system, self.path = _resolve_filesystem(location)
        self.schema = to_arrow_schema(schema)
        self.wanted = frozenset(schema.names)
        self.partition_bytes = partition_bytes
        self.min_partitions = min_partitions
        self.max_decoded_bytes = max_decoded_bytes
        self.record_filters: list[ds.Filter] = []
        self.http_filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        """Push down supported filters on header columns and return the rest for Spark to evaluate."""
        self.record_filters = [
            condition
            for condition in filters
            if _is_supported_filter(HEADER_COLUMNS, condition)
        ]
        self.http_filters = [
            condition
            for condition in filters
            if _is_supported_filter(HTTP_COLUMNS, condition)
        ]
        return [
            condition
            for condition in filters
            if not _is_supported_filter(HEADER_COLUMNS | HTTP_COLUMNS, condition)
        ]

    def partitions(self) -> Sequence[ds.InputPartition]:
        """Pack files, largest first, into partitions of about ``partition_bytes`` (less to meet ``min_partitions``)."""
        archives = sorted(
            self._archives(), key=lambda archive: (-archive.size, archive.path)
        )
        target_bytes = min(
            self.partition_bytes,
            sum(archive.size for archive in archives) / self.min_partitions,
        )
        file_groups, group_bytes = [[]], 0
        for archive in archives:
            if file_groups[-1] and group_bytes + archive.size > target_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(archive.path)
            group_bytes += archive.size
        return [ds.InputPartition(paths) for paths in file_groups]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            buffered_bytes += len(row.get("payload") or b"") + _ROW_BYTES
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _archives(self) -> list[fs.FileInfo]:
        path_info = self.file_system.get_file_info(self.path)
        if path_info.is_file:
            return [path_info]
        entries = self.file_system.get_file_info(
            fs.FileSelector(self.path, recursive=True)
        )
        visible_files = (
            entry
            for entry in entries
            if entry.is_file and not entry.base_name.startswith(("_", "."))
        )
        return [
            entry
            for entry in visible_files
            if entry.base_name.endswith((".warc", ".wet", ".wat", ".gz"))
        ]

    def _rows(self, path: str) -> Iterator[dict]:
        with io.BufferedReader(
            self.file_system.open_input_file(path), 1 << 20
        ) as archive:
            try:
                yield from filter(
                    None, (self._row(record, path) for record in read_records(archive))
                )
            except (ValueError, EOFError, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error

    def _row(self, record: Record, path: str) -> dict | None:
        row = {
            name: record.headers.get(header.lower())
            for name, header in HEADER_COLUMNS.items()
        }
        row.update(
            content_length=int(row["content_length"]), headers=record.headers, file=path
        )
        if not all(
            _evaluate_filter(condition, row) for condition in self.record_filters
        ):
            return None
        if self.wanted <= row.keys():
            return row
        start_line, headers = record.http_head()
        row.update(http_line=start_line, http_headers=headers)
        row.update(
            http_status=status_code(start_line), media_type=media_type(headers or {})
        )
        if not all(_evaluate_filter(condition, row) for condition in self.http_filters):
            return None
        if "payload" in self.wanted:
            row["payload"] = record.rest()
            if headers and self.max_decoded_bytes:
                row["payload"] = decoded(
                    row["payload"], headers, self.max_decoded_bytes
                )
        return row


@dataclass
class WrittenFiles(ds.WriterCommitMessage):
    """Commit message listing the final names of the hidden files written by one task."""

    names: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Appends rows to a directory as records. Computes the content length; ignores ``file`` and ``HTTP_COLUMNS``."""

    def __init__(
        self,
        location: str,
        file_bytes: int = FILE_BYTES,
        level: int = COMPRESSION_LEVEL,
    ):
        self.file_system, self.folder = _resolve_filesystem(location)
        self.file_bytes, self.level = file_bytes, level

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        gzip_members = (
            compress_record(_serialize_row(row), self.level)
            for row in _iter_batch_rows(iterator)
        )
        names = []
        for first_member in gzip_members:
            names.append(f"{uuid4().hex}.warc.gz")
            self.file_system.create_dir(self.folder)
            with self.file_system.open_output_stream(
                self._hidden(names[-1]), None, buffer_size=1 << 20
            ) as archive:
                bytes_written = 0
                for member in chain([first_member], gzip_members):
                    bytes_written += archive.write(member)
                    if bytes_written >= self.file_bytes:
                        break
        return WrittenFiles(names)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        for name in _written_file_names(messages):
            self.file_system.move(self._hidden(name), f"{self.folder}/{name}")

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        for name in _written_file_names(messages):
            self.file_system.delete_file(self._hidden(name))

    def _hidden(self, name: str) -> str:
        return f"{self.folder}/_{name}"


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(location).scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(location.removeprefix("file:"))
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", location))


def _written_file_names(messages: list[WrittenFiles | None]) -> list[str]:
    return [name for message in messages if message for name in message.names]


def _is_supported_filter(columns: Container[str], condition: ds.Filter) -> bool:
    if isinstance(condition, ds.Not):
        return _is_supported_filter(columns, condition.child)
    is_supported_type = type(condition) in (
        *_COMPARISONS,
        ds.IsNull,
        ds.IsNotNull,
        ds.EqualNullSafe,
    )
    return (
        is_supported_type
        and len(condition.attribute) == 1
        and condition.attribute[0] in columns
    )


def _evaluate_filter(condition: ds.Filter, row: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where ``None`` means unknown."""
    if isinstance(condition, ds.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, ds.IsNull | ds.IsNotNull):
        return (value is None) == isinstance(condition, ds.IsNull)
    if isinstance(condition, ds.EqualNullSafe):
        return value == condition.value
    return (
        None
        if value is None or condition.value is None
        else _COMPARISONS[type(condition)](value, condition.value)
    )


def _iter_batch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        rows_per_slice = batch.num_rows * _BATCH_BYTES // (batch.nbytes + 1) + 1
        for start in range(0, batch.num_rows, rows_per_slice):
            yield from batch.slice(start, rows_per_slice).to_pylist()


def _serialize_row(row: dict) -> bytes:
    if any(row.get(name) is None for name in _REQUIRED_COLUMNS):
        raise ValueError(f"every record needs {', '.join(_REQUIRED_COLUMNS)}")
    column_headers = {
        header: row.get(name)
        for name, header in HEADER_COLUMNS.items()
        if row.get(name) is not None
    }
    reserved = {"content-length", *map(str.lower, column_headers)}
    extra_headers = {
        header: value
        for header, value in row.get("headers") or ()
        if header.lower() not in reserved
    }
    block = row.get("payload") or b""
    if row.get("http_line") is not None:
        block = (
            format_head(row["http_line"], dict(row.get("http_headers") or ())) + block
        )
    return format_record({**column_headers, **extra_headers}, block)
