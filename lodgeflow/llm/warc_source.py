"""``format("warc")``: a Python data source for web archives.

The reader accepts a file or a directory of ``.warc`` and ``.warc.gz`` files, and two options:

    payloads         ``false`` leaves ``payload`` null and reads headers only
    partitionBytes   target number of input bytes per partition

Larger files written by this source are split across tasks at the offsets in their footer. Files
from other tools are not splittable, because payload bytes can look like any record boundary.

Filters on header columns are pushed down and evaluated as soon as a header is parsed, so the
blocks of non-matching records are skipped. A corrupt file raises an error.

The writer accepts rows of ``headers`` (map) and ``block`` (binary) and adds files to a directory,
in ``append`` mode only. ``fileBytes`` is the size at which a task rolls over to a new file. Files
keep the conventional ``.open`` suffix, and are invisible to readers, until the whole job commits.
"""

import io
import operator
import uuid
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as ds
from pyspark.sql.types import StructType

from lodgeflow.llm.storage import to_absolute_location, resolve_filesystem
from lodgeflow.llm.warc_records import (
    SPLITS_PER_FILE,
    CorruptArchiveError,
    encode_footer,
    encode_record,
    extract_payload,
    read_split_offsets,
    iter_records,
)

PARTITION_BYTES = 128 << 20
FILE_BYTES = 1 << 30

# Maps each header column to its WARC header field.
HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}

_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        *((name, pa.string()) for name in HEADER_COLUMNS),
        ("content_length", pa.int64()),
        ("headers", pa.map_(pa.string(), pa.string())),
        ("payload", pa.binary()),
    ]
)
_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}
_SUFFIXES = (".warc", ".warc.gz")
_IN_PROGRESS_SUFFIX = ".open"
_BATCH_BYTES = 4 << 20
_BATCH_RECORDS = 4096
_BUFFER_BYTES = 1 << 20
# The cost of opening a file is estimated as the partition size divided by this value.
_FILES_PER_PARTITION = 4


class WarcDataSource(ds.DataSource):
    """Reads and writes WARC files."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        string_cols = "".join(f"{name} string, " for name in ("file", *HEADER_COLUMNS))
        return f"{string_cols}content_length long, headers map<string, string>, payload binary"

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are never overwritten: append, or name a new folder"
            )
        return WarcWriter(self.options)


class FileSplit(NamedTuple):
    """A byte range of a file, aligned to record boundaries."""

    path: str
    start: int
    end: int


@dataclass
class WarcInputPartition(ds.InputPartition):
    """The file splits read by one task."""

    splits: list[FileSplit]


@dataclass
class WarcCommitMessage(ds.WriterCommitMessage):
    """The paths of the files written by one task."""

    paths: list[str]


class WarcReader(ds.DataSourceReader):
    """Plans input partitions and reads the records that match the pushed filters."""

    def __init__(self, options: Mapping[str, str]):
        self.location = to_absolute_location(options["path"])
        self.payloads = options.get("payloads", "true").lower() != "false"
        self.partition_bytes = int(options.get("partitionBytes", PARTITION_BYTES))
        self.conditions = []

    def pushFilters(self, filters: list[ds.Filter]) -> list[ds.Filter]:
        self.conditions = [
            condition for condition in filters if _is_header_filter(condition)
        ]
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> Sequence[WarcInputPartition]:
        filesystem, path = resolve_filesystem(self.location)
        files = [filesystem.get_file_info(path)]
        if not files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
            files = [
                entry
                for entry in entries
                if entry.is_file and entry.path.endswith(_SUFFIXES)
            ]
        with ThreadPoolExecutor() as pool:
            splits = list(
                chain.from_iterable(pool.map(partial(self._splits, filesystem), files))
            )
        partitions = [WarcInputPartition([])]
        current_size = 0
        for split in sorted(splits, key=lambda split: (split.start - split.end, split)):
            cost = (
                split.end - split.start + self.partition_bytes // _FILES_PER_PARTITION
            )
            if current_size and current_size + cost > self.partition_bytes:
                partitions.append(WarcInputPartition([]))
                current_size = 0
            partitions[-1].splits.append(split)
            current_size += cost
        return partitions

    def read(self, partition: WarcInputPartition) -> Iterator[pa.RecordBatch]:
        records, size = [], 0
        for split in partition.splits:
            for record in self._records(*split):
                records.append(record)
                size += len(record["payload"] or b"")
                if size >= _BATCH_BYTES or len(records) == _BATCH_RECORDS:
                    yield pa.RecordBatch.from_pylist(records, _SCHEMA)
                    records, size = [], 0
        if records:
            yield pa.RecordBatch.from_pylist(records, _SCHEMA)

    def _splits(self, filesystem: fs.FileSystem, entry: fs.FileInfo) -> list[FileSplit]:
        split_starts = [0]
        if entry.size > self.partition_bytes:
            with filesystem.open_input_file(entry.path) as file:
                offsets = read_split_offsets(file, entry.size)
            for offset, next_offset in pairwise([*offsets, entry.size]):
                if next_offset - split_starts[-1] > self.partition_bytes:
                    split_starts.append(offset)
        return [
            FileSplit(entry.path, *bounds)
            for bounds in pairwise([*split_starts, entry.size])
        ]

    def _records(self, path: str, start: int, end: int) -> Iterator[dict]:
        filesystem, _ = resolve_filesystem(self.location)
        with io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES) as file:
            file.seek(start)
            try:
                for headers, read_block in iter_records(file, end):
                    record = {
                        column: headers.get(name)
                        for column, name in HEADER_COLUMNS.items()
                    }
                    record.update(
                        file=path, content_length=int(headers["content-length"])
                    )
                    if all(
                        _evaluate_filter(condition, record)
                        for condition in self.conditions
                    ):
                        payload = (
                            extract_payload(headers, read_block())
                            if self.payloads
                            else None
                        )
                        yield {**record, "headers": headers, "payload": payload}
            except CorruptArchiveError as error:
                raise CorruptArchiveError(f"{path}: {error}") from error


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes separate files per task and publishes only those of committed task attempts."""

    def __init__(self, options: Mapping[str, str]):
        self.location = to_absolute_location(options["path"])
        self.file_bytes = max(1, int(options.get("fileBytes", FILE_BYTES)))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, output_dir = resolve_filesystem(self.location)
        members = (
            encode_record(dict(headers), block.as_py() or b"")
            for batch in iterator
            for headers, block in zip(
                _iter_map_entries(batch["headers"]), batch["block"]
            )
        )
        message = WarcCommitMessage([])
        member = next(members, None)
        while member:
            filesystem.create_dir(output_dir)
            message.paths.append(
                f"{output_dir}/{uuid.uuid4().hex}.warc.gz{_IN_PROGRESS_SUFFIX}"
            )
            with filesystem.open_output_stream(
                message.paths[-1], None, _BUFFER_BYTES
            ) as stream:
                size, end_offsets = 0, {}
                while member and size < self.file_bytes:
                    split_index = size * SPLITS_PER_FILE // self.file_bytes
                    size = end_offsets[split_index] = size + stream.write(member)
                    member = next(members, None)
                if len(end_offsets) > 1:
                    stream.write(encode_footer(list(end_offsets.values())))
        return message

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, output_dir = resolve_filesystem(self.location)
        filesystem.create_dir(output_dir)
        for message in messages:
            for path in message.paths:
                filesystem.move(path, path.removesuffix(_IN_PROGRESS_SUFFIX))


def _iter_map_entries(maps: pa.MapArray) -> Iterator[list[tuple[str, str]]]:
    """Iterate over each map's entries; several times faster than converting maps one at a time."""
    keys, values = (
        array.to_numpy(zero_copy_only=False) for array in (maps.keys, maps.items)
    )
    entries = list(zip(keys, values))
    offsets = maps.offsets.to_pylist()
    return (entries[start:end] for start, end in zip(offsets, offsets[1:]))


def _is_header_filter(condition: ds.Filter) -> bool:
    if isinstance(condition, ds.Not):
        return _is_header_filter(condition.child)
    supported_types = (*_COMPARISONS, ds.In, ds.IsNull, ds.IsNotNull, ds.EqualNullSafe)
    columns = [(name,) for name in ("file", *HEADER_COLUMNS, "content_length")]
    return (
        isinstance(condition, supported_types) and tuple(condition.attribute) in columns
    )


def _evaluate_filter(condition: ds.Filter, record: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, returning None if a null makes it unknown."""
    if isinstance(condition, ds.Not):
        child_result = _evaluate_filter(condition.child, record)
        return None if child_result is None else not child_result
    value = record[condition.attribute[0]]
    if isinstance(condition, (ds.IsNull, ds.IsNotNull)):
        return (value is None) == isinstance(condition, ds.IsNull)
    if isinstance(condition, ds.EqualNullSafe):
        return value == condition.value
    if value is None or condition.value is None:
        return None
    if isinstance(condition, ds.In):
        return value in condition.value or (None if None in condition.value else False)
    return _COMPARISONS[type(condition)](value, condition.value)
