"""A Spark data source for the collection server's CSV export.

A request specifies a form, whether to fetch live or deleted submissions, and optionally an earliest
modification date. Requests are sent through a pluggable :class:`Transport`: one implementation
fetches from a URL, and another reads a file-based mirror of the server.
"""

import io
import json
import pkgutil
import sys
import urllib.request
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from typing import BinaryIO, Protocol

import numpy as np
import pyarrow as pa
from pyarrow import compute, csv, fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldstrata.functions.names import slug_of_name

MODIFIED_AT_COLUMN = "date_de_modification"

# Optional map column that collects the values of all undeclared columns, keyed by header, in CSV column order.
OTHER_CELLS_COLUMN = "other_cells"

# Pages are parsed in blocks of this size, each extended to the next record boundary.
BLOCK_BYTES = 16 * 1024**2

TIMEOUT_SECONDS = 600


@dataclass(frozen=True)
class Request:
    form_id: int
    is_deleted: bool
    since: date | None


class Transport(Protocol):
    """Interface for sending requests to a server. Instantiated in each task from the data source options."""

    # If true, a quoted empty field is read as an empty string. Otherwise every empty field is null.
    quotes_empty_text: bool

    def __init__(self, options: Mapping[str, str]): ...

    def forms(self) -> Sequence[int]:
        """Return the IDs of all forms on the server."""

    def pages(self, request: Request) -> Sequence[str]:
        """Return the locations of the response pages, which may be fetched independently and repeatedly."""

    def open(self, page: str) -> BinaryIO:
        """Open one page as a CSV stream with a header. It may include rows older than the requested date."""


class MirrorTransport:
    """Serves requests from CSV files under ``<location>/form_id=<id>/is_deleted=<true or false>/``."""

    quotes_empty_text = True

    def __init__(self, options: Mapping[str, str]):
        self.file_system, self.root = fs.FileSystem.from_uri(
            options["location"].replace("s3a://", "s3://", 1)
        )

    def forms(self) -> list[int]:
        names = [
            entry.base_name
            for entry in self.file_system.get_file_info(fs.FileSelector(self.root))
        ]
        return sorted(
            int(name.removeprefix("form_id="))
            for name in names
            if name.startswith("form_id=")
        )

    def pages(self, request: Request) -> list[str]:
        partition_dir = f"{self.root}/form_id={request.form_id}/is_deleted={json.dumps(request.is_deleted)}"
        entries = self.file_system.get_file_info(
            fs.FileSelector(partition_dir, allow_not_found=True)
        )
        return sorted(entry.path for entry in entries if entry.extension == "csv")

    def open(self, page: str) -> BinaryIO:
        return self.file_system.open_input_stream(page)


class UrlTransport:
    """Fetches from ``location``, a URL template with ``{form_id}``, ``{is_deleted}`` and ``{since}`` placeholders."""

    quotes_empty_text = False

    def __init__(self, options: Mapping[str, str]):
        self.template = options["location"]
        self.token = options.get("token")

    def forms(self) -> list[int]:
        raise ValueError("the forms to fetch from a URL must be named")

    def pages(self, request: Request) -> list[str]:
        is_deleted = json.dumps(request.is_deleted)
        since = request.since or ""
        return [
            self.template.format(
                form_id=request.form_id, is_deleted=is_deleted, since=since
            )
        ]

    def open(self, page: str) -> BinaryIO:
        request = urllib.request.Request(page)
        if self.token:
            request.add_unredirected_header("Authorization", f"Bearer {self.token}")
        return urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS)


TRANSPORTS = {"mirror": MirrorTransport, "url": UrlTransport}


class CollectionServerSource(DataSource):
    """Data source for ``spark.read.format("collection_server")``, with these options:

    * ``location``, and ``token`` if the server requires one: passed to the transport.
    * ``forms``: comma-separated form IDs; defaults to all forms that the transport lists.
    * ``deleted``: ``true`` to read deleted submissions instead of live ones.
    * ``cursor``: a date or timestamp; only the date part is used.
    * ``cursors``: a JSON object of per-form cursor overrides.
    * ``transport``: ``mirror`` (the default), ``url``, or a custom class as ``module:Class``.
    * ``connections``: the maximum number of tasks that fetch pages concurrently.

    An explicit schema is required. ``form_id`` and ``is_deleted`` come from the request. The other
    columns are matched to each page's header by slug, regardless of formatting and column order.
    Undeclared columns are collected in the ``other_cells`` map if the schema includes it.
    """

    @classmethod
    def name(cls) -> str:
        return "collection_server"

    def reader(self, schema: StructType) -> DataSourceReader:
        return _PageReader(dict(self.options), to_arrow_schema(schema))


class _PageReader(DataSourceReader):
    def __init__(self, options: dict[str, str], schema: pa.Schema):
        self.options = options
        self.schema = schema
        self.declared = {
            slug_of_name(name): name
            for name in schema.names
            if name != OTHER_CELLS_COLUMN
        }

    def partitions(self) -> list[InputPartition]:
        transport = self._transport()
        forms_option = self.options.get("forms")
        forms = (
            transport.forms()
            if forms_option is None
            else [int(form) for form in forms_option.split(",") if form]
        )
        cursor_overrides = json.loads(self.options.get("cursors", "{}"))
        cursors = {
            form: cursor_overrides.get(str(form), self.options.get("cursor"))
            for form in forms
        }
        deleted = self.options.get("deleted", "false").lower() == "true"
        requests = [
            Request(form, deleted, cursor and datetime.fromisoformat(cursor).date())
            for form, cursor in cursors.items()
        ]
        pages = [
            (request, page) for request in requests for page in transport.pages(request)
        ]
        n_tasks = max(
            min(len(pages), int(self.options.get("connections", len(pages)))), 1
        )
        return [InputPartition(pages[task::n_tasks]) for task in range(n_tasks)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        transport = self._transport()
        for request, page in partition.value:
            with transport.open(page) as response:
                for batch in self._parse(response, transport.quotes_empty_text):
                    yield self._as_requested(batch, request)

    def _transport(self) -> Transport:
        name = self.options.get("transport", "mirror")
        return (TRANSPORTS.get(name) or pkgutil.resolve_name(name))(self.options)

    def _parse(
        self, response: BinaryIO, quotes_empty_text: bool
    ) -> Iterator[pa.RecordBatch]:
        """Parse a page with the declared names and types, reading other columns as strings. Raise on an error page."""
        response = io.BufferedReader(response)
        header = _read_complete_records(response, 0)
        if not header.strip():
            return
        header_names = csv.read_csv(io.BytesIO(header + b"\n")).column_names
        columns = [self.declared.get(slug_of_name(name), name) for name in header_names]
        if MODIFIED_AT_COLUMN not in map(slug_of_name, header_names) or len(
            set(columns)
        ) < len(columns):
            raise ValueError(f"the server's answer is no export: {header[:200]!r}")
        types = dict.fromkeys(columns, pa.string()) | {
            c: self.schema.field(c).type for c in self.declared.values()
        }
        null_options = {
            "null_values": [""],
            "strings_can_be_null": True,
            "quoted_strings_can_be_null": not quotes_empty_text,
        }
        while block := _read_complete_records(response, BLOCK_BYTES):
            yield from csv.read_csv(
                pa.BufferReader(block),
                csv.ReadOptions(
                    column_names=columns, block_size=len(block) + 1, use_threads=False
                ),
                csv.ParseOptions(newlines_in_values=True),
                csv.ConvertOptions(column_types=types, **null_options),
            ).to_batches()

    def _as_requested(self, batch: pa.RecordBatch, request: Request) -> pa.RecordBatch:
        if request.since:
            batch = batch.filter(
                compute.greater_equal(
                    batch[self.declared[MODIFIED_AT_COLUMN]], request.since.isoformat()
                )
            )
        arrays = dict(zip(batch.column_names, batch.columns))
        undeclared = {
            name: column
            for name, column in arrays.items()
            if name not in self.declared.values()
        }
        arrays |= {
            name: pa.repeat(getattr(request, name), len(batch))
            for name in ("form_id", "is_deleted")
        }
        if undeclared and OTHER_CELLS_COLUMN in self.schema.names:
            arrays[OTHER_CELLS_COLUMN] = _to_map_array(undeclared, len(batch))
        columns = [
            arrays.get(field.name, pa.nulls(len(batch), field.type))
            for field in self.schema
        ]
        return pa.record_batch(columns, schema=self.schema)


def _read_complete_records(stream: io.BufferedReader, min_bytes: int) -> bytes:
    """Read ``min_bytes``, then continue to the next unquoted line break or the end of the stream."""
    chunks = [stream.read(min_bytes) + stream.readline()]
    n_quotes = chunks[0].count(b'"')
    while n_quotes % 2 and stream.peek():
        chunks.append(stream.readline())
        n_quotes += chunks[-1].count(b'"')
    return b"".join(chunks)


def _to_map_array(columns: Mapping[str, pa.Array], n_rows: int) -> pa.MapArray:
    row_idx, column_idx = np.divmod(np.arange(n_rows * len(columns)), len(columns))
    keys = pa.array(list(columns))
    values = pa.concat_arrays(list(columns.values()))
    offsets = np.arange(n_rows + 1, dtype=np.int32) * len(columns)
    return pa.MapArray.from_arrays(
        offsets, keys.take(column_idx), values.take(column_idx * n_rows + row_idx)
    )


def fetch_submissions(
    spark: SparkSession,
    location: str,
    schema: StructType | str,
    forms: Sequence[int] | None = None,
    *,
    deleted: bool = False,
    cursor: date | Mapping[int, date] | None = None,
    **options: str,
) -> DataFrame:
    """Fetch raw live or deleted submissions modified on or after the date of a global or per-form cursor."""
    # Pickle these modules by value so that the package does not have to be installed on the executors.
    for module in (__name__, slug_of_name.__module__):
        cloudpickle.register_pickle_by_value(sys.modules[module])
    spark.dataSource.register(CollectionServerSource)
    is_per_form = isinstance(cursor, Mapping)
    options = {
        "location": location,
        "forms": None if forms is None else ",".join(map(str, forms)),
        "deleted": deleted,
        "cursor": None if is_per_form else cursor and cursor.isoformat(),
        "cursors": (
            json.dumps({form: since.isoformat() for form, since in cursor.items()})
            if is_per_form
            else None
        ),
        "connections": spark.sparkContext.defaultParallelism,
        **options,
    }
    reader = spark.read.format(CollectionServerSource.name()).schema(schema)
    return reader.options(
        **{name: value for name, value in options.items() if value is not None}
    ).load()
