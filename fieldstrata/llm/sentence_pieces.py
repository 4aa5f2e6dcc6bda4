"""SentencePiece encoding via a lookup table of distinct chunks, and decoding.

SentencePiece puts a boundary marker at the start of each word. If no piece in the model spans a boundary, a text's
ids are the concatenated ids of its chunks (a run of markers plus the following word). A corpus has far fewer
distinct chunks than words, so each chunk is encoded once and its ids are joined back to every occurrence.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fieldstrata.llm.arrays import to_list_array
from fieldstrata.llm.key_table import (
    Columns,
    KeyExtractor,
    concat_per_document,
    translate,
)

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# A serialised normaliser spec with no character map, dummy prefix or whitespace removal. Later protobuf fields
# take precedence, so appending it to a model overrides the model's normaliser and avoids normalising chunks twice.
_NO_NORMALIZER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
_CHUNKS_PER_BATCH = 20_000


def encode(docs: DataFrame, model_path: str, round_trip: bool = False) -> DataFrame:
    """Encode each document into ``ids``, matching the sentencepiece library without sampling or BOS/EOS ids.

    With ``round_trip``, ``decoded`` holds the text decoded from those ids. The model file is read once, on the
    driver. Raises ValueError if the model has pieces that span word boundaries.

    A null or empty text yields no ids. Long texts are not truncated. Rows with null or duplicate ids each get
    their own result. Empty input gives empty output. Other columns are ignored.
    """
    model = Path(model_path).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    if any(
        WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
        for piece in processor.id_to_piece(list(range(len(processor))))
    ):
        raise ValueError(
            f"{model_path} has pieces that span words, so its chunks cannot be segmented apart"
        )

    def build_columns(ids_by_chunk: pa.ListArray) -> Columns:
        ids = concat_per_document(ids_by_chunk)
        return (
            {"ids": ids, "decoded": _decode_ids(model, ids)}
            if round_trip
            else {"ids": ids}
        )

    schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return translate(
        docs,
        KeyExtractor(partial(_normalize_and_split, model)),
        partial(_encode_chunks, model),
        build_columns,
        schema,
    )


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into a new or replaced ``decoded`` column. Null or empty arrays decode to an empty string."""
    model = Path(model_path).read_bytes()

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (_decode_ids(model, ids) for ids in batches)

    return encoded.withColumn(
        "decoded",
        decode_udf(F.array_compact(F.coalesce("ids", F.array())).cast("array<int>")),
    )


def _normalize_and_split(model: bytes, texts: pa.Array) -> pa.ListArray:
    """Apply the model's normaliser and split the texts before each run of word boundary markers."""
    normalized = pa.array(
        SentencePieceProcessor(model_proto=model).normalize(texts.to_pylist()),
        pa.string(),
    )
    _, offsets_buffer, data_buffer = normalized.buffers()
    text_starts = np.frombuffer(offsets_buffer, np.int32, len(normalized) + 1)
    data = np.frombuffer(data_buffer, np.uint8, text_starts[-1])

    byte0, byte1, byte2 = WORD_BOUNDARY_MARKER.encode()
    marker_starts = np.flatnonzero(
        (data[:-2] == byte0) & (data[1:-1] == byte1) & (data[2:] == byte2)
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[text_starts] = is_start[
        marker_starts[np.diff(marker_starts, prepend=-4) > 3]
    ] = True
    chunk_starts = np.flatnonzero(is_start).astype(np.int32)
    chunks = pa.Array.from_buffers(
        pa.binary(),
        len(chunk_starts) - 1,
        [None, pa.py_buffer(chunk_starts), data_buffer],
    )
    return to_list_array(chunks, np.searchsorted(chunk_starts, text_starts))


def _encode_chunks(model: bytes, chunks: pa.Array, _counts: np.ndarray) -> pa.Array:
    processor = SentencePieceProcessor(model_proto=model + _NO_NORMALIZER)
    list_type = pa.list_(pa.int32())
    batches = (
        chunks.slice(start, _CHUNKS_PER_BATCH).cast(pa.string())
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH)
    )
    ids = [
        pa.array(processor.encode(batch.to_pylist(), num_threads=1), list_type)
        for batch in batches
    ]
    return pa.chunked_array(ids, list_type).combine_chunks()


def _decode_ids(model: bytes, ids: pa.ListArray) -> pa.Array:
    processor = SentencePieceProcessor(model_proto=model)
    return pa.array(
        [processor.decode(row.values.to_numpy()) for row in ids], pa.string()
    )
