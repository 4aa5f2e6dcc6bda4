"""Arrow and NumPy helpers that run on the executors."""

import pickle
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

BLOCK_BYTES = 8 * 1024**2


def iter_blocks(
    batches: Iterable[pa.RecordBatch], column: str, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into even slices holding up to roughly ``block_bytes`` bytes of ``column``."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        split_points = np.linspace(
            0, end_offsets[-1], round(end_offsets[-1] / block_bytes) + 1
        )[1:-1]
        for start, stop in pairwise(
            sorted(
                {0, *np.searchsorted(end_offsets, split_points).tolist(), len(batch)}
            )
        ):
            yield batch.slice(start, stop - start)
            pa.default_memory_pool().release_unused()


def to_bytes_array(texts: pa.Array) -> np.ndarray:
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment delimited by ``offsets``. Segments must be non-empty."""
    return np.add.reduceat(values, offsets[:-1], dtype=np.result_type(values, np.int64))


def words_of(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace and return the non-empty tokens as bytes."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return to_list_array(
        tokens.values.filter(is_word).cast(pa.binary()),
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def hash_items(items: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash that mixes all 64 bits."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def pack(array: pa.Array) -> bytes:
    """Serialize and compress a numeric, binary or numeric list array for a shuffle.

    Values are split into byte planes (all first bytes, then all second bytes, etc.), which compresses far better.
    """
    if pa.types.is_binary(array.type):
        lengths = pc.binary_length(array).to_numpy()
        data_buffer = pa.concat_arrays([array]).buffers()[2]
        layout, buffers = "bytes", [
            lengths,
            np.frombuffer(data_buffer, np.uint8, lengths.sum()),
        ]
    elif pa.types.is_list(array.type):
        layout, buffers = "lists", [
            array.value_lengths().to_numpy(),
            array.flatten().to_numpy(),
        ]
    else:
        layout, buffers = "plain", [array.to_numpy()]
    planes = [
        (
            buffer.dtype.str,
            buffer.view(np.uint8).reshape(-1, buffer.itemsize).T.tobytes(),
        )
        for buffer in buffers
    ]
    return pickle.dumps(
        (layout, [(dtype, zstandard.compress(data, 1)) for dtype, data in planes])
    )


def unpack(packed: bytes) -> pa.Array:
    layout, planes = pickle.loads(packed)
    buffers = []
    for dtype, data in planes:
        byte_planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(
            np.dtype(dtype).itemsize, -1
        )
        buffers.append(np.stack(byte_planes, axis=1).ravel().view(dtype))
    if layout == "plain":
        return pa.array(buffers[0])
    offsets = lengths_to_offsets(buffers[0]).astype(np.int32)
    if layout == "lists":
        return to_list_array(buffers[1], offsets)
    return pa.Array.from_buffers(
        pa.binary(),
        len(buffers[0]),
        [None, pa.py_buffer(offsets), pa.py_buffer(buffers[1])],
    )
