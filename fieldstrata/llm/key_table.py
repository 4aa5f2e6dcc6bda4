"""Build a sharded table of a corpus's distinct keys (words, chunks or byte n-grams) and join it back by position.

A join with one row per occurrence would shuffle several times the corpus size, and frequent keys such as "the"
would skew it. Instead, the texts are processed in blocks of a few megabytes:

1. Each block sends its distinct keys and their counts to the shards that own them.
2. Each shard aggregates its requests into its part of the table, computes each key's value once, and responds.
3. The responses are joined to their block, which maps the values back to key positions.

A key is shuffled once per block regardless of its frequency, and no task holds more than one block or one shard
of the table. Nothing is broadcast or collected.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldstrata.llm.arrays import (
    BLOCK_BYTES,
    to_bytes_array,
    iter_blocks,
    hash_items,
    to_list_array,
    lengths_to_offsets,
    pack,
    unpack,
)
from fieldstrata.llm.corpus import limit_arrow_batch_size, select_with_text_hash
from fieldstrata.operators.sizing import tasks_for

Batches = Iterator[pa.RecordBatch]
Columns = dict[str, pa.Array | np.ndarray]

# A message's address is either a block id or the bitwise complement of a shard id.
_MESSAGE_SCHEMA = (
    "address bigint not null, sender bigint not null, body binary not null"
)
_MESSAGE_FIELDS = [
    ("address", pa.int64(), False),
    ("sender", pa.int64(), False),
    ("body", pa.binary(), False),
]
_KEYS_PER_BATCH = 400_000
_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2


def _hash_keys(keys: pa.Array) -> np.ndarray:
    return hash_items(to_bytes_array(keys))


class KeyExtractor(NamedTuple):
    """Defines how texts are split into keys.

    ``cut`` returns each text's keys in order. Keys with the same ``family`` value go to the same shard. While
    awaiting responses, a block is stored as key positions. Set ``cut_twice`` to store its text instead and split it
    again later, for cases where the text is smaller.
    """

    cut: Callable[[pa.Array], pa.ListArray]
    family: Callable[[pa.Array], np.ndarray] = _hash_keys
    block_bytes: int = BLOCK_BYTES
    cut_twice: bool = False


class _Widths(NamedTuple):
    n_shards: int
    n_tasks: int

    @classmethod
    def of(cls, docs: DataFrame) -> "_Widths":
        """Choose shard and task counts. The vocabulary, and so the shard count, grows roughly as sqrt(corpus size)."""
        estimated_tasks = tasks_for(docs)
        shuffle_partitions = int(
            docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_shards = min(2 * estimated_tasks, math.ceil(12 * math.sqrt(estimated_tasks)))
        return cls(
            n_shards, max(n_shards, min(shuffle_partitions, 4 * estimated_tasks))
        )


def summarize_shards(
    docs: DataFrame,
    keys: KeyExtractor,
    count_filter: Column,
    summarize: Callable[[pa.Array, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Count keys in the documents matching ``count_filter`` and return ``summarize(distinct keys, counts)`` per shard."""

    def summarize_shard(batches: Batches) -> Batches:
        if table := _aggregate_key_counts(
            body for batch in batches for body in to_bytes_array(batch["body"])
        ):
            yield pa.record_batch(summarize(*table))

    parallelism = _Widths.of(docs)
    requests = _build_requests(
        docs.filter(count_filter), keys, count_filter, parallelism, wait=False
    )
    return _partition_by_address(requests, parallelism.n_shards).mapInArrow(
        summarize_shard, schema
    )


def translate(
    docs: DataFrame,
    keys: KeyExtractor,
    evaluate: Callable[[pa.Array, np.ndarray], pa.Array],
    finish: Callable[[pa.ListArray], Columns],
    schema: str,
    count_filter: Column | None = None,
) -> DataFrame:
    """Map each document's keys to their values and return the result of applying ``finish`` to them.

    ``evaluate(distinct keys, counts)`` receives each key of the corpus once, with its count in the documents matching
    ``count_filter``. ``finish`` receives a list of values per document and returns the columns of ``schema``.
    """
    n_shards, n_tasks = parallelism = _Widths.of(docs)
    count_filter = F.lit(False) if count_filter is None else count_filter
    messages = _partition_by_address(
        _build_requests(docs, keys, count_filter, parallelism, wait=True), n_tasks
    )

    # Both branches reuse one shuffle. A filter or an unused column would be pushed below it and double the scan.
    is_request = F.col("address") < 0
    requests = messages.withColumn(
        "answering", F.explode(F.when(is_request, F.lit([False, True])))
    )
    pending_blocks = messages.select(
        "task",
        "address",
        F.inline(F.when(~is_request, F.array(F.struct("sender", "body")))),
    )

    responses = (
        requests.sortWithinPartitions("address", "answering")
        .mapInArrow(partial(_serve_requests, evaluate), _MESSAGE_SCHEMA)
        .transform(_partition_by_address, n_tasks)
        .groupBy("task", "address")
        .agg(
            F.sort_array(F.collect_list(F.struct("sender", "body")))["body"].alias(
                "answers"
            )
        )
    )
    joined = pending_blocks.join(responses.hint("merge"), ["task", "address"], "left")
    output_schema = f"doc_id bigint, {schema}, text_hash bigint"
    return joined.mapInArrow(
        partial(_assemble_responses, keys, n_shards, finish), output_schema
    )


def concat_per_document(lists: pa.ListArray) -> pa.ListArray:
    """Concatenate each document's per-key lists into a single list."""
    return to_list_array(
        lists.values.values, lists.values.offsets.to_numpy()[lists.offsets.to_numpy()]
    )


def _partition_by_address(messages: DataFrame, n_tasks: int) -> DataFrame:
    """Assign addresses to partitions round-robin. Hashing would give some tasks several shards and others none."""
    task = F.pmod("address", F.lit(n_tasks)).cast("int")
    return messages.withColumn("task", task).repartitionById(n_tasks, "task")


def _compute_block_id(block: pa.RecordBatch, ordinal: int, n_tasks: int) -> int:
    """Hash a block's position and texts into an id, adjusted so that ids are evenly distributed modulo ``n_tasks``."""
    partition_id = TaskContext.get().partitionId()
    digest = (
        xxhash.xxh3_64_intdigest(
            block["text_hash"].to_numpy().tobytes(), partition_id << 32 | ordinal
        )
        >> 2
    )
    return (
        digest
        - digest % n_tasks
        + (partition_id + round(ordinal * n_tasks * _INVERSE_GOLDEN_RATIO)) % n_tasks
    )


def _build_requests(
    docs: DataFrame,
    keys: KeyExtractor,
    count_filter: Column,
    parallelism: _Widths,
    wait: bool,
) -> DataFrame:
    """Build each block's requests. If ``wait`` is set, also emit the blocks so that responses can be joined to them."""
    texts = select_with_text_hash(docs, count_filter.eqNullSafe(True).alias("counted"))
    # Sort so that a retried task produces the same blocks as its first attempt.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text_hash", "counted")
    return limit_arrow_batch_size(sorted_texts).mapInArrow(
        partial(_emit_requests, keys, *parallelism, wait), _MESSAGE_SCHEMA
    )


def _to_message_batches(rows: Iterable[tuple[int, int, bytes]]) -> Batches:
    if columns := list(zip(*rows)):
        yield pa.record_batch(list(map(list, columns)), pa.schema(_MESSAGE_FIELDS))


def _index_block(
    keys: KeyExtractor, n_shards: int, texts: pa.Array
) -> tuple[pa.Array, pa.Array, pa.ListArray]:
    """Dictionary-encode a block. Return its distinct keys, each key's shard, and each text as indices into the keys."""
    keys_per_text = keys.cut(texts)
    encoded = keys_per_text.values.dictionary_encode()
    shards = (keys.family(encoded.dictionary) % n_shards).astype(
        np.min_scalar_type(n_shards)
    )
    return (
        encoded.dictionary,
        pa.array(shards),
        to_list_array(encoded.indices, keys_per_text.offsets.to_numpy()),
    )


def _emit_requests(
    keys: KeyExtractor, n_shards: int, n_tasks: int, wait: bool, batches: Batches
) -> Batches:
    for ordinal, block in enumerate(iter_blocks(batches, "text", keys.block_bytes)):
        block_id = _compute_block_id(block, ordinal, n_tasks)
        distinct_keys, shards, positions = _index_block(keys, n_shards, block["text"])
        is_counted = np.repeat(
            block["counted"].to_numpy(zero_copy_only=False),
            positions.value_lengths().to_numpy(),
        )
        counts = np.bincount(
            positions.values.to_numpy()[is_counted], minlength=len(distinct_keys)
        ).astype(np.uint32)

        shard_order = np.argsort(shards.to_numpy(), kind="stable")
        distinct_keys, counts = distinct_keys.take(shard_order), pa.array(
            counts[shard_order]
        )
        # A block without keys sends one empty request, so that the response supplies the value type.
        yield from _to_message_batches(
            (
                ~shard,
                block_id,
                pickle.dumps(
                    (pack(distinct_keys[start:stop]), pack(counts[start:stop]))
                ),
            )
            for shard, (start, stop) in enumerate(
                pairwise(
                    lengths_to_offsets(np.bincount(shards.to_numpy(), minlength=1))
                )
            )
            if start < stop or not len(distinct_keys)
        )
        if wait:
            payload = (
                [block["text"].cast(pa.binary())]
                if keys.cut_twice
                else [shards, positions]
            )
            id_columns = block.select(["doc_id", "text_hash"]).to_pydict()
            yield from _to_message_batches(
                [
                    (
                        block_id,
                        block_id,
                        pickle.dumps((id_columns, list(map(pack, payload)))),
                    )
                ]
            )


def _batch_requests(
    requests: Iterable[tuple], get_table_size: Callable[[], int]
) -> Iterator[list[tuple]]:
    """Batch requests, whose first item is their keys, until there are enough keys to amortize rehashing the table."""
    request_batch, n_keys = [], 0
    for request in requests:
        request_batch.append(request)
        n_keys += len(request[0])
        if n_keys >= max(_KEYS_PER_BATCH, get_table_size()):
            yield request_batch
            request_batch, n_keys = [], 0
    if request_batch:
        yield request_batch


def _aggregate_key_counts(
    bodies: Iterable[bytes],
) -> tuple[pa.Array, np.ndarray] | None:
    table = None
    requests = (tuple(map(unpack, pickle.loads(body))) for body in bodies)
    for request_batch in _batch_requests(
        requests, lambda: len(table[0]) if table else 0
    ):
        keys, counts = zip(*request_batch, *([table] if table else []))
        encoded = pa.concat_arrays(keys).dictionary_encode()
        table = encoded.dictionary, np.bincount(
            encoded.indices.to_numpy(), np.concatenate(counts)
        ).astype(np.int64)
    return table


def _serve_requests(
    evaluate: Callable[[pa.Array, np.ndarray], pa.Array], batches: Batches
) -> Batches:
    """Serve each shard's requests, which appear twice in the input: first to aggregate counts, then to look up values."""
    rows = (row for block in iter_blocks(batches, "body") for row in block.to_pylist())
    for (address, is_lookup_pass), requests in groupby(
        rows, itemgetter("address", "answering")
    ):
        if not is_lookup_pass:
            shard_keys, counts = _aggregate_key_counts(
                request["body"] for request in requests
            )
            values = evaluate(shard_keys, counts)
            continue
        lookups = (
            (unpack(pickle.loads(request["body"])[0]), request["sender"])
            for request in requests
        )
        for request_batch in _batch_requests(lookups, shard_keys.__len__):
            keys, senders = zip(*request_batch)
            results = values.take(pc.index_in(pa.concat_arrays(keys), shard_keys))
            slice_bounds = pairwise(lengths_to_offsets(np.array(list(map(len, keys)))))
            yield from _to_message_batches(
                (sender, ~address, pack(results[start:stop]))
                for sender, (start, stop) in zip(senders, slice_bounds)
            )


def _assemble_responses(
    keys: KeyExtractor,
    n_shards: int,
    finish: Callable[[pa.ListArray], Columns],
    batches: Batches,
) -> Batches:
    for batch in iter_blocks(batches, "body"):
        for body, responses in zip(batch["body"], batch["answers"]):
            id_columns, payload = pickle.loads(body.as_py())
            payload = list(map(unpack, payload))
            shards, positions = (
                _index_block(keys, n_shards, payload[0].cast(pa.string()))[1:]
                if keys.cut_twice
                else payload
            )
            values = [unpack(response) for response in responses.as_py() or ()]
            if not values or sum(map(len, values)) != len(shards):
                raise RuntimeError(
                    "a block lacks answers: the documents changed while they were being read"
                )
            inverse_order = np.empty(len(shards), np.int32)
            inverse_order[np.argsort(shards.to_numpy(), kind="stable")] = np.arange(
                len(shards)
            )
            ordered_values = pa.concat_arrays(values).take(
                inverse_order[positions.values.to_numpy()]
            )
            doc_id, text_hash = (
                pa.array(column, pa.int64()) for column in id_columns.values()
            )
            columns = finish(
                to_list_array(ordered_values, positions.offsets.to_numpy())
            )
            yield pa.record_batch({"doc_id": doc_id, **columns, "text_hash": text_hash})
