"""Pack tokenised documents into fixed-capacity training sequences, splitting only documents that exceed the capacity."""

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldstrata.llm.arrays import to_list_array, lengths_to_offsets, words_of
from fieldstrata.llm.key_table import (
    Columns,
    KeyExtractor,
    concat_per_document,
    translate,
)
from fieldstrata.llm.packing_plan import PackingPattern, plan_packing
from fieldstrata.sources.store import set_down

_PLACEMENT_COLUMNS = ("sequence_id", "offset", "dominant")
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
    "dominant",
)
_WORDS_PER_BATCH = 200
_WORD_SEPARATOR = "^"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split into pieces of ``capacity`` ids (the last may be shorter).

    Returns ``piece`` (zero-based), ``start``, ``length`` and ``ids`` as little-endian 32-bit integers. Each distinct
    word in the corpus is tokenised once, so the tokenizer must discard whitespace; otherwise ValueError is raised.

    A null or empty text yields one piece containing only the end id. Long texts are not truncated. Rows with null
    or duplicate ids each get their own pieces. Empty input gives empty output. Other columns are ignored.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    encode = partial(_encode_text, Tokenizer.from_str(definition))
    sample_text = " One,  two\n\tthree "
    if encode(sample_text) != [
        token for word in sample_text.split() for token in encode(word)
    ]:
        raise ValueError(
            f"{tokenizer_path} encodes white space, so its words cannot be tokenised apart"
        )

    tokenize = partial(_tokenize_words, definition)
    split_pieces = partial(_split_into_pieces, capacity, end_id)
    tokenized_docs = translate(
        docs, KeyExtractor(words_of), tokenize, split_pieces, "pieces array<binary>"
    )
    pieces = tokenized_docs.select(
        "doc_id", F.posexplode("pieces").alias("piece", "ids")
    )
    start = F.col("piece").cast("bigint") * capacity
    length = (F.length("ids") / 4).cast("bigint")
    return pieces.select(
        "doc_id", "piece", start.alias("start"), length.alias("length"), "ids"
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row to a sequence by ``length``, adding ``sequence_id``, a contiguous ``offset`` and ``dominant``.

    ``dominant`` marks sequences fixed by the dominance reduction; best fit fills the rest. The whole corpus is
    packed as a single bin-packing instance, but only the length histogram is collected and only the plan is
    broadcast. The size of both is bounded by ``capacity``.

    Rows of equal length, including duplicates, are assigned in arbitrary order. Rows whose length is null or not
    between 1 and ``capacity`` are kept with null placement columns. Existing placement columns are replaced.
    """
    # "lane" is the id of the partition that wrote the row. Ranking within lanes avoids skew from common lengths.
    row = F.struct("*").alias("row")
    length = F.col("length").cast("bigint").alias("length")
    materialized = set_down(
        pieces.drop(*_PLACEMENT_COLUMNS).select(
            row, length, F.spark_partition_id().alias("lane")
        )
    ).rows
    partition_counts = (
        materialized.filter(F.col("length").between(1, capacity))
        .groupBy("length", "lane")
        .count()
    )
    histogram = dict(partition_counts.groupBy("length").sum("count").collect())
    slots = np.array(
        list(_generate_slots(plan_packing(histogram, capacity))), np.int64
    ).reshape(-1, len(_SLOT_COLUMNS))
    slots = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(_SLOT_COLUMNS, slots.T)))
    )

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    local_rank = (
        F.row_number().over(
            Window.partitionBy("length", "lane").orderBy("file", "place")
        )
        - 1
    )
    ranked = (
        materialized.select(
            "*",
            F.col("_metadata.file_name").alias("file"),
            F.col("_metadata.row_index").alias("place"),
        )
        .join(
            partition_counts.select("length", "lane", rank_offset.alias("earlier")),
            ["length", "lane"],
            "left",
        )
        .withColumn("rank", F.col("earlier") + local_rank)
    )
    join_condition = (
        (ranked.length == slots.length)
        & (ranked["rank"] >= slots.first_rank)
        & (ranked["rank"] < slots.end_rank)
    )
    return ranked.join(F.broadcast(slots), join_condition, "left").select(
        "row.*",
        F.expr("first_sequence + (rank - first_rank) div copies").alias("sequence_id"),
        (
            slots.first_offset
            + (ranked["rank"] - slots.first_rank) % slots.copies * slots.length
        ).alias("offset"),
        (slots.dominant == 1).alias("dominant"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with its ``ids`` and the start ``offsets`` of its pieces."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(
        sorted_pieces["ids"],
        F.lit(b""),
        lambda acc, piece_ids: F.concat(acc, piece_ids),
    )
    assigned = packed.filter(F.col("sequence_id").isNotNull())
    return assigned.groupBy("sequence_id").agg(
        ids.alias("ids"), sorted_pieces["offset"].alias("offsets")
    )


def _generate_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Allocate a range of ranks for each length to every pattern that uses that length."""
    next_rank, first_sequence = Counter(), 0
    for contents, repeats, dominant in patterns:
        offset = 0
        for length, copies in contents:
            yield length, next_rank[length], next_rank[
                length
            ] + copies * repeats, copies, first_sequence, offset, dominant
            next_rank[length] += copies * repeats
            offset += copies * length
        first_sequence += repeats


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _tokenize_words(definition: str, words: pa.Array, _counts: np.ndarray) -> pa.Array:
    """Return the token ids of each word.

    Per-call overhead is about the cost of encoding a word, so words are batched with a separator after each.
    """
    encode = partial(_encode_text, Tokenizer.from_str(definition))
    list_type = pa.list_(pa.int32())
    separator_ids = encode(_WORD_SEPARATOR)
    words = words.cast(pa.string()).to_numpy(zero_copy_only=False)
    id_arrays = []
    for start in range(0, len(words), _WORDS_PER_BATCH):
        batch = words[start : start + _WORDS_PER_BATCH]
        ids = np.array(encode(f" {_WORD_SEPARATOR} ".join([*batch, ""])), np.int32)
        word_ends = (
            np.flatnonzero(ids == separator_ids[0]) if len(separator_ids) == 1 else ()
        )
        if len(word_ends) == len(batch):
            id_arrays.append(
                to_list_array(
                    np.delete(ids, word_ends),
                    lengths_to_offsets(np.diff(word_ends, prepend=-1) - 1),
                )
            )
        else:
            id_arrays.append(pa.array(map(encode, batch), list_type))
    return pa.chunked_array(id_arrays, list_type).combine_chunks()


def _split_into_pieces(
    capacity: int, end_id: int, ids_by_word: pa.ListArray
) -> Columns:
    ids = concat_per_document(ids_by_word)
    flat_ids = ids.values.to_numpy().astype("<u4")
    end_bytes = end_id.to_bytes(4, "little")
    piece_size = 4 * capacity
    documents = (
        flat_ids[start:stop].tobytes() + end_bytes
        for start, stop in pairwise(ids.offsets.to_pylist())
    )
    pieces = [
        [doc[start : start + piece_size] for start in range(0, len(doc), piece_size)]
        for doc in documents
    ]
    return {"pieces": pa.array(pieces, pa.list_(pa.binary()))}
