"""Pack documents into fixed-length training sequences using shortest-pack-first histogram packing.

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). Planning uses only the histogram
of chunk lengths, so it takes a fraction of a second regardless of corpus size.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siteloom.llm.frames import iter_chunk_slices, sanitize_utf8, unnest_columns
from siteloom.llm.ranking import SeededOrder
from siteloom.llm.tokenizing import get_default_tokenizer_path, build_text_encoder
from siteloom.sources.scratch import materialize

SEQUENCE_LENGTH = 2048
TOKEN_DTYPE = np.dtype("<u4")

# The (chunk length, chunk count) pairs in a sequence, longest first.
Pattern = tuple[tuple[int, int], ...]

# Larger encoding batches benefit more from repeated words, but use more worker memory.
_BYTES_PER_STEP = 2**21
_SLOT_COLUMNS = (
    "cell",
    "first_rank",
    "end_rank",
    "first_sequence",
    "n_packs",
    "first_offset",
)


def chunk_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_id: int = 1,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and split into chunks: (doc_id, start, length, doc_tokens, ids).

    A document that fits in a sequence is not split; a longer one gives full-length chunks and a remainder. ``ids``
    holds little-endian uint32 values. Null or empty text gives one chunk containing only ``eos_id``. Rows with null or
    duplicate ids are separate documents. ``tokenizer`` is the path to a ``tokenizers`` file.
    Other columns are ignored, and empty input gives empty output.
    """
    encode = build_text_encoder(
        docs.sparkSession, tokenizer or get_default_tokenizer_path()
    )
    texts = docs.select("doc_id", sanitize_utf8(F.col("text")).alias("text"))
    chunk_fields = StructType.fromDDL(
        "start bigint, length bigint, doc_tokens bigint, ids binary"
    )
    schema = StructType([texts.schema["doc_id"], *chunk_fields])
    arrow_schema = to_arrow_schema(schema)
    eos = np.array([eos_id], TOKEN_DTYPE)

    def chunk_texts(batch_texts: list[str]) -> Iterator[tuple]:
        for row_index, encoded in enumerate(encode(batch_texts)):
            ids = np.concatenate([encoded, eos], dtype=TOKEN_DTYPE)
            for start in range(0, len(ids), sequence_length):
                chunk = ids[start : start + sequence_length]
                yield row_index, start, len(chunk), len(ids), chunk.tobytes()

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[s]
            for batch in batches
            for s in iter_chunk_slices(batch["text"], _BYTES_PER_STEP)
        ):
            row_indices, *columns = map(
                list, zip(*chunk_texts(sub_batch["text"].to_pylist()))
            )
            yield pa.record_batch(
                [sub_batch["doc_id"].take(row_indices), *columns], schema=arrow_schema
            )

    return texts.mapInArrow(chunk_batches, schema)


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Replace ``ids`` with an ``ids_crc32`` checksum, for storing the layout separately from the tokens."""
    return chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )


def pack(
    chunks: DataFrame, sequence_length: int = SEQUENCE_LENGTH, seed: int = 0
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence, both zero-based and without gaps.

    ``chunks`` must have ``doc_id``, ``start`` and a ``length`` from 1 to ``sequence_length``. Other columns are
    materialized and shuffled once, so drop ``ids`` first if only the layout is needed. Chunks are assigned to slots of
    their length in a deterministic, seeded order. Duplicate rows are all packed, and ``copy_no`` numbers them from 0.
    A pattern's sequences are filled round-robin, so duplicates share a sequence only if there are too few sequences.
    The three output columns are overwritten if present, and empty input gives empty output.
    """
    length = F.coalesce(F.col("length").cast("bigint"), F.lit(0))
    order = SeededOrder.of(
        materialize(chunks), length, F.xxhash64(F.lit(seed), "doc_id", "start")
    )
    histogram = dict(order.histogram().limit(sequence_length + 1).collect())
    slots = np.array(
        list(_iter_slots(plan_patterns(histogram, sequence_length))), np.int64
    ).reshape(-1, len(_SLOT_COLUMNS))
    # Small enough to broadcast: at most three patterns per length, each with a few dozen distinct lengths.
    slots_df = F.broadcast(
        chunks.sparkSession.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, slots.T))))
    )
    assigned = (
        order.ranked()
        .join(slots_df, "cell")
        .where("rank >= first_rank AND rank < end_rank")
    )
    position_columns = {
        "sequence_id": F.expr("first_sequence + (rank - first_rank) % n_packs"),
        "offset": F.expr("first_offset + ((rank - first_rank) DIV n_packs) * cell"),
    }
    return unnest_columns(
        assigned.withColumns(position_columns), *position_columns, "copy_no"
    )


def assemble_sequences(
    packed: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Build one training row per sequence, with ``sequence_id``, padded ``ids`` and the chunk ``lengths``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    padded = F.rpad(
        ids,
        sequence_length * TOKEN_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
    )
    grouped = packed.groupBy("sequence_id").agg(chunks)
    return grouped.select(
        "sequence_id", padded.alias("ids"), F.col("parts.length").alias("lengths")
    )


def plan_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Pattern, int]]:
    """Return (pattern, sequence count) pairs, adding each chunk, longest first, to the shortest pack it fits in."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")
    packs: list[tuple[int, Pattern, int]] = []
    for length, n_pending in sorted(histogram.items(), reverse=True):
        while n_pending and packs and packs[0][0] + length <= capacity:
            pack_length, pattern, n_packs = heapq.heappop(packs)
            n_extended = min(n_packs, n_pending)
            heapq.heappush(
                packs,
                (pack_length + length, _extend_pattern(pattern, length), n_extended),
            )
            if n_extended < n_packs:
                heapq.heappush(packs, (pack_length, pattern, n_packs - n_extended))
            n_pending -= n_extended
        # No existing pack has room for the remaining chunks, so fill each new pack with as many as fit.
        n_full, remainder = divmod(n_pending, capacity // length)
        for repeats, n_packs in ((capacity // length, n_full), (remainder, 1)):
            if repeats and n_packs:
                heapq.heappush(packs, (repeats * length, ((length, repeats),), n_packs))
    return [(pattern, n_packs) for _, pattern, n_packs in sorted(packs, reverse=True)]


def _extend_pattern(pattern: Pattern, length: int) -> Pattern:
    shortest, repeats = pattern[-1]
    return (
        (*pattern[:-1], (length, repeats + 1))
        if shortest == length
        else (*pattern, (length, 1))
    )


def _iter_slots(patterns: list[tuple[Pattern, int]]) -> Iterator[tuple[int, ...]]:
    """Yield the chunk rank range and starting position for each length in each pattern."""
    next_rank, first_sequence = Counter(), 0
    for pattern, n_packs in patterns:
        offset = 0
        for length, repeats in pattern:
            yield length, next_rank[length], next_rank[
                length
            ] + n_packs * repeats, first_sequence, n_packs, offset
            next_rank[length] += n_packs * repeats
            offset += length * repeats
        first_sequence += n_packs
