"""Near-duplicate detection by exact, tiled comparison of SimHash fingerprints.

A tile holds fingerprints with the same popcount (number of set bits). The difference in popcount is a lower bound on
the Hamming distance, so tile pairs whose popcounts differ by more than the radius are pruned. All other pairs are
compared exhaustively using XOR and popcount.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from siteloom.llm.components import connected_components, compute_star_edges
from siteloom.llm.frames import (
    nest_columns,
    apply_text_udf,
    align_key_type,
    unnest_columns,
)
from siteloom.operators.joins import skew_join
from siteloom.sources.scratch import materialize, materialize_and_count

SHINGLE_WORDS = 3
RADIUS = 3
# Fingerprints per tile, and per group of tiles once there are too many for a single grid.
TILE_ROWS = 4096
GROUP_ROWS = 65536

_HASH_SEED = 42
_SHINGLES_PER_STEP = 2**15
_PAIRS_PER_STEP = 2**16


def compute_fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash: a bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A to Z lowercased. Repeated shingles count each time. A text with too
    few words forms a single shingle, and a text that is null or has no words gets fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _simhash(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return apply_text_udf(fingerprint_batch, "bigint", text)


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are connected if their fingerprints are within Hamming distance ``radius``. Fingerprints are deduplicated
    before comparison. Texts without words all have fingerprint 0 and so form one component. Every input row produces
    one output row, even if its id is duplicated or null; ``component_id`` is null only if all the component's ids are.
    Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = materialize(
        docs.select(
            "doc_id",
            compute_fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
        )
    )
    representatives = _find_component_representatives(
        fingerprints, F.col("doc_id"), radius
    )
    joined = skew_join(fingerprints, representatives, ["fingerprint"], "left")
    return joined.select(
        "doc_id", "fingerprint", F.coalesce("first", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last) in each ``find_near_duplicates`` component.

    Exactly one row is kept even if rows or ids are duplicated. ``docs`` is read twice and its texts are shuffled once.
    All columns are preserved regardless of their names, and empty input returns no rows.
    """
    row_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("content"),
    )
    fingerprints = docs.select(
        row_key.alias("member"),
        compute_fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints)
    joined = skew_join(
        fingerprints,
        _find_component_representatives(fingerprints, F.col("member"), radius),
        ["fingerprint"],
    )
    duplicate_keys = joined.where("member != first").select("member").distinct()
    keyed_docs = align_key_type(
        nest_columns(docs, member=row_key), fingerprints, "member"
    ).dropDuplicates(["member"])
    return unnest_columns(keyed_docs.join(duplicate_keys, "member", "left_anti"))


def build_similarity_edges(
    fingerprints: DataFrame,
    n_fingerprints: int,
    radius: int = RADIUS,
    tile_rows: int = TILE_ROWS,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Build edges (a, b) over distinct ``fingerprint`` values, with the connectivity of all pairs within ``radius``.

    A single grid of tiles takes time quadratic in ``n_fingerprints``. When it is cheaper, the fingerprints are first
    hash-partitioned under several bit masks, such that every close pair shares a group, and each group is tiled.
    """
    masks = _group_masks(n_fingerprints, radius, group_rows)
    fingerprint = F.col("fingerprint")
    bucket_keys = ["mask", "group", "bits"]
    replicated = fingerprints.select(
        fingerprint,
        F.explode(F.lit(masks)).alias("mask"),
        F.bit_count(fingerprint).alias("bits"),
    )
    group_id = F.pmod(
        F.xxhash64(fingerprint.bitwiseAND(F.col("mask"))),
        F.lit(max(1, ceil(n_fingerprints / group_rows))),
    )
    replicated = replicated.withColumn("group", group_id)
    buckets = materialize(
        replicated.groupBy(*bucket_keys).agg(
            F.ceil(F.count("*") / tile_rows).alias("n_tiles")
        )
    )
    assigned = skew_join(replicated, buckets, bucket_keys).withColumn(
        "tile", F.pmod(F.hash(fingerprint), F.col("n_tiles"))
    )
    tiles = materialize(
        assigned.groupBy(*bucket_keys, "tile").agg(
            F.collect_list(fingerprint).alias("prints")
        )
    )

    probe_popcount = F.explode(F.sequence("bits", F.col("bits") + radius)).alias("bits")
    source_tile = F.struct("bits", "tile").alias("home")
    probes = tiles.select(
        "mask", "group", source_tile, F.col("prints").alias("guests"), probe_popcount
    )
    tile_probes = skew_join(probes, buckets, bucket_keys).withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1))
    )
    tile_pairs = tile_probes.where(F.col("home") <= F.struct("bits", "tile")).join(
        tiles.hint("merge"), [*bucket_keys, "tile"]
    )
    return tile_pairs.select("guests", "prints").mapInArrow(
        partial(_compare_tiles, radius=radius), "a bigint, b bigint"
    )


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = max(1, min(shingle_words, len(words)))
    n_shingles = len(words) - width + 1
    shingles = map(b" ".join, zip(*[words[offset:] for offset in range(width)]))
    hashes = map(xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    for batch_start in range(0, n_shingles, _SHINGLES_PER_STEP):
        batch = np.fromiter(
            hashes, "<u8", min(_SHINGLES_PER_STEP, n_shingles - batch_start)
        )
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _find_component_representatives(
    fingerprints: DataFrame, row_key: Column, radius: int
) -> DataFrame:
    """Map each ``fingerprint`` in a multi-row component to the component's smallest ``row_key``, as ``first``."""
    counted = fingerprints.groupBy("fingerprint").agg(
        F.min(row_key).alias("first"), F.count("*").alias("n_rows")
    )
    distinct, n_distinct = materialize_and_count(counted)
    labels = connected_components(
        build_similarity_edges(distinct, n_distinct, radius)
    ).toDF("fingerprint", "label")
    duplicates = distinct.join(labels, "fingerprint", "left").where(
        "n_rows > 1 OR label IS NOT NULL"
    )
    duplicates = duplicates.withColumn("label", F.coalesce("label", "fingerprint"))
    representatives = duplicates.groupBy("label").agg(F.min("first").alias("first"))
    return skew_join(
        duplicates.select("fingerprint", "label"), representatives, ["label"]
    ).drop("label")


def _group_masks(n_fingerprints: int, radius: int, group_rows: int) -> np.ndarray:
    """Return bit masks such that any two fingerprints within ``radius`` are equal under at least one mask.

    When split into ``radius + j`` blocks, such fingerprints match on at least ``j`` blocks. The ``j`` with the lowest
    estimated cost is used; 0 disables grouping.
    """
    if not 0 <= radius < 32:
        raise ValueError("The radius must be from 0 to 31 bits")

    def estimate_comparisons(j: int) -> float:
        return (
            comb(radius + j, j)
            * max(group_rows, n_fingerprints / 2 ** (64 * j / (radius + j)))
            if j
            else n_fingerprints
        )

    n_matching = min(range(5), key=estimate_comparisons)
    n_blocks = radius + n_matching
    blocks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    return np.array(
        [sum(subset) for subset in combinations(blocks, n_matching)], np.uint64
    ).view(np.int64)


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [
            _find_close_pairs(*[tile.values.to_numpy() for tile in pair], radius)
            for pair in zip(*batch.columns)
        ]
        yield pa.record_batch(
            [*compute_star_edges(*np.concatenate(edges, axis=1))], ["a", "b"]
        )


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    batch_size = max(1, _PAIRS_PER_STEP // len(right))
    flat_indices = []
    for start in range(0, len(left), batch_size):
        diff_bits = (left[start : start + batch_size, None] ^ right).view(np.uint64)
        flat_indices.append(
            start * len(right) + np.flatnonzero(np.bitwise_count(diff_bits) <= radius)
        )
    rows, columns = np.divmod(np.concatenate(flat_indices), len(right))
    return compute_star_edges(left[rows], right[columns])
