"""Filter URLs against allowlists and blocklists of any size, stored as sorted arrays of 64-bit hashes.

Spark writes the arrays as sharded Arrow files. Each executor memory-maps them, so its workers share one copy
and load only the pages their lookups need. Applying the rules requires no shuffle.
"""

import uuid
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from siteloom.functions.text import ascii_lower, join_text, null_to_empty
from siteloom.llm.files import whole_file
from siteloom.llm.frames import apply_text_udf, with_struct_fields
from siteloom.sources.folders import resolve_arrow_path
from siteloom.sources.scratch import materialize, new_scratch_path

ALLOW, BLOCK = "allow", "block"

# Must match the seed of Spark's ``xxhash64``, which generates the index keys.
_SEED = 42
# Every host with rules gets an extra index entry with this suffix, which cannot occur in a host or path.
_HOST_MARKER = "?"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first '://' up to '/', '?' or '#'. Return '' if absent."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to '?' or '#'. Return '' if absent."""
    return F.regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)


@dataclass(frozen=True)
class RuleIndex:
    """Sharded index of URL rules, with the host and path lengths used to prune lookups."""

    files: dict[int, str]
    n_shards: int
    longest_host: int
    path_lengths: list[int]

    def best_rules(self, host_paths: pa.Array) -> pa.Array:
        """Return the longest matching ``rule`` and its ``verdict`` for each host + path, or nulls if none matches."""
        url_parts = [host_path.partition("/") for host_path in host_paths.to_pylist()]
        domains = {
            host: list(self._domains(host))
            for host in {host for host, _, _ in url_parts}
        }
        indexed_hosts = self._look_up(
            {
                domain + _HOST_MARKER
                for suffixes in domains.values()
                for domain in suffixes
            }
        )
        candidates = [
            [
                domain + (slash + rest)[:length]
                for domain in domains[host]
                if domain + _HOST_MARKER in indexed_hosts
                for length in self.path_lengths[
                    : bisect_right(self.path_lengths, len(slash + rest))
                ]
            ]
            for host, slash, rest in url_parts
        ]
        verdicts = self._look_up({rule for rules in candidates for rule in rules})
        best_matches = [
            max(filter(verdicts.get, rules), key=len, default=None)
            for rules in candidates
        ]
        fields = [
            pa.array(values, pa.string())
            for values in (best_matches, map(verdicts.get, best_matches))
        ]
        return pa.StructArray.from_arrays(fields, ["rule", "verdict"])

    def _domains(self, host: str) -> Iterator[str]:
        """Yield ``host`` and its parent domains, longest first, skipping any longer than the longest indexed host."""
        suffix = f".{host}"[-self.longest_host - 1 :]
        while suffix := suffix.partition(".")[2]:
            yield suffix

    def _look_up(self, entries: set[str]) -> dict[str, str]:
        """Return the verdict for each of the ``entries`` found in the index."""
        queries = pa.array(entries, pa.string())
        keys = np.fromiter(
            (xxh64_intdigest(entry.encode(), _SEED) for entry in entries), np.uint64
        ).view(np.int64)
        verdicts = {}
        for shard, name in self.files.items():
            if len(indices := np.flatnonzero(keys % self.n_shards == shard)):
                with pa.memory_map(SparkFiles.get(name)) as file:
                    verdicts.update(
                        probe_shard(
                            pa.ipc.open_file(file).get_batch(0),
                            keys[indices],
                            queries.take(indices),
                        )
                    )
        return verdicts


def build_rule_index(rules: DataFrame, entries_per_shard: int = 2_000_000) -> RuleIndex:
    """Index ``rules`` (host, path, verdict) in the shared scratch directory for the lifetime of the application.

    A null path matches every path. Rules that can never match, or whose verdict is neither 'allow' nor 'block', are
    ignored. If a rule appears with both verdicts, 'block' takes precedence.
    """
    spark = rules.sparkSession
    entries = materialize(_build_index_entries(rules))
    length_aggs = [
        F.zeroifnull(F.max("host_length")),
        F.sort_array(F.collect_set("path_length")),
    ]
    n_entries, max_host_length, path_lengths = entries.select(
        F.count("*"), *length_aggs
    ).first()
    n_shards = max(1, ceil(n_entries / entries_per_shard))
    folder = new_scratch_path(spark, "url-rules")
    file_prefix = uuid.uuid4().hex
    file_system, path = resolve_arrow_path(spark, folder)
    file_system.create_dir(path)

    def write_shard(shard: pa.Table) -> pa.Table:
        name = f"{file_prefix}-{shard['shard'][0]}.arrow"
        sorted_shard = (
            shard.select(["key", "entry", "verdict"]).sort_by("key").combine_chunks()
        )
        with whole_file(file_system, f"{path}/{name}") as file, pa.ipc.new_file(
            file, sorted_shard.schema
        ) as writer:
            writer.write_table(sorted_shard)
        return pa.table({"shard": shard["shard"][:1], "name": [name]})

    key = F.xxhash64("entry")
    shards = entries.select(
        key.alias("key"),
        "entry",
        "verdict",
        F.pmod(key, F.lit(n_shards)).alias("shard"),
    )
    files = dict(
        shards.groupBy("shard")
        .applyInArrow(write_shard, "shard bigint, name string")
        .collect()
    )
    for name in files.values():
        spark.sparkContext.addFile(f"{folder}/{name}")
    return RuleIndex(files, n_shards, max_host_length, path_lengths)


def apply_url_rules(df: DataFrame, index: RuleIndex, default: str = ALLOW) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each ``url``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest rule wins, with
    ties going to the longer host. If none matches, ``rule`` is null and the verdict is ``default``. This includes URLs
    that are null or lack '://', whose host and path are ''. Rows are evaluated independently and duplicates are kept.
    Existing columns with these four names are overwritten; others are preserved. Empty input produces empty output.
    """
    parsed = df.withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    best_match = apply_text_udf(
        index.best_rules,
        "struct<rule: string, verdict: string>",
        F.concat("host", "path"),
    )
    return with_struct_fields(parsed, best_match).withColumn(
        "verdict", F.coalesce("verdict", F.lit(default))
    )


def probe_shard(
    shard: pa.RecordBatch, keys: np.ndarray, queries: pa.Array
) -> Iterator[tuple[str, str]]:
    """Yield (entry, verdict) for each of the ``queries`` found in a sorted ``shard``, given their hashes in ``keys``.

    Keys are located with a vectorized binary search. Each match is verified against the stored string, and hash
    collisions are resolved by scanning the following entries with the same key.
    """
    shard_keys = shard["key"].to_numpy()
    pending = np.arange(len(keys))
    positions = np.searchsorted(shard_keys, keys)
    while len(pending):
        is_key_match = (positions < len(shard_keys)) & (
            shard_keys.take(positions, mode="clip") == keys[pending]
        )
        pending = pending[is_key_match]
        positions = positions[is_key_match]
        is_equal = pc.equal(
            shard["entry"].take(positions), queries.take(pending)
        ).to_numpy(zero_copy_only=False)
        matches = shard.take(positions[is_equal])
        yield from zip(matches["entry"].to_pylist(), matches["verdict"].to_pylist())
        pending = pending[~is_equal]
        positions = positions[~is_equal] + 1


def _build_index_entries(rules: DataFrame) -> DataFrame:
    """Return one row per rule and one marker row per host, each with an ``entry`` string and a verdict."""
    host = ascii_lower(F.col("host"))
    path = null_to_empty(F.col("path"))
    is_valid = (
        host.rlike(r"\A[^/?#]+\z")
        & path.rlike(r"\A(/[^?#]*)?\z")
        & F.col("verdict").isin(ALLOW, BLOCK)
    )
    entry = F.explode(
        F.array(F.concat(host, path), join_text(host, _HOST_MARKER))
    ).alias("entry")
    entries = rules.where(is_valid).select(
        entry, "verdict", host.alias("host"), path.alias("path")
    )
    length_aggs = [
        F.max(F.length(part)).alias(f"{part}_length") for part in ("host", "path")
    ]
    verdict = F.when(F.bool_or(F.col("verdict") == BLOCK), BLOCK).otherwise(ALLOW)
    return entries.groupBy("entry").agg(verdict.alias("verdict"), *length_aggs)
