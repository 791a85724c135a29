"""Upserts on plain Parquet, for jobs that update tables incrementally."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siteloom.sources.folders import list_folder, exists, make_folder
from siteloom.sources.tables import empty_table, estimate_size_bytes

UPSERTS_PER_MERGE = 16
VERSION = "_version"

# The first and last version (inclusive) stored in a part directory.
VersionRange = tuple[int, int]


@dataclass
class KeyedTable:
    """A merge-on-read table with one row per key, stored as directories (parts) that each cover a version range.

    An upsert writes only the changed rows to a new part. The part becomes visible once Spark writes its ``_SUCCESS``
    marker, so an interrupted write leaves the table unchanged. Periodic size-tiered compaction merges the newest parts
    with those of similar size, which limits write amplification.

    Only one writer is supported at a time. It deletes its own superseded parts on the following upsert; superseded
    parts left by earlier runs are ignored.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    _removers: dict[VersionRange, Callable[[], None]] = field(
        default_factory=dict, init=False, repr=False
    )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._parts())

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the one ``before`` the latest version, optionally for the keys in ``only``."""
        return self._current(self._parts(before), only)

    def history(self, since: int = 0, before: int | None = None) -> DataFrame:
        """Return all rows changed from version ``since`` on, with their ``VERSION``. May also include older rows."""
        return self._scan([part for part in self._parts(before) if part[1] >= since])

    def latest(self, history: DataFrame) -> DataFrame:
        """Return the latest row for each key in ``history``."""
        row = F.struct(*history.drop(VERSION).columns)
        return (
            history.groupBy(*self.keys)
            .agg(F.max_by(row, VERSION).alias("row"))
            .select("row.*")
        )

    def upsert(
        self,
        rows: DataFrame,
        version: int | None = None,
        obsolete: Column | bool = False,
    ) -> None:
        """Upsert ``rows``, which must be unique by key, as ``version`` (by default, the next version).

        Already committed versions are skipped. Rows matching ``obsolete`` may be dropped during a full compaction.
        """
        committed_parts = self._parts()
        latest_version = committed_parts[-1][1] if committed_parts else -1
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return
        self._write(rows, (version, version))
        self._remove_all_but([*committed_parts, (version, version)])
        if len(committed_parts) >= UPSERTS_PER_MERGE:
            self._merge([*committed_parts, (version, version)], F.lit(obsolete))

    def replace(self, rows: DataFrame, version: int) -> None:
        """Overwrite the table with ``rows`` as of ``version``."""
        self._write(rows, (0, version))
        self._remove_all_but([*self._parts(before=version), (0, version)])

    def _merge(self, parts: list[VersionRange], obsolete: Column) -> None:
        sizes = [estimate_size_bytes(self._scan([part])) for part in parts]
        start = next(
            (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
            len(parts) - 2,
        )
        merged = self._current(parts[start:])
        self._write(
            merged if start else merged.where(~obsolete.eqNullSafe(True)),
            (parts[start][0], parts[-1][1]),
        )

    def _parts(self, before: int | None = None) -> list[VersionRange]:
        """List the table's committed parts, oldest first. Where version ranges overlap, keep the widest."""
        candidates = [
            tuple(map(int, name.split("-")))
            for name in list_folder(self.spark, self.path)
            if name[0].isdigit()
        ]
        parts = []
        for first, last in sorted(candidates, key=lambda part: (-part[1], part[0])):
            if (before is None or last < before) and exists(
                self.spark, f"{self._folder((first, last))}/_SUCCESS"
            ):
                parts, before = [(first, last), *parts], first
        return parts

    def _folder(self, part: VersionRange) -> str:
        return f"{self.path}/{part[0]}-{part[1]}"

    def _scan(
        self, parts: Sequence[VersionRange], only: DataFrame | None = None
    ) -> DataFrame:
        schema = f"{self.schema}, {VERSION} bigint"
        if not parts:
            return empty_table(self.spark, schema)
        rows = self.spark.read.schema(schema).parquet(*map(self._folder, parts))
        return (
            rows
            if only is None
            else rows.join(
                only.select(*self.keys).distinct(), list(self.keys), "left_semi"
            )
        )

    def _current(
        self, parts: Sequence[VersionRange], only: DataFrame | None = None
    ) -> DataFrame:
        base_rows = self._scan(parts[:1], only).drop(VERSION)
        if len(parts) < 2:
            return base_rows
        changes = self._scan(parts[1:], only)
        return self.latest(changes).unionByName(
            base_rows.join(changes, list(self.keys), "left_anti")
        )

    def _write(self, rows: DataFrame, part: VersionRange) -> None:
        if not exists(self.spark, self._folder(part)):
            self._removers[part] = make_folder(self.spark, self._folder(part))
        versioned = rows.select(
            *StructType.fromDDL(self.schema).names,
            F.lit(part[1]).cast("bigint").alias(VERSION),
        )
        writer = versioned.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("overwrite").parquet(self._folder(part))

    def _remove_all_but(self, retained_parts: Sequence[VersionRange]) -> None:
        for part in self._removers.keys() - retained_parts:
            self._removers.pop(part)()
