import math
from collections import Counter, defaultdict
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siteloom.sources.schemas import SCHEMAS

START_TIME = datetime(2025, 3, 10, 12)


def ms(milliseconds: float) -> timedelta:
    return timedelta(milliseconds=milliseconds)


class Tables:
    """A directory of Parquet input tables, readable without Spark."""

    def __init__(self, folder: str | Path):
        self.folder = str(folder)

    def rows(self, table: str) -> list[SimpleNamespace]:
        """Read a table and return its deduplicated rows."""
        records = pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()
        return [
            SimpleNamespace(**row)
            for row in {repr(row): row for row in records}.values()
        ]

    def sql(self, statement: str) -> tuple[list[str], list[tuple]]:
        """Run a SQL statement in DuckDB and return the column names and rows."""
        with duckdb.connect() as connection:
            for table in SCHEMAS:
                connection.read_parquet(f"{self.folder}/{table}.parquet").create_view(
                    table
                )
            result = connection.sql(statement)
            return result.columns, result.fetchall()


def write_file(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))),
        path,
    )


def write_tables(folder: Path, **rows: list[dict]) -> Tables:
    """Write all input tables. Omitted tables are empty and omitted fields are null."""
    for table in SCHEMAS:
        write_file(folder / f"{table}.parquet", table, rows.get(table, []))
    return Tables(folder)


def make_event(
    event_id: int, offset_ms: float, kind: str, area: str | None, **fields
) -> dict:
    """Build an event row, defaulting to view 1, site 1 and a one-second arrival delay."""
    ts = START_TIME + ms(offset_ms)
    defaults = {
        "event_id": event_id,
        "site_id": 1,
        "view_id": 1,
        "ts": ts,
        "received_at": ts + ms(1000),
    }
    return {**defaults, "kind": kind, "area": area, "gallery_no": 0, **fields}


def site_files(contents: dict[str, str | None]) -> list[dict]:
    """Build ``site_files`` rows for site 1, with file IDs starting at 1."""
    return [
        {
            "file_id": file_id,
            "site_id": 1,
            "path": path,
            "modified_at": START_TIME,
            "size_bytes": 10,
            "content": content,
        }
        for file_id, (path, content) in enumerate(contents.items(), 1)
    ]


def grouped(rows: Iterable[SimpleNamespace], keys: str, order_by: str = "") -> dict:
    """Group rows by ``keys`` and sort each group by ``order_by`` (both space-separated column names).

    The group key is a scalar for a single column and a tuple otherwise.
    """
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: [getattr(row, name) for name in order_by.split()]
    ):
        key = tuple(getattr(row, name) for name in keys.split())
        groups[key if len(key) > 1 else key[0]].append(row)
    return groups


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that two results are equal as multisets of rows, comparing floats with a small relative tolerance."""
    actual_rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = Counter(map(_to_hashable, actual_rows)), Counter(
        map(_to_hashable, expected)
    )
    extra, missing = (
        sorted(diff.elements(), key=_non_float_key)
        for diff in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    mismatches = [
        (left, right) for left, right in zip(extra, missing) if not _close(left, right)
    ]
    assert len(extra) == len(missing), f"surplus: {extra[:3]}, missing: {missing[:3]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ (found, wanted): {mismatches[:3]}"


def _to_hashable(value):
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def _non_float_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _close(left: tuple, right: tuple) -> bool:
    return len(left) == len(right) and all(
        (
            math.isclose(a, b, rel_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right)
    )
