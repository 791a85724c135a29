"""Helpers for building small test corpus tables. All generated text is synthetic."""

from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support.tables import assert_same_rows

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}
# Temporary column names used internally by the operators, plus one name that requires quoting.
INTERNAL_COLUMN_NAMES = "row added cell draw bucket rank key vector member digest original payload slice origin a.b".split()
SYLLABLES = {
    "en": "th er ing ly wh sh ed the of".split(),
    "fr": "eau é ment oi que aux è le".split(),
    "de": "sch ung ein keit ü ß ach der".split(),
    "ru": "ст ов ни ра ко же ый".split(),
}


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def write_corpus(folder: Path, **rows: list[tuple]) -> str:
    """Write all corpus tables as Parquet. Trailing fields omitted from a row default to null."""
    for table, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in rows.get(table, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{table}.parquet"
        )
    return str(folder)


def with_conflicting_columns(rows: DataFrame, *output_cols: str) -> DataFrame:
    return rows.withColumns(
        dict.fromkeys([*INTERNAL_COLUMN_NAMES, *output_cols], F.lit("mine"))
    )


def assert_input_columns_preserved(rows: DataFrame) -> None:
    assert {row[name] for row in rows.collect() for name in INTERNAL_COLUMN_NAMES} == {
        "mine"
    }


def assert_equals_sql(actual_df: DataFrame, query: str, folder: str) -> None:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = connection.sql(query)
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df, expected.fetchall())
