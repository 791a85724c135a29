"""Reader for raw log files in JSON Lines format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteloom.functions.text import join_text
from siteloom.sources.schemas import SCHEMAS

RAW_LINE = "raw_line"

_STRICT_JSON = {
    "columnNameOfCorruptRecord": "error",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def read_json_lines(
    spark: SparkSession, folder: str, table: str, required_fields: Sequence[str]
) -> DataFrame:
    """Read the JSON Lines files in ``folder`` using the declared schema of ``table``.

    ``raw_line`` is null for valid records. If a line is malformed JSON, does not match the schema or is missing any of
    ``required_fields``, ``raw_line`` holds the original text and all other columns are null.
    """
    # Spark stops parsing after the first JSON value. Wrapping the line in an envelope makes trailing content an error.
    envelope = join_text('{"record":', F.col("value"), ',"closed":true}')
    parsed = F.from_json(
        envelope,
        f"record struct<{SCHEMAS[table]}>, closed boolean, error string",
        _STRICT_JSON,
    )
    # Unpack with a generator so that each line is parsed once, however many columns and filters reference it.
    lines = spark.read.text(folder, recursiveFileLookup=True).select(
        "value", F.inline(F.array(parsed))
    )
    is_valid = F.isnull("error") & F.isnotnull("closed")
    for name in required_fields:
        is_valid &= F.col("record")[name].isNotNull()
    validated = lines.withColumns(
        {
            "good": F.when(is_valid, F.col("record")),
            RAW_LINE: F.when(~is_valid, F.col("value")),
        }
    )
    return validated.select("good.*", RAW_LINE)
