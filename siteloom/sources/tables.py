"""Read input tables and write output tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siteloom.functions.urls import is_page
from siteloom.sources.folders import exists
from siteloom.sources.schemas import SCHEMAS
from siteloom.sources.scratch import new_scratch_path

BYTES_PER_CORE = 32 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_views(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated page views, selecting only ``view_id`` and ``columns`` to keep the shuffle small."""
    return (
        read_table(spark, data_dir, "page_views").select("view_id", *columns).distinct()
    )


def load_pages(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load the hosted pages for parsing, selecting ``file_id``, the given columns and ``content``."""
    pages = read_table(spark, data_dir, "site_files").where(is_page(F.col("path")))
    return use_all_cores(pages.select("file_id", *columns, "content"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by ``explain("cost")``. It is based on file sizes, so no job is triggered."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def use_all_cores(df: DataFrame, bytes_per_core: int = BYTES_PER_CORE) -> DataFrame:
    """Repartition a scan that is too small to produce one split per core. Large scans are never shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimate_size_bytes(df) < num_cores * bytes_per_core
        else df
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, falling back to a scratch path for callers that only need the resulting DataFrame."""
    return out_dir or new_scratch_path(spark, "output")


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the columns in ``schema`` from the table at ``path``, or return an empty DataFrame if it does not exist."""
    empty_df = empty_table(spark, schema)
    return (
        spark.read.schema(schema).parquet(path).select(*empty_df.columns)
        if exists(spark, path)
        else empty_df
    )


def overwrite_table(
    df: DataFrame,
    out_dir: str | None,
    name: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the table ``<out_dir>/<name>`` with ``df`` and read it back."""
    spark = df.sparkSession
    path = f"{resolve_output_dir(spark, out_dir)}/{name}"
    _writer(df, partition_by, sort_by).mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append ``df`` to the table at ``path``."""
    _writer(df, partition_by).mode("append").parquet(path)


def _writer(
    df: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str] = ()
) -> DataFrameWriter:
    # Rebalancing keeps the file count per partition low while still splitting skewed partitions.
    rebalanced_df = df.hint("rebalance", *partition_by) if partition_by else df
    sorted_df = (
        rebalanced_df.sortWithinPartitions(*partition_by, *sort_by)
        if sort_by
        else rebalanced_df
    )
    return sorted_df.write.partitionBy(*partition_by)
