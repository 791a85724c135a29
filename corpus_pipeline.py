"""Five-stage pipeline that turns raw documents into a layout of packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages except the
last preserve their input columns: doc_id, text, lang, source, n_chars and any others. Empty input produces empty
output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteloom.llm import language, mixing, packing, pii, simhash
from siteloom.llm.frames import nest_columns, repartition_small_scan, unnest_columns
from siteloom.llm.jobs import MAX_EPOCHS, MIX_VOLUME, SOURCE_WEIGHTS
from siteloom.sources.scratch import materialize


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or an ambiguous language, and fill in missing ``lang`` values.

    The model is trained on the documents' own labels. If there are none, every document containing a letter is kept.
    """
    predictions_df = language.identify_language(
        nest_columns(docs, text=F.col("text")), language.fit_language_model(docs)
    )
    lang = F.coalesce("row.lang", F.nullif("lang_pred", F.lit(language.UNDETERMINED)))
    return unnest_columns(
        predictions_df.where(~F.col("ambiguous")).withColumn(
            "row", F.col("row").withField("lang", lang)
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group."""
    return simhash.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as '[EMAIL]' and recompute ``n_chars``. No documents are dropped."""
    return pii.mask_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Repeated documents keep their ``doc_id``."""
    sized_df = nest_columns(
        docs,
        doc_id=F.col("doc_id"),
        source=F.col("source"),
        size=mixing.word_count(F.col("text")),
    )
    mixed_df = mixing.mix(
        sized_df,
        mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        MIX_VOLUME,
        MAX_EPOCHS,
    )
    return unnest_columns(mixing.explode_copies(mixed_df))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk each document and pack the chunks into 2048-token sequences, treating null text as empty.

    Upsampled documents are packed once per copy, and ``copy_no`` distinguishes the copies.
    """
    return packing.pack(packing.with_checksums(packing.chunk_documents(docs)))


STAGES = [
    ("language_id", keep_clear_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    df = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        df = materialize(stage(spark, repartition_small_scan(df), sf_dir))
    return df
