"""Corpus jobs. Each takes a session and the directory of the ``documents``, ``embeddings`` and ``pages`` tables."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteloom.llm import language, mixing, packing, pii, simhash, warc
from siteloom.llm.frames import repartition_small_scan
from siteloom.llm.main_text import extract_main_text
from siteloom.llm.quantized_search import nearest_neighbours
from siteloom.llm.sparse_search import exact_top_k, quantize_to_sparse
from siteloom.llm.url_filter import ALLOW, BLOCK, build_rule_index, apply_url_rules
from siteloom.sources.scratch import materialize
from siteloom.sources.tables import resolve_output_dir

# Default mix: weights cycle over the sources, the total budget is 1.5x the corpus, and no source exceeds two epochs.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2

# Default URL rules as (host, path, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def exact_top_matches(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    query_every: int = 20,
    scale: float = 64.0,
) -> DataFrame:
    """Find the exact top-k matches of every n-th embedding, by inner product of components floored to integers."""
    vectors = _read(spark, data_dir, "embeddings").withColumn(
        "terms", quantize_to_sparse(F.col("embedding"), scale)
    )
    return exact_top_k(vectors.where(F.col("vec_id") % query_every == 0), vectors, k)


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the k nearest neighbours of every n-th embedding among all others, by inner product."""
    vectors = _read(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors.where(F.col("vec_id") % query_every == 0), vectors, k
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the 2048-token training sequences, with a checksum of its token ids."""
    return packing.pack(
        packing.with_checksums(
            packing.chunk_documents(_read_document_texts(spark, data_dir), tokenizer)
        )
    )


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack all documents into padded training sequences of 2048 token ids, with each sequence's chunk lengths."""
    return packing.assemble_sequences(
        packing.pack(
            packing.chunk_documents(_read_document_texts(spark, data_dir), tokenizer)
        )
    )


def page_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write crawled pages to WARC files in ``archives``, deduplicating payloads, and list the pages read back.

    Archives are never overwritten, so each run needs its own output directory.
    """
    archive_dir = f"{resolve_output_dir(spark, out_dir)}/archives"
    warc.write_archives(
        warc.pages_to_chunks(_read(spark, data_dir, "pages")), archive_dir
    )
    return warc.list_archived_pages(warc.read_archives(spark, archive_dir))


def pages_from_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Restore the ``pages`` table from the WARC files in the input directory, resolving the HTML of revisit records."""
    return warc.restore_pages(warc.read_archives(spark, archive_dir))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, with counts and a digest of the spans matched by the fixed patterns."""
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    return pii.find_personal_data(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        *[
            _count_spans(kind, pattern_spans).alias(f"n_{kind}")
            for kind in pii.PATTERN_KINDS
        ],
        F.sha2(_format_spans(pattern_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: str | None = None
) -> DataFrame:
    """Check whether each crawled URL is allowed. ``rules`` is an optional Parquet table of (host, path, verdict)."""
    default_rules = pa.table([*zip(*URL_RULES)], ["host", "path", "verdict"])
    rules_df = (
        spark.read.parquet(rules) if rules else spark.createDataFrame(default_rules)
    )
    verdicts = apply_url_rules(
        _read(spark, data_dir, "pages").select("page_id", "url"),
        build_rule_index(rules_df),
    )
    return verdicts.drop("url")


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    volume: float = MIX_VOLUME,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Return how many words each document contributes to the weighted mix, with its source's size and target."""
    size = mixing.word_count(F.col("text")).alias("size")
    doc_sizes = materialize(
        _read(spark, data_dir, "documents").select("doc_id", "source", size)
    )
    mixed = mixing.mix(
        doc_sizes, mixing.assign_cyclic_weights(doc_sizes, weights), volume, max_epochs
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_languages(
    spark: SparkSession, data_dir: str, texts_per_language: int = 5000
) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training to measure accuracy."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    model = language.fit_language_model(
        _read(spark, data_dir, "documents").where(~held_out), texts_per_language
    )
    predictions = language.identify_language(
        _read_document_texts(spark, data_dir), model
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def near_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    radius: int = simhash.RADIUS,
) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(
        _read_document_texts(spark, data_dir), shingle_words, radius
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each crawled page's main content as plain text, without menus, ads, comments or the site template."""
    return extract_main_text(_read(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        _read(spark, data_dir, "documents").select("doc_id", "text")
    )


def _count_spans(kind: str, spans: Column) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("bigint")


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")
