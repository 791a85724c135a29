"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword. One binary classifier per bit predicts that bit from a text's byte n-grams,
and the text is assigned the language whose codeword is closest to the predictions. Decoding uses the
loss-weighted distance of Escalera et al., "On the Decoding Process in Ternary Error-Correcting Output Codes" (2010).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteloom.llm.frames import (
    broadcast,
    apply_text_udf,
    iter_chunk_slices,
    sanitize_utf8,
    with_struct_fields,
)
from siteloom.sources.scratch import materialize
from siteloom.sources.tables import use_all_cores

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_NGRAM_LENGTHS = (1, 2, 3, 4)
_BUCKET_BITS = 17
_BUCKETS = 2**_BUCKET_BITS
# Log-odds are quantized to int16 multiples of this unit, so sums are exact and independent of batching.
_LOG_ODDS_UNIT = 1 / 256
_BYTES_PER_STEP = 2**15
_LETTER = r"\p{L}"
_TEXT_SEPARATOR = " " * (max(_NGRAM_LENGTHS) - 1)
# Translation table that maps ASCII digits, punctuation and control characters to spaces.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """ECOC classifier with a +1/-1 codeword and bit weights per language, and per-bit log-odds per n-gram bucket."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    bit_weights: np.ndarray
    log_odds: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each bit classifier's margin for each text. Margins scale with the square root of the text length."""
        sums = np.zeros((len(texts), self.codewords.shape[1]), np.int64)
        for buckets, rows, starts in _iter_ngram_buckets(texts):
            byte_log_odds = sum(
                self.log_odds.take(bucket, axis=0) for bucket in buckets
            )
            sums[rows] += np.add.reduceat(byte_log_odds, starts, dtype=np.int32)
        lengths = np.maximum(pc.binary_length(texts).to_numpy(), 1)
        return (
            sums
            * (_LOG_ODDS_UNIT / np.sqrt(lengths * float(len(_NGRAM_LENGTHS))))[:, None]
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return language probabilities for each text, based on the weighted logistic loss against each codeword."""
        weights = self.bit_weights
        losses = sum(
            np.logaddexp(0, -bit * margins) @ (weights * (self.codewords == bit)).T
            for bit in (-1, 1)
        )
        scores = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return scores / scores.sum(axis=1, keepdims=True)


def codewords(n_languages: int) -> np.ndarray:
    """Build well-separated +1/-1 codewords: an exhaustive code for few languages, otherwise the best random code."""
    if n_languages <= 6:
        splits = np.arange(1, 2 ** (n_languages - 1))
        return 1 - 2 * ((splits >> np.arange(n_languages)[:, None]) & 1)
    balanced_code = np.resize([1, -1], n_languages)[:, None].repeat(
        8 * n_languages.bit_length(), axis=1
    )
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def fit_language_model(
    labelled_docs: DataFrame, texts_per_language: int = 5000
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, using up to roughly ``texts_per_language`` full texts per language.

    Texts are sampled by hash and deduplicated. Rows with no label or no letters are skipped; if none remain, the model
    predicts 'und'. Spark counts the n-grams, which are used to fit one naive Bayes classifier per bit with all
    languages weighted equally. A second pass measures each bit's accuracy per language.
    """
    valid_docs = labelled_docs.select(
        "lang", sanitize_utf8(F.col("text")).alias("text")
    ).dropna(subset="lang")
    valid_docs = valid_docs.where(F.col("text").rlike(_LETTER))
    distinct_counts = valid_docs.groupBy("lang").agg(
        F.count_distinct(F.xxhash64("text"))
    )
    n_texts = dict(sorted(distinct_counts.limit(MAX_LANGUAGES + 1).collect()))
    if len(n_texts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} different labels")
    count_by_language = F.map_from_arrays(
        F.lit([*n_texts]).cast("array<string>"), F.lit([*n_texts.values()])
    )
    is_sampled = (
        F.pmod(F.xxhash64("text"), count_by_language[F.col("lang")])
        < texts_per_language
    )
    sample = use_all_cores(materialize(valid_docs.where(is_sampled).distinct()))
    ngram_counts = sample.mapInArrow(
        _count_ngrams, "lang string, bucket bigint, n bigint"
    )
    model = _build_model_from_counts(
        ngram_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    return (
        replace(model, bit_weights=_fit_bit_weights(model, sample))
        if len(model.languages) > 1
        else model
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.2
) -> DataFrame:
    """Classify the full ``text`` and add ``lang_pred``, its ``score`` from 0 to 1, and an ``ambiguous`` flag.

    A prediction is ambiguous if its score is less than ``min_score_gap`` above the runner-up's. Null texts and texts
    without letters are also ambiguous, with 'und' and score 0. Ties go to the first language by name. Rows are
    classified independently, so duplicate rows get the same prediction and no shuffle is needed.
    Existing columns with the three output names are overwritten and all others are preserved. Empty input returns
    an empty result.
    """
    model_bc = broadcast(docs.sparkSession, model)
    return_type = "struct<lang_pred: string, score: double, ambiguous: boolean>"
    return with_struct_fields(
        docs,
        apply_text_udf(
            lambda texts: _predict(model_bc.value, texts, min_score_gap),
            return_type,
            F.col("text"),
        ),
    )


def _predict(model: LanguageModel, texts: pa.Array, min_score_gap: float) -> pa.Array:
    scores = model.decode(model.margins(texts)).round(9)
    runner_up, best = np.sort(np.pad(scores, ((0, 0), (1, 0))))[:, -2:].T
    has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(zero_copy_only=False)
    language = np.where(
        has_letter,
        np.array(model.languages, object)[scores.argmax(axis=1)],
        UNDETERMINED,
    )
    fields = [
        pa.array(language, pa.string()),
        best * has_letter,
        ~has_letter | (best - runner_up < min_score_gap),
    ]
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "ambiguous"])


def _iter_ngram_buckets(
    texts: pa.Array,
) -> Iterator[tuple[list[np.ndarray], slice, np.ndarray]]:
    """Hash the byte n-grams of ``texts`` one block of bytes at a time.

    Yields the buckets of the n-grams ending at each byte, the slice of texts in the block, and their start offsets.
    """
    # The separator prevents an n-gram from spanning two texts.
    padded_texts = [
        (text.lower() + _TEXT_SEPARATOR).encode() for text in texts.to_pylist()
    ]
    offsets = np.cumulative_sum(
        [len(text) for text in padded_texts], include_initial=True
    )
    letters = b"".join([_TEXT_SEPARATOR.encode(), *padded_texts]).translate(
        _LETTERS_ONLY
    )
    byte_windows = np.ndarray(offsets[-1], "<u4", letters, strides=(1,))
    for start in range(0, len(byte_windows), _BYTES_PER_STEP):
        block = byte_windows[start : start + _BYTES_PER_STEP].copy()
        rows = slice(
            np.searchsorted(offsets, start, side="right") - 1,
            np.searchsorted(offsets, start + len(block)),
        )
        ngrams = [block >> 8 * (4 - length) for length in _NGRAM_LENGTHS]
        # Multiplicative (Fibonacci) hashing. N-grams that start on a UTF-8 continuation byte all map to bucket 0.
        buckets = [
            (ngram * (ngram & 0xC0 != 0x80) * np.uint32(0x9E3779B1))
            >> (32 - _BUCKET_BITS)
            for ngram in ngrams
        ]
        yield buckets, rows, np.maximum(offsets[rows] - start, 0)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language: dict[str, np.ndarray] = {}
    for chunk in (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["text"])
    ):
        for language in chunk["lang"].unique().to_pylist():
            counts = counts_by_language.setdefault(
                language, np.zeros(_BUCKETS, np.int64)
            )
            for buckets, _, _ in _iter_ngram_buckets(
                chunk["text"].filter(pc.equal(chunk["lang"], language))
            ):
                counts += np.bincount(np.concatenate(buckets), minlength=_BUCKETS)
    for language, counts in counts_by_language.items():
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "bucket": nonzero,
                "n": counts[nonzero],
            }
        )


def _build_model_from_counts(counts: pa.Table) -> LanguageModel:
    languages = sorted(counts["lang"].unique().to_pylist()) or [UNDETERMINED]
    frequencies = np.zeros((_BUCKETS, len(languages)), np.float32)
    frequencies[
        counts["bucket"].to_numpy(),
        pc.index_in(counts["lang"], pa.array(languages)).to_numpy(),
    ] = counts["n"]
    # Drop uninformative n-grams: those that are all whitespace or start on a continuation byte, which scripts share.
    whitespace_buckets, _, _ = next(_iter_ngram_buckets(pa.array([""])))
    frequencies[np.append(whitespace_buckets, 0)] = 0
    totals = np.maximum(frequencies.sum(axis=0, dtype=float), 1)
    code = codewords(len(languages))
    # Additive smoothing with a pseudocount of 0.5 for both classes, so unseen n-grams get zero log-odds.
    smoothing = 0.5 / np.median(totals)
    pos, neg = (
        frequencies @ (mask / mask.sum(axis=0) / totals[:, None]) + smoothing
        for mask in (code > 0, code < 0)
    )
    log_odds = np.rint(np.log(pos / neg) / _LOG_ODDS_UNIT).astype(np.int16)
    return LanguageModel(tuple(languages), code, np.ones(code.shape), log_odds)


def _fit_bit_weights(model: LanguageModel, sample: DataFrame) -> np.ndarray:
    """Return each bit classifier's accuracy for each language, normalized to a mean of 1 per language."""
    model_bc = broadcast(sample.sparkSession, model)
    to_list_array = partial(pa.array, type=pa.list_(pa.float64()))
    margins = apply_text_udf(
        lambda texts: to_list_array(model_bc.value.margins(texts).tolist()),
        "array<double>",
        F.col("text"),
    )
    bit_margins = sample.withColumn("margins", margins).select(
        "lang", F.posexplode("margins").alias("bit", "margin")
    )
    accuracy = np.empty(model.codewords.shape)
    counts = bit_margins.groupBy("lang", "bit").agg(
        F.count_if(F.col("margin") > 0), F.count("*")
    )
    for language, bit, n_positive, n in counts.collect():
        row = model.languages.index(language)
        accuracy[row, bit] = (
            (n_positive if model.codewords[row, bit] > 0 else n - n_positive) + 1
        ) / (n + 2)
    return accuracy / accuracy.mean(axis=1, keepdims=True)
