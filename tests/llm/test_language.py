import zlib
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from siteloom.llm import jobs
from siteloom.llm.language import codewords, fit_language_model, identify_language
from tests.llm.corpus import (
    SYLLABLES,
    assert_input_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support.spark import get_physical_plan

LABELLED_TEXT_SCHEMA = "text string, lang string"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (generate_text(n, 40, lang), lang) for n in range(60) for lang in SYLLABLES
    ]
    rows = [*texts, (None, "en"), ("123", "xx"), ("text", None)]
    return fit_language_model(
        spark.createDataFrame(rows, LABELLED_TEXT_SCHEMA), texts_per_language=30
    )


def test_predicts_language_of_held_out_sample_documents(
    spark, sample, sample_documents
):
    rows = jobs.document_languages(spark, sample.folder).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: is_held_out(doc_id) for doc_id in sample_documents
    }
    assert (
        np.mean(
            [
                row.lang_pred == sample_documents[row.doc_id]["lang"]
                for row in rows
                if row.held_out
            ]
        )
        > 0.99
    )
    assert np.mean([row.ambiguous for row in rows]) < 0.01 and all(
        0 <= row.score <= 1 for row in rows
    )


def test_held_out_labels_are_excluded_from_training(spark, corpus):
    docs = [
        (
            n,
            generate_text(n, 30, "fr" if is_held_out(n) else "en"),
            "fr" if is_held_out(n) else "en",
        )
        for n in range(30)
    ]
    rows = jobs.document_languages(
        spark, corpus(documents=[*docs, (None, "the", None)])
    ).collect()
    assert len(rows) == 31 and {(row.lang_pred, row.score) for row in rows} == {
        ("en", 1)
    }


@pytest.mark.parametrize("docs", [[], [(1, "no label")]], ids=["empty", "unlabelled"])
def test_predicts_undetermined_without_training_labels(spark, corpus, docs):
    rows = jobs.document_languages(spark, corpus(documents=docs)).collect()
    assert [row.lang_pred for row in rows] == ["und"] * len(docs)


def test_training_sample_excludes_duplicates_and_texts_without_letters(spark):
    clean_df = spark.createDataFrame(
        [
            (generate_text(n, 20, lang), lang)
            for n in range(10)
            for lang in ("en", "fr")
        ],
        LABELLED_TEXT_SCHEMA,
    )
    noise_col = F.when(F.col("id") % 2 == 0, generate_text(0, 20, "fr")).otherwise(
        F.col("id").cast("string")
    )
    noisy_df = clean_df.union(spark.range(40_000).select(noise_col, F.lit("fr")))
    clean_model, noisy_model = (
        fit_language_model(df, texts_per_language=10) for df in (clean_df, noisy_df)
    )
    assert noisy_model.languages == ("en", "fr") and np.array_equal(
        noisy_model.log_odds, clean_model.log_odds
    )


def test_identify_language_handles_edge_case_texts(spark, model):
    mostly_german = f"{generate_text(1, 3000, 'en')} {generate_text(2, 300_000, 'de')}"
    expected = {
        None: "und",
        "": "und",
        "12 🌿 ...": "und",
        generate_text(99, 9, "ru").upper(): "ru",
        mostly_german: "de",
    }
    docs_df = spark.createDataFrame(
        [(text, "xx") for text in [*expected, "漢字"]] * 2, LABELLED_TEXT_SCHEMA
    )
    predictions_df = identify_language(
        with_conflicting_columns(docs_df, "score"), model
    )
    for row in predictions_df.collect():
        assert row.lang_pred == expected.get(row.text, row.lang_pred)
        assert row.ambiguous == (expected.get(row.text, "und") == "und")
        assert (row.score == 0) == (row.lang_pred == "und")
    assert_input_columns_preserved(predictions_df)
    plan = get_physical_plan(predictions_df.where("NOT ambiguous"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_margins_are_independent_of_batching(model):
    texts = ["", "é", generate_text(1, 9000, "fr"), "a", "", generate_text(2, 5, "de")]
    unbatched_margins = [model.margins(pa.array([text]))[0] for text in texts]
    assert np.array_equal(model.margins(pa.array(texts)), unbatched_margins)


def test_decode_corrects_single_classifier_error(model):
    assert model.languages == ("de", "en", "fr", "ru")
    for error_mask in np.eye(model.codewords.shape[1]):
        assert model.decode(3.0 * model.codewords * (1 - 2 * error_mask)).argmax(
            axis=1
        ).tolist() == [0, 1, 2, 3]


def test_bit_weights_break_ties_between_equidistant_codewords(model):
    first, second = model.codewords[:2]
    margins = 3.0 * first
    margins[np.flatnonzero(first != second)[:2]] *= -1
    reweighted_model = replace(model, bit_weights=np.ones(model.codewords.shape))
    scores = reweighted_model.decode(margins[None])[0]
    assert scores[0] == pytest.approx(scores[1])
    reweighted_model.bit_weights[1, margins * second < 0] = 0.1
    assert reweighted_model.decode(margins[None]).argmax() == 1


@pytest.mark.parametrize(
    ("n_languages", "least"), [(2, 1), (4, 4), (6, 16), (7, 10), (100, 14)]
)
def test_codewords_meet_minimum_hamming_distance(n_languages, least):
    codebook = codewords(n_languages)
    assert (codebook[:, None] != codebook).sum(axis=2)[
        np.triu_indices(n_languages, 1)
    ].min() >= least


def test_classifies_many_languages_with_random_codebook(spark):
    def generate_language_text(lang, seed):
        syllables = [
            "".join(Random(f"{lang} {n}").choices("abcdefghijklmnop", k=2))
            for n in range(12)
        ]
        return " ".join(
            "".join(Random(seed + n).choices(syllables, k=3)) for n in range(25)
        )

    def make_labelled_df(*seeds):
        return spark.createDataFrame(
            [
                (generate_language_text(lang, seed), f"l{lang}")
                for lang in range(20)
                for seed in seeds
            ],
            LABELLED_TEXT_SCHEMA,
        )

    predictions_df = identify_language(
        make_labelled_df(99), fit_language_model(make_labelled_df(0, 30, 60))
    )
    assert all(row.lang == row.lang_pred for row in predictions_df.collect())
