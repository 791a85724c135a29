from collections import Counter

import pytest

import corpus_pipeline
from siteloom.session import changed_settings
from siteloom.sources.scratch import materialize
from tests.llm.corpus import (
    SCHEMAS,
    assert_input_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support.spark import get_physical_plan
from tests.support.tables import assert_same_rows


def test_each_stage_processes_previous_stage_output(spark):
    languages = ["en", "fr", "de"]
    clean_docs = [
        (
            n,
            generate_text(n, 50 + n, languages[n % 3]),
            languages[n % 3],
            f"s{n % 4 // 3}",
            0,
        )
        for n in range(90)
    ]
    long_text = generate_text(-1, 4000, "fr")
    unreadable_docs = [(100, None, "en", "s0", None), (101, "12 34 !!", "en", "s0", 8)]
    duplicate_docs = [
        (102, long_text, None, None, None),
        (103, f"{long_text} eau", "fr", "s0", 0),
        (104, *clean_docs[5][1:]),
        clean_docs[6],
    ]
    # The email address is synthetic.
    pii_docs = [(None, f"{generate_text(200, 30)} jo@mail.example.org", "en", "s1", 0)]
    docs_df = spark.createDataFrame(
        [*clean_docs, *unreadable_docs, *duplicate_docs, *pii_docs],
        SCHEMAS["documents"],
    )
    docs_df = with_conflicting_columns(
        docs_df, "size", "score", "copies", "epoch", "spans", "fingerprint", "length"
    )

    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "")))

    assert all(df.dtypes == docs_df.dtypes for df in results[:-1])
    assert_input_columns_preserved(results[-2])
    filtered, deduplicated, masked, mixed, packed = (df.collect() for df in results[1:])
    assert Counter(row.doc_id for row in filtered) == Counter(
        row[0] for row in [*clean_docs, *duplicate_docs, *pii_docs]
    )
    assert_same_rows(
        [row[:5] for row in deduplicated],
        [*clean_docs, (102, long_text, "fr", None, None), *pii_docs],
    )
    expected_masked = [
        (row.doc_id, row.text.replace("jo@mail.example.org", "[EMAIL]"))
        for row in deduplicated
    ]
    assert_same_rows(
        [(row.doc_id, row.text, row.n_chars) for row in masked],
        [(*doc, len(doc[1])) for doc in expected_masked],
    )
    words_before, words_after = (
        Counter(row.source for row in rows for _ in row.text.split())
        for rows in (masked, mixed)
    )
    assert (
        abs(words_after.total() - 1.5 * words_before.total()) <= 2000
        and words_after["s0"] > words_before["s0"]
    )
    assert set(mixed) <= set(masked)
    assert Counter(chunk.doc_id for chunk in packed if chunk.start == 0) == Counter(
        row.doc_id for row in mixed
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix_sources]
)
def test_stage_shuffles_document_text_only_once(spark, corpus, stage):
    docs_df = spark.read.parquet(
        f"{corpus(documents=[(1, 'a'), (2, 'a')])}/documents.parquet"
    )
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_above_scan, scan, _ = get_physical_plan(
            stage(spark, docs_df, "")
        ).partition("FileScan parquet [doc_id")
    assert scan and plan_above_scan.count("Exchange") == 1


def test_packs_sample_into_full_sequences(spark, sample, sample_documents):
    chunks = corpus_pipeline.run(spark, sample.folder).collect()
    output_ids = {chunk.doc_id for chunk in chunks}
    assert (
        0.8 * len(sample_documents)
        < len(output_ids)
        == len({sample_documents[doc_id]["text"] for doc_id in output_ids})
    )
    assert sum(chunk.length for chunk in chunks) > 0.99 * 2048 * len(
        {chunk.sequence_id for chunk in chunks}
    )


def test_empty_input_returns_no_rows(spark, corpus):
    assert corpus_pipeline.run(spark, corpus()).collect() == []
