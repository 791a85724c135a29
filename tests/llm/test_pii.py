"""All addresses, numbers, names and keys in these tests are synthetic."""

import hashlib
import re
import time
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from siteloom.llm import jobs, pii, span_features
from siteloom.llm.pii_examples import generate_synthetic_examples
from siteloom.llm.span_features import FEATURE_BITS, TokenSequence
from siteloom.llm.span_model import SegmentationLattice, SpanModel, viterbi_decode
from tests.llm.corpus import (
    assert_input_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support.spark import get_physical_plan
from tests.support.tables import assert_same_rows

TEXT_SCHEMA = "doc_id bigint, text string"


def extract_digits(text):
    return [int(digit) for digit in text if digit.isdigit()]


def is_card(text):
    luhn_digits = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(text)[::-1])
    ]
    return 14 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_report(doc_id, text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}"
        for kind, start, end in sorted(spans, key=lambda span: span[1])
    )
    counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    ), serialized_spans


def assert_patterns_agree(spark, folder, docs):
    rows = jobs.personal_data_report(spark, folder).collect()
    reports = [reference_report(*doc) for doc in docs]
    assert_same_rows([row[:6] for row in rows], [report for report, _ in reports])
    spans_by_doc = {row.doc_id: {"", *row.spans.split(",")} for row in rows}
    assert all(
        spans_by_doc[report[0]].issuperset(serialized_spans.split(","))
        for report, serialized_spans in reports
    )
    return np.sum([row[1:5] for row in rows], axis=0)


def test_sample_report_matches_reference_patterns(spark, sample, sample_documents):
    docs = [(doc_id, doc["text"]) for doc_id, doc in sample_documents.items()]
    assert assert_patterns_agree(spark, sample.folder, docs).all()


def test_fuzzed_text_report_matches_reference_patterns(spark, corpus):
    parts = [
        *"@..--  +_(\né🌿a٣",
        "a@b.c",
        "1.2.3.4",
        "256",
        "007",
        "4111 1111 1111 1111",
        "+1 (555) 010-9999",
        "\r\n",
    ]
    docs = [(n, "".join(Random(n).choices(parts, k=14))) for n in range(3000)]
    docs += [
        (-1, None),
        (-2, ""),
        (None, "a@b.c_d@e.f"),
        docs[0],
        (-3, f"{generate_text(0, 200_000, 'fr')} 10.0.0.1"),
    ]
    assert assert_patterns_agree(spark, corpus(documents=docs), docs).min() > 100


def test_empty_input_returns_no_rows(spark, corpus):
    assert jobs.personal_data_report(spark, corpus()).collect() == []


@pytest.mark.parametrize("unit", ["a", "1", "1.", "1 ", "a@", "+1 ", "0"])
def test_pattern_matching_takes_linear_time_on_repetitive_input(unit):
    start_time = time.process_time()
    list(pii.find_pattern_spans(unit * 200_000 + ".1.1.1"))
    assert time.process_time() - start_time < 3


def test_masks_model_detected_pii_and_preserves_non_pii_numbers(spark):
    expected = {
        "Write to jo.doe@mail.example.org, or call +44 20 7946 0958.": "Write to [EMAIL], or call [PHONE].",
        "é🌿\nreach me: jodoe at example dot com today": "é🌿\nreach me: [EMAIL] today",
        "Dr. Jane Roe lives at 42 Elm Street, phone (415) 555-0132": "[NAME] lives at [ADDRESS], phone [PHONE]",
        "from 2001:db8:85a3:1f:2e:8a2e:370:7334 came 219-09-9999": "from [IP] came [IDENTITY]",
        'token = "0f1e2d3c4b5a69788796a5b4c3d2e1f00f1e2d3c" leaked': 'token = "[SECRET]" leaked',
        "pay DE89 3704 0044 0532 0130 01 or 4111 1111 1111 1112 now": "pay [ACCOUNT] or [CARD] now",
    }
    non_pii = [
        None,
        "",
        "On 2024-03-15 at 10:30, 1,250,000 people paid $19.99.",
        "Apache License, Version 2.0.",
    ]
    non_pii += [
        "commit 0f1e2d3c4b5a69788796a5b4c3d2e1f00f1e2d3c fixes v1.22.3",
        "ISBN 978-0-306-40615-7, pages 12-34",
    ]
    docs_df = spark.createDataFrame(list(enumerate([*expected, *non_pii])), TEXT_SCHEMA)
    masked_df = pii.mask_personal_data(with_conflicting_columns(docs_df))
    assert [row.text for row in masked_df.orderBy("doc_id").collect()] == [
        *expected.values(),
        *non_pii,
    ]
    assert_input_columns_preserved(masked_df)
    plan = get_physical_plan(pii.find_personal_data(docs_df).where("size(spans) > 0"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_model_has_high_precision_and_recall_on_held_out_lines():
    lines, labels = zip(*generate_synthetic_examples(1500, seed=99))
    predicted, expected = (
        {(n, span) for n, spans in enumerate(spans_by_line) for span in spans}
        for spans_by_line in (pii.default_span_model().decode(lines), labels)
    )
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))


def test_model_learns_custom_entity_type(spark):
    examples = [
        (f"ticket QX-{n} for {n}", [("ticket", 7, 13)]) for n in range(100, 900)
    ] + [(None, []), ("a", None)]
    train_df = spark.createDataFrame(
        examples, "text string, spans array<struct<kind: string, start: int, end: int>>"
    )
    docs_df = spark.createDataFrame([(1, "ticket QX-977 for 555")], TEXT_SCHEMA)
    assert (
        pii.mask_personal_data(docs_df, pii.fit_span_model(train_df, 300)).first().text
        == "ticket [TICKET] for 555"
    )
    assert (
        pii.mask_personal_data(docs_df, pii.fit_span_model(train_df.limit(0))).collect()
        == docs_df.collect()
    )


def test_model_learns_entities_without_digits(spark):
    # The passwords, addresses and names are synthetic test data.
    examples = []
    for n in range(200):
        first, second = (
            "".join(Random(2 * n + part).choices("bcfghlmnou", k=6))
            for part in range(2)
        )
        entities = {
            "secret": first + second,
            "email": f"{first} [at] {second}.com",
            "name": f"{first} {second}".title(),
        }
        for prefix, (kind, entity) in zip(
            ["password = ", "write to ", "signed by "], entities.items()
        ):
            examples.append(
                (prefix + entity, [(kind, len(prefix), len(prefix + entity))])
            )
        examples.append((f"{first} and {second}", []))
    expected = {
        "password = correcthorsebattery": "password = [SECRET]",
        "write to jo [at] example.com": "write to [EMAIL]",
        "salt and pepper\nsigned by Jane Roe": "salt and pepper\nsigned by [NAME]",
    }
    masked_df = pii.mask_personal_data(
        spark.createDataFrame(list(enumerate(expected)), TEXT_SCHEMA),
        SpanModel.fit(examples),
    )
    assert [row.text for row in sorted(masked_df.collect())] == [*expected.values()]


@pytest.mark.parametrize(
    ("line", "start", "end"),
    [("abc def", 1, 3), ("a " * 17, 0, 33), ("a\nb", 0, 3), ("a", 5, 6)],
)
def test_fit_rejects_labels_that_match_no_candidate_span(line, start, end):
    with pytest.raises(ValueError, match="whole tokens"):
        SpanModel.fit([(line, [("x", start, end)]), ("b", [])])


@pytest.mark.parametrize("seed", range(5))
def test_decoding_prunes_only_segments_with_non_positive_scores(monkeypatch, seed):
    monkeypatch.setattr("siteloom.llm.span_model._BOUNDS_PER_STEP", 500)
    parts = ["ab ", "cd ", "Ef ", "key ", "Dr", "7", "300 ", "200 ", "x1", *" .@-é"]
    lines = ["".join(Random(seed + 5 * n).choices(parts, k=n % 40)) for n in range(150)]
    weights = (
        np.random.default_rng(seed)
        .normal(-0.6, size=(2**FEATURE_BITS, 2))
        .astype(np.float32)
    )
    model = SpanModel(("x", "y"), weights, np.zeros((3, 3)))
    tokens = TokenSequence(lines)
    candidates = tokens.candidates(tokens.possible_starts())
    scores = np.ndenumerate(model.scores(candidates))
    expected = [
        (candidates.starts[n], candidates.ends[n], kind + 1, score)
        for (n, kind), score in scores
        if score > 0
    ]
    assert expected and list(model._promising_segments(tokens)) == expected


def generate_edge_case_lines():
    """Generate adjacent synthetic entities mixed with cue words, unusual spaces, non-Latin scripts and line endings."""
    parts = [
        "Dr. Jo Roe",
        "jo at web dot org",
        "219-09-9999",
        "10.0.0.1",
        "9" * 40,
        "0415",
        "x1",
        "KEY ",
        "Call ",
    ]
    parts += [
        "ab ",
        "İl ",
        "ǅa ",
        "ΟΔΟΣ ",
        "中文",
        "٣",
        "🌿",
        "\r",
        "\u00a0",
        *" .,@-:",
    ]
    return ["", " ", *["".join(Random(n).choices(parts, k=n % 25)) for n in range(120)]]


@pytest.mark.parametrize("bounds_per_step", [37, 2**16])
def test_pruned_decoding_matches_unpruned_decoding(monkeypatch, bounds_per_step):
    monkeypatch.setattr("siteloom.llm.span_model._BOUNDS_PER_STEP", bounds_per_step)
    model = pii.default_span_model()
    tokens = TokenSequence(generate_edge_case_lines())
    candidates = tokens.candidates(tokens.possible_starts())
    transitions = model.transitions.tolist()
    scores = np.ndenumerate(model.scores(candidates))
    expected = viterbi_decode(
        (
            (candidates.starts[n], candidates.ends[n], kind + 1, score)
            for (n, kind), score in scores
        ),
        transitions,
    )
    assert (
        expected
        and viterbi_decode(model._promising_segments(tokens), transitions) == expected
    )


def test_decode_handles_blank_and_duplicate_lines():
    model = pii.default_span_model()
    line = "ssn 219-09-9999"
    assert model.decode(["", " \t"]) == [[], []]
    assert model.decode([line, "", line]) == [
        [("identity", 4, 15)],
        [],
        [("identity", 4, 15)],
    ]


def test_feature_hash_buckets_stay_compatible_with_saved_models():
    tokens = TokenSequence(generate_edge_case_lines())
    features = tokens.candidates(tokens.possible_starts()).features
    assert (
        hashlib.sha256(features.astype("<i4").tobytes()).hexdigest()[:16]
        == "d67373c40f03b29a"
    )


def test_decoding_prose_skips_full_scoring_for_most_tokens(monkeypatch):
    model = pii.default_span_model()
    original_weigh = SpanModel._weigh
    batch_sizes = []

    def weigh_spy(self, features):
        batch_sizes.append(len(features[0]))
        return original_weigh(self, features)

    monkeypatch.setattr(SpanModel, "_weigh", weigh_spy)
    lines = [generate_text(n, 100, "en") for n in range(100)]
    assert model.decode([*lines, "ssn 219-09-9999"])[-1] == [("identity", 4, 15)]
    assert sum(batch_sizes) < len(TokenSequence(lines).possible_starts()) / 4


def test_vectorized_token_attributes_match_scalar_implementation():
    letters = [char for char in map(chr, range(0x3100)) if char.isalpha()]
    words = [
        word for char in letters for word in (char, f"a{char}", f"A{char}", f"{char}B")
    ] + ["AT", "Key", "7", "."]
    vectorized = span_features._token_attribute_matrix(np.array(words, object)).T
    assert vectorized.tolist() == [
        list(span_features._token_attributes(word)) for word in words
    ]


def test_tokens_are_words_or_single_symbols_across_unicode_scripts():
    line = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x20000)]))
    tokens = TokenSequence([line])
    bounds = (
        np.stack([tokens.char_starts, tokens.char_ends], axis=1)[
            tokens.possible_starts()
        ]
        - tokens.line_starts[0]
    )
    assert bounds.tolist() == [
        [*match.span()] for match in re.finditer(r"[^\W_]+|\S", line)
    ]


def test_line_with_hundreds_of_entities_does_not_overflow():
    lattice = SegmentationLattice([("1 " * 300, [])], ("x",))
    (log_partition,), probabilities, _ = lattice.expectations(
        np.full(lattice.true_spans.shape, 30), np.zeros((2, 2))
    )
    assert (log_partition, probabilities.sum()) == pytest.approx((9000, 300))


def test_dynamic_programming_matches_brute_force_segmentation():
    n_tokens, kinds = 4, ("x", "y")
    lattice = SegmentationLattice([("a 1 - 2", [])], kinds)
    starts, ends = (
        bounds - lattice.candidates.starts[0] for bounds in lattice.candidates[:2]
    )
    for seed in range(10):
        rng = np.random.default_rng(seed)
        scores, transitions = rng.normal(size=(len(starts), 2)), rng.normal(size=(3, 3))
        transitions[0, 0] = 0
        segments = [
            (starts[n], ends[n], kind + 1, score)
            for (n, kind), score in np.ndenumerate(scores)
        ]
        path_scores = {}
        for path in (
            subset
            for size in range(n_tokens + 1)
            for subset in combinations(segments, size)
        ):
            if all(left[1] <= right[0] for left, right in pairwise(path)):
                covered = {pos for start, end, *_ in path for pos in range(start, end)}
                non_entity_segments = [
                    (pos, pos + 1, 0)
                    for pos in range(-1, n_tokens + 1)
                    if pos not in covered
                ]
                label_pairs = pairwise(
                    segment[2] for segment in sorted([*path, *non_entity_segments])
                )
                path_scores[path] = sum(segment[3] for segment in path) + sum(
                    transitions[pair] for pair in label_pairs
                )
        assert viterbi_decode(iter(segments), transitions.tolist()) == [
            segment[:3] for segment in max(path_scores, key=path_scores.get)
        ]
        (log_partition,), probabilities, _ = lattice.expectations(scores, transitions)
        partition_function = np.exp(log_partition)
        assert partition_function == pytest.approx(
            np.exp(list(path_scores.values())).sum()
        )
        unnormalized_marginals = [
            sum(np.exp(total) for path, total in path_scores.items() if segment in path)
            for segment in segments
        ]
        assert probabilities.ravel() * partition_function == pytest.approx(
            unnormalized_marginals
        )
