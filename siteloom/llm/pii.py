"""Detect and mask PII, using regex patterns for standard formats and a span model for the rest."""

import re
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from siteloom.llm.frames import broadcast, apply_text_udf, sanitize_utf8
from siteloom.llm.pii_examples import generate_synthetic_examples
from siteloom.llm.span_model import Span, SpanModel

PATTERN_KINDS = ("email", "ip", "card", "phone")

_SPANS = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "by_pattern": pa.bool_(),
        }
    )
)
_MAILBOX = "[A-Za-z0-9._%+-]"
_EMAIL = rf"{_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"[0-9]++(?:\.[0-9]++){3}"
_CARD = "[0-9](?:[ -]?[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# None of the four patterns can match without one of these characters.
_PATTERN_PREFILTER = "[0-9@]"
_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


@cache
def default_span_model(n_examples: int = 6000) -> SpanModel:
    """Train a model on ``n_examples`` synthetic lines. Takes a few seconds and is cached per process."""
    return SpanModel.fit(generate_synthetic_examples(n_examples))


def fit_span_model(labelled: DataFrame, max_lines: int = 10_000) -> SpanModel:
    """Train a model for custom kinds and formats on up to ``max_lines`` distinct rows, sampled by hash.

    Each row of ``labelled`` is one line of ``text`` with its ``spans`` (kind, start, end). Rows where either is null
    are skipped. Raises ValueError if a sampled span can never be predicted because it splits a token or is too long.
    """
    lines = labelled.dropna(subset=["text", "spans"]).select(
        sanitize_utf8(F.col("text")).alias("text"), "spans"
    )
    sample = (
        lines.distinct().orderBy(F.xxhash64("text", "spans")).limit(max_lines).collect()
    )
    return SpanModel.fit(
        [
            (text, [(span.kind, span.start, span.end) for span in spans])
            for text, spans in sample
        ]
    )


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Add the PII ``spans`` (kind, start, end, by_pattern) found anywhere in each ``text``, ordered by start.

    Offsets are in code points, and ends are exclusive. The patterns detect email addresses, IPv4 addresses, card
    numbers that pass the Luhn check and international phone numbers; these matches are always kept. The model adds
    obfuscated emails, IPv6, national phone numbers, mistyped card numbers, accounts, identity numbers, secrets,
    names with a title and street addresses. Spans of different kinds may overlap.

    Null or empty text has no spans. Rows, including duplicates, are processed independently, without a shuffle.
    An existing ``spans`` column is overwritten, others are preserved, and empty input gives empty output.
    """
    model_bc = broadcast(docs.sparkSession, model or default_span_model())

    def detect_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = _find_spans(texts, model_bc.value)
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))], _SPANS
        )

    return docs.withColumn(
        "spans", apply_text_udf(detect_batch, from_arrow_type(_SPANS), F.col("text"))
    )


def mask_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects in ``text`` with a placeholder such as '[EMAIL]'.

    Overlapping spans are merged into one placeholder. Texts without PII, including nulls, are left unchanged.
    """
    model_bc = broadcast(docs.sparkSession, model or default_span_model())

    def mask_batch(texts: pa.Array) -> pa.Array:
        masked = {
            row: _mask_spans(texts[row].as_py(), spans)
            for row, spans in _find_spans(texts, model_bc.value).items()
        }
        return pa.array(map(masked.get, range(len(texts))), pa.string())

    return docs.withColumn(
        "text", F.coalesce(apply_text_udf(mask_batch, "string", F.col("text")), "text")
    )


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches for each kind, skipping those that fail validation."""
    matchers: dict[str, tuple[Iterator[re.Match], Callable[[str], bool]]] = {
        "email": (_matches_by_run(_EMAIL, _MAILBOX, text), bool),
        "ip": (_matches_by_run(_IP, "[0-9]", text), _is_valid_ip),
        "card": (re.finditer(_CARD, text), _is_valid_card),
        "phone": (
            re.finditer(_PHONE, text),
            lambda number: 10 <= sum(map(str.isdigit, number)) <= 15,
        ),
    }
    for kind, (matches, is_valid) in matchers.items():
        yield from ((kind, *match.span()) for match in matches if is_valid(match[0]))


def _matches_by_run(pattern: str, char_class: str, text: str) -> Iterator[re.Match]:
    """Linear-time equivalent of ``re.finditer`` for a pattern that starts with a run of ``char_class``.

    A match that fails at the start of a run also fails at every position within it, so those positions are skipped.
    """
    unanchored = re.compile(pattern)
    at_run_start = re.compile(f"(?<!{char_class}){pattern}")
    position = 0
    while match := unanchored.match(text, position) or at_run_start.search(
        text, position
    ):
        yield match
        position = match.end()


def _is_valid_ip(address: str) -> bool:
    octets = [octet.lstrip("0") for octet in address.split(".")]
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _is_valid_card(number: str) -> bool:
    digits = number.replace(" ", "").replace("-", "")
    if not 14 <= len(digits) <= 19:
        return False
    return (
        sum(map(int, digits[::-2]))
        + sum(_DOUBLED_DIGITS[int(digit)] for digit in digits[-2::-2])
    ) % 10 == 0


def _find_spans(texts: pa.Array, model: SpanModel) -> dict[int, list[tuple]]:
    """Return spans by row index, omitting rows with none. Spans never cross lines; the model runs on every line."""
    line_lists = pc.split_pattern(texts, "\n")
    flat_lines = line_lists.flatten()
    may_match = pc.match_substring_regex(flat_lines, _PATTERN_PREFILTER).to_pylist()
    lengths = pc.utf8_length(flat_lines).to_numpy() + 1
    line_starts = lengths.cumsum() - lengths
    rows = line_lists.value_parent_indices().to_numpy()
    offsets = line_starts - line_starts[line_lists.offsets.to_numpy()[rows]]
    lines = flat_lines.to_pylist()
    spans_by_row = {}
    for i, (row, offset, line, predicted) in enumerate(
        zip(rows.tolist(), offsets.tolist(), lines, model.decode(lines))
    ):
        matched = list(find_pattern_spans(line)) if may_match[i] else []
        if not matched and not predicted:
            continue
        for kind, start, end, by_pattern in _merge_spans(matched, predicted, len(line)):
            spans_by_row.setdefault(row, []).append(
                (kind, offset + start, offset + end, by_pattern)
            )
    return spans_by_row


def _merge_spans(
    matched: list[Span], predicted: list[Span], length: int
) -> list[tuple]:
    """Merge pattern and model spans, dropping predictions covered by matches or overlapping one of the same kind."""
    kind_by_offset = [None] * length
    for kind, start, end in matched:
        kind_by_offset[start:end] = [kind] * (end - start)
    overlaps = ((span, set(kind_by_offset[span[1] : span[2]])) for span in predicted)
    model_spans = [
        (*span, False)
        for span, kinds in overlaps
        if None in kinds and span[0] not in kinds
    ]
    spans = [(*span, True) for span in matched] + model_spans
    return sorted(
        spans, key=lambda span: (span[1], (*PATTERN_KINDS, span[0]).index(span[0]))
    )


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, position = [], 0
    for kind, start, end, _ in spans:
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])
