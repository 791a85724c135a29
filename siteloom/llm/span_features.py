"""Tokenization and span-level feature extraction for candidate PII spans."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa

# Maximum entity length in tokens; a full IPv6 address has 15.
MAX_TOKENS = 16
FEATURE_BITS = 18
# Boundary features that depend only on a span's start, and those that depend only on its end.
START_FEATURES = slice(0, None, 2)
END_FEATURES = slice(1, None, 2)

TITLES = "Mr Mrs Ms Dr Prof Herr Frau Mme Sr Sra".split()
STREET_WORDS = (
    "Street St Avenue Ave Road Rd Lane Drive Boulevard Blvd Court Place".split()
)
# Cue words that precede each entity type. Those under None precede numbers that are not entities.
CUES = {
    "phone": "call phone tel telephone mobile cell fax telefon téléphone teléfono".split(),
    "card": "card visa mastercard amex karte carte tarjeta".split(),
    "account": "account iban acct konto compte cuenta".split(),
    "identity": "ssn passport pasaporte passeport".split(),
    "secret": "token key secret password passwd apikey bearer".split(),
    None: "isbn order invoice version build serial ref commit checksum sha256 md5 timestamp total".split(),
}

_CONTEXT_WINDOW = 4
# Number of tokens on either side of a span that its boundary features use.
_ADJACENT_WINDOW = 2
_MAX_DIGITS = 35
_LINE_BREAK = "\n" * _CONTEXT_WINDOW
_N_FORM_FEATURES = 11
_WORD_CLASSES = {
    **{word.lower(): "title" for word in TITLES},
    **{word.lower(): "street" for word in STREET_WORDS},
    **{word: word for word in ("at", "dot")},
}
_CLASSES = [
    *"digits mixed lower capital upper title street at dot".split(),
    *"@.,-:()[]+/_=\"'\n",
    "other",
]
_CLASS_BITS = {name: 1 << bit for bit, name in enumerate(_CLASSES)}
_CUE_BITS = {
    word: 1 << bit for bit, words in enumerate(CUES.values()) for word in words
}
_KNOWN_WORDS = {*_WORD_CLASSES, *_CUE_BITS}
_HASH_MULTIPLIERS = (
    np.random.default_rng(0).integers(0, 2**63, MAX_TOKENS + 2, np.uint64) * 2 + 1
)


class CandidateSpans(NamedTuple):
    """Token spans from ``starts`` to ``ends`` (exclusive), each with one hash bucket per feature."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


class TokenSequence:
    """The concatenated tokens of a batch of lines, padded with line breaks so that no feature leaks across lines."""

    def __init__(self, lines: Sequence[str]):
        self.char_starts, self.char_ends, texts = _tokenize(
            _LINE_BREAK.join(["", *lines, "\n" * MAX_TOKENS])
        )
        attributes = _token_attribute_matrix(
            texts.dictionary.to_numpy(zero_copy_only=False)
        ).take(texts.indices.to_numpy(), axis=1)
        self._word, self._shape, self._kind, cue_bits, self._digits, self._is_big = (
            attributes
        )
        self._spaced = (self.char_starts > np.append(0, self.char_ends[:-1])).astype(
            np.uint64
        )
        self._cues_before = np.zeros_like(cue_bits)
        for lag in range(1, _CONTEXT_WINDOW + 1):
            self._cues_before[lag:] |= cue_bits[:-lag]
        # Tokens share a form id if only word features can distinguish them.
        packed_attributes = (
            np.minimum(self._digits, _MAX_DIGITS) << 2
            | self._is_big << 1
            | self._spaced
        )
        self._form = _dense_ranks(
            self._cues_before << 40 | self._shape << 8 | packed_attributes
        )
        self.line_starts = (
            np.cumulative_sum(
                [len(line) + _CONTEXT_WINDOW for line in lines], include_initial=True
            )
            + _CONTEXT_WINDOW
        )

    def possible_starts(self) -> np.ndarray:
        """Return the indices of all tokens except line breaks."""
        return np.flatnonzero(self._kind != _CLASS_BITS["\n"])

    def forms(self, starts: range) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """For each span length, yield the form id of the span at each of ``starts`` and the form features per id.

        Spans with the same form share an id, and spans that cross a line boundary get -1. Each form is computed once,
        incrementally from its prefix that is one token shorter.
        """
        # Sorting starts by their following tokens makes spans with the same form adjacent, at every length.
        window_ids, window_starts = self._windows(starts, MAX_TOKENS)
        is_new = np.zeros(len(window_starts), bool)
        in_line = np.ones(len(window_starts), bool)
        form_ids = np.zeros(len(window_starts), np.intp)
        class_bits, *sums = np.zeros((6, 1), np.uint64)
        for offset in range(MAX_TOKENS):
            in_line &= self._kind[offset:].take(window_starts) != _CLASS_BITS["\n"]
            is_new = (
                is_new | _run_start_mask(self._form[offset:].take(window_starts))
            ) & in_line
            representatives = np.flatnonzero(is_new)
            first, prefix_ids = (
                window_starts[representatives],
                form_ids[representatives],
            )
            last = first + offset
            class_bits = class_bits[prefix_ids] | self._kind[last]
            sums = [
                total[prefix_ids] + term
                for total, term in zip(sums, self._terms(last, offset), strict=True)
            ]
            form_ids = is_new.cumsum() * in_line - 1
            yield form_ids.take(window_ids), self._form_features(
                first, last, class_bits, sums
            )

    def borders(self, positions: range) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return a context id per token position, shared by equivalent contexts, and the boundary features per id."""
        context_ids, window_starts = self._windows(
            range(
                positions.start - _ADJACENT_WINDOW, positions.stop - _ADJACENT_WINDOW
            ),
            2 * _ADJACENT_WINDOW + 1,
        )
        return context_ids, self._border_features(
            window_starts + _ADJACENT_WINDOW, window_starts + _ADJACENT_WINDOW
        )

    def _windows(self, starts: range, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Rank the ``width``-token windows at ``starts`` by their token forms, using prefix doubling.

        Return the ranks and one representative start per rank.
        """
        keys = self._form[starts.start : starts.stop + width - 1]
        prefix_len = 1
        while step := min(prefix_len, width - prefix_len):
            # Re-rank large keys so that two can be packed into one integer without overflow.
            keys = keys if keys.max() < 2**31 else _dense_ranks(keys)
            keys = keys[:-step] * (keys.max() + 1) + keys[step:]
            prefix_len = prefix_len + step
        ranks = _dense_ranks(keys)
        window_starts = np.empty(ranks.max() + 1, np.intp)
        window_starts[ranks] = np.arange(starts.start, starts.stop)
        return ranks, window_starts

    def candidates(self, starts: np.ndarray) -> CandidateSpans:
        """Return all single-line spans of at most ``MAX_TOKENS`` tokens that begin at one of ``starts``."""
        offsets = np.arange(MAX_TOKENS)
        positions = starts[:, None] + offsets
        class_bits = np.bitwise_or.accumulate(self._kind[positions], axis=1)
        valid = class_bits & _CLASS_BITS["\n"] == 0
        first = np.broadcast_to(starts[:, None], positions.shape)[valid]
        last = positions[valid]
        sums = [
            np.cumsum(terms, axis=1)[valid] for terms in self._terms(positions, offsets)
        ]
        return self.with_edges(
            first, last, self._form_features(first, last, class_bits[valid], sums)
        )

    def with_edges(
        self, first: np.ndarray, last: np.ndarray, form_features: Sequence[np.ndarray]
    ) -> CandidateSpans:
        """Build the spans from ``first`` to ``last``, adding word and boundary features to their ``form_features``."""
        features = [
            *form_features,
            *self.word_features(first, last),
            *self._border_features(first, last),
        ]
        return CandidateSpans(first, last + 1, np.stack(features, dtype=np.int32))

    def _terms(
        self, positions: np.ndarray, offset: np.ndarray | int
    ) -> list[np.ndarray]:
        """Return the contributions of the tokens at ``positions``, given their ``offset`` within a span.

        The terms add to the span's shape hash, class hash, and counts of digits, spaces and large numbers.
        """
        inner_space = self._spaced[positions] * (offset > 0)
        hash_terms = [
            (2 * values[positions] + inner_space) * _HASH_MULTIPLIERS[offset]
            for values in (self._shape, self._kind)
        ]
        return [
            *hash_terms,
            self._digits[positions],
            inner_space,
            self._is_big[positions],
        ]

    def _form_features(
        self,
        first: np.ndarray,
        last: np.ndarray,
        class_bits: np.ndarray,
        sums: list[np.ndarray],
    ) -> list[np.ndarray]:
        """Hash the form and cue features of spans, given their token class bitmasks and summed ``_terms``."""
        shape_hash, class_hash, n_digits, n_spaces, n_large_numbers = sums
        n_digits = np.minimum(n_digits, _MAX_DIGITS)
        cues = self._cues_before[first]
        features = [
            (),
            (shape_hash,),
            (shape_hash, cues),
            (class_hash,),
            (class_hash, cues),
            (class_hash, n_large_numbers > 0),
            (class_bits,),
            (class_bits, n_spaces),
            (class_bits, n_digits),
            (n_digits, cues),
            (self._shape[first], self._shape[last]),
        ]
        return [
            _hash_feature(feature_id, parts, len(first))
            for feature_id, parts in enumerate(features)
        ]

    def word_features(self, first: np.ndarray, last: np.ndarray) -> list[np.ndarray]:
        """Return hash buckets for the last word of each span from ``first`` to ``last`` and the word before the span."""
        words = self._word[last], self._word[first - 1]
        return [
            _hash_feature(feature_id, (word,), len(first))
            for feature_id, word in enumerate(words, _N_FORM_FEATURES)
        ]

    def _border_features(self, first: np.ndarray, last: np.ndarray) -> list[np.ndarray]:
        """Return hash buckets for the boundary tokens ``first`` and ``last`` of each span and their adjacent tokens."""
        kind, spaced = self._kind, self._spaced
        features = [
            (spaced[first], kind[first]),
            (spaced[last + 1], kind[last]),
            (spaced[first], kind[first], kind[first - 1]),
            (spaced[last + 1], kind[last], kind[last + 1]),
            (spaced[first], kind[first - 1], spaced[first - 1], kind[first - 2]),
            (spaced[last + 1], kind[last + 1], spaced[last + 2], kind[last + 2]),
        ]
        return [
            _hash_feature(feature_id, parts, len(first))
            for feature_id, parts in enumerate(features, _N_FORM_FEATURES + 2)
        ]


def _tokenize(text: str) -> tuple[np.ndarray, np.ndarray, pa.DictionaryArray]:
    """Return the start, end and text of each token: an alphanumeric run, a line break or another non-space character."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    counts = np.bincount(code_points)
    char_classes = np.zeros((2, len(counts)), bool)
    for char in map(chr, np.flatnonzero(counts)):
        char_classes[:, ord(char)] = char.isalnum(), char == "\n" or not char.isspace()
    in_word, in_token = char_classes.take(code_points, axis=1)
    is_joined = np.pad(in_word[:-1] & in_word[1:], 1)
    starts = np.flatnonzero(in_token & ~is_joined[:-1])
    ends = np.flatnonzero(in_token & ~is_joined[1:]) + 1
    encoded = np.frombuffer(text.encode(), np.uint8)
    offsets = np.flatnonzero(np.append(encoded & 0xC0 != 0x80, True))[
        np.stack([starts, ends], axis=1).ravel()
    ]
    with_gaps = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(encoded)
    )
    return (
        starts,
        ends,
        with_gaps.take(np.arange(0, len(with_gaps), 2)).dictionary_encode(),
    )


def _token_attribute_matrix(tokens: np.ndarray) -> np.ndarray:
    """Return one column of ``_token_attributes`` per token. Ordinary words with the same casing differ only in hash."""
    lower = list(map(str.lower, tokens))
    checks = (
        map(str.isalpha, tokens),
        map(str.islower, tokens),
        map(_KNOWN_WORDS.__contains__, lower),
    )
    is_alpha, is_lower, is_known = (
        np.fromiter(results, bool, len(tokens)) for results in checks
    )
    is_ordinary = is_alpha & ~is_known
    case_ids = np.zeros(len(tokens), np.intp)
    case_ids[~is_lower] = [
        2 if token[1:].isupper() else 1 for token in tokens[~is_lower]
    ]
    attributes = np.array(
        [_token_attributes(word) for word in ("ab", "Ab", "AB")], np.uint64
    ).take(case_ids, axis=0)
    attributes[:, 0] = np.fromiter(
        map(crc32, map(str.encode, lower)), np.uint64, len(tokens)
    )
    attributes[~is_ordinary] = [
        _token_attributes(token) for token in tokens[~is_ordinary]
    ]
    return attributes.T


def _token_attributes(token: str) -> tuple[int, ...]:
    lower = token.lower()
    n_digits = 0 if token.isalpha() else sum(map(token.count, "0123456789"))
    if n_digits == len(token):
        kind = "digits"
        shape = f"digits {min(n_digits, 20)} {token[0] == '0'}"
    elif n_digits:
        kind = "mixed"
        shape = (
            f"mixed {len(token).bit_length()} {token[:2].isalpha() and token.isupper()}"
        )
    elif not token.isalnum():
        kind = shape = token if token in _CLASS_BITS else "other"
    elif token.islower():
        kind = shape = token if token in ("at", "dot") else "lower"
    else:
        kind = shape = _WORD_CLASSES.get(
            lower, "upper" if token[1:].isupper() else "capital"
        )
    is_large_number = kind == "digits" and (n_digits > 3 or int(token) > 255)
    hashes = crc32((shape if n_digits else lower).encode()), crc32(shape.encode())
    return (
        *hashes,
        _CLASS_BITS[kind],
        _CUE_BITS.get(lower, 0),
        n_digits,
        is_large_number,
    )


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each value in ascending order."""
    return pd.factorize(values, sort=True)[0]


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    return np.append(True, values[1:] != values[:-1])


def _hash_feature(
    feature_id: int, parts: tuple[np.ndarray, ...], n_spans: int
) -> np.ndarray:
    """Hash one feature's values for every span; the arithmetic wraps around at 64 bits."""
    hashes = (
        np.full(1 if parts else n_spans, feature_id + 1, np.uint64)
        * _HASH_MULTIPLIERS[-1]
    )
    for part in parts:
        hashes = (hashes ^ hashes >> 32 ^ part) * _HASH_MULTIPLIERS[-2]
    return (hashes >> 64 - FEATURE_BITS).astype(np.intp)
