"""Tokenize text in Spark tasks using a Hugging Face ``tokenizers`` file."""

import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from siteloom.operators.groups import python_values

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Byte-level BPE pre-tokenization pattern. The outer group lets the regex engine avoid backtracking for most words.
_WORD_PATTERN = (
    r"(?:'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# Matches a space followed by a byte that cannot start a UTF-8 whitespace character.
_WORD_START = re.compile(rb" [^\x00-\x20\xc2\xe1-\xe3]")
_STARTS_WORD = np.array([bool(_WORD_START.match(b" %c" % byte)) for byte in range(256)])
# Conservative limit: tiktoken's regex engine overflows its stack on much longer whitespace runs.
_LONG_WHITESPACE_LENGTH = 50_000
_LONG_WHITESPACE_RUN = re.compile(rf"(?<!\s)\s{{{_LONG_WHITESPACE_LENGTH}}}")


def get_default_tokenizer_path() -> str:
    """Return the default tokenizer's path in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_TOKENIZER}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def build_text_encoder(
    spark: SparkSession, path: str
) -> Callable[[list[str]], Iterator[np.ndarray]]:
    """Return a function that encodes texts to token IDs on executors, without adding special tokens.

    The tokenizer is loaded on the driver and broadcast, so executors do not need access to the file. Plain byte-level
    BPE tokenizers run on ``tiktoken``, which produces the same IDs much faster.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    encoding = to_tiktoken_encoding(json.loads(tokenizer.to_str()))
    # Byte-level vocabularies use one character per byte, so a token's length is its size in bytes.
    token_lengths = np.array(
        [len(tokenizer.id_to_token(i) or "") for i in range(tokenizer.get_vocab_size())]
    )
    tokenizer_bc, tiktoken_bc = map(
        spark.sparkContext.broadcast,
        [tokenizer, encoding and (encoding, token_lengths)],
    )

    def can_use_tiktoken(text: str) -> bool:
        has_long_whitespace = len(
            text
        ) >= _LONG_WHITESPACE_LENGTH and _LONG_WHITESPACE_RUN.search(text)
        return (
            bool(tiktoken_bc.value)
            and not has_long_whitespace
            and not any(token in text for token in added_tokens)
        )

    def encode(texts: list[str]) -> Iterator[np.ndarray]:
        tiktoken_mask = list(map(can_use_tiktoken, texts))
        encoded = (
            _encode_with_word_dedup(
                list(compress(texts, tiktoken_mask)), *tiktoken_bc.value
            )
            if any(tiktoken_mask)
            else None
        )
        for text, is_encoded in zip(texts, tiktoken_mask):
            yield (
                next(encoded)
                if is_encoded
                else np.uint32(
                    tokenizer_bc.value.encode(text, add_special_tokens=False).ids
                )
            )

    return encode


def to_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Return an equivalent ``tiktoken`` encoding for plain byte-level BPE with IDs in merge order, otherwise None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex"),
    ]
    unsupported += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        return None
    # Byte-level vocabularies map printable bytes to themselves and the rest to consecutive code points from U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    remapped = dict(enumerate(sorted({*range(256)} - {*printable}), 0x100))
    alphabet = [*map(chr, printable), *map(chr, remapped)]
    merged = ["".join(pair) for pair in model["merges"]]
    ids = [model["vocab"][token] for token in merged]
    if ids != sorted(set(ids)) or not all(char in model["vocab"] for char in alphabet):
        return None
    ranks = {
        token.translate(remapped).encode("latin-1"): model["vocab"][token]
        for token in alphabet + merged
    }
    return tiktoken.Encoding(
        "byte level", pat_str=_WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _encode_with_word_dedup(
    texts: list[str], encoding: tiktoken.Encoding, token_lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Encode each distinct word once and reassemble each text's IDs. Safe because no token crosses a word boundary."""
    encode = partial(encoding.encode_to_numpy, disallowed_special=())
    utf8 = [text.encode() for text in texts]
    prefix_lengths = [
        match.start() if (match := _WORD_START.search(text)) else len(text)
        for text in utf8
    ]
    joined = np.frombuffer(
        b"".join(text[n:] for text, n in zip(utf8, prefix_lengths)), np.uint8
    )
    space_offsets = np.flatnonzero(joined[:-1] == ord(" "))
    word_offsets = np.append(
        space_offsets[_STARTS_WORD[joined[space_offsets + 1]]], len(joined)
    )
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(joined)]
    words = pa.Array.from_buffers(
        pa.large_string(), len(word_offsets) - 1, buffers
    ).dictionary_encode()
    ids = encode("".join(python_values(words.dictionary)))
    word_bounds = np.searchsorted(
        _lengths_to_offsets(token_lengths[ids]),
        _lengths_to_offsets(pc.binary_length(words.dictionary)),
    )
    ids_per_word = pa.LargeListArray.from_arrays(word_bounds, ids).take(words.indices)
    text_starts = np.searchsorted(
        word_offsets,
        _lengths_to_offsets([len(text) - n for text, n in zip(utf8, prefix_lengths)]),
    )
    suffix_ids = np.split(
        ids_per_word.values.to_numpy(), ids_per_word.offsets.to_numpy()[text_starts[1:]]
    )
    return (
        np.concatenate([encode(text[:n].decode()), suffix])
        for text, n, suffix in zip(utf8, prefix_lengths, suffix_ids)
    )


def _lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    return np.cumulative_sum(lengths, include_initial=True)
