"""Synthetic labelled lines for training the default span model. All names, numbers and keys are randomly generated."""

import random
import re
import string
from collections.abc import Iterator

from siteloom.llm.span_features import CUES, STREET_WORDS, TITLES
from siteloom.llm.span_model import Example

# Entity templates. '#' is any digit, '%' a digit from 1 to 9, and '{name}' an entry in ``_PLACEHOLDER_GENERATORS``.
_FORMATS = {
    "email": """{word}@{word}.{tld} | {word}.##@{word}#.{word}.{tld} | {word}.{word}@{word}.{tld}
        | {word}##@{word}-{word}.{tld} | {word} at {word} dot {tld} | {word}.{word} at {word} dot {tld}
        | {word} dot {word} at {word} dot {tld} | {word} [at] {word} [dot] {tld} | {word}[at]{word}[dot]{tld}
        | {word} (at) {word} (dot) {tld} | {word} AT {word} DOT {tld} | {word} @ {word}.{tld}""",
    "ip": """{byte}.{byte}.{byte}.{byte} | {hex}:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}:{hex} | 2001:{hex}::{hex}:{hex}
        | fe80::{hex}:{hex}:{hex}:{hex}""",
    "card": "################ | #### #### #### #### | ####-####-####-#### | 3### ###### #####",
    "phone": """+% (###) ###-#### | +%# ### ####### | +%# ## #### #### | +%-###-###-#### | +%########## | (%##) ###-####
        | %##-###-#### | %##.###.#### | 1-%##-###-#### | 0% ## ## ## ## | 0%# #### #### | 0%## #######""",
    "account": "{AA}## #### #### #### #### ## | {AA}## {AA}{AA} #### #### #### ## | {AA}####################",
    "identity": "###-##-####",
    "name": "{title}. {Word} | {title} {Word} | {title}. {Word} {Word} | {title} {Word} {Word}",
    "address": "{number} {Word} {street} | {number} {Word} {Word} {street}",
}
# Templates that count as entities only when preceded by a cue word for their kind.
_CUED_FORMATS = {
    "phone": "########## | %##-#### | %## ### #### | %## ### ### | 0##########",
    "card": "3############## | 3#############",
    "account": "######## | ########## | ############",
    "identity": "######### | {AA}#######",
    "secret": "{digest} | {key} | {word}_{key} | {word}-{key}",
}
_NEGATIVE_FORMATS = """{number} | {number} | {number} {number} {number} | 19## | 20## | 19##-20## | 19## 19## 20## 20##
    | 20##-0%-1# | 20##-1#-2# ##:##:## | 1#/0%/20## | %#.0%.20## | #:## | ##:##:## | #.# | %#.## | #.#.# | v#.##.#
    | #.##.###.%### | 9##.{byte}.{byte}.{byte} | {byte}.{byte}.{byte}.7## | $%#.## | %,###,### | %## ### | -%#.######
    | 978-#-###-#####-# | 978########## | {AA}-#### | {AA} {AA}-{AA} #.# | ({number}) | [{number}] | %#-%## | {word}#
    | {number} {Word} | {number} {Word} {Word} | {number} {word} {word} | @{word} | at {word} | {word} dot {word}
    | #.############### | ###################### | {title} {word} | {hex} | {digest} | {key} | ########## | ######"""
_JOINERS = [" ", " ", ": ", " is ", " number ", "=", ' = "', '": "', " = '"]
_ENDINGS = [""] * 12 + [
    ",",
    ",",
    ".",
    ".",
    ".",
    ";",
    ":",
    "!",
    "?",
    ")",
    " -",
    " |",
    "!!",
    "...",
    "**",
]


def _random_string(
    rng: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


_PLACEHOLDER_GENERATORS = {
    "word": lambda rng: _random_string(rng, string.ascii_lowercase, 2, 9),
    "Word": lambda rng: _random_string(rng, string.ascii_lowercase, 3, 9).title(),
    "AA": lambda rng: _random_string(rng, string.ascii_uppercase, 2, 2),
    "tld": lambda rng: rng.choice("com org net edu io de fr es".split()),
    "title": lambda rng: rng.choice(TITLES),
    "street": lambda rng: rng.choice(STREET_WORDS),
    "number": lambda rng: str(int(10 ** rng.uniform(0, 4))),
    "byte": lambda rng: str(rng.randrange(256)),
    "hex": lambda rng: f"{rng.randrange(16**4):x}",
    "digest": lambda rng: rng.randbytes(rng.choice([16, 20, 32])).hex(),
    "key": lambda rng: _random_string(
        rng, rng.choice([string.ascii_letters, "ABCDEF"]) + string.digits * 2, 16, 48
    ),
    "#": lambda rng: str(rng.randint(0, 9)),
    "%": lambda rng: str(rng.randint(1, 9)),
}


def generate_synthetic_examples(n_lines: int, seed: int = 0) -> list[Example]:
    """Generate labelled lines mixing filler words, entities of every kind and hard negatives that resemble PII."""
    rng = random.Random(seed)
    examples = []
    for _ in range(n_lines):
        line, spans = "", []
        for text, kind in _generate_line_parts(rng):
            if kind:
                spans.append((kind, len(line), len(line) + len(text)))
            line += text
        examples.append((line, spans))
    return examples


def _generate_line_parts(rng: random.Random) -> Iterator[tuple[str, str | None]]:
    for _ in range(rng.choice([1, 1, 1, 2])):
        yield _generate_filler(rng), None
        kind = (
            rng.choice([*_FORMATS, *_CUED_FORMATS, "email", "ip", "secret"])
            if rng.random() < 0.55
            else None
        )
        is_cued = kind in CUES and (
            (kind and kind not in _FORMATS) or rng.random() < 0.35
        )
        formats = (
            [_FORMATS.get(kind), is_cued and _CUED_FORMATS.get(kind)]
            if kind
            else [_NEGATIVE_FORMATS]
        )
        joiner = rng.choice(_JOINERS) if is_cued else ""
        if is_cued:
            yield rng.choice([str.lower, str.title, str.upper])(
                rng.choice(CUES[kind])
            ) + joiner, None
        template = rng.choice("|".join(filter(None, formats)).split("|")).strip()
        yield re.sub(
            r"[#%]|\{(\w+)\}",
            lambda m: _PLACEHOLDER_GENERATORS[m[1] or m[0]](rng),
            template,
        ), kind
        yield joiner[-1:].strip(" =") + rng.choice(_ENDINGS) + " ", None
    yield _generate_filler(rng), None


def _generate_filler(rng: random.Random) -> str:
    words = [
        _PLACEHOLDER_GENERATORS["word"](rng) if rng.random() < 0.95 else "at"
        for _ in range(rng.randint(0, 3))
    ]
    cases = rng.choices([str.lower, str.title, str.upper], [8, 2, 1], k=len(words))
    return "".join(
        f"{case(word)}{rng.choice(_ENDINGS)} " for word, case in zip(words, cases)
    )
