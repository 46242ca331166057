"""Synthetic labelled PII examples, for teams that do not have their own training data yet.

Every value is randomly generated from a template, not taken from a real person. That is enough for
a tagger that uses only word shapes. In a template, ``9`` is a digit, ``a`` and ``A`` a letter, ``x``
a hexadecimal digit, ``X`` a capital or digit, ``Z`` a letter or digit, ``n`` a number up to 255, and
``w`` and ``W`` a lowercase or capitalised word. Text in braces is literal.
"""

from __future__ import annotations

import re
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from demandcast.llm.pii_rules import Span
from demandcast.llm.pii_tagger import CUES

# Maps each PII kind to the prefixes that may precede a value and the value templates.
_PII_TEMPLATES = {
    "email": (
        ["", "", "email:", "write to"],
        [
            "w@w.aaa",
            "w.w@w.aa",
            "w.99@w9.w.aaa",
            "W_W9@w-w.aaa",
            "w {[at]} w {[dot]} aaa",
            "w.w {(at)} w.aaa",
        ],
    ),
    "ip": (
        ["", "", "from", "host"],
        ["n.n.n.n", "n.n.n.n", "xxxx:xxx:xxxx:x:x:xxxx:xxx:xxxx"],
    ),
    "card": (
        ["", "", "card", "Visa", "card number:"],
        ["9" * 16, "9" * 16, "9" * 15, "9999 9999 9999 9999", "9999-9999-9999-9999"],
    ),
    "phone": (
        ["", "", "call", "Tel.", "phone:", "Fax"],
        [
            "+9 (999) 999-9999",
            "(999) 999-9999",
            "999-999-9999",
            "999.999.9999",
            "+99 99 9999 9999",
            "+99999999999",
        ],
    ),
    "id": (["", "SSN", "IBAN:"], ["999-99-9999", "AA" + "9" * 20]),
    "secret": (
        ["", "", "token =", "api_key:", "secret =", "Bearer"],
        ["x" * 40, "x" * 32, "AAAA" + "X" * 16, "aaa_" + "Z" * 36, "aa-" + "Z" * 24],
    ),
    "name": (
        [
            "Mr.",
            "Mrs.",
            "Ms",
            "Dr.",
            "Herr",
            "Madame",
            "Señora",
            "Dear",
            "my name is",
            "Name:",
        ],
        ["W W", "W W", "W A. W", "W W-W"],
    ),
}

# Templates for non-PII filler text: mostly words, plus non-identifying numbers.
_WORD_TEMPLATES = [
    *["w"] * 12,
    "a",
    "aa",
    "aaa",
    "W",
    "W",
    "W W",
    "A",
    "w. W",
    "W. W",
    "W. W w",
    "w, w",
    "Aa. W",
    "Aaa. Aa",
    "A. W",
]
_NUMBER_TEMPLATES = [
    "9",
    "99",
    "n",
    "9999",
    "99999",
    "9.9",
    "9.9.9",
    "n.9.99",
    "$n.99",
    "99%",
    "9,999,999",
    "99:99",
    "9999-99-99",
    "99/99/9999",
    "99.99.9999",
    "9999-9999",
    "n-n",
    "(9999)",
    "#999",
    "a9",
    "Aa99",
    "{order} 99999999",
    "{ISBN} 999-9-999-99999-9",
    "{version} 9.9.9",
    "{commit} " + "x" * 40,
    "{https://}w.aaa/w/w",
    "{https://}w.w.aa/w?aa=9999",
    "w.aaa",
    "w_w",
    "w-w",
    "W-W",
    "w'a",
    "(w)",
    "AAA",
    "AAAAAAA",
    "A" * 12,
    "A" * 21,
    "AA AA-AA 9.9",
    "AAw",
    "www",
    "wwww",
    "Www",
    "@w",
    "w,w",
    "w.w",
    "-",
    "&",
    "*",
    "9999 9999",
    "n n n",
    "w9",
    "w99",
]
_ENDINGS = [""] * 16 + [".", ".", ",", ",", ":", "!", "?", "!!", "...", "**"]


def _fill_template(template: str, rng: Random) -> str:
    def generate_word() -> str:
        return "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 10)))

    alphabets = {
        "9": digits,
        "a": ascii_lowercase,
        "A": ascii_uppercase,
        "x": digits + "abcdef",
        "X": ascii_uppercase + digits,
        "Z": ascii_letters + digits,
    }
    generators = {
        "w": generate_word,
        "W": lambda: generate_word().title(),
        "n": lambda: str(rng.randrange(256)),
    }

    def expand_placeholder(match: re.Match) -> str:
        if match[1]:
            return match[1]
        return (
            generators[match[0]]()
            if match[0] in generators
            else rng.choice(alphabets[match[0]])
        )

    return re.sub(r"\{(.*?)\}|[9aAxXZnwW]", expand_placeholder, template)


def _generate_filler(rng: Random, max_fragments: int) -> str:
    """Generate non-PII filler text, including cue words with no PII after them as hard negatives."""
    cue = rng.choice(rng.choice(list(CUES.values())).split())
    negatives = [f"{{{cue}}} {suffix}" for suffix in ("w", "aaa", "aa w")] + [
        f"{{{cue.title()}}} w"
    ]
    negatives += [f"{{{cue}}}. {suffix}" for suffix in ("W w", "W. W")] + [
        "w {is} W",
        "aaa {at} {at} w",
    ]
    pools = rng.choices(
        [_WORD_TEMPLATES, _NUMBER_TEMPLATES, negatives],
        [6, 3, 1],
        k=rng.randint(0, max_fragments),
    )
    return " ".join(
        _fill_template(rng.choice(pool), rng) + rng.choice(_ENDINGS) for pool in pools
    )


def generate_labelled_sentences(
    size: int = 4000, seed: int = 42
) -> list[tuple[str, list[Span]]]:
    """Generate ``size`` sentences with spans. Three in four embed one PII value in filler text."""
    rng, sentences = Random(seed), []
    for i in range(size):
        if i % 4 == 3:
            convert_case = rng.choice([str, str, str.upper])
            sentences.append((convert_case(_generate_filler(rng, 20)), []))
            continue
        kind = rng.choice(list(_PII_TEMPLATES))
        prefix, template = map(rng.choice, _PII_TEMPLATES[kind])
        left_context = f"{_generate_filler(rng, 5)} {prefix} "
        value = _fill_template(template, rng)
        text = f"{left_context}{value}{rng.choice(_ENDINGS)} {_generate_filler(rng, 5)}"
        sentences.append(
            (text, [Span(kind, len(left_context), len(left_context) + len(value))])
        )
    return sentences


def build_synthetic_examples(spark: SparkSession) -> DataFrame:
    """Return the output of ``generate_labelled_sentences`` as a DataFrame for ``fit_tagger``."""
    rows = [
        {"text": text, "spans": [span._asdict() for span in spans]}
        for text, spans in generate_labelled_sentences()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))
