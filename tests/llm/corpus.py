"""A small test corpus with known ground truth. All languages, insults and PII are synthetic."""

from itertools import product
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}

SYLLABLES = {
    "north": "ka ri to mu se ne lo pi".split(),
    "south": "añ ez bo ll ció da ue gu".split(),
    "east": "жи ва ко ны ле ду ра ст".split(),
}
INSULTS = ["grubwort", "snarfling", "blighterish"]


def _build_vocabulary(syllables):
    words = [
        "".join(parts)
        for n_syllables in (1, 2, 3)
        for parts in product(syllables, repeat=n_syllables)
    ]
    return words, [1 / (rank + 3) for rank in range(len(words))]


_VOCABULARIES = {
    language: _build_vocabulary(syllables) for language, syllables in SYLLABLES.items()
}


def make_prose(seed, n_words=120, language="north"):
    """Generate ``n_words`` words in nine-word sentences, with three sentences per line."""
    words = Random(seed).choices(*_VOCABULARIES[language], k=n_words)
    sentences = (
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    )
    return "".join(
        sentence + "  \n"[i % 3] for i, sentence in enumerate(sentences)
    ).strip()


def make_low_quality_text(seed, language="north"):
    """Generate prose corrupted in one of four ways, selected by ``seed``."""
    words = make_prose(seed, language=language).split()
    return [
        " ".join(f"{word}$$$" for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(f"{word.upper()}!!" for word in words[:20] * 5),
        " ".join(word for word in words[:8] for _ in range(15)),
    ][seed // 7 % 4]


# Null, empty, blank, unusual and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "two Words",
    "12345 -- 6.7",
    "İSTANBUL Straße ΟΔΟΣ \N{KELVIN SIGN} e\N{COMBINING ACUTE ACCENT} \N{COMBINING TILDE}a",
    "no\N{NO-BREAK SPACE}break\x85next\x1cfile\N{LINE SEPARATOR}line \0 nul",
    "\N{HOT PEPPER} 字字字 <|endoftext|> <|EndOfText|> it's",
    "same line\nsame line\n\n\nsame line \nsame line",
    "a b c d e f a b c d e f g a b c d e",
    "z" * 50_000,
    make_prose(6000, 30_000),
]

BENCHMARK = [make_prose(7000 + item_id, 18 + 9 * item_id) for item_id in range(4)]
EMAIL = "made.up@example.org"


def _make_documents():
    languages, records = list(SYLLABLES), []
    for doc_id in range(420):
        language = languages[doc_id % 3]
        is_low_quality = doc_id % 7 == 6
        is_toxic = doc_id % 5 == 0
        text = (
            make_low_quality_text(doc_id, language)
            if is_low_quality
            else make_prose(doc_id, 60 + doc_id, language)
        )
        if is_toxic:
            text += (
                f" {INSULTS[doc_id % 4 % 3]} {make_prose(doc_id + 999, 9, language)}"
            )
        records.append((text, language, int(not is_low_quality), int(is_toxic)))
    original = make_prose(2000, 3000)
    injected_texts = [original, original, original.upper(), f"{original} ka"]
    injected_texts += [
        f"{make_prose(3000 + i)} {item} {make_prose(4000 + i)}"
        for i, item in enumerate(BENCHMARK)
    ]
    injected_texts += [f"{make_prose(5000)} {EMAIL} {make_prose(5001)}"]
    records += [(text, "north", None, None) for text in injected_texts]
    records += [
        (text, None, None, None)
        for text in ["φθξ ψωπ λδγβ " * 40, *EDGE_CASE_TEXTS[:-1]]
    ]
    return [*records, (EDGE_CASE_TEXTS[-1], None, 1, None)]


_RECORDS = _make_documents()
TEXTS = [text for text, *_ in _RECORDS]
COPIES = range(420, 424)
LEAKS = range(424, 428)
PRIVATE = 428
FOREIGN = 429

TABLES = {
    "documents": [
        (doc_id, text, lang, f"site {max(doc_id % 9 - 3, 0)}", text and len(text) or 0)
        for doc_id, (text, lang, *_) in enumerate(_RECORDS)
    ],
    "labels": [(doc_id, *record[2:]) for doc_id, record in enumerate(_RECORDS)],
    "benchmark": list(enumerate(BENCHMARK)),
}


def _to_arrow_table(name, records):
    schema = SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], schema
    )


def write_tables(folder, **records_by_table):
    """Write all three tables to ``folder`` as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, records_by_table.get(name, [])),
            Path(folder, f"{name}.parquet"),
        )
    return str(folder)


def table(spark, name, records):
    """Create a DataFrame with the named table's schema; missing trailing columns are null."""
    return spark.createDataFrame(_to_arrow_table(name, records))


def documents(spark, texts):
    return table(spark, "documents", enumerate(texts))


def by_id(df):
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
