"""Tests for template-based benchmark decontamination, using synthetic questions."""

import re

import pytest

from demandcast.llm import queries
from demandcast.llm.decontamination import (
    MatchSettings,
    canonicalise,
    flag_contamination,
)
from tests.llm.corpus import (
    BENCHMARK,
    LEAKS,
    TEXTS,
    by_id,
    documents,
    make_prose,
    table,
)

QUESTION_TEMPLATE = (
    "{0} has {2} kg of flour and gives {3} kg to {1} for the fair. If {1} bakes {4} loaves from it,"
    " how much is left for {0} after {5} days?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Tom", "Mary", 12, 5, 3, 2)
SHORT_QUESTION = "What is the tallest tree in Peru called there?"
BENCHMARK_ITEMS = [
    (7, ORIGINAL_QUESTION),
    (8, SHORT_QUESTION),
    (9, "Who wrote it?"),
    (10, None),
    (11, "1 2 3 4 5 " * 9),
]


def test_numbers_names_and_units_become_typed_slots(spark):
    docs_df = documents(spark, ["Ann ran 3.5 Miles; she paid $twenty."])
    (row,) = canonicalise(docs_df, "doc_id").collect()
    assert row.template == "<name> ran <number> <unit> <pronoun> paid <number>".split()
    assert row.words == "ann ran 3.5 miles she paid twenty".split()


@pytest.mark.parametrize("block_windows", [20, 1000])
def test_flags_matches_with_consistent_slot_values(spark, block_windows):
    variant = QUESTION_TEMPLATE.format("Ines", "Kofi", 40, 7.5, "six", 9)
    cases = {
        f"{make_prose(1)} {ORIGINAL_QUESTION} {make_prose(2)}": ("verbatim", [7]),
        ORIGINAL_QUESTION.upper().replace(" ", " \n "): ("verbatim", [7]),
        " ".join(ORIGINAL_QUESTION.split()[4:17]): ("verbatim", [7]),
        f"{SHORT_QUESTION} {ORIGINAL_QUESTION}": ("verbatim", [7, 8]),
        f"{make_prose(3, 30_000)} {variant}": ("reparameterised", [7]),
        variant.replace("kg", "pounds"): ("reparameterised", [7]),
        SHORT_QUESTION.replace("Peru", "Chad"): ("reparameterised", [8]),
        " ".join(ORIGINAL_QUESTION.split()[4:16]): (None, []),
        variant.replace("for Ines", "for Zoe"): (None, []),
        variant.replace("Kofi", "Ines"): (None, []),
        variant.replace("kg", "pounds", 1): (None, []),
        QUESTION_TEMPLATE.format(1, 2, "Ann", "Bo", "Cy", "Di"): (None, []),
        "Who wrote it?": (None, []),
        "9 8 7 6 5 " * 9: (None, []),
    }
    benchmark_df = table(spark, "benchmark", BENCHMARK_ITEMS * 2)
    settings = MatchSettings(block_windows=block_windows)
    results = by_id(flag_contamination(documents(spark, cases), benchmark_df, settings))
    for doc_id, (kind, item_ids) in enumerate(cases.values()):
        row = results[doc_id]
        assert (row.contaminated, row.match_kind, row.item_ids) == (
            bool(kind),
            kind,
            item_ids,
        )


def test_shared_window_reports_all_matching_item_ids(spark):
    prefix = (
        "read the passage below with great care and then pick the best of these answers"
    )
    benchmark_df = table(
        spark, "benchmark", [(i, f"{prefix} {make_prose(i, 9)}") for i in range(300)]
    )
    (row,) = flag_contamination(documents(spark, [prefix]), benchmark_df).collect()
    assert (row.item_ids, row.n_windows) == (list(range(300)), 3)


@pytest.mark.parametrize("block_windows", [20, 1000])
def test_overlapping_items_are_fully_matched(spark, block_windows):
    variant = QUESTION_TEMPLATE.format("Ana", "Ben", 30, 8, 4, 6)
    prefix = " ".join(ORIGINAL_QUESTION.split()[:15])
    items = [(0, prefix), (1, ORIGINAL_QUESTION), (2, ORIGINAL_QUESTION), (57, variant)]
    docs_df = documents(
        spark,
        [ORIGINAL_QUESTION, QUESTION_TEMPLATE.format("Ines", "Kofi", 40, 7, 6, 9)],
    )
    settings = MatchSettings(block_windows=block_windows)
    results = flag_contamination(
        docs_df, table(spark, "benchmark", items), settings
    ).collect()
    expected = ([0, 1, 2, 57], len(ORIGINAL_QUESTION.split()) - 12)
    assert [(row.item_ids, row.n_windows) for row in results] == [expected] * 2


def test_slot_heavy_items_match_on_full_template(spark):
    mean_question = "What is the mean of 12, 15, 7, 22, 31, 9, 14, 18, 40?"
    mean_variant = "What is the mean of 3, 5, 8, 13, 21, 34, 55, 89, 144?"
    numbers, other_numbers = (
        " ".join(map(str, range(start, start + 15))) for start in (1, 50)
    )
    items = [
        mean_question,
        f"{numbers} comes before what?",
        "Add 4, 9, 4, 17, 2 and 30.",
        other_numbers,
    ]
    cases = {
        mean_question: ("verbatim", [0], 2),
        f"{make_prose(1)} {mean_variant} {make_prose(2)}": ("reparameterised", [0], 2),
        f"{'7 ' * 15} comes before what?": ("reparameterised", [1], 6),
        "Add 6, 1, 6, 12, 8 and 75.": ("reparameterised", [2], 1),
        other_numbers: ("verbatim", [3], 3),
        mean_variant.replace(", 144", ""): (None, [], 0),
        mean_variant.replace("144", "roughly"): (None, [], 0),
        mean_variant.replace("mean", "sum"): (None, [], 0),
        f"{'7 ' * 14} comes before what?": (None, [], 0),
        "Add 6, 1, 5, 12, 8 and 75.": (None, [], 0),
        "9 8 7 6 5 " * 9: (None, [], 0),
    }
    benchmark_df = table(spark, "benchmark", enumerate(items))
    results = by_id(flag_contamination(documents(spark, cases), benchmark_df))
    for doc_id, expected in enumerate(cases.values()):
        row = results[doc_id]
        assert (row.match_kind, row.item_ids, row.n_windows) == expected


def test_query_matches_brute_force_ngram_search(spark, corpus_tables):
    def extract_ngrams(text):
        words = re.findall(r"\w+", (text or "").lower())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    item_ngrams = [extract_ngrams(item) for item in BENCHMARK]
    results = by_id(queries.benchmark_contamination(spark, corpus_tables))
    for doc_id, doc_ngrams in enumerate(map(extract_ngrams, TEXTS)):
        assert results[doc_id].item_ids == [
            i for i, ngrams in enumerate(item_ngrams) if ngrams & doc_ngrams
        ]
    assert [
        doc_id for doc_id in sorted(results) if results[doc_id].contaminated
    ] == list(LEAKS)
