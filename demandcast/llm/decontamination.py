"""Detect benchmark contamination in a corpus, including copies with changed numbers, names or units.

A text's *template* replaces those values with typed placeholders, called slots. Sliding windows of
each document's template are hash-joined with the benchmark's. A matched passage counts if the
document fills its slots consistently. Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.cluster import materialize
from demandcast.llm.tables import write_and_reload
from demandcast.llm.text import (
    evaluate_once,
    extract_matches,
    text_or_empty,
    window_starts,
)

# A token is a number, a word, or one character of a script that is written without spaces.
_CJK_RANGES = r"\x{3040}-\x{30ff}\x{4e00}-\x{9fff}"
_TOKEN_PATTERN = (
    rf"[\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]]++|[0-9]++(?:[.,:/][0-9]++)*+|[{_CJK_RANGES}]"
)

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
PRONOUN = "<pronoun>"

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half twice thrice
""".split()

# Units of length, mass, volume, time and money. Those in the first list also take a plural s.
_UNIT_NOUNS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre
    milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre cup pint gallon
    second minute hour day week month year cent dollar euro rupee degree
""".split()
_UNIT_SYMBOLS = """
    mm cm m km inch inches foot feet ft mi mg g kg oz lb lbs ml l gal sec min h hr mph kph
    usd eur gbp yen percent celsius fahrenheit
""".split()
UNIT_WORDS = [*_UNIT_NOUNS, *(f"{noun}s" for noun in _UNIT_NOUNS), *_UNIT_SYMBOLS]

# Pronouns that may change when a name is substituted.
PRONOUN_WORDS = "he she him her his hers himself herself".split()


@dataclass(frozen=True)
class MatchSettings:
    """Window and block sizes for matching documents against benchmark items.

    Items match on any ``window`` consecutive tokens, and shorter items on any ``short_window``.
    Items below that are too short to indicate copying and never match. Benchmark windows are
    broadcast in blocks of about ``block_windows``, with one corpus scan per block, so the corpus
    windows are never shuffled.
    """

    window: int = 13
    short_window: int = 8
    block_windows: int = 1_000_000

    def __post_init__(self) -> None:
        if not (0 < self.short_window <= self.window and self.block_windows > 0):
            raise ValueError("sizes must be above 0, and short_window at most window")


def _placeholder(token: Column, word: Column) -> Column:
    return (
        F.when(
            F.ascii(word).between(ord("0"), ord("9")) | word.isin(NUMBER_WORDS), NUMBER
        )
        .when(word.isin(UNIT_WORDS), UNIT)
        .when(word.isin(PRONOUN_WORDS), PRONOUN)
        .when(token != word, NAME)
        .otherwise(word)
    )


def canonicalise(texts: DataFrame, id_col: str) -> DataFrame:
    """Return (id, words, template): each text's lowercased tokens, without and with placeholders.

    Any remaining word that contains a capital is treated as a name, even at the start of a
    sentence. The rule ignores context, so a passage has the same template wherever it appears.
    """
    text = F.replace(text_or_empty(), F.lit("ß"), F.lit("ss"))
    return (
        texts.select(id_col, extract_matches(text, _TOKEN_PATTERN).alias("tokens"))
        .withColumn("words", F.transform("tokens", lambda token: F.lower(token)))
        .select(
            id_col,
            "words",
            F.zip_with("tokens", "words", _placeholder).alias("template"),
        )
    )


def _build_token_views(texts: DataFrame, id_col: str) -> DataFrame:
    """Return two rows per text: its template, and a ``verbatim`` view to catch recased copies."""
    views_expr = """inline(array(
        struct(false AS verbatim, template AS tokens),
        struct(true AS verbatim, words AS tokens)))"""
    return canonicalise(texts, id_col).selectExpr(id_col, "words", views_expr)


def _window_key(start: Column, width: int) -> Column:
    return F.xxhash64(
        "verbatim", *(F.get("tokens", start + offset) for offset in range(width))
    )


def _slot_constraints(
    start: Column, width: int | Column, repeat_positions: Column
) -> Column:
    """Build a window's constraints: whether the words at offsets a and b must be the ``same``.

    A value that repeats anywhere in the item must also repeat in the document, and two distinct
    names must remain distinct.
    """
    tokens, words = F.col("tokens"), F.col("words")
    positions = F.sequence(start, start + width - 1)
    name_positions = F.filter(positions, lambda pos: tokens[pos] == NAME)

    def build_rule(a: Column, b: Column, same: bool) -> Column:
        return F.struct(
            (a - start).alias("a"), (b - start).alias("b"), F.lit(same).alias("same")
        )

    def build_inequality_rules(a: Column) -> Column:
        other_name_positions = F.filter(
            name_positions, lambda b: (b < a) & (words[b] != words[a])
        )
        return F.transform(other_name_positions, lambda b: build_rule(a, b, False))

    repeated = F.filter(positions, lambda pos: repeat_positions[pos] != pos)
    equality_rules = F.transform(
        repeated, lambda pos: build_rule(pos, repeat_positions[pos], True)
    )
    return F.concat(
        equality_rules, F.flatten(F.transform(name_positions, build_inequality_rules))
    )


def _same_value_positions() -> Column:
    """Map each token to the position of another slot with the same value, or else to its own."""
    tokens = F.col("tokens")
    slot_values = F.zip_with(
        tokens,
        "words",
        lambda t, word: F.when(t.isin(NUMBER, NAME, UNIT), F.concat(t, word)),
    )

    def find_repeats(values: Column, reversed_values: Column) -> Column:
        def find_repeat(value: Column, pos: Column) -> Column:
            first = F.array_position(values, value) - 1
            last = F.size(values) - F.array_position(reversed_values, value)
            return (
                F.when(value.isNull(), pos)
                .when(first < pos, first)
                .otherwise(last)
                .cast("int")
            )

        return F.transform(values, find_repeat)

    return evaluate_once(
        slot_values,
        lambda arr: evaluate_once(F.reverse(arr), lambda rev: find_repeats(arr, rev)),
    )


def _benchmark_windows(benchmark: DataFrame, settings: MatchSettings) -> DataFrame:
    """Build the lookup table of benchmark windows.

    Returns (window_id, key, width, rules, lead, whole, item_id, item_start, n_windows) per item
    window. A window shared by many items, such as an instruction, has the same ``window_id`` in all.

    A window that is over two thirds slots would match any numeric table, so it does not count on
    its own. An item with only such windows, but at least one literal word, must match on its
    ``whole`` template. One row then represents all ``n_windows``, keyed by the window with the
    fewest slots, which starts ``lead`` tokens into the item. An all-slot item matches only verbatim.
    """
    tokens = F.col("tokens")

    def build_windows(width: int, repeat_positions: Column) -> Column:
        starts = window_starts(tokens, width)

        def count_slots(start: Column) -> Column:
            return F.size(
                F.filter(F.slice(tokens, start + 1, width), lambda t: t.startswith("<"))
            )

        def build_entry(key_start: Column, is_whole: bool) -> Column:
            start, span = (
                (F.lit(0), F.size(tokens)) if is_whole else (key_start, F.lit(width))
            )
            return F.struct(
                _window_key(key_start, width).alias("key"),
                F.lit(width).alias("width"),
                _slot_constraints(start, span, repeat_positions).alias("rules"),
                (key_start - start).alias("lead"),
                F.when(F.lit(is_whole), tokens).alias("whole"),
                start.alias("item_start"),
                (span - width + 1).alias("n_windows"),
            )

        def build_entries(n_slots: Column) -> Column:
            valid_starts = F.filter(
                starts, lambda start: 3 * n_slots[start] <= 2 * width
            )
            best_start = F.array(
                (F.array_position(n_slots, F.array_min(n_slots)) - 1).cast("int")
            )
            per_window = F.transform(
                valid_starts, lambda start: build_entry(start, False)
            )
            whole = F.transform(best_start, lambda start: build_entry(start, True))
            return F.when(F.size(valid_starts) > 0, per_window).when(
                F.array_min(n_slots) < width, whole
            )

        return evaluate_once(F.transform(starts, count_slots), build_entries)

    def build_item_windows(repeat_positions: Column) -> Column:
        long, short = (
            build_windows(width, repeat_positions)
            for width in (settings.window, settings.short_window)
        )
        return F.when(F.size(tokens) >= settings.window, long).otherwise(short)

    return (
        _build_token_views(benchmark, "item_id")
        .select(
            "item_id",
            F.inline(evaluate_once(_same_value_positions(), build_item_windows)),
        )
        .withColumn("window_id", F.xxhash64("key", "width", "rules", "whole"))
        .distinct()
    )


def _match_windows(docs: DataFrame, block: DataFrame, widths: list[int]) -> DataFrame:
    """Return (doc_id, verbatim, start, window_id, broken) per match; ``broken`` if a rule fails."""
    start = F.col("start")
    tokens = F.col("tokens")
    words = F.col("words")
    join_keys = [_window_key(start, width) for width in widths]
    whole = F.col("whole")
    matches_whole = F.when(
        start >= 0, F.slice(tokens, start + 1, F.size(whole)) == whole
    )
    matches = (
        _build_token_views(docs, "doc_id")
        .withColumn("start", F.explode(window_starts(tokens, min(widths))))
        .withColumn(
            "key",
            F.explode(F.array(*join_keys)) if len(join_keys) > 1 else join_keys[0],
        )
        .join(F.broadcast(block), "key")
        .withColumn("start", start - F.col("lead"))
        .filter(whole.isNull() | matches_whole)
        .select("*", F.posexplode_outer("rules").alias("rule_no", "rule"))
    )
    a = start + F.col("rule.a")
    b = start + F.col("rule.b")
    # A rule applies only if the document has a slot of the same type at both positions.
    rule_applies = F.get(tokens, a) == F.get(tokens, b)
    is_violated = rule_applies & (
        (F.get(words, a) == F.get(words, b)) != F.col("rule.same")
    )
    return matches.groupBy("doc_id", "verbatim", "start", "window_id").agg(
        (F.count_if(is_violated) > 0).alias("broken")
    )


def _match_passages(matches: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return (doc_id, item_id, verbatim, n_windows) per matched passage with consistent slots."""
    return (
        matches.join(item_windows, "window_id")
        .groupBy(
            "doc_id", "item_id", "verbatim", F.expr("start - item_start").alias("shift")
        )
        .agg(F.sum("n_windows").alias("n_windows"), F.max("broken").alias("broken"))
        .filter("NOT broken")
        .select("doc_id", "item_id", "verbatim", "n_windows")
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return (doc_id, item_ids, n_windows, match_kind) per document containing a benchmark passage.

    ``benchmark`` has columns (item_id, text). ``match_kind`` is ``verbatim`` if any window is an
    exact copy, ignoring case and punctuation, and otherwise ``reparameterised``. ``n_windows`` is
    the length of the longest passage. On either side, null, empty or too-short texts and empty
    tables produce no matches. Rows with the same ``doc_id``, including null, count as one document.

    A window shared by several items is looked up once, then attributed to each of them.
    """
    item_windows = write_and_reload(
        _benchmark_windows(benchmark, settings), "benchmark-members"
    )
    distinct_windows = item_windows.drop(
        "item_id", "item_start", "n_windows"
    ).distinct()
    windows = write_and_reload(distinct_windows, "benchmark-windows")
    counts_by_width = dict(windows.groupBy("width").count().collect())
    widths = sorted(counts_by_width) or [settings.window]
    n_blocks = max(1, math.ceil(sum(counts_by_width.values()) / settings.block_windows))
    block_no = F.pmod("window_id", F.lit(n_blocks))
    blocks = (windows.filter(block_no == i).drop("width") for i in range(n_blocks))
    block_matches = [
        materialize(_match_windows(docs, block, widths)) for block in blocks
    ]
    match_kind = F.when(F.max("verbatim"), "verbatim").otherwise("reparameterised")
    return (
        _match_passages(reduce(DataFrame.unionByName, block_matches), item_windows)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("n_windows").alias("n_windows"),
            match_kind.alias("match_kind"),
        )
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and ``find_contamination`` details."""
    matches = find_contamination(docs, benchmark, settings).withColumnRenamed(
        "doc_id", "found_id"
    )
    return (
        docs.select("doc_id")
        .join(matches, F.expr("doc_id <=> found_id"), "left")
        .select(
            "doc_id",
            F.col("match_kind").isNotNull().alias("contaminated"),
            F.coalesce("n_windows", F.lit(0)).alias("n_windows"),
            "match_kind",
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop the documents reported by ``find_contamination``, leaving other rows unchanged."""
    matches = find_contamination(docs, benchmark, settings).select(
        F.col("doc_id").alias("found_id")
    )
    return docs.join(
        matches, docs["doc_id"].eqNullSafe(matches["found_id"]), "left_anti"
    )
