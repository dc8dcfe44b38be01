"""Quality rules: a table of thresholds compiled into Spark column expressions.

``RULES`` names a measure and the range it must lie in. ``judged`` turns the table into one
projection over the measures, so a rule is added or changed without touching code, and
everything runs in Spark's own expressions.

Words are separated by ASCII white space. Defined results: NULL and texts without words have
0 for every count and fail the base rule. Ratios over nothing are 0.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.sources.tables import read_table


class Rule(NamedTuple):
    """``measure`` must be at least ``least`` and at most ``most``."""

    measure: str
    least: float
    most: float


RULES = (
    Rule("mean_word_chars", 2, 15),
    Rule("symbols_per_word", 0, 0.1),
    Rule("lone_symbol_share", 0, 0.1),
    Rule("capital_word_share", 0, 0.3),
    Rule("stop_word_share", 0.01, 1),
    Rule("duplicate_line_share", 0, 0.5),
)

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from has in is it of on or that the this to was were with "
    "das dem den der des die ein eine im ist mit nicht sich und von zu auf für "
    "au aux avec ce dans de des du en est et la le les par pas pour que qui sur un une "
    "al con del el es las los no para por se su una y"
).split()

_SPACE = " \t\n\u000b\f\r"
_SYMBOLS = "[#*$%&|<>]"
_STOP_FORMS = [form for w in STOP_WORDS for form in (w, w.capitalize())]
REPEAT_WORDS = 8


def with_measures(documents: DataFrame) -> DataFrame:
    """Add the counts and ratios that rules refer to, from ``text``.

    Arrays that several measures use are columns of their own, so each is built once."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.withColumn("_text", F.btrim(text, F.lit(_SPACE)))
    words = F.when(F.col("_text") == "", F.array().cast("array<string>")).otherwise(F.split("_text", "[ \\t-\\r]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != "")
    rows = _with_repeats(rows.withColumns({"_words": words, "_lines": lines}))
    rows = rows.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count("_text", F.lit(_SYMBOLS)).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        }
    )
    capitals = F.regexp_count("_text", F.lit(r"\p{Lu}{2,}"))
    per_word = lambda c: F.when(F.col("n_words") > 0, c / F.col("n_words")).otherwise(0.0)
    rows = rows.withColumns(
        {
            "mean_word_chars": per_word(F.col("word_chars")),
            "symbols_per_word": per_word(F.col("n_symbols")),
            "lone_symbol_share": per_word(F.regexp_count("_text", F.lit(r"(?<!\S)[|*#-](?!\S)"))),
            "capital_word_share": per_word(capitals),
            "stop_word_share": per_word(F.size(F.filter("_words", lambda w: w.isin(_STOP_FORMS)))),
            "duplicate_line_share": F.when(F.size("_lines") > 0, F.col("n_dup_lines") / F.size("_lines")).otherwise(0.0),
        }
    )
    return rows.drop("_text", "_words", "_lines")


def _with_repeats(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in windows of eight that occur more than once in a text."""
    # Hashes of eight consecutive words come from doubling: words, pairs, pairs of pairs.
    rows = rows.withColumn("_hash", F.transform("_words", lambda w: F.xxhash64(w)))
    for step in (1, 2, 4):
        count = F.greatest(F.size("_hash") - step, F.lit(0))
        first, second = F.slice("_hash", F.lit(1), count), F.slice("_hash", F.lit(step + 1), count)
        rows = rows.withColumn("_hash", F.zip_with(first, second, lambda a, b: F.xxhash64(a, b)))
    # Only texts with a repeated window go on: their windows sorted by hash, so that equal
    # ones are neighbours, then the places of those, then the words they cover.
    placed = F.sort_array(F.transform("_hash", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("_placed", F.when(F.size(F.array_distinct("_hash")) < F.size("_hash"), placed))
    rest = F.size("_placed") - 1
    equal = F.zip_with(
        F.slice("_placed", F.lit(1), rest),
        F.slice("_placed", F.lit(2), rest),
        lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i)),
    )
    starts = F.sort_array(F.array_distinct(F.flatten(F.filter(equal, lambda pair: pair.isNotNull()))))
    rows = rows.withColumn("_starts", F.when(F.col("_placed").isNotNull(), starts))
    gaps = F.zip_with(
        "_starts",
        F.slice("_starts", F.lit(2), F.size("_starts")),
        lambda a, b: F.least(F.lit(REPEAT_WORDS), F.coalesce(b - a, F.lit(REPEAT_WORDS))),
    )
    covered = F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)
    counted = F.when(F.col("_starts").isNotNull(), covered).otherwise(0).cast("long")
    return rows.withColumn("n_repeat_words", counted).drop("_hash", "_placed", "_starts")


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """True where every rule of the table holds."""
    kept = F.lit(True)
    for rule in rules:
        kept = kept & F.col(rule.measure).between(rule.least, rule.most)
    return kept


def judged(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add the measures, ``base_failed`` (under 20 words, or over 30 % of them in repeated
    windows) and ``kept`` to ``documents``."""
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = with_measures(documents).withColumn("base_failed", base_failed)
    return rows.withColumn("kept", ~F.col("base_failed") & verdict(rules))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    shares = [rule.measure for rule in RULES]
    return judged(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", *names, *shares)
