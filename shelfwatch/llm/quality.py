"""Quality rules: one projection of built-in expressions measures a text and compares it with a table of limits.

The measures are lengths, symbol counts, stop words, repeated lines and repeated word
windows.  All of them come from arrays inside the row, so judging a document needs no
shuffle and no user function.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.words import WORD

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

# Frequent function words of these languages: English, German, French and Spanish.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "auf das den der des die ein eine für im ist mit nicht und von zu "
    "au avec dans de des du en est et la le les par pas pour que qui sur un une "
    "al como con del el es las lo los no para por se su una y"
).split()


@dataclass(frozen=True)
class Rule:
    """A share, ``measure`` / ``base``, that a kept document holds within ``least`` and ``most``.

    With ``languages``, texts known to be in another language are not held to it.
    """

    name: str
    measure: str
    base: str
    least: float = 0.0
    most: float = float("inf")
    languages: tuple[str, ...] = ()

    def broken(self, lang: Column) -> Column:
        part, whole = F.col(self.measure), F.col(self.base)
        low = part < whole * self.least if self.least > 0 else F.lit(False)
        broken = low | (part > whole * self.most) if self.most != float("inf") else low
        return broken & F.coalesce(_main_tag(lang).isin(*self.languages), F.lit(True)) if self.languages else broken


def _main_tag(lang: Column) -> Column:
    """``en`` for ``en``, ``EN`` and ``en-GB``; null if the language is not known."""
    tag = F.lower(F.regexp_extract(lang, "^[A-Za-z]+", 0))
    return F.when(~tag.isin("", "und"), tag)


def _language(docs: DataFrame) -> Column:
    return F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")


RULES: tuple[Rule, ...] = (
    Rule("word length", "word_chars", "n_words", least=2.0, most=25.0),
    Rule("symbols", "n_symbols", "n_words", most=0.2),
    Rule("exclamations", "n_exclamations", "n_words", most=0.5),
    Rule("stop words", "n_stop_words", "n_words", least=0.03, languages=STOP_WORD_LANGUAGES),
    Rule("repeated lines", "n_dup_lines", "n_lines", most=0.5),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it many times inside ``body``."""
    return F.transform(F.array(value), body)[0]


def _deleted(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _repeated_words(hashes: Column) -> Column:
    """How many words lie in windows of eight words that occur twice or more."""

    def window(start: Column) -> Column:
        return F.xxhash64(*[hashes[start + k] for k in range(WINDOW)])

    def covered(windows: Column) -> Column:
        pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(ordered: Column) -> Column:
            found = F.filter(
                ordered,
                lambda x, k: F.coalesce(F.get(ordered, k - 1)["h"] == x["h"], F.lit(False))
                | F.coalesce(F.get(ordered, k + 1)["h"] == x["h"], F.lit(False)),
            )
            return F.sort_array(F.transform(found, lambda x: x["i"]))

        def union(begin: Column) -> Column:
            steps = F.transform(begin, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(begin, k + 1) - x, F.lit(WINDOW))))
            return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

        return _let(_let(pairs, starts), union)

    windows = F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW), window)
    repeated = _let(windows, lambda v: F.when(F.size(F.array_distinct(v)) < F.size(v), covered(v)).otherwise(0))
    return F.when(F.size(hashes) > WINDOW, repeated).otherwise(0)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures to every row (null text: zeros).  ``docs`` may not have columns of the same names."""
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.regexp_extract_all(body, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(body, "\n", -1), lambda line: F.length(_deleted(line, SPACES)) > 0)
    stops = [form for word in STOP_WORDS for form in dict.fromkeys((word, word.capitalize(), word.upper()))]
    parts = docs.select("*", words.alias("_words"), lines.alias("_lines"))
    return parts.select(
        *docs.columns,
        F.size("_words").cast("long").alias("n_words"),
        F.length(_deleted(body, SPACES)).cast("long").alias("word_chars"),
        (F.length(body) - F.length(_deleted(body, SYMBOLS))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _let(F.transform("_words", lambda w: F.xxhash64(w)), _repeated_words).cast("long").alias("n_repeat_words"),
        (F.length(body) - F.length(_deleted(body, "!"))).cast("long").alias("n_exclamations"),
        F.size(F.filter("_words", lambda w: w.isin(stops))).cast("long").alias("n_stop_words"),
        F.size("_lines").cast("long").alias("n_lines"),
    )


def _base_failed() -> Column:
    """Too short, or mostly made of repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """One row per document with its measures, ``base_failed``, ``broken_rules`` and ``kept``.

    ``base_failed`` holds for texts under 20 words and for those with over 30% of their
    words in repeated windows; such documents are not kept whatever the rules say.  Null
    and empty texts have no words and fail.  Repeated rows are judged one by one; an empty
    table gives an empty result.  Only the measured text, ``doc_id`` and, if there is one,
    ``lang`` are read, so other columns may have any name.
    """
    measured = measure(docs.select("doc_id", F.col(text).alias("_text"), _language(docs).alias("_lang")), "_text")
    broken = F.array_compact(F.array(*[F.when(rule.broken(F.col("_lang")), F.lit(rule.name)) for rule in rules]))
    judged = measured.select("*", _base_failed().alias("base_failed"), broken.alias("broken_rules")).drop("_text", "_lang")
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents that ``judge`` keeps, with their columns unchanged."""
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("_row")
    carried = docs.select(row, F.col("text").alias("_text"), _language(docs).alias("_lang"))
    failed = reduce(Column.__or__, [rule.broken(F.col("_lang")) for rule in rules], _base_failed())
    return measure(carried, "_text").where(~failed).select("_row.*")
