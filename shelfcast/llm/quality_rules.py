"""Rule-based quality filter, compiled from a threshold table into one projection.

Every metric is a column expression over the text, so the whole filter is one
scan and one projection without a shuffle or a user function.  A word is a run
of characters other than space, tab, line feed, vertical tab, form feed and
carriage return.

Defined cases: a null or empty text has no words, fails the length rule and is
not kept; a repeated row is judged like its first; other columns of the input
are carried along unchanged under their names; stop words are not asked for in
a language without a list, and a text of unknown language is held to all rules.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
#: Consecutive words that make up one repetition window.
WINDOW = 3
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Languages whose function words are listed, by code.
LISTED = ("en", "fr", "de", "es")
#: The most frequent function words of these languages.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "that", "is", "with", "for", "be", "on", "are", "this",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "en", "dans", "que", "est", "pour",
    "der", "die", "das", "und", "zu", "den", "von", "mit", "ist", "nicht", "ein", "eine", "sich",
    "el", "los", "las", "y", "no", "por", "con", "una", "se", "del", "al", "lo", "su",
)


@dataclass(frozen=True)
class Rule:
    """Bounds on one metric; a text passes when ``low <= metric <= high``."""

    metric: str
    low: float | None = None
    high: float | None = None


#: Applied on top of the length and repetition floor.  A text of running prose
#: in any of the four languages lies well inside every bound.
RULES = (
    Rule("mean_word_chars", 2.0, 15.0),
    Rule("symbol_ratio", high=0.10),
    Rule("stop_word_ratio", low=0.04),
    Rule("dup_line_ratio", high=0.50),
)


def _per(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


#: Ratios by name, from a struct of counts.
METRICS: Mapping[str, Callable[[Column], Column]] = {
    "mean_word_chars": lambda n: _per(n["word_chars"], n["n_words"]),
    "symbol_ratio": lambda n: _per(n["n_symbols"], n["n_words"]),
    "stop_word_ratio": lambda n: _per(n["n_stop_words"], n["n_words"]),
    "dup_line_ratio": lambda n: _per(n["n_dup_lines"], n["n_lines"]),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, wherever the optimiser moves the expression."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(codes: Column) -> Column:
    """Words, given by hash, inside any window that occurs at least twice.

    The windows are sorted with their places, so the cost is n log n however
    repetitive the text is.
    """
    windows = F.sort_array(F.transform(
        F.slice(codes, 1, F.greatest(F.size(codes) - (WINDOW - 1), F.lit(0))),
        lambda code, i: F.struct(
            F.xxhash64(code, *[F.get(codes, i + step) for step in range(1, WINDOW)]).alias("code"), i.alias("at"))))
    starts = lambda found: F.sort_array(F.transform(
        F.filter(found, lambda w, i: F.get(found, i - 1)["code"].eqNullSafe(w["code"])
                 | F.get(found, i + 1)["code"].eqNullSafe(w["code"])),
        lambda w: w["at"]))
    steps = lambda at: F.transform(at, lambda here, i: F.least(F.coalesce(F.get(at, i + 1) - here, F.lit(WINDOW)), F.lit(WINDOW)))
    return _let(windows, lambda found: _let(starts(found), lambda at: F.aggregate(
        steps(at), F.lit(0).cast("long"), lambda total, words: total + words)))


def counts(text: Column) -> Column:
    """A struct of the counts that the rules are stated in, all as long."""
    body = F.coalesce(text, F.lit(""))
    n_symbols = F.when(body.rlike(f"[{SYMBOLS}]"), F.length(F.regexp_replace(body, f"[^{SYMBOLS}]+", ""))).otherwise(0)
    of_words = lambda words, lines: {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": n_symbols,
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))),
        "n_repeat_words": _let(F.transform(words, lambda w: F.xxhash64(w)), _repeat_words),
    }
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD))
    return _let(F.array_remove(F.split(body, BLANKS), ""), lambda words: _let(lines, lambda kept: F.struct(
        *[value.cast("long").alias(name) for name, value in of_words(words, kept).items()])))


def base_failed(n: Column) -> Column:
    """Whether a text with these counts is too short or repeats itself too much."""
    return (n["n_words"] < MIN_WORDS) | (100 * n["n_repeat_words"] > MAX_REPEATED_PERCENT * n["n_words"])


def has_list(docs: DataFrame, lang: str) -> Column:
    """Whether the stop words of a document's language are listed; true where the language is unknown."""
    if lang not in docs.columns:
        return F.lit(True)
    return F.coalesce(F.lower(F.col(f"`{lang}`")).rlike(f"^({'|'.join(LISTED)})([-_]|$)"), F.lit(True))


def compile_rules(n: Column, rules: tuple[Rule, ...] = RULES, listed: Column | bool = True) -> Column:
    """One boolean expression over a struct of counts that is true when every rule of the table holds.

    Where ``listed`` is false, the rule on stop words always holds.
    """
    passed = F.lit(True)
    for rule in rules:
        value = METRICS[rule.metric](n)
        if rule.metric == "stop_word_ratio":
            value = F.when(F.lit(listed), value).otherwise(F.lit(rule.low if rule.low is not None else rule.high))
        if rule.low is not None:
            passed = passed & (value >= F.lit(rule.low))
        if rule.high is not None:
            passed = passed & (value <= F.lit(rule.high))
    return passed


def judge(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, lang: str = "lang") -> DataFrame:
    """The input as struct ``row`` with its counts, ``base_failed`` and ``kept``."""
    counted = docs.select(F.struct("*").alias("row"), counts(F.col(f"`{text}`")).alias("n"), has_list(docs, lang).alias("listed"))
    n = F.col("n")
    return counted.select("row", "n.*", base_failed(n).alias("base_failed"), (~base_failed(n) & compile_rules(n, rules, F.col("listed"))).alias("kept"))


def keep_good(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, lang: str = "lang") -> DataFrame:
    """The rows whose text passes, with the input's own columns."""
    return docs.filter(_let(counts(F.col(f"`{text}`")), lambda n: ~base_failed(n) & compile_rules(n, rules, has_list(docs, lang))))
