"""Line-first text cleaning: drop bad lines, then reject texts that lose too much.

Every line is judged by three rules, each of which removes it:

* punctuation: the line does not end like a sentence and has too few sentence
  marks for its length, about one per ``words_per_mark`` words (word lists,
  symbol noise). Sentences run over line ends, so a line is judged with the
  ``near_lines`` lines before and after it in its paragraph. Short lines, such
  as headings and list items, pass unless they are several groups of symbols;
* navigation: two or more menu separators, one for every few words;
* boilerplate: a short license, copyright, cookie or sign-up notice.

A text is rejected when it has too few words, when too many of its words lie in
repeated eight-word windows, or when the failed lines hold more than
``max_lost`` of its words. Everything is one expression per row: no shuffle, no
Python. Words are runs of characters other than ASCII white space.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
SENTENCE_MARK = "[.!?;:,…。！？，]"
SENTENCE_END = "[.!?:…。！？][\"'”’»)\\]]*[\\x20\\x09-\\x0D]*$"
SEPARATOR = "[|•·»›→]"
BOILERPLATE = (
    r"(?i)\b(all rights reserved|licensed under|license, version|general public license|"
    r"terms of (use|service)|privacy policy|(use|uses|accept) (of )?cookies|enable javascript|"
    r"sign up for|subscribe to our|skip to content|click here)\b")


@dataclass(frozen=True)
class LineRules:
    """Thresholds of the line rules and of the verdict on the whole text."""
    min_words: int = 20
    max_repeated_percent: int = 30
    words_per_mark: int = 25
    short_words: int = 10
    near_lines: int = 3
    words_per_separator: int = 6
    notice_words: int = 40
    max_lost: float = 0.5


def _bind(value: Column, use) -> Column:
    """use(value) with the value computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE, -1), "")


def n_words_of(text: Column) -> Column:
    return F.size(words_of(text))


def _has_word(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")


def _measured_line(line: Column) -> Column:
    """A line with its words, its sentence marks and whether it ends like a sentence."""
    return F.struct(line.alias("line"), n_words_of(line).alias("n"),
                    F.regexp_count(line, F.lit(SENTENCE_MARK + r"+([\x20\x09-\x0D]|$)")).alias("marks"),
                    line.rlike(SENTENCE_END).alias("ends"))


def _near(lines: Column, i: Column, step: int, rules: LineRules) -> tuple[Column, Column]:
    """Words and marks of the lines next to line i on one side, up to a blank line."""
    words = marks = F.lit(0)
    for k in range(rules.near_lines, 0, -1):
        x = F.get(lines, i + k * step)
        words, marks = (F.when(x["n"] > 0, x[c] + more).otherwise(0) for c, more in (("n", words), ("marks", marks)))
    return words, marks


def _unpunctuated(lines: Column, x: Column, i: Column, rules: LineRules) -> Column:
    (words_before, marks_before), (words_after, marks_after) = (_near(lines, i, step, rules) for step in (-1, 1))
    # A sentence may begin in the line before or go on in the next: its mark there counts here too.
    shared = ((marks_before > 0) & ~F.get(lines, i - 1)["ends"]) | (
        (marks_after > 0) & F.get(lines, i + 1)["line"].rlike(r"^[\x20\x09-\x0D]*\p{Ll}"))
    too_long = (x["marks"] + 1 + F.coalesce(shared, F.lit(False)).cast("int")) * rules.words_per_mark < x["n"]
    no_marks = ((x["marks"] + marks_before + marks_after == 0)
                & (x["n"] + words_before + words_after > rules.words_per_mark))
    noise = (x["n"] > 1) & ~x["line"].rlike(r"[\p{L}\p{N}]")
    return ~x["ends"] & (x["marks"] * rules.words_per_mark < x["n"]) & (
        noise | ((x["n"] > rules.short_words) & (too_long | no_marks)))


def passing_lines(lines: Column, rules: LineRules) -> Column:
    """The lines that no rule removes. Lines without words always pass."""
    def passes(measured, x, i):
        separators = F.regexp_count(x["line"], F.lit(SEPARATOR))
        menu = (separators >= 2) & (separators * rules.words_per_separator >= x["n"])
        notice = (x["n"] <= rules.notice_words) & x["line"].rlike(BOILERPLATE)
        return (x["n"] == 0) | ~(menu | notice | _unpunctuated(measured, x, i, rules))
    return _bind(F.transform(lines, _measured_line), lambda measured: F.transform(
        F.filter(measured, lambda x, i: passes(measured, x, i)), lambda x: x["line"]))


def _repeated_words(words: Column, size: int = 8) -> Column:
    """Words lying in a window of ``size`` words that the text holds at least twice."""
    def windows(h):
        return F.when(F.size(h) >= size, F.transform(
            F.sequence(F.lit(0), F.size(h) - size),
            lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(size)]))
        ).otherwise(F.array().cast("array<bigint>"))

    def covered(at):
        steps = F.transform(at, lambda p, k: F.least(F.lit(size), F.coalesce(F.get(at, k + 1) - p, F.lit(size))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def repeated(ordered):
        twice = F.filter(ordered, lambda x, k: x["h"].eqNullSafe(F.get(ordered, k - 1)["h"])
                         | x["h"].eqNullSafe(F.get(ordered, k + 1)["h"]))
        return _bind(F.sort_array(F.transform(twice, lambda x: x["at"])), covered)

    def count(w):
        placed = F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("at")))
        return F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(
            _bind(F.sort_array(placed), repeated))

    return _bind(_bind(F.transform(words, lambda w: F.xxhash64(w)), windows), count)


def judge_text(text: Column, rules: LineRules = LineRules()) -> Column:
    """Struct of a text's measures, its cleaned form and the verdict."""
    def lines_result(lines, kept, n_words, n_repeat):
        worded = F.filter(lines, _has_word)
        clean = F.array_join(kept, "\n")
        failed = ((n_words < rules.min_words)
                  | (F.lit(100).cast("bigint") * n_repeat > rules.max_repeated_percent * n_words))
        lost = n_words - n_words_of(clean)
        return F.struct(
            n_words.cast("bigint").alias("n_words"),
            (F.size(worded) - F.size(F.array_distinct(worded))).cast("bigint").alias("n_dup_lines"),
            n_repeat.cast("bigint").alias("n_repeat_words"),
            failed.alias("base_failed"), clean.alias("clean_text"),
            (~failed & (lost <= rules.max_lost * n_words)).alias("kept"))

    measured = _bind(words_of(text), lambda w: F.struct(
        F.size(w).alias("n"), _repeated_words(w).alias("repeat")))
    return _bind(measured, lambda m: _bind(F.split(text, "\n", -1), lambda lines: _bind(
        passing_lines(lines, rules),
        lambda kept: lines_result(lines, kept, m["n"], m["repeat"]))))


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Judge every row of ``docs`` (any columns, one of them ``text``).

    Returns ``doc``, the unchanged input row as a struct, beside ``word_chars``,
    ``n_symbols``, ``n_words``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``clean_text`` and ``kept``. A NULL text counts as empty and
    is rejected for having no words; repeated rows are judged alike; an empty
    table gives an empty result; input columns of any name stay inside ``doc``.
    """
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    bare = F.regexp_replace(text, SPACE, "")
    measures = ["n_words", "n_dup_lines", "n_repeat_words", "base_failed", "clean_text", "kept"]
    return (docs.select(F.struct("*").alias("doc"))
            .select("doc", F.length(bare).cast("bigint").alias("word_chars"),
                    F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
                    F.explode(F.array(judge_text(text, rules))).alias("found"))
            .select("doc", "word_chars", "n_symbols", *[f"found.{m}" for m in measures]))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every stored document."""
    return clean_lines(read_table(spark, folder, "documents")).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", F.length("clean_text").cast("bigint").alias("clean_chars"))
