"""Quality rules: a table of thresholds over length, symbol, stop-word and
line measures, compiled into one Spark projection without user functions."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeep.llm.common import documents, text_of, without, words_of

# Frequent function words per language code.
STOP_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "with", "this", "was", "on", "be"],
    "de": ["der", "die", "und", "das", "in", "den", "von", "zu", "mit", "ist", "ein", "eine", "für", "nicht", "auf"],
    "fr": ["le", "la", "les", "de", "des", "et", "un", "une", "en", "est", "que", "qui", "dans", "pour", "du"],
    "es": ["el", "la", "los", "las", "de", "que", "y", "en", "un", "una", "por", "con", "para", "se", "del"],
}


@dataclass(frozen=True)
class Threshold:
    """A rule: the measure must lie within [low, high]; None leaves a side open."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


# Measures are ratios of the counts in `measured`; each row is one rule.
THRESHOLDS = [
    Threshold("word_length", "chars_per_word", 2.0, 15.0),
    Threshold("symbols", "symbols_per_word", high=0.25),
    Threshold("stop_words", "stop_word_ratio", low=0.02),
    Threshold("repeated_lines", "dup_line_ratio", high=0.5),
]

MEASURES = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
}


def _windows(words: Column) -> Column:
    """Every 3-word window with its position, sorted so that equal ones meet."""
    n = F.greatest(F.size(words) - 2, F.lit(0))
    return F.sort_array(F.arrays_zip(
        F.slice(words, 1, n).alias("a"), F.slice(words, 2, n).alias("b"), F.slice(words, 3, n).alias("c"),
        F.slice(F.sequence(F.lit(0), F.size(words)), 1, n).alias("at")))


def _repeated_words(windows: Column) -> Column:
    """Words covered by a window that occurs at least twice. Each start covers
    three words, fewer where the repeated window before it reaches into them."""
    neighbours = F.arrays_zip(windows.alias("x"), F.slice(windows, 2, F.greatest(F.size(windows), F.lit(1))).alias("y"))
    equal = F.filter(neighbours, lambda z: (z["x"]["c"] == z["y"]["c"]) & (z["x"]["b"] == z["y"]["b"])
                     & (z["x"]["a"] == z["y"]["a"]))
    starts = F.sort_array(F.array_distinct(F.flatten(F.transform(equal, lambda z: F.array(z["x"]["at"], z["y"]["at"])))))
    covered = F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda acc, at: F.struct(
        (acc["n"] + at + 3 - F.greatest(at, acc["end"])).alias("n"), (at + 3).alias("end")))
    return covered["n"]


def _stop_words(words: Column, lang: Column) -> Column:
    """Stop words of the text's language in small letters, capitalised or in
    capitals; null where the language has no list, so that no rule applies."""
    forms = lambda listed: sorted({f for w in listed for f in (w, w.capitalize(), w.upper())})
    count = lambda listed: F.size(F.filter(words, lambda w: w.isin(forms(listed))))
    return reduce(lambda rest, code: F.when(lang == code, count(STOP_WORDS[code])).otherwise(rest), STOP_WORDS, F.lit(None).cast("int"))


def measured(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Adds a struct `m` of counts per text; null texts count as empty."""
    text_col = text_of(text)
    worded = F.filter(F.split(text_col, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    staged = docs.withColumn("_words", words_of(text_col)).withColumn("_lines", worded)
    words = F.col("_words")
    staged = staged.withColumn("_windows", _windows(words))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.length(text_col) - F.length(without(text_col, "#*$%&|<>")),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": _repeated_words(F.col("_windows")),
        "n_stop_words": _stop_words(words, F.col(lang)),
    }
    return (staged.withColumn("m", F.struct(*[c.cast("long").alias(k) for k, c in counts.items()]))
            .drop("_words", "_lines", "_windows"))


def base_failed() -> Column:
    """Too short to judge, or more than half of it repeats itself."""
    return (F.col("m.n_words") < 50) | (100 * F.col("m.n_repeat_words") > 50 * F.col("m.n_words"))


def failed_rule(thresholds: list[Threshold] = THRESHOLDS) -> Column:
    """Name of the first threshold that the text breaks, or null."""
    def broken(t: Threshold) -> Column:
        part, whole = (F.col(f"m.{c}") for c in MEASURES[t.measure])
        out = F.lit(False)
        if t.low is not None:
            out = out | (part < t.low * whole)
        if t.high is not None:
            out = out | (part > t.high * whole)
        return out
    return F.coalesce(*[F.when(broken(t), F.lit(t.name)) for t in thresholds])


def quality_verdicts(docs: DataFrame, text: str = "text", lang: str = "lang",
                     thresholds: list[Threshold] = THRESHOLDS) -> DataFrame:
    """Adds `m` (counts), `base_failed`, `failed_rule` and `kept` to every row.

    Null texts count as empty and fail. The stop-word rule leaves out texts in
    languages without a list, or in none. Repeated rows are judged alike."""
    return (measured(docs, text, lang).withColumn("base_failed", base_failed())
            .withColumn("failed_rule", failed_rule(thresholds))
            .withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull()))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every document, rejected ones included."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_verdicts(documents(spark, root).select("doc_id", "text", "lang")).select(
        "doc_id", *[f"m.{c}" for c in counts], "base_failed", "kept", "failed_rule")


def passing_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass every rule, with their own columns only."""
    judged = quality_verdicts(docs.select(F.struct(*docs.columns).alias("row"), "text", "lang"))
    # The optimizer moves a filter below the columns it tests, and so works them out again for every
    # use. It leaves a filter in place that also tests a row number.
    numbered = judged.select("row", "kept", F.monotonically_increasing_id().alias("number"))
    return numbered.filter("kept and number >= 0").select("row.*")
