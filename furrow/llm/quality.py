"""Quality rules: a table of thresholds compiled into one projection over the text.

Every measure is a column expression over built-in functions, so a scan, a
projection and a filter are the whole job: no shuffle, no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.texts import bound, read_table, word_array

WINDOW_WORDS = 8

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for was on are with as be at this have from or by not but "
    "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch "
    "de la le et les des en un du une que est pour qui dans par sur au pas "
    "el que y los se del las por con una su para es al lo como"
).split()


@dataclass(frozen=True)
class Rule:
    """Keep a text only while ``low <= measure <= high``; an open side is None."""

    measure: str
    low: float | None = None
    high: float | None = None


# The first two rules are the minimum every text must meet; the others judge its make-up.
BASE_RULES = (
    Rule("n_words", low=20),
    Rule("repeat_word_share", high=0.3),
)
RULES = (
    Rule("mean_word_chars", low=2, high=15),
    Rule("symbols_per_word", high=0.3),
    Rule("exclamations_per_word", high=0.3),
    Rule("duplicate_line_share", high=0.5),
    Rule("stop_words", low=1),
)


def repeated_window_words(words: Column, size: int = WINDOW_WORDS) -> Column:
    """Words inside a window of ``size`` words that occurs at least twice in the array.

    Windows are compared by a 64-bit hash. Only texts in which a hash repeats
    sort their windows: neighbours with equal hashes give the repeated start
    positions, and each start adds the words up to the next start, at most
    ``size``. The work grows as n log n with the length of the text.
    """

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            pairs = F.zip_with(
                s,
                F.slice(s, F.lit(2), F.size(s)),
                lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])),
            )
            return F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))

        def length(p: Column) -> Column:
            steps = F.zip_with(
                p,
                F.slice(p, F.lit(2), F.size(p)),
                lambda a, b: F.least(F.lit(size), F.coalesce(b - a, F.lit(size))),
            )
            return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

        return bound(bound(placed, starts), length)

    def measured(w: Column) -> Column:
        hashes = F.transform(
            F.sequence(F.lit(1), F.size(w) - (size - 1)), lambda i: F.xxhash64(F.slice(w, i, F.lit(size)))
        )
        repeats = bound(
            hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0))
        )
        return F.when(F.size(w) >= size, repeats).otherwise(F.lit(0))

    return bound(words, measured).cast("long")


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one column ``quality``: a struct of counts and ratios of the text.

    Counts: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that
    equal an earlier line) and ``n_repeat_words``. A null text counts as
    empty. Ratios of an empty text are zero. All other columns stay,
    whatever their names.
    """
    value = F.coalesce(F.col(text), F.lit(""))

    def counts(t: Column) -> Column:
        lines = F.filter(F.split(t, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
        return F.struct(
            F.size(F.split(t, "\n")).alias("n_lines"),
            bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            (F.length(t) - F.length(F.regexp_replace(t, "[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
            (F.length(t) - F.length(F.replace(t, F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"),
        )

    def word_counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_window_words(w).alias("n_repeat_words"),
            F.size(F.array_intersect(F.transform(F.array_distinct(w), F.lower), F.lit(STOP_WORDS))).alias("stop_words"),
        )

    def with_ratios(c: Column, w: Column) -> Column:
        per_word = lambda n: F.coalesce(n / F.nullif(w["n_words"], F.lit(0)), F.lit(0.0))
        return F.struct(
            *[w[k].alias(k) for k in ("n_words", "word_chars")],
            *[c[k].alias(k) for k in ("n_symbols", "n_dup_lines")],
            w["n_repeat_words"].alias("n_repeat_words"),
            w["stop_words"].alias("stop_words"),
            per_word(w["word_chars"]).alias("mean_word_chars"),
            per_word(c["n_symbols"]).alias("symbols_per_word"),
            per_word(c["n_exclamations"]).alias("exclamations_per_word"),
            per_word(w["n_repeat_words"]).alias("repeat_word_share"),
            (c["n_dup_lines"] / c["n_lines"]).alias("duplicate_line_share"),
        )

    measured = bound(counts(value), lambda c: bound(bound(word_array(value), word_counts), lambda w: with_ratios(c, w)))
    return docs.withColumn("quality", measured)


def passes(rules: tuple[Rule, ...], measures: Column) -> Column:
    """True when every rule of the table holds."""
    verdict = F.lit(True)
    for rule in rules:
        value = measures[rule.measure]
        if rule.low is not None:
            verdict = verdict & (value >= rule.low)
        if rule.high is not None:
            verdict = verdict & (value <= rule.high)
    return verdict


def judge_texts(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``quality`` (see ``measure_texts``), ``base_failed`` and ``kept``.

    ``kept`` is false for a text that breaks a base rule or one of ``rules``.
    Empty and null texts fail; an empty table gives an empty result. Columns
    of ``docs`` with one of these three names are replaced.
    """
    q = F.col("quality")
    # 100 * repeated > 30 * words, in whole numbers, so that the limit itself passes
    base_failed = (q["n_words"] < BASE_RULES[0].low) | (
        100 * q["n_repeat_words"] > int(100 * BASE_RULES[1].high) * q["n_words"]
    )
    judged = measure_texts(docs, text).withColumn("base_failed", base_failed)
    return judged.withColumn("kept", ~F.col("base_failed") & passes(rules, q))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts and the verdict for every document."""
    judged = judge_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    q = F.col("quality")
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *[q[k].alias(k) for k in counts], "base_failed", "kept")
