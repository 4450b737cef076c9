"""Quality rules whose thresholds follow the corpus.

Each document gets a few rates: punctuation and symbols per word, repeated
lines, repeated passages, mean word length. Fixed cutoffs on such rates fail as
soon as a language or a source differs from the rest, so the cutoffs are taken
from the corpus: a KLL quantile sketch of each rate per language and source,
built by partial aggregation. Sketches merge, so a source with few documents
uses its language's sketch, and a rare language that of the whole corpus.

A document is kept unless a fixed base rule fails it or a rate lies far outside
its group: beyond the median by `reach` times the group's spread. The spread is
measured on the side below the median, which junk does not inflate until it is
half of the group, and never taken below the rate's `least_spread`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.shared import SEPARATOR_PATTERN, SEPARATORS, settle, table, text_or_empty

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: Rates judged per group, with the least spread assumed for each.
RATES: Mapping[str, float] = {"mark_rate": 0.1, "dup_line_rate": 0.15, "repeat_rate": 0.1, "mean_word": 0.8}
#: Rates that are suspicious on the low side too.
TWO_SIDED = frozenset({"mean_word"})


def _without(text: Column, characters: str) -> Column:
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def measure(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of every whole text.

    Returns doc_id, lang, source, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words and n_marks, one row per input row. A null text counts as
    empty: all zeros.
    """
    texts = docs.select("doc_id", "lang", "source", text_or_empty().alias("_text"))
    text = F.col("_text")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(SEPARATORS))) > 0)
    split = texts.select(
        "doc_id", "lang", "source",
        F.array_remove(F.split(text, SEPARATOR_PATTERN), "").alias("_words"),
        lines.alias("_lines"),
        F.length(_without(text, SEPARATORS)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"[\p{L}\p{M}\p{N}\s]+", "")).cast("long").alias("n_marks"),
    )
    n_words = F.size("_words")
    window = F.when(n_words >= REPEAT_WINDOW, F.transform(
        F.sequence(F.lit(1), n_words - (REPEAT_WINDOW - 1)),
        lambda i: F.xxhash64(F.slice("_words", i, REPEAT_WINDOW))))
    windows = split.select(
        "doc_id", "lang", "source", "word_chars", "n_symbols", "n_marks",
        n_words.cast("long").alias("n_words"),
        F.size("_lines").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        window.alias("_windows"),
    )
    # Most texts repeat no window; only the others are searched for the places.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = windows.withColumn("_placed", F.when(repeats, F.sort_array(
        F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    starts = F.sort_array(F.transform(
        F.filter("_placed", lambda x, i: (x["h"] == F.get("_placed", i - 1)["h"])
                 | (x["h"] == F.get("_placed", i + 1)["h"])),
        lambda x: x["i"]))
    found = placed.withColumn("_starts", starts)
    covered = F.aggregate(
        F.transform("_starts", lambda p, i: F.least(
            F.lit(REPEAT_WINDOW), F.coalesce(F.get("_starts", i + 1) - p, F.lit(REPEAT_WINDOW)))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    return found.select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.coalesce(covered, F.lit(0).cast("long")).alias("n_repeat_words"), "n_marks", "n_lines")


def with_rates(measured: DataFrame) -> DataFrame:
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return measured.withColumns({
        "mark_rate": F.col("n_marks") / words,
        "dup_line_rate": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeat_rate": F.col("n_repeat_words") / words,
        "mean_word": F.col("word_chars") / words,
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
    })


def _limits(sketches: DataFrame, reach: float) -> DataFrame:
    """Lowest and highest accepted value of each rate from a row's sketches."""
    limits = {}
    for rate, least in RATES.items():
        quartile, median = (F.expr(f"kll_sketch_get_quantile_double(`{rate}`, {q}D)") for q in (0.25, 0.5))
        margin = reach * F.greatest(2 * (median - quartile), F.lit(least))
        limits[f"max_{rate}"] = median + margin
        limits[f"min_{rate}"] = median - margin if rate in TWO_SIDED else F.lit(float("-inf"))
    return sketches.select("lang", "source", *(c.alias(name) for name, c in limits.items()))


def thresholds(rated: DataFrame, reach: float = 3.0, min_rows: int = 200) -> DataFrame:
    """Accepted ranges per language and source, from merged quantile sketches.

    Only documents that pass the base rules are sketched. A group with fewer
    than `min_rows` of them gets the range of its language, and that of the
    whole corpus if the language has too few as well. Null languages and sources
    are groups of their own.
    """
    names = list(RATES)
    base = rated.filter(~F.col("base_failed")).groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.expr(f"kll_sketch_agg_double({r})").alias(r) for r in names))
    base = settle(base, "quality-sketches")
    merged = [F.sum("n").alias("n"), *(F.expr(f"kll_merge_agg_double({r})").alias(r) for r in names)]
    by_lang = base.groupBy("lang").agg(*merged)
    overall = base.agg(*merged)
    use = lambda a, b, r: F.when(F.col(f"{a}.n") >= min_rows, F.col(f"{a}.{r}")).otherwise(F.col(f"{b}.{r}")).alias(r)
    lang_level = by_lang.alias("l").crossJoin(F.broadcast(overall.alias("o"))).select(
        "l.lang", F.lit(min_rows).alias("n"), *(use("l", "o", r) for r in names))
    chosen = base.alias("s").join(lang_level.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang"))).select(
        "s.lang", "s.source", *(use("s", "l", r) for r in names))
    return _limits(chosen, reach)


def apply_quality_rules(docs: DataFrame, reach: float = 3.0, min_rows: int = 200) -> DataFrame:
    """Judge every document by base rules and by its group's own thresholds.

    Returns one row per input row: doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, kept, the rates and `reasons`, the
    rates that lie outside. Null or empty texts have no words and fail the base
    rules; an empty table gives an empty result; columns other than doc_id,
    text, lang and source are ignored.
    """
    rated = settle(with_rates(measure(docs)), "quality-rates")
    limits = thresholds(rated, reach, min_rows).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    outside = F.array_compact(F.array(*(
        F.when((F.col(r) > F.col(f"max_{r}")) | (F.col(r) < F.col(f"min_{r}")), F.lit(r)) for r in RATES)))
    judged = rated.join(
        limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    return judged.withColumn("reasons", F.when(F.col("base_failed"), F.array().cast("array<string>")).otherwise(outside)) \
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                (~F.col("base_failed") & (F.size("reasons") == 0)).alias("kept"), *RATES, "reasons")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the verdict of the quality rules for every document of a data folder."""
    return apply_quality_rules(table(spark, data_dir, "documents"))
