"""Quality rules whose thresholds follow the corpus.

Each text gets a few counts (words, symbols, repeated lines, repeated three-word windows).  A text
fails outright when it is very short or mostly repetition.  The other rules have no fixed cutoff:
every (language, source) group keeps a mergeable quantile sketch of each measure, and a text is
rejected when a measure lies far outside the middle half of its own group.  The merged sketches of
the language only widen the bounds of small groups, the less the more rows they have: a few rows say
little about a source's spread, but a small source with a style of its own keeps it.

Null and empty texts have no words and fail.  Null languages and sources form groups of their own.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerstat.llm.corpus import corpus_table, per_text, stored

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words")

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
FULL_GROUP_ROWS = 200  # smaller groups have their bounds widened towards their language's
FENCE = 3.0            # accepted distance from the middle half, in widths of that half
# Measures, and the least distance from the middle half that counts as far: a group of
# near-identical values must not reject a text for one stray character.
MEASURES = {
    "symbols_per_word": 0.2,
    "chars_per_word": 2.0,
    "dup_line_share": 0.5,
    "repeat_share": 0.45,
}


def repeated_window_words(words: list, size: int = 3) -> int:
    """How many words lie in a ``size``-word window that occurs at least twice."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    numbers: dict = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    windows, distinct = codes[:n], len(numbers)
    for i in range(1, size):
        windows = windows * len(numbers) + codes[i:n + i]
        distinct *= len(numbers)
        if distinct * len(numbers) >= 1 << 62:  # renumber before the product could overflow
            windows = np.unique(windows, return_inverse=True)[1]
            distinct = n
    ordered = np.sort(windows)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return 0
    again = np.isin(windows, repeated)
    covered = np.zeros(len(words), bool)
    for i in range(size):
        covered[i:n + i] |= again
    return int(covered.sum())


def text_counts(text: str) -> tuple[int, ...]:
    words = text.encode().split()
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), len(lines), repeated_window_words(words))


def _measures() -> dict:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "chars_per_word": F.col("word_chars") / words,
        "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / words,
    }


def group_bounds(measured: DataFrame) -> DataFrame:
    """Lower and upper bound of each measure per (lang, source): one row per group.

    Texts that fail outright don't shape the bounds.
    """
    sketches = measured.where(~F.col("base_failed")).groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.kll_sketch_agg_double(F.col(m).cast("double")).alias(m) for m in MEASURES])
    languages = sketches.groupBy("lang").agg(
        *[F.kll_merge_agg_double(m).alias(f"{m}_lang") for m in MEASURES])
    both = sketches.join(languages.withColumnRenamed("lang", "of_lang"),
                         F.col("lang").eqNullSafe(F.col("of_lang")))

    def fences(sketch: str, least: float) -> tuple[Column, Column]:
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        reach = F.greatest(FENCE * (high - low), F.lit(least))
        return low - reach, high + reach

    widening = F.greatest(1 - F.col("rows") / FULL_GROUP_ROWS, F.lit(0.0))
    bounds = []
    for measure, least in MEASURES.items():
        (low, high), (lang_low, lang_high) = fences(measure, least), fences(f"{measure}_lang", least)
        bounds += [(low - widening * F.greatest(low - lang_low, F.lit(0.0))).alias(f"{measure}_min"),
                   (high + widening * F.greatest(lang_high - high, F.lit(0.0))).alias(f"{measure}_max")]
    return both.select(F.col("lang").alias("group_lang"), F.col("source").alias("group_source"), *bounds)


def measure(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (with columns text, lang, source) with their counts instead of the text.
    The caller selects what ``docs`` carries along."""
    counted = docs.withColumn("counts", per_text(text_counts, dict.fromkeys(COUNTS, "bigint"))("text")).select(
        *[c for c in docs.columns if c != "text"], *[F.col(f"counts.{c}").alias(c) for c in COUNTS])
    return counted.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))).withColumns(_measures())


def judge(measured: DataFrame, bounds: DataFrame) -> DataFrame:
    """Measured rows with ``kept``: not failed outright, and inside the bounds of their group."""
    inside = F.lit(True)
    for name in MEASURES:
        inside &= F.col(name).between(F.col(f"{name}_min"), F.col(f"{name}_max"))
    judged = measured.join(bounds, F.col("lang").eqNullSafe(F.col("group_lang"))
                           & F.col("source").eqNullSafe(F.col("group_source")), "left")
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True)))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, whether it fails outright, and whether it is kept."""
    measured = stored(measure(docs.select("doc_id", "lang", "source", "text")), "quality_counts")
    return judge(measured, stored(group_bounds(measured), "quality_bounds")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows that pass, with their own columns.  Each row is judged by itself, also when ids repeat.

    Texts are counted once for the bounds and again for the verdict, so no copy of them is stored."""
    measured = stored(measure(docs.select("lang", "source", "text")), "quality_counts")
    bounds = stored(group_bounds(measured), "quality_bounds")
    rows = measure(docs.select("lang", "source", "text", F.struct(*docs.columns).alias("row")))
    return judge(rows, bounds).where("kept").select("row.*")


def quality_verdicts_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality_verdicts(corpus_table(spark, folder, "documents"))
