"""Quality rules: fixed text rules plus robust outliers among the documents of a source."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import SPACE, WORD, saved
from orderlens.plans.joins import bounded_broadcast

SYMBOLS = r"[#*$%&|<>]+"
WINDOW = 8
# Estimates are broadcast up to this many groups, about 20 MB.
MAX_GROUPS = 200_000


def joined_runs(length: int) -> Column:
    """Hashes of all runs of ``2 * length`` words from the hashes in ``runs`` of half the length."""
    return F.transform("runs", lambda run, i: F.xxhash64(run, F.get("runs", i + length)))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    carry: Sequence[str] = ()) -> DataFrame:
    """Counts over each whole text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` and
    ``n_dup_lines`` (lines with a word, and those equal to an earlier one) and
    ``n_repeat_words``, the words in runs of eight that occur twice or more in the text. A null
    text has no words. ``carry`` names further columns to keep."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(
        id_col, *carry, F.array_remove(F.split(text, SPACE + "+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"))
    counted = split.select(
        id_col, *carry, "n_symbols", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("runs"))
    for length in (1, 2, 4):  # hashes of runs of 2, 4 and 8 words, each made of two shorter ones
        counted = counted.withColumn("runs", joined_runs(length))
    counted = counted.withColumn("runs", F.when(
        F.col("n_words") >= WINDOW, F.slice("runs", 1, F.greatest(F.size("runs") - WINDOW + 1, F.lit(0)))))
    # Only texts in which a run repeats go on to find where.
    placed = counted.withColumn("runs", F.when(
        F.size(F.array_distinct("runs")) < F.size("runs"),
        F.array_sort(F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))))
    twice = placed.withColumn("runs", F.array_sort(F.transform(F.filter("runs", lambda r, i: (
        F.coalesce(F.get("runs", i - 1)["run"] == r["run"], F.lit(False))
        | F.coalesce(F.get("runs", i + 1)["run"] == r["run"], F.lit(False)))), lambda r: r["at"])))
    covered = F.aggregate(
        F.transform("runs", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("runs", i + 1) - at, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda total, words: total + words)
    return twice.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0))).drop("runs")


# The statistic vector, and the least spread each part is given: sources in which nearly every
# text has the same value would otherwise reject the first one that differs at all.
VECTOR = {
    "word_length": (F.log, "word_chars", "n_words", 0.06),
    "symbols": (F.log1p, "n_symbols", "n_words", 0.06),
    "line_length": (F.log, "n_words", "n_lines", 0.5),
}


def quality_vectors(stats: DataFrame) -> DataFrame:
    """``stats`` with the columns of ``VECTOR``: logarithms of mean word length, symbols per word
    and words per line."""
    return stats.select("*", *[change(F.col(above) / F.greatest(F.col(below), F.lit(1))).alias(name)
                               for name, (change, above, below, _) in VECTOR.items()])


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """``rows`` with ``distance``, the squared Mahalanobis distance from their group's centre, by
    forward substitution with the Cholesky factor l of the scatter matrix."""
    joined = rows.join(bounded_broadcast(estimates, MAX_GROUPS), "group")
    names, solved = list(VECTOR), []
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"mean_{i}")
        for j in range(i):
            rest = rest - F.col(f"l_{i}{j}") * solved[j]
        solved.append(rest / F.col(f"l_{i}{i}"))
    distance = sum((z * z for z in solved), F.lit(0.0))
    return joined.select(*rows.columns, distance.alias("distance"))


def _estimate(rows: DataFrame) -> DataFrame:
    """Mean and Cholesky factor of the scatter of each ``group``, and its log-determinant."""
    names = list(VECTOR)
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    out = rows.groupBy("group").agg(*[F.avg(n).alias(f"mean_{i}") for i, n in enumerate(names)],
                                    *[F.covar_pop(names[i], names[j]).alias(f"l_{i}{j}") for i, j in pairs])
    for i, name in enumerate(names):
        out = out.withColumn(f"l_{i}{i}", F.col(f"l_{i}{i}") + VECTOR[name][3] ** 2)
    for i, j in sorted(pairs, key=lambda p: p[::-1]):
        rest = F.col(f"l_{i}{j}")
        for k in range(j):
            rest = rest - F.col(f"l_{i}{k}") * F.col(f"l_{j}{k}")
        out = out.withColumn(f"l_{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l_{j}{j}"))
    return out.withColumn("spread", sum((F.log(f"l_{i}{i}") for i in range(len(names))), F.lit(0.0)))


def robust_estimates(rows: DataFrame, core: float = 0.5, tolerance: float = 0.01) -> DataFrame:
    """Minimum-covariance-determinant estimates of each ``group`` of ``rows``.

    Starting from all rows near the median, each step fits mean and scatter to the ``core``
    share of a group that lies nearest to the last estimate; up to the rest of a group may be
    unlike it without moving the result. A step can only lower the
    determinant; when the log-determinant of no group falls by ``tolerance``, that is the
    result. Each step is two aggregations with bounded buffers, so a group of any size works."""
    names = list(VECTOR)
    medians = rows.groupBy("group").agg(*[F.percentile_approx(n, 0.5).alias(f"mean_{i}") for i, n in enumerate(names)])
    start = medians.select("*", *[F.lit(VECTOR[names[i]][3] if i == j else 0.0).alias(f"l_{i}{j}")
                                  for i in range(len(names)) for j in range(i + 1)], F.lit(math.inf).alias("spread"))
    best = saved(start, "estimates")
    while True:
        near = _with_distance(rows, best)
        limits = near.groupBy("group").agg(F.percentile_approx("distance", core).alias("limit"))
        inner = near.join(bounded_broadcast(limits, MAX_GROUPS), "group").where("distance <= limit")
        step = saved(_estimate(inner), "estimates")
        fallen = (step.join(best.select("group", F.col("spread").alias("before")), "group")
                  .where(F.col("before") - F.col("spread") > tolerance))
        if fallen.isEmpty():
            return best if best.where(F.col("spread") == math.inf).isEmpty() else step
        best = step


def quality_verdicts(docs: DataFrame, cutoff: float = 5.5, least_docs: int = 100, id_col: str = "doc_id",
                     text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Judge every text by fixed rules and against the other texts of its language and source.

    ``base_failed``: under 20 words, or over 30% of the words in repeated runs of eight. Among
    the others, a text is also rejected if its statistic vector lies further than ``cutoff``
    (Mahalanobis distance) from the robust centre of its language and source. Sources with under
    ``least_docs`` texts of a language are judged together; where these are still fewer, only
    the fixed rules hold.

    One row per input row: the id, the counts of ``text_statistics``, ``base_failed``,
    ``distance`` (null if none was taken) and ``kept``. Null and empty texts fail the fixed
    rules; a null language or source is a value of its own; repeated rows are judged alike. An
    empty table gives no rows."""
    wide = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"),
                       F.to_json(F.struct(F.col(lang_col).alias("l"))).alias("_lang"),
                       F.to_json(F.struct(F.col(lang_col).alias("l"), F.col(source_col).alias("s"))).alias("_group"))
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    stats = saved(quality_vectors(text_statistics(wide, "_id", "_text", ["_lang", "_group"]))
                  .withColumn("base_failed", base), "statistics")
    passed = stats.where("NOT base_failed")
    sizes = passed.groupBy("_group", "_lang").count()
    small = F.col("count") < least_docs
    grouped = sizes.select("_group", F.when(small, F.col("_lang")).otherwise(F.col("_group")).alias("group"), "count")
    pooled = Window.partitionBy("group")
    grouped = saved(grouped.withColumn("count", F.sum("count").over(pooled)).where(F.col("count") >= least_docs)
                    .select("_group", "group"), "groups")
    placed = stats.join(bounded_broadcast(grouped, MAX_GROUPS), "_group", "left")
    fitted = placed.where("NOT base_failed AND group IS NOT NULL")
    estimates = robust_estimates(fitted.select("group", *VECTOR))
    judged = _with_distance(placed.where("group IS NOT NULL"), estimates).unionByName(
        placed.where("group IS NULL").withColumn("distance", F.lit(None).cast("double")))
    far = F.coalesce(F.col("distance") > cutoff * cutoff, F.lit(False))
    return judged.select(F.col("_id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
                         "n_repeat_words", "base_failed", F.sqrt("distance").alias("distance"),
                         (~F.col("base_failed") & ~far).alias("kept"))
