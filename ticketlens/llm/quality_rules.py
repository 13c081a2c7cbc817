"""Quality rules: fixed limits on a text's form, and how its words compare with trusted text.

The second rule is a log-likelihood ratio between two multinomials over hashed word
n-grams: one counted over the trusted documents, one over all documents. Its mean per
n-gram says whether a text is written like the trusted part of the corpus, whatever its
length, and a fixed threshold decides every document the same way on every run.

All of it is DataFrame functions. The counts collapse to one row per bucket and task
before the shuffle, and the ratios become a constant array of ``BUCKETS`` numbers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.text import WORD, whole, without_spaces, word_list

BUCKETS = 1 << 16
SYMBOLS = r"[#*$%&|<>]"
LEAST_WORDS = 50


def form(documents: DataFrame) -> DataFrame:
    """Adds to every row ``_words`` and the counts ``n_words``, ``word_chars``, ``n_symbols`` and
    ``n_dup_lines`` (lines with a word that equal an earlier line). NULL text has no words."""
    lines = F.filter(F.split(whole("text"), "\n"), lambda x: x.rlike(WORD))
    return documents.withColumns({"_words": word_list("text"), "_lines": lines}).withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.char_length(without_spaces("text")).cast("long"),
            "n_symbols": F.regexp_count(whole("text"), F.lit(SYMBOLS)).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        }
    )


def repeated_words(rows: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: the words of ``_words`` in a three-word window that occurs twice or more."""
    words, windows = F.col("_words"), F.col("_windows")
    hashed = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")),
    )
    # Sorted by hash, a repeated window stands beside its equal. Each covers its word and the next two.
    twice = F.filter(
        windows, lambda x, i: (x["h"] == F.get(windows, i - 1)["h"]) | (x["h"] == F.get(windows, i + 1)["h"])
    )
    covered = F.flatten(F.transform(F.col("_twice"), lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
    return (
        rows.withColumn("_windows", F.sort_array(hashed))
        .withColumn("_twice", twice)
        .withColumn("n_repeat_words", F.size(F.array_distinct(covered)).cast("long"))
    )


def trusted_form() -> Column:
    """Text that is surely prose: long enough, hardly any symbols, no repeated line."""
    return (F.col("n_words") >= LEAST_WORDS) & (F.col("n_symbols") * 50 <= F.col("n_words")) & (F.col("n_dup_lines") == 0)


def _buckets(size: int) -> Column:
    """The bucket of every run of ``size`` neighbouring words."""
    words = F.col("_words")
    if size == 1:
        return F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))
    starts = F.slice(words, 1, F.greatest(F.size(words) - size + 1, F.lit(0)))
    return F.transform(
        starts, lambda w, i: F.pmod(F.xxhash64(w, *(F.get(words, i + k) for k in range(1, size))), F.lit(BUCKETS)).cast("int")
    )


def ratios(documents: DataFrame, trusted: Column | None = None, size: int = 1) -> list[int]:
    """Per bucket, in thousandths, the log of its share among the n-grams of trusted documents over
    its share among all. Half a count per bucket, drawn from all text, smooths the first. A bucket
    never seen weighs 0; so does every bucket when no document is trusted."""
    flagged = form(documents)
    ok = F.coalesce(trusted_form() if trusted is None else trusted, F.lit(False))
    counts = (
        flagged.select(ok.alias("_ok"), F.explode(_buckets(size)).alias("_b"))
        .groupBy("_b")
        .agg(F.count("*").alias("_n"), F.count_if("_ok").alias("_t"))
    )
    # One row per bucket, BUCKETS at most whatever the corpus, comes to the driver.
    rows = counts.collect()
    n, t = sum(r["_n"] for r in rows), sum(r["_t"] for r in rows)
    out = [0] * BUCKETS
    for r in rows if t else []:
        share = r["_n"] / n
        out[r["_b"]] = round(1000 * math.log((r["_t"] + BUCKETS * share / 2) / (t + BUCKETS / 2) / share))
    return out


def judge(documents: DataFrame, trusted: Column | None = None, size: int = 1, least: float = -0.5) -> DataFrame:
    """Every row of ``documents`` with its counts, ``base_failed``, ``score`` and ``kept``.

    A text fails the base rules with under 50 words, or when over half of its words are in
    repeated three-word windows. Others are kept when their mean log ratio is ``least`` or more.
    ``trusted`` marks trusted documents by their columns; by default the form of the text decides.
    """
    # A constant of the plan, written as text so that it is built in one step.
    table = F.split(F.lit(",".join(map(str, ratios(documents, trusted, size)))), ",").cast("array<int>")
    judged = repeated_words(form(documents)).withColumn("_found", _buckets(size))
    total = F.aggregate("_found", F.lit(0).cast("long"), lambda sum_, b: sum_ + F.get(table, b))
    n = F.col("n_words")
    # Always true, but not deterministic to the planner. A filter on ``kept`` would else be moved below
    # these steps by writing their expressions out, and the words be extracted again for every window.
    computed = F.monotonically_increasing_id() >= 0
    return judged.withColumns(
        {
            "base_failed": (n < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * n),
            "score": F.coalesce(F.try_divide(total / 1000, F.size("_found")), F.lit(0.0)),
        }
    ).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least) & computed)
