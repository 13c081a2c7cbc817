"""Suggested parents: the most similar ticket opened in the day before.

Similar titles have most of their words in common, so a short title asks, for each choice of words
it may share, which ticket last carried these words and so many others. Each answer needs an order
by time but no pairs of tickets or titles, so the work follows the number of tickets however alike
their titles are. Long titles have too many such choices; they are compared in pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions import normalized_title, wallclock

DAY_S = 86400
# Tickets meet within so many days and the day before them. More days need fewer copies of tickets, but make larger groups.
PERIOD = 2
# Least similarity, in tenths.
TENTHS = 7
# Longest short title, in distinct words, and how many of these a similar title may lack at most.
SHORT, MISSING = 9, 2
# Tickets are put in order within these.
GROUP = ["_common", "_period"]


def _words(title: Column | str) -> Column:
    return F.array_distinct(F.split(title, " "))


def _choices(words: Column) -> Column:
    """The sets of words that a title may share with a similar one; of a long title, all its words only."""
    one = F.transform(words, lambda x: F.array_remove(words, x))
    two = F.flatten(
        F.transform(words, lambda x: F.transform(F.filter(words, lambda y: y > x), lambda y: F.array_remove(F.array_remove(words, x), y)))
    )
    fewer = F.filter(F.concat(one, two), lambda c: 10 * F.size(c) >= TENTHS * F.size(words))
    return F.when(F.size(words) <= SHORT, F.concat(F.array(words), fewer)).otherwise(F.array(words))


def _with_choices(entries: DataFrame) -> DataFrame:
    """A row per entry and choice: ``_common``, the words as text, how many these are, ``_n``, and how many others
    the title has, ``_others``."""
    # The words are a column of their own, or they would be split and sorted again for every choice.
    chosen = entries.withColumn("_words", F.array_sort(_words("summary_key"))).withColumn("_choice", F.explode(_choices(F.col("_words"))))
    n = F.size("_choice")
    return chosen.select(*entries.columns, F.array_join("_choice", " ").alias("_common"), n.alias("_n"), (F.size("_words") - n).alias("_others"))


def _similar_long_titles(entries: DataFrame) -> DataFrame:
    """``_title``, ``_other`` and ``_similarity`` of all different titles that are similar and were used on the same
    day or on adjacent ones, where at least one of the two is long.

    Of a title's words, taken from rare to common, similar titles share one of the first few: as many
    as may be missing, and one more. So titles meet only under those words and a day.
    """
    days = entries.where(10 * F.size(_words("summary_key")) >= TENTHS * (SHORT + 1)).select("summary_key", "_day").distinct()
    words = days.select("summary_key").distinct().select("summary_key", F.explode(_words("summary_key")).alias("_word"))
    counts = words.groupBy("_word").agg(F.count("*").alias("_n"))
    ranked = words.join(counts, "_word").groupBy("summary_key").agg(F.sort_array(F.collect_list(F.struct("_n", "_word"))).alias("_ranked"))
    size = F.size("_ranked")
    first = F.slice("_ranked._word", F.lit(1), size - F.ceil(size * TENTHS / 10).cast("int") + 1)
    keyed = days.join(ranked.select("summary_key", size.alias("_size"), F.explode(first).alias("_word")), "summary_key")
    near_days = F.explode(F.array(F.col("_day") - 1, "_day", F.col("_day") + 1)).alias("_day")
    long = keyed.where(F.col("_size") > SHORT).select(F.col("summary_key").alias("_title"), "_word", near_days)
    met = long.join(keyed.select(F.col("summary_key").alias("_other"), "_word", "_day"), ["_word", "_day"])
    met = met.where(F.col("_title") != F.col("_other")).select("_title", "_other")
    both = met.unionByName(met.select(F.col("_other").alias("_title"), F.col("_title").alias("_other"))).distinct()
    shared, every = F.size(F.array_intersect(_words("_title"), _words("_other"))), F.size(F.array_union(_words("_title"), _words("_other")))
    return both.where(10 * shared >= TENTHS * every).select("_title", "_other", (shared / every).alias("_similarity"))


def _entries(tickets: DataFrame) -> DataFrame:
    known = tickets.select("numero", wallclock("aberto").ts.alias("aberto_ts"), normalized_title("descricao_resumida").alias("summary_key"))
    entries = known.where("numero is not null and aberto_ts is not null and summary_key != ''").distinct()
    return entries.withColumn("_day", F.floor(F.unix_seconds("aberto_ts") / DAY_S).cast("int"))


def _asks_and_carriers(entries: DataFrame, linked: DataFrame) -> DataFrame:
    """Tickets that carry some words, ``_common``, and so many others, ``_others``, in each period that may ask for them.

    In its own period a carrier also asks for earlier ones, unless ``linked`` has its id; it then has its ``summary_key``.
    Rows with a ``_similarity`` only ask, for a ticket that carries these words and no others.
    """
    has_parent = linked.select(F.col("numero").alias("_linked")).distinct()
    flagged = entries.join(has_parent, F.col("numero") == F.col("_linked"), "left").withColumn("_asks", F.col("_linked").isNull()).drop("_linked")
    me = F.struct("aberto_ts", "numero").alias("_at")
    period = F.floor(F.col("_day") / PERIOD).cast("int")
    own = F.struct(period.alias("_period"), F.when(F.col("_asks"), F.col("summary_key")).alias("summary_key"))
    following = F.struct((period + 1).alias("_period"), F.lit(None).cast("string").alias("summary_key"))
    # Tickets of a period's last day are also within a day of the next period.
    periods = F.when(F.pmod(F.col("_day") + 1, F.lit(PERIOD)) == 0, F.array(own, following)).otherwise(F.array(own))
    carriers = _with_choices(flagged).select("_common", "_n", "_others", me, F.explode(periods).alias("_in"))
    carriers = carriers.select("_common", "_n", "_others", "_at", "_in.*", F.lit(None).cast("double").alias("_similarity"))
    none = F.lit(None).cast("int")
    long_asks = flagged.where("_asks").join(_similar_long_titles(entries), F.col("summary_key") == F.col("_title")).select(
        F.array_join(F.array_sort(_words("_other")), " ").alias("_common"), none.alias("_n"), none.alias("_others"), me, period.alias("_period"), "summary_key", "_similarity"
    )
    return carriers.unionByName(long_asks)


def _last_carriers(rows: DataFrame) -> DataFrame:
    """The rows with ``_found_0``, ``_found_1`` and so on: the last other ticket before that carries the same words
    and so many others."""
    before = Window.partitionBy(*GROUP).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    counts = range(MISSING + 1)
    last = {n: F.last(F.when(F.col("_others") == n, F.col("_at")), ignorenulls=True).over(before) for n in counts}
    rows = rows.withColumns({f"_last_{n}": c for n, c in last.items()})
    # Where the last carrier is the ticket itself, under another opening time, the one before it with another id counts.
    switched = {n: F.when((F.col("_others") == n) & (F.col("_at.numero") != F.col(f"_last_{n}.numero")), F.col(f"_last_{n}")) for n in counts}
    rows = rows.withColumns({f"_other_{n}": F.last(c, ignorenulls=True).over(before) for n, c in switched.items()})
    found = {n: F.when(F.col(f"_last_{n}.numero") != F.col("_at.numero"), F.col(f"_last_{n}")).otherwise(F.col(f"_other_{n}")) for n in counts}
    return rows.withColumns({f"_found_{n}": c for n, c in found.items()})


def _answer(others: int) -> Column:
    """Similarity, opening time and id of the last carrier with so many other words; NULL if it is too old or not similar.

    A choice of fewer words than two titles really share only makes them look less similar than another choice does.
    """
    found, shared = F.col(f"_found_{others}"), F.col("_n")
    every = shared + F.col("_others") + others
    similar = 10 * shared >= TENTHS * every
    similarity = shared / every
    if others:
        similar &= shared + others <= SHORT
    else:
        similar |= F.col("_similarity").isNotNull()
        similarity = F.coalesce("_similarity", similarity)
    in_time = F.unix_micros(found.aberto_ts) >= F.unix_micros("_at.aberto_ts") - DAY_S * 1_000_000
    return F.when(similar & in_time, F.struct(similarity.alias("similarity"), found.aberto_ts.alias("aberto_ts"), found.numero.alias("numero")))


def parent_suggestions(tickets: DataFrame) -> DataFrame:
    """For each ticket without a parent, the most similar other ticket opened up to a day before it.

    Similarity is the share of distinct words that two titles have in common, at least 0.7; case and
    extra spaces do not matter. Among equally similar tickets the latest wins, then the greatest id.
    Tickets with an unknown id, opening time or title take no part.
    """
    rows = _last_carriers(_asks_and_carriers(_entries(tickets), tickets.where("incidente_pai != ''")))
    best = F.greatest(*[_answer(n) for n in range(MISSING + 1)])
    answers = rows.where(F.col("summary_key").isNotNull()).select("_at", "summary_key", best.alias("_best")).where("_best is not null")
    return (
        answers.groupBy("_at", "summary_key").agg(F.max("_best").alias("_best"))
        .select("_at.numero", "_at.aberto_ts", "summary_key", F.col("_best.numero").alias("suggested_parent"), F.col("_best.similarity").alias("similarity"))
    )
