"""Suggested parents against a plain comparison of all pairs, and how the work grows with similar titles."""

import datetime as dt
import random

from ticketlens.operators import similar


def _tickets(spark, rows):
    """Made-up tickets from (id, opening time, title, parent)."""
    return spark.createDataFrame(
        [(n, t.strftime("%d/%m/%Y %H:%M:%S"), title, parent) for n, t, title, parent in rows],
        "numero string, aberto string, descricao_resumida string, incidente_pai string",
    )


def _plain(rows):
    linked = {n for n, _, _, parent in rows if parent}
    entries = {(n, t, title) for n, t, title, _ in rows}
    found = {}
    for n, t, title in entries:
        if n in linked:
            continue
        mine, best = set(title.split(" ")), None
        for other, at, text in entries:
            if other == n or not (t - dt.timedelta(days=1) <= at and (at, other) < (t, n)):
                continue
            words = set(text.split(" "))
            shared, every = len(mine & words), len(mine | words)
            if 10 * shared >= 7 * every:
                best = max(best or (0,), (shared / every, at, other))
        if best:
            found[n, t, title] = (best[2], best[0])
    return found


def test_suggestions_equal_a_comparison_of_all_pairs(spark):
    r = random.Random(5)
    start = dt.datetime(2023, 3, 1)
    rows = []
    for i in range(900):
        # Titles of 1 to 16 words that lack, repeat or swap a few words of two templates.
        words = [f"{'ab'[i % 2]}{k}" for k in range(r.choice([1, 3, 4, 5, 6, 7, 8, 9, 10, 11, 13, 16]))]
        for _ in range(r.randrange(4)):
            words[r.randrange(len(words))] = r.choice([*words, f"x{r.randrange(9)}"])
        r.shuffle(words)
        at = start + dt.timedelta(minutes=30 * r.randrange(250))
        rows.append((f"INC{r.randrange(500):07d}", at, " ".join(words), r.choice([None, None, "", "INC1"])))
    got = {(x.numero, x.aberto_ts, x.summary_key): (x.suggested_parent, x.similarity) for x in similar.parent_suggestions(_tickets(spark, rows)).collect()}
    want = _plain(rows)
    assert len(want) > 300 and any(len(set(k[2].split())) > similar.SHORT for k in want)
    assert got == want


def test_work_follows_the_number_of_tickets(spark):
    """Titles of one day that differ in one word are all similar, but not compared in pairs."""
    start = dt.datetime(2023, 3, 1)
    rows = [(f"INC{i:07d}", start + dt.timedelta(seconds=i), f"site of customer c{i} is down", None) for i in range(2000)]
    entries = similar._entries(_tickets(spark, rows))
    # A title of six words may share all or five of these. A ticket asks and is found by the same rows.
    assert similar._asks_and_carriers(entries, entries.limit(0)).count() <= 2 * 7 * len(rows)
    got = {x.numero: x.suggested_parent for x in similar.parent_suggestions(_tickets(spark, rows)).collect()}
    assert got == {rows[i][0]: rows[i - 1][0] for i in range(1, len(rows))}


def test_unknown_and_repeated_rows(spark):
    """Unknown ids, times and titles take no part; a day ends for suggestions after 86400 s, whatever the date."""
    day = dt.datetime(2023, 3, 1, 12)
    rows = []
    for i in range(6):
        rows += [(f"INC{i:07d}", day + dt.timedelta(days=i), "disk is full", None)] * 2
    rows += [("INC0000009", day + dt.timedelta(days=6, seconds=1), "disk is full", None), (None, day, "disk is full", None), ("INC0000008", day, "", None)]
    tickets = _tickets(spark, rows).unionByName(spark.sql(
        "select 'INC0000007' numero, null aberto, 'disk is full' descricao_resumida, null incidente_pai "
        "union all select 'INC0000006', '01/03/2023 12:00:00', null, 'INC1' union all select null, '01/03/2023 12:00:00', 'disk is full', 'INC1'"
    ))
    got = {x.numero: (x.suggested_parent, x.similarity) for x in similar.parent_suggestions(tickets).collect()}
    assert got == {f"INC{i:07d}": (f"INC{i - 1:07d}", 1.0) for i in range(1, 6)}
