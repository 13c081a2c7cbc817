"""Document operators on small made-up rows, against brute-force versions."""

import pickle
import random
import re
import subprocess
import sys
from dataclasses import astuple
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketlens.llm import exact_dedup, line_dedup, mixing, near_dedup, quality_model, quality_rules, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, target double, kept boolean"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up(n=60, seed=3):
    """Random texts with near copies of one another, and odd rows: NULLs, no words, repeated rows, a long text."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for i in range(n):
        t = rng.choices(words, k=rng.randrange(1, 120))
        if i % 3 and texts:
            t = texts[rng.randrange(len(texts))].split()
            for _ in range(rng.randrange(0, 1 + len(t) // 8)):
                t[rng.randrange(len(t))] = rng.choice(words)
        texts.append(" ".join(t) + ("\n" if i % 7 == 0 else ""))
    rows = [(i, t, "en", rng.choice("abc")) for i, t in enumerate(texts)]
    rows += [(100, None, None, None), (101, "", "en", "a"), (102, " \n\t", "en", None), (103, "one", "en", "b")]
    rows += [(None, "no id here", "en", "a"), (104, "A\x0bB c " * 30_000, "en", "a"), rows[0], rows[0]]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    # The last columns clash with names that the operators use in their results.
    return spark.createDataFrame([(*r, 0, 1, 2.0, None) for r in made_up()], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text, size):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1)))


@pytest.mark.parametrize("size", [2, 5])
def test_near_copies_match_all_pairs(docs, size):
    sets = {i: shingles(t, size) for i, t, *_ in made_up() if i is not None}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    got = near_dedup.group_near_copies(docs, size).where("doc_id is not null").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), find(i), find(i) == i) for i, s in sets.items()
    }
    left = near_dedup.drop_near_copies(docs, size)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.where("doc_id is not null").collect()) == sorted({find(i) for i in sets})


def test_near_copies_of_a_large_group_are_linked_few_times(spark):
    """Links between candidates grow with the group, not with the keys its members share."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for _ in range(600):
        t = list(base)
        for _ in range(3):
            t[rng.randrange(len(t))] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(t))
    few = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = near_dedup._described(few, 2).select("_set", "_signature").cache()
    labelled = sets.withColumn("_label", F.lit(1).cast("long"))
    assert near_dedup._linked(near_dedup._meeting(sets, *range(1, near_dedup.CHUNKS)), labelled).count() == 0
    first = near_dedup._linked(near_dedup._meeting(sets, 0), sets.withColumn("_label", F.col("_set")))
    assert first.count() <= near_dedup.SLOTS * len(texts)
    assert near_dedup._clusters(sets).select("component").distinct().count() == 1


def test_columns_may_have_any_name(spark):
    names = ["_text_key", "_key", "_doc", "_repeats", "_row", "_set"]
    rows = spark.createDataFrame([(i, "a b c d", *names) for i in range(3)], ["doc_id", "text", *names])
    left = near_dedup.drop_near_copies(rows)
    assert left.columns == rows.columns and [tuple(r) for r in left.collect()] == [(0, "a b c d", *names)]


def test_trees_reach_workers_as_plain_arrays(spark):
    """What is broadcast must load where this package is not installed."""
    code = "import pickle, sys; sys.modules['ticketlens'] = None; print(len(pickle.load(sys.stdin.buffer)))"
    model = quality_model.grow(np.arange(44.0).reshape(2, 22), np.array([0.0, 1.0]))
    done = subprocess.run([sys.executable, "-c", code], input=pickle.dumps(astuple(model)), capture_output=True, check=True)
    assert done.stdout.strip() == b"5"


def test_one_near_copy_stays_where_ids_repeat_or_are_missing(spark):
    words = [[f"{group}{i}" for i in range(60)] for group in "abc"]
    near = [" ".join(w) for w in words], [" ".join([*w, "more"]) for w in words]
    ids = [(1, 1), (None, None), (None, 2)]
    rows = [(i, text) for pair, texts in zip(ids, zip(*near)) for i, text in zip(pair, texts)]
    few = spark.createDataFrame(rows, "doc_id long, text string")
    left = near_dedup.drop_near_copies(few).collect()
    assert sorted(r.text[0] for r in left) == ["a", "b", "c"]
    assert [r.doc_id for r in left if r.text[0] == "c"] == [2]
    assert sum(r.kept for r in near_dedup.group_near_copies(few).collect()) == 3


def test_exact_copies(docs):
    rows = made_up()
    body = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for _, t, *_ in rows]
    best = {}
    for (i, t, *_), b in zip(rows, body):
        best[b] = min(best.get(b, (0, True, 0)), (-len(t or ""), i is None, i or 0)) if b in best else (-len(t or ""), i is None, i or 0)
    got = exact_dedup.find_copies(docs).collect()
    assert len(got) == len(rows) and sum(r.kept for r in got) == len(best)
    want = {i: (best[b][2], body.count(b)) for (i, *_), b in zip(rows, body) if i is not None}
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got if r.doc_id is not None} == want
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(best)


@pytest.mark.parametrize(("least", "most", "vocabulary"), [(1, 7, 12), (3, 14, 60), (40, 60, 400)])
def test_repeated_lines_match_all_pairs(spark, least, most, vocabulary):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(vocabulary)]
    lines = [rng.sample(words, rng.randrange(least, most)) for _ in range(25)]
    for _ in range(60):
        line = list(rng.choice(lines))
        for _ in range(rng.randrange(1, 2 + len(line) // 10)):
            line[rng.randrange(len(line))] = rng.choice(words)
        lines.append(line)
    texts = {i: "\n".join(" ".join(x) for x in lines[i * 5 : i * 5 + 5]) for i in range(17)} | {50: None, 51: ""}
    seen, want = [], {}
    for i, text in sorted(texts.items()):
        want[i] = []
        for k, line in enumerate((text or "").split("\n")):
            if line.split():
                now = set(line.split())
                if any(100 * len(now & s) >= 80 * len(now | s) for s in seen):
                    want[i].append(k)
                seen.append(now)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.removed_lines for r in line_dedup.repeated_lines(docs).collect()} == want
    left = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert left == {
        i: t and "\n".join(x for k, x in enumerate(t.split("\n")) if k not in want[i]) for i, t in texts.items()
    }


def test_lines_of_repeated_rows_long_texts_and_clashing_columns(spark):
    long = [f"w{i}" for i in range(3000)]
    first, own = "Alpha beta gamma\nonly here", "something else entirely"
    rows = [
        (1, first), (1, first), (None, f"alpha  gamma beta\n{own}"),
        (2, " ".join(long)), (3, " ".join(["new", *long[1:]]) + "\nlast words stand"),
    ]
    names = ["_key", "_doc", "_row", "removed_lines", "_text_key", "_set"]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select("*", *(F.lit(n).alias(n) for n in names))
    got = line_dedup.drop_repeated_lines(docs)
    assert got.columns == docs.columns
    found = [(r.doc_id, r.text) for r in got.collect()]
    want = [(1, first), (1, first), (None, own), (2, " ".join(long)), (3, "last words stand")]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_quality_counts_and_filter(docs):
    got = quality_rules.judge(docs)
    for r in got.where("doc_id in (0, 7, 100, 101, 103, 104)").collect():
        words = WORD.findall(r.text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = {w: 0 for w in windows}
        for w in windows:
            counts[w] += 1
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert got.where("kept").count() > 0


def test_mix_comes_near_its_targets(docs):
    rows = mixing.taken_words(mixing.plan_mix(docs)).toPandas()
    assert (rows.taken <= 3 * rows["size"]).all() and len(rows) == docs.count()
    by_source = rows.groupby("source_size").agg({"target": "first", "taken": "sum"})
    assert ((by_source.target - by_source.taken).abs() <= 16).all()
    assert by_source.target.sum() == pytest.approx(rows["size"].sum())
    again = mixing.taken_words(mixing.plan_mix(docs.repartition(5))).toPandas()
    assert sorted(rows.taken) == sorted(again.taken)
    assert mixing.mixed_documents(docs, mixing.plan_mix(docs)).columns == docs.columns


def test_blocks_go_to_the_highest_quotients(spark):
    targets = [(i, float(t)) for i, t in enumerate([1, 53_000, 24_017, 23_005, 480, 7])]
    frame = spark.createDataFrame([(str(i), 1, t, i) for i, t in targets], "_source string, source_size long, target double, _nth long")
    seats = {i: 0 for i, _ in targets}
    for _ in range(round(sum(t for _, t in targets) / 1000)):
        best = max(targets, key=lambda x: (x[1] / (2 * seats[x[0]] + 1), -x[0]))[0]
        seats[best] += 1
    assert {r._nth: r._blocks for r in mixing.apportion(frame, 1000).collect()} == seats


def test_classifiers_learn_and_score_every_row(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(600):
        bad = i % 4 == 0
        t = rng.choices(words, k=40)
        t[5:5] = ["vile"] * bad
        rows.append((i, " ".join(x.upper() + "##" if i % 3 == 0 else x for x in t), int(bad), int(i % 3 > 0)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2], r[3]) for r in rows], "doc_id long, toxic int, quality int")
    for judge, column in ((toxicity.classify, 2), (quality_model.classify, 3)):
        got = judge(docs, labels).collect()
        held = [r for r in got if r.held_out]
        assert len(got) == 601 and held and all(0 <= r.score <= 1 for r in got)
        assert sum(r.predicted == rows[r.doc_id][column] for r in held) >= 0.9 * len(held)


def test_empty_tables(spark, no_docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for rows in (
        near_dedup.group_near_copies(no_docs), exact_dedup.find_copies(no_docs), line_dedup.repeated_lines(no_docs),
        quality_rules.judge(no_docs), mixing.taken_words(mixing.plan_mix(no_docs)),
        toxicity.classify(no_docs, labels), quality_model.classify(no_docs, labels),
    ):
        assert rows.count() == 0


def test_every_neighbouring_pair_is_hashed_once():
    text = "a b c a b"
    assert len(near_dedup.shingles(text, 2)) == len(set(pairwise(text.split())))
