"""Scores and targets of the document operators against plain versions, on made-up rows."""

import math
import random
import re
from collections import Counter

import pytest
import xxhash

from ticketlens.llm import mixing, quality_rules, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(n=90, seed=6):
    """Made-up texts: clean ones, ones with symbols, and ones with repeated lines; some odd rows."""
    rng = random.Random(seed)
    clean, junk = [f"w{i}" for i in range(60)], ["###", "buy|now", "$$$", "<b>", "w1", "w2"]
    texts = []
    for i in range(n):
        lines = [" ".join(rng.choice(junk if i % 3 == 1 else clean) for _ in range(12)) for _ in range(rng.randrange(1, 9))]
        if i % 3 == 2:
            lines += [lines[0], " ", " ", lines[0]]
        texts.append("\n".join(lines))
    return [*enumerate(texts), (1000, None), (1001, ""), (1002, "\n\n"), (None, texts[0]), (0, texts[0])]


def test_form_counts_and_word_ratios(spark):
    rows = prose()
    form, counts, trusted = {}, Counter(), Counter()
    for i, (doc, text) in enumerate(rows):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        found = Counter(_bucket(w) for w in words)
        symbols, repeated = len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines))
        form[i] = (doc, len(words), symbols, repeated, found)
        counts += found
        if len(words) >= 50 and 50 * symbols <= len(words) and not repeated:
            trusted += found
    n, t, many = sum(counts.values()), sum(trusted.values()), quality_rules.BUCKETS
    assert t
    ratio = {b: round(1000 * math.log((trusted[b] + many * c / n / 2) / (t + many / 2) / (c / n))) for b, c in counts.items()}
    want = [
        (doc, size, symbols, repeated, round(sum(ratio[b] * k for b, k in found.items()) / 1000 / size, 9) if size else 0.0)
        for doc, size, symbols, repeated, found in form.values()
    ]
    got = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_symbols, r.n_dup_lines, round(r.score, 9)) for r in got), key=str) == sorted(want, key=str)


def _bucket(word):
    value = xxhash.xxh64(word.encode(), seed=42).intdigest()
    return (value - (1 << 64) * (value >> 63)) % quality_rules.BUCKETS


@pytest.mark.parametrize("seed", range(3))
def test_targets_follow_weights_and_caps(spark, seed):
    """Weights 1, 2, 3 repeat over the sources in order; no target exceeds three times its source."""
    rng = random.Random(seed)
    sizes = {s: rng.choice([400, 3_000, 40_000]) + i for i, s in enumerate(["B", "a", "b", "z", "é", None])}
    rows = [(i, "x " * (n // 4 + (n % 4 if k == 0 else 0)), s) for i, (s, n, k) in enumerate((s, n, k) for s, n in sizes.items() for k in range(4))]
    weight = {s: 1 + i % 3 for i, s in enumerate(sizes)}
    target, left, free = {}, float(sum(sizes.values())), set(sizes)
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if share * weight[s] > 3 * sizes[s]}
        for s in full or free:
            target[s] = 3.0 * sizes[s] if full else share * weight[s]
        left -= sum(target[s] for s in full)
        free = free - full if full else set()
    got = mixing.taken_words(mixing.plan_mix(spark.createDataFrame(rows, "doc_id long, text string, source string"))).collect()
    assert {r.source_size: round(r.target, 3) for r in got} == {sizes[s]: round(t, 3) for s, t in target.items()}


def test_reputation_shrinks_to_site_and_suffix(spark):
    """Bad pages of many small hosts of one site, against a plain version of the same estimate."""
    rng = random.Random(2)
    pages = [(f"h{i}.site{i % 7}.{'org' if i % 7 < 4 else 'com'}", int(rng.random() < (0.8 if i % 7 == 3 else 0.1))) for i in range(60) for _ in range(rng.randrange(1, 9))]

    def grouped(labels):
        out = {}
        for host, bad in pages:
            n, b = out.get(key := ".".join(host.split(".")[-labels:]), (0, 0))
            out[key] = n + 1, b + bad
        return out

    def strength(groups):
        k, t, b = len(groups), sum(n for n, _ in groups.values()), sum(b for _, b in groups.values())
        squares = sum(x * x / n for n, x in groups.values())
        between, within = (squares - b * b / t) / max(k - 1, 1), (b - squares) / max(t - k, 1)
        size = (t - sum(n * n for n, _ in groups.values()) / t) / max(k - 1, 1)
        below = between + (size - 1) * within
        return 1 / min(max((between - within) / below if below > 0 else 0, 1e-4), 0.5) - 1

    prior = {"": (sum(b for _, b in pages) + 0.5) / (len(pages) + 1)}
    for labels in (1, 2, 3):
        groups = grouped(labels)
        m = strength(groups)
        prior = {g: (b + prior[g.partition(".")[2] if labels > 1 else ""] * m) / (n + m) for g, (n, b) in groups.items()}
    got = {r.host: r.bad_share for r in url_filter.reputations(spark.createDataFrame(pages, "host string, bad int")).collect()}
    assert got == pytest.approx(prior)
