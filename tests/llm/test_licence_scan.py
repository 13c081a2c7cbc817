"""The licence scan: phrases against a plain search, notices by planting them."""

import random
import re

import pytest

from ticketlens.llm import licence_scan
from ticketlens.llm.licences import NOTICES, PHRASES

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score double, labels string, _text string"


def made_up():
    """Made-up texts from the notices' own words in random order, with phrases here and there, and odd rows."""
    rng = random.Random(4)
    words = sorted({w for n in NOTICES for w in n.text.split()})
    phrases = ["CC-BY", "cc\nby", "General Public License", "all rights reserved.", "all rights", "ALL RIGHTS  Reserved", "É", "cc bý"]
    texts = [" ".join(rng.choice(phrases if rng.random() < 0.1 else words) for _ in range(rng.randrange(1, 90))) for _ in range(80)]
    texts += [None, "", " \n", "cc", "by", "general public licence", "x " * 600_000 + "cc by " * 3, "cc by", "cc by"]
    return list(enumerate(texts)) + [(None, "cc by"), (3, texts[3])]


def plain(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]
    at, labels = [], set()
    for phrase, label in PHRASES:
        own = phrase.split()
        found = [i for i in range(len(words)) if words[i : i + len(own)] == own]
        at += found
        labels |= {label} if found else set()
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(labels))


def test_phrases_match_a_plain_search(spark):
    rows = made_up()
    got = licence_scan.scan(spark.createDataFrame([(*r, 0.5, "x", "y") for r in rows], SCHEMA)).collect()
    assert sorted((tuple(r)[:6] for r in got), key=str) == sorted(((i, *plain(t)) for i, t in rows), key=str)
    assert all(0 <= r.score <= 1 and set(r.base_labels.split(",")) <= {*r.labels.split(","), ""} for r in got)
    assert licence_scan.scan(spark.createDataFrame([], SCHEMA)).count() == 0


def licence_words(notice):
    return [w.decode() for w in licence_scan.words_of(notice.text)]


@pytest.fixture(scope="module")
def found(spark):
    """Texts of common words with one notice each, as it is, with a word added, or with its words far apart."""
    rng = random.Random(9)
    common = "the a to of and in is for it with you this by be are or at one if not work file free use can".split()
    rows = []
    for i, notice in enumerate(NOTICES):
        words = notice.text.split()
        filler = [rng.choice(common) for _ in range(200)]
        added = ([*words[:k], "really", *words[k:]] for k in range(1, len(words) + 1))
        edited = next(w for w in added if all(r in " ".join(x.decode() for x in licence_scan.words_of(" ".join(w))) for r in notice.required))
        rows += [(4 * i, " ".join(filler[:90] + words + filler[90:])), (4 * i + 1, " ".join(filler[:50] + edited + filler[50:]))]
        rows += [(4 * i + 2, " ".join(filler)), (4 * i + 3, " the of to a in is ".join(licence_words(notice)))]
    got = licence_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    return {r.doc_id: (r.labels.split(","), r.score) for r in got}


@pytest.mark.parametrize("i", range(len(NOTICES)))
def test_notices_are_found_and_plain_text_is_left_alone(found, i):
    assert NOTICES[i].label in found[4 * i][0] and found[4 * i][1] > 0.99
    assert NOTICES[i].label in found[4 * i + 1][0]
    assert found[4 * i + 2] == ([""], 0.0)
    assert NOTICES[i].label not in found[4 * i + 3][0]
