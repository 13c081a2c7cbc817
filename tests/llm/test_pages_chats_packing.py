"""URL filtering, chat formatting and packing on small made-up rows."""

import json
import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ticketlens.llm import chat_format, jobs, packing, url_filter

PARTS = st.lists(st.sampled_from(["<", "[", "\\", "/", "s>", "INST]", "</s>", "[INST]", "[/INST]", "a", "\n"]), max_size=8).map("".join)


@given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant"]), PARTS), PARTS), max_size=4))
def test_turns_come_back_as_they_were(turns):
    text, mask = chat_format.render(turns)
    assert chat_format.parse(text) == turns
    learned = [chat_format.unescape(text[a:b]) for a, b in zip(mask[::2], mask[1::2])]
    assert learned == [t for r, t in turns if r == "assistant"]


def test_layouts_lead_to_the_same_turns():
    known = {chat_format.fingerprint(x.paths): x for x in chat_format.LAYOUTS}
    turns = [("user", "q"), ("assistant", "a")]
    for record in (
        {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]},
        {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
        {"prompt": "q", "completion": "a"},
        {"instruction": "q", "output": "a"},
    ):
        assert chat_format.canonical_turns(record, known) == turns
    with pytest.raises(ValueError, match="unheard"):
        chat_format.canonical_turns({"unheard": 1}, known)


def test_digest_reads_conversations_back(spark):
    rows = [(i % 3 if i % 5 else None, i, json.dumps({"prompt": f"t{i}"})) for i in range(20)] + [(9, None, None)]
    records = spark.createDataFrame(rows, "conv_id long, turn int, record string")
    got = {r.conv_id: r.n_turns for r in chat_format.digest(chat_format.format_records(records)).collect()}
    assert got == {None: 4, 0: 5, 1: 6, 2: 5, 9: 0}


def test_records_without_a_layout_are_kept_apart(spark):
    turn = {"role": "user", "content": "q"}
    records = [{"messages": [turn]}, {"messages": []}, {"messages": [{**turn, "name": "x"}]}, {"unheard": 1}, [1], 3]
    rows = [(1, i, json.dumps(r)) for i, r in enumerate(records)] + [(1, 9, "{no json"), (2, 0, None)]
    formatted = chat_format.format_records(spark.createDataFrame(rows, "conv_id long, turn int, record string"))
    assert {r.turn for r in formatted.where("conv_id = 1 and rejected is not null").collect()} == {2, 3, 4, 5, 9}
    got = {r.conv_id: (r.n_turns, r.n_rejected) for r in chat_format.digest(formatted).collect()}
    assert got == {1: (1, 5), 2: (0, 0)}
    assert chat_format.digest(formatted.limit(0)).count() == 0


def test_rules_and_malformed_urls(spark):
    urls = {
        "https://a.net/x": ("a.net", "/x", "net/", "block"),
        "http://EXAMPLE.net/en/1?q#f": ("example.net", "/en/1", "example.net/en/", "allow"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://m.example.com/de/": ("m.example.com", "/de/", "example.com/de/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "a.net/x": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "<p>plain words here") for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.judge(pages, jobs.URL_RULES).collect()}
    assert got == dict(enumerate(urls.values()))


def test_hosts_are_blocked_on_enough_evidence(spark):
    rows = [(f"good{i}.org", 0) for i in range(20) for _ in range(50)] + [("bad.org", 1)] * 60 + [("few.org", 1)]
    got = {r.host: r for r in url_filter.reputations(spark.createDataFrame(rows, "host string, bad int")).collect()}
    assert got["bad.org"].bad_at_least > 0.5 > got["few.org"].bad_at_least and got["good1.org"].bad_share < 0.1
    assert url_filter.reputations(spark.createDataFrame([], "host string, bad int")).count() == 0


@pytest.mark.parametrize("suffix", ["org", "com.br", "co.uk"])
def test_thin_hosts_are_judged_by_their_own_site(spark, suffix):
    rows = [(f"good{i}.{suffix}", 0) for i in range(20) for _ in range(50)] + [(f"s{i}.bad.{suffix}", 1) for i in range(40)] * 2
    got = {r.host: r for r in url_filter.reputations(spark.createDataFrame(rows, "host string, bad int")).collect()}
    assert got[f"s1.bad.{suffix}"].bad_at_least > 0.5 > got[f"good1.{suffix}"].bad_share


@pytest.mark.parametrize("most", [1023, 60, 700])
def test_plan_places_every_piece_and_fills_sequences(most):
    rng = random.Random(most)
    lengths = [rng.randint(1, most) for _ in range(5000)]
    histogram = {k: lengths.count(k) for k in set(lengths)}
    runs = packing.plan(histogram, 1024)
    used = np.zeros(max(first + n for _, _, n, first, _ in runs), int)
    for length, _, n, first, _ in runs:
        used[first : first + n] += length
    assert used.max() <= 1024 and used.sum() == sum(lengths)
    room: list[int] = []  # first-fit decreasing
    for length in sorted(lengths, reverse=True):
        i = next((i for i, r in enumerate(room) if r >= length), None)
        if i is None:
            room.append(1024 - length)
        else:
            room[i] -= length
    assert len(used) <= len(room) * 1.005


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    texts = {1: "Hello  world's\n\n end", 2: None, 3: "", 4: "wörd 123 " * 2000, 5: "a <|endoftext|> b", 6: " \x1c x　y  "}
    docs = spark.createDataFrame([*texts.items(), (None, "x"), (1, texts[1])], "doc_id long, text string")
    rows = packing.pack(docs, jobs.tokenizer_ranks()).toPandas()
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in texts.items():
        ids = np.array([*known.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = rows[rows.doc_id == i].drop_duplicates("piece").sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length.iloc[1:] == 1024).all()
        assert [zlib.crc32(ids[s : s + n].tobytes()) for s, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id").length.cumsum() - rows.length == rows.offset).all()
    assert packing.pack(docs.limit(0), jobs.tokenizer_ranks()).count() == 0
