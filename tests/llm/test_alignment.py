"""Token alignment against a plain version that works through each text byte by byte."""

import hashlib
import json
import os
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ticketlens.llm import alignment, jobs, packing
from ticketlens.llm.tokens import parsed_ranks, plain_encoder

LONG = "Some longer text, with 12 numbers; naïve words über 東京 and  double  spaces.\n\n"
ROWS = [
    (1, "Hello world, hello again"), (2, None), (3, ""), (4, LONG * 5), (5, "a lower ▁ block"),
    (6, LONG * 4 + "▁" + LONG * 4), (7, " \n x"), (8, "<|endoftext|> </s> plain"), (9, "x" * 700),
    (None, "Hello world"), (1, "Hello world, hello again"), (4, LONG * 5), (4, LONG * 5 + "!"),
]


def plain(rows):
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, jobs.PIECES_FILE))
    names = {i: t for t, i in json.load(open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8"))["model"]["vocab"].items()}
    size_b = lambda i: 1 if second.is_byte(i) else len(second.id_to_piece(i).replace("▁", " ").encode())
    texts, counts = [], Counter()
    for doc, text in rows:
        groups, links = [], []
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text and "▁" not in text else []
        if b:
            # Each character of a byte-level token stands for one byte.
            ends_a, ends_b = np.cumsum([len(names[i]) for i in a]), np.cumsum([size_b(i) for i in b])
            assert ends_a[-1] == ends_b[-1] == len(text.encode()) + 1
            i = j = 0
            for end in sorted({*ends_a} & {*ends_b}):
                p, q = int(np.searchsorted(ends_a, end)) + 1, int(np.searchsorted(ends_b, end)) + 1
                groups.append(",".join(map(str, a[i:p])) + "|" + ",".join(map(str, b[j:q])))
                links.append((a[p - 1], b[q - 1]))
                i, j = p, q
        counts.update(links)
        texts.append((doc, len(a) if b else 0, len(b), groups, links))
    best = defaultdict(int)
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return [
        (doc, n_a, n_b, len(g), len(l), sum(counts[x] == best[x[1]] for x in l), sum(counts[x] for x in l), g and hashlib.sha256(";".join(g).encode()).hexdigest() or "")
        for doc, n_a, n_b, g, l in texts
    ]


@pytest.mark.parametrize("part", [alignment.PART, 40, 3])
def test_every_document_matches_the_plain_version(spark, part):
    docs = spark.createDataFrame([(*r, 7, "x") for r in ROWS], "doc_id long, text string, _part int, _key string")
    got = alignment.align(docs, jobs.tokenizer_ranks(), jobs.piece_model(), part).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain(ROWS), key=str)


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    got = alignment.align(docs, jobs.tokenizer_ranks(), jobs.piece_model())
    assert got.count() == 0 and got.schema["doc_id"].dataType.simpleString() == "int"


IDS = st.lists(st.integers(0, 9), max_size=3)
PAIR = st.tuples(IDS, IDS)
FRAGMENT = st.one_of(
    st.builds(lambda h: alignment.Fragment(h, "", ([], []), 0), PAIR),
    st.builds(lambda h, t: alignment.Fragment(h, "1|2;", t, 2), PAIR, PAIR),
)


@given(FRAGMENT, FRAGMENT, FRAGMENT)
def test_joining_fragments_is_associative(x, y, z):
    assert alignment.joined(alignment.joined(x, y), z) == alignment.joined(x, alignment.joined(y, z))


@pytest.mark.parametrize("span", [1, 5, 64])
def test_byte_ranges_do_not_change_the_groups(span):
    whole = alignment.aligner(jobs.tokenizer_ranks(), jobs.piece_model())(LONG)
    cut = alignment.aligner(jobs.tokenizer_ranks(), jobs.piece_model(), span)(LONG)
    assert whole[:3] == cut[:3] and (whole[3] == cut[3]).all()


def test_parts_are_encoded_like_the_whole():
    encode = plain_encoder(parsed_ranks(jobs.tokenizer_ranks()))
    found = alignment.parts(LONG * 3, 10)
    assert " ".join(found) == LONG * 3 and len(found) > 10
    assert reduce(list.__add__, (encode(" " + p) for p in found)) == encode(" " + LONG * 3)


@pytest.mark.parametrize("end", ["", "b", "\nb"])
def test_very_long_white_space_is_encoded(end):
    from tokenizers import Tokenizer

    text = "a " + "\n" * 1_100_000 + " " + end
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert plain_encoder(parsed_ranks(jobs.tokenizer_ranks()))(text) == known.encode(text, add_special_tokens=False).ids
    assert packing.token_ids(text, jobs.tokenizer_ranks())[:-1].tolist() == known.encode(text, add_special_tokens=False).ids
