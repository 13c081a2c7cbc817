"""The prefix trie against a plain version that holds every beginning in a dictionary."""

import hashlib
import random

import pytest

from ticketlens.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth int, key string, path string"


def made_up():
    """Made-up chats with common beginnings, equal copies, one long chat, NULLs and repeated turn numbers."""
    rng = random.Random(5)
    chats, turns = {}, [("user", "hi"), ("assistant", "hello"), ("user", "é" * 9), ("system", ""), ("user", "hi there")]
    for i in range(150):
        chats[i * 7 - 50] = [rng.choice(turns) for _ in range(rng.randrange(1, 7))]
    for i in range(40):
        chats[2000 + i] = [turns[0], turns[1]]
    chats[5000] = [turns[i % 5] for i in range(300)]
    rows = [(c, i if i else None, r, t or None) for c, own in chats.items() for i, (r, t) in enumerate(own)]
    return chats, [(*r, 1, "k", "p") for r in rows] + [(None, 1, "user", "lost", 1, "k", "p")]


def plain(chats):
    members, ends, children = {}, {}, {}
    for conv, turns in chats.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
            children.setdefault(tuple(turns[:d]), set()).update(turns[d : d + 1])
        ends.setdefault(tuple(turns), []).append(conv)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        below = [(*path, t) for t in children[path]]
        leaves[path] = sum(leaves[p] for p in below) or 1
        saved[path] = sum(saved[p] for p in below) + (len(members[path]) - 1) * (len(path[-1][1].encode()) if path else 0)
    sha = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return [
        (min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), leaves[p], saved[p], sha(ends.get(p, [])))
        for p, m in members.items()
    ]


@pytest.mark.parametrize("block", [20, 150, prefix_trie.BLOCK])
def test_every_node_matches_the_plain_version(spark, block):
    chats, rows = made_up()
    chats |= {9001: [], 9002: []}  # without turns
    ids = spark.createDataFrame([(c, 1) for c in [*chats, 9001, None]], "conv_id long, turn int")
    got = prefix_trie.prefix_nodes(spark.createDataFrame(rows, SCHEMA), ids, block).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain(chats), key=str)


def test_repeated_rows_are_turns_and_no_rows_give_none(spark):
    rows = spark.createDataFrame([(1, 1, "user", "x")] * 3, "conv_id int, turn int, role string, text string")
    assert sorted(r.depth for r in prefix_trie.prefix_nodes(rows).collect()) == [0, 1, 2, 3]
    assert prefix_trie.prefix_nodes(rows.limit(0)).count() == 0


def test_the_middle_is_inserted_first():
    tree = prefix_trie.SearchTree()
    order = list(prefix_trie._middle_first(1023))
    assert sorted(order) == list(range(1023))
    for i in order:
        tree.insert([i])
    steps, below = 0, [tree.middle[0]]
    while below := [x for at in below for x in (tree.low[at], tree.high[at]) if x]:
        steps += 1
    assert steps == 9
