"""Links between rows under common keys, against all pairs."""

import numpy as np
import pytest

from ticketlens.llm.overlap import SMALL, meetings


def groups(ids, links):
    """The smallest id that each id is connected with."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


@pytest.mark.parametrize("part", [7, 10_000])
def test_links_connect_what_all_pairs_connect(part):
    rng = np.random.default_rng(4)
    # Many small groups, and one that is too large to be compared together with others.
    key = np.sort(np.append(rng.integers(0, 60, 500), np.full(SMALL + 50, 30)))
    ids, value = rng.permutation(len(key)), rng.integers(0, 3000, len(key))

    def near(columns, i, j):
        return np.abs(columns[2][i] - columns[2][j]) <= 40

    parts = ((key[a : a + part], ids[a : a + part], value[a : a + part]) for a in range(0, len(key), part))
    found = [tuple(x) for frame in meetings(parts, 10_000, near) for x in frame[["a", "b"]].to_numpy().tolist()]
    every = [
        (int(ids[i]), int(ids[j]))
        for i in range(len(key))
        for j in range(i + 1, len(key))
        if key[i] == key[j] and abs(value[i] - value[j]) <= 40
    ]
    assert groups(ids.tolist(), found) == groups(ids.tolist(), every)


def test_rows_of_a_large_group_are_compared_within_their_reach_only():
    rng = np.random.default_rng(5)
    key, value = np.repeat([1, 2], [20, 3 * SMALL]), np.append(np.arange(20), np.sort(rng.integers(0, 20_000, 3 * SMALL)))
    ids, compared = rng.permutation(len(key)), []

    def near(columns, i, j):
        apart = np.abs(columns[2][i] - columns[2][j])
        compared.extend(apart.tolist())
        return apart <= 40

    def reach(columns):
        return np.searchsorted(columns[0] * 100_000 + columns[2], columns[0] * 100_000 + columns[2] + 40, side="right")

    found = [tuple(x) for frame in meetings(iter([(key, ids, value)]), 10_000, near, reach) for x in frame.to_numpy().tolist()]
    every = [(i, j) for i in range(len(key)) for j in range(i + 1, len(key)) if key[i] == key[j] and value[j] - value[i] <= 40]
    assert groups(ids.tolist(), found) == groups(ids.tolist(), [(int(ids[i]), int(ids[j])) for i, j in every])
    assert max(compared) <= 40


def test_all_rows_of_neighbouring_crowded_keys_are_joined():
    most = 10
    # The first key fills a part and leaves a few rows for the next one, which ends in another crowded key.
    key = np.repeat([1, 2], [100_003, most + 5])
    ids = np.arange(len(key))

    def never(columns, i, j):
        return np.zeros(np.broadcast(i, j).shape, bool)

    parts = ((key[part], ids[part]) for part in (slice(0, 100_000), slice(100_000, None)))
    found = [x for frame in meetings(parts, most, never) for x in frame.to_numpy().tolist()]
    root = groups(ids.tolist(), found)
    assert [root[i] for i in ids.tolist()] == np.repeat([0, 100_003], [100_003, most + 5]).tolist()
