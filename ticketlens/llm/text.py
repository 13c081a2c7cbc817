"""Words, white space and small table helpers shared by the document operators."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = (" ", "\t", "\n", "\x0b", "\x0c", "\r")
WORD_RE = re.compile(WORD)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_MIX = np.uint64(0x9E3779B97F4A7C15)


def whole(text: Column | str) -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def word_list(text: Column | str) -> Column:
    return F.regexp_extract_all(whole(text), F.lit(WORD), F.lit(0))


def without_spaces(text: Column | str) -> Column:
    out = whole(text)
    for c in SPACES:
        out = F.replace(out, F.lit(c), F.lit(""))
    return out


def id_text(name: str) -> Column:
    """An id column as text under its own name, as pandas would turn whole numbers with NULLs into fractions."""
    return F.col(name).cast("string").alias(name)


def held_out(doc_id: Column | str) -> Column:
    """True for the fifth of all ids that models never learn from."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes so that every bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def word_hashes(words: list[str]) -> np.ndarray:
    """64-bit hashes of words; each distinct word is hashed once."""
    if not words:
        return np.empty(0, np.uint64)
    return pd.util.hash_array(np.array(words, dtype=object), categorize=True)


def chained(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` neighbouring words."""
    out = hashes[: len(hashes) - size + 1]
    for i in range(1, size):
        out = mixed(out) + hashes[i : len(hashes) - size + 1 + i]
    return mixed(out)


def runs(batches: Iterable[pd.DataFrame], by: list[str]) -> Iterator[pd.DataFrame]:
    """The consecutive rows that agree in ``by``, as one frame each, from sorted batches.
    A run that spans batches is joined, so runs must be bounded by the caller's keys."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[by]
        starts = np.flatnonzero((keys != keys.shift()).any(axis=1).to_numpy())
        if held and (held[-1][by].iloc[-1] != keys.iloc[0]).any():
            yield pd.concat(held) if len(held) > 1 else held[0]
            held = []
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            if start:
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
            held.append(batch.iloc[start:end])
    if held:
        yield pd.concat(held)


def keep_once(rows: DataFrame, repeats: str, keys: list[str], names: list[str]) -> DataFrame:
    """``rows`` with one of each set that agrees in ``keys``. ``repeats`` says how many agree, so
    that only rows which do repeat are compared."""
    once, more = rows.where(F.col(repeats) == 1), rows.where(F.col(repeats) > 1)
    return once.select(*names).unionByName(more.dropDuplicates(keys).select(*names))
