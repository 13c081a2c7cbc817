"""Byte-pair encoding of plain text from a table of ranks, for texts of any shape."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable

# How the vocabulary's texts are split before byte pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The splitting pattern runs out of stack on white space longer than about 700,000 characters.
LONG = 100_000
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG)


def parsed_ranks(ranks: str) -> dict[bytes, int]:
    """Token to id, from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}


def plain_encoder(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    """A function from text to ids that knows no special tokens."""
    import tiktoken

    known = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        if len(text) < 2 * LONG:
            return known.encode_ordinary(text)
        ids, start = [], 0
        for run in _LONG_SPACE.finditer(text):
            # The last white-space character goes with the word behind it, the others are one piece.
            end = run.end() - (run.end() < len(text))
            ids += known.encode_ordinary(text[start : run.start()]) + known._encode_single_piece(text[run.start() : end])
            start = end
        return ids + known.encode_ordinary(text[start:])

    return encode
