"""Chat formatting: bring chat records of any known layout to one template.

A record is a JSON object with one or more turns. Its layout is recognised by a hash of
its nested field paths, and that fingerprint selects a ``Layout``: a declarative list that
says where roles and texts lie. New layouts are data, not code.

Every turn becomes ``[INST]role[/INST]text</s>``. Control strings inside a role or a text
are escaped with one backslash after their first character, which is undone exactly when
read back, so a text can never end its own turn. A mask gives the span of each assistant
text, the part a model learns from.

Records are formatted one by one and a conversation is the sequence of its records, so a
conversation of any length is never gathered in memory.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.text import id_text

OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"
LEARNED_ROLE = "assistant"
_CONTROL = r"(/?(?:s>|INST\]))"
_RAW = re.compile(r"([<\[])(\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)


def escape(text: str) -> str:
    return _RAW.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


@dataclass(frozen=True)
class Layout:
    """``paths``: the record's field paths, ``[]`` standing for a list's elements.

    ``turns``: in order, a role and the field with its text; or, for a list of turns,
    one entry whose role is the path of the role field. ``roles`` renames roles.
    """

    paths: tuple[str, ...]
    turns: tuple[tuple[str, str], ...]
    roles: tuple[tuple[str, str], ...] = ()


LAYOUTS = (
    Layout(("messages[].content", "messages[].role"), (("messages[].role", "messages[].content"),)),
    Layout(
        ("conversations[].from", "conversations[].value"),
        (("conversations[].from", "conversations[].value"),),
        (("human", "user"), ("gpt", "assistant")),
    ),
    Layout(("prompt",), (("user", "prompt"),)),
    Layout(("completion",), (("assistant", "completion"),)),
    Layout(("completion", "prompt"), (("user", "prompt"), ("assistant", "completion"))),
    Layout(("instruction", "output"), (("user", "instruction"), ("assistant", "output"))),
    Layout(("data.role", "data.text"), (("data.role", "data.text"),)),
)


def paths_of(value: object, at: str = "") -> set[str]:
    """Every path that ends in a value. An empty list or object ends its own path."""
    if isinstance(value, dict) and value:
        return set().union(*(paths_of(v, f"{at}.{k}" if at else k) for k, v in value.items()))
    if isinstance(value, list) and value:
        return set().union(*(paths_of(v, f"{at}[]") for v in value))
    return {at}


def fingerprint(paths: set[str] | tuple[str, ...]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def _values(record: object, path: str) -> list[object]:
    """The values at a path, one for each list element on the way."""
    found = [record]
    for step in path.split("."):
        name, many = step.removesuffix("[]"), step.endswith("[]")
        found = [v[name] for v in found]
        found = [x for v in found for x in v] if many else found
    return found


def canonical_turns(record: object, layouts: dict[str, Layout]) -> list[tuple[str, str]]:
    """(role, text) of each turn; an unknown layout is an error that names its paths, as
    leaving turns out would change the conversation. NULL roles and texts are empty, and so
    is a record whose only field is an empty list."""
    if isinstance(record, dict) and list(record.values()) == [[]]:
        return []
    paths = paths_of(record)
    layout = layouts.get(fingerprint(paths))
    if layout is None:
        raise ValueError(f"no layout for a record with the fields {sorted(paths)}")
    renamed, turns = dict(layout.roles), []
    for role, text in layout.turns:
        texts = _values(record, text)
        roles = _values(record, role) if "." in role else [role] * len(texts)
        turns += [(renamed.get(r, r) or "", t or "") for r, t in zip(roles, texts, strict=True)]
    return turns


def render(turns: list[tuple[str, str]]) -> tuple[str, list[int]]:
    """The formatted turns and the loss mask: start and end of each assistant text."""
    out, mask, at = [], [], 0
    for role, text in turns:
        head, body = f"{OPEN}{escape(role)}{CLOSE}", escape(text)
        if role == LEARNED_ROLE:
            mask += [at + len(head), at + len(head) + len(body)]
        out.append(f"{head}{body}{END}")
        at += len(out[-1])
    return "".join(out), mask


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted string, exactly as they were before ``render``."""
    turns = []
    for turn in formatted.split(END)[:-1]:
        role, _, text = turn.removeprefix(OPEN).partition(CLOSE)
        turns.append((unescape(role), unescape(text)))
    return turns


def format_records(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Adds ``formatted`` and ``loss_mask`` to rows with ``conv_id``, ``turn`` (their order) and
    ``record`` (JSON). A NULL record has no turns. Where the record is no JSON, or no layout fits
    it, both are NULL and ``rejected`` says why."""
    known = {fingerprint(x.paths): x for x in layouts}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            done = []
            for record in b["record"]:
                try:
                    done.append((*render(canonical_turns(json.loads(record), known) if record is not None else []), None))
                except (ValueError, TypeError, AttributeError) as error:
                    done.append((None, None, str(error)))
            yield pd.concat([b[["conv_id", "turn"]], pd.DataFrame(done, columns=["formatted", "loss_mask", "rejected"], index=b.index)], axis=1)

    rows = records.select(id_text("conv_id"), id_text("turn"), "record")
    done = rows.mapInPandas(run, "conv_id string, turn string, formatted string, loss_mask array<int>, rejected string")
    return done.withColumns({c: F.col(c).cast(records.schema[c].dataType) for c in ("conv_id", "turn")})


class _Digest:
    """What is kept of a conversation while its formatted records pass by."""

    def __init__(self) -> None:
        self.turns, self.learned = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = self.rejected = 0

    def add(self, formatted: str | None, mask: list[int] | None) -> None:
        if formatted is None:
            self.rejected += 1
            return
        for role, text in parse(formatted):
            self.turns.update(f"{role}\n{text}\n".encode())
            self.n_turns += 1
        for start, end in zip(mask[::2], mask[1::2], strict=True):
            text = unescape(formatted[start:end])
            self.learned.update(text.encode())
            self.loss_chars += len(text)
        self.chars += len(formatted)

    def row(self) -> tuple:
        return self.n_turns, self.turns.hexdigest(), self.loss_chars, self.learned.hexdigest(), self.chars, self.rejected


def digest(formatted: DataFrame) -> DataFrame:
    """Per conversation, read back from the output of ``format_records``: its turns, the text
    under the loss mask, the formatted length and ``n_rejected``, the records left out because no
    layout fits. Rows of one turn number go by their text.

    The rows of a conversation pass by in order and are dropped at once, so one that holds
    a large part of all rows needs no more memory than any other.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, state = None, None
        for b in batches:
            done = []
            for conv, text, mask in zip(b["_conv"], b["formatted"], b["loss_mask"], strict=True):
                if state is None or conv != now:
                    if state is not None:
                        done.append((now, *state.row()))
                    now, state = conv, _Digest()
                state.add(text, mask)
            yield pd.DataFrame(done, columns=names)
        if state is not None:
            yield pd.DataFrame([(now, *state.row())], columns=names)

    names = ["_conv", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_rejected"]
    kind = formatted.schema["conv_id"].dataType.simpleString()
    # As text, so that a NULL id is a value like any other.
    rows = formatted.select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("_conv"), "turn", "formatted", "loss_mask")
    return (
        rows.repartition("_conv")
        .sortWithinPartitions("_conv", "turn", "formatted")
        .mapInPandas(run, "_conv string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_rejected long")
        .select(F.nullif("_conv", F.lit("")).cast(kind).alias("conv_id"), *names[1:])
    )
