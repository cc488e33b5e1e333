"""Turn chat records of many layouts into training text with a loss mask.

A record is a JSON object: a list of messages, or single fields such as a prompt and its
response. The paths of its nested fields are hashed, and the hash selects one of the declared
LAYOUTS, which says where roles and texts are. The resulting turns are written with a
template whose control strings cannot occur inside a role or text: there, and for control
strings of other common templates too, a backslash is put after the first character. This
can be undone exactly, so the turns can be read back from the training text.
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

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
#: Beginnings of control strings: of this template, and of others that a tokenizer may know.
_CONTROL = r"(?=\||/?s>|/?SYS>|/?INST\]|/?AVAILABLE_TOOLS\]|/?TOOL_CALLS\])"
_PLAIN = re.compile(r"([<\[])(\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_WRITTEN = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.S)


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    Either ``messages`` names a list whose elements have a role and a text field, or ``fields``
    pairs roles with top-level fields in order; texts of neighbours with one role are joined by
    an empty line. ``roles`` renames roles.
    """

    messages: str | None = None
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()
    roles: tuple[tuple[str, str], ...] = ()

    def paths(self) -> set[str]:
        if self.messages:
            return {f"{self.messages}[]", f"{self.messages}[].{self.role}", f"{self.messages}[].{self.text}"}
        return {field for _, field in self.fields}


LAYOUTS = (
    Layout(messages="messages", role="role", text="content"),
    Layout(messages="conversations", role="from", text="value", roles=(("human", "user"), ("gpt", "assistant"))),
    Layout(fields=(("user", "prompt"), ("assistant", "response"))),
    Layout(fields=(("user", "prompt"), ("assistant", "completion"))),
    Layout(fields=(("user", "question"), ("assistant", "answer"))),
    Layout(fields=(("user", "instruction"), ("assistant", "output"))),
    Layout(fields=(("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout(fields=(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
)
_KNOWN_PATHS = frozenset().union(*(layout.paths() for layout in LAYOUTS))


def field_paths(value: object, path: str = "") -> set[str]:
    """Paths of all fields of a JSON value; ``[]`` stands for the elements of a list."""
    if isinstance(value, dict):
        return set().union(*({f"{path}.{k}".lstrip(".")} | field_paths(v, f"{path}.{k}".lstrip(".")) for k, v in value.items()))
    if isinstance(value, list):
        return {f"{path}[]"}.union(*(field_paths(x, f"{path}[]") for x in value))
    return set()


def fingerprint(paths: set[str]) -> str:
    """Hash of the paths that any layout knows, so further fields of a record don't matter."""
    return hashlib.blake2b("\n".join(sorted(paths & _KNOWN_PATHS)).encode(), digest_size=8).hexdigest()


_BY_FINGERPRINT = {fingerprint(layout.paths()): layout for layout in LAYOUTS}
#: Many writers leave null fields out, so no message of a record may have a role, or none a text.
_BY_FINGERPRINT |= {
    fingerprint({f"{layout.messages}[]", *(f"{layout.messages}[].{field}" for field in fields)}): layout
    for layout in LAYOUTS if layout.messages for fields in ((), (layout.role,), (layout.text,))}


def canonical_turns(record: str | None) -> list[tuple[str, str]] | None:
    """Role and text of every turn of a JSON record; None if it is no object of a known layout.

    A missing or null role or text is empty.
    """
    try:
        value = json.loads(record or "null")
    except ValueError:
        return None
    layout = _BY_FINGERPRINT.get(fingerprint(field_paths(value))) if isinstance(value, dict) else None
    if layout is None:
        return None
    if layout.messages:
        names = dict(layout.roles)
        found = ((m.get(layout.role), m.get(layout.text)) for m in value[layout.messages] if isinstance(m, dict))
        return [(names.get(role, str(role or "")), "" if text is None else str(text)) for role, text in found]
    turns: list[tuple[str, str]] = []
    for role, field in layout.fields:
        text = "" if value[field] is None else str(value[field])
        if turns and turns[-1][0] == role:
            turns[-1] = (role, "\n\n".join(x for x in (turns[-1][1], text) if x))
        else:
            turns.append((role, text))
    return turns


def escape(text: str) -> str:
    """Break up control strings, reversibly."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """Undo escape()."""
    return _ESCAPED.sub(r"\1\2", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Training text of some turns, and the spans (start, end) of it that count for the loss: what the assistant says."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = TURN + escape(role) + TEXT, escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The turns that render() wrote."""
    return [(unescape(role), unescape(text)) for role, text in _WRITTEN.findall(formatted)]


def formatted_chats(records: DataFrame) -> DataFrame:
    """Format records (conv_id, record), one row per input row.

    Returns conv_id, formatted and loss_spans (start and end in characters). Both are null
    for records of no known layout; a record without turns gives an empty text.
    """
    def convert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            turns = [canonical_turns(record) for record in frame["record"]]
            written = [(None, None) if x is None else render(x) for x in turns]
            yield pd.DataFrame({
                "conv_id": frame["conv_id"], "formatted": [text for text, _ in written],
                "loss_spans": [None if spans is None else [{"start": a, "end": b} for a, b in spans] for _, spans in written]})

    return records.select("conv_id", "record").mapInPandas(
        convert, "conv_id long, formatted string, loss_spans array<struct<start: long, end: long>>")


def chat_digests(chats: DataFrame) -> DataFrame:
    """Check sums of formatted chats, taken from what can be read back from them.

    turns_sha256 covers role, line feed, text and line feed of every turn, loss_sha256 all
    text under the loss mask without escapes; lengths are in characters.
    """
    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for conv_id, formatted, spans in zip(frame["conv_id"], frame["formatted"], frame["loss_spans"], strict=True):
                turns = read_back(formatted)
                loss = "".join(unescape(formatted[s["start"]:s["end"]]) for s in spans)
                rows.append((
                    conv_id, len(turns), hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest(),
                    len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(formatted)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return chats.where(F.col("formatted").isNotNull()).mapInPandas(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
