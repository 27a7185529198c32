"""Chat formatting whose output a deterministic parser reads back exactly.

Each turn is rendered between control strings. The rendered text is parsed
again and compared with the source; turns that come back differently, because
their text holds control strings or looks escaped, are escaped, until the
round trip is identical. Escaping puts a backslash before a control string, so
it is undone by taking one away.

    system     <s><<SYS>> text <</SYS>></s>
    user       <s>[INST] text [/INST]</s>
    assistant  <s> text </s>
    others     <s>[ROLE:name] text [/ROLE]</s>
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame

_CONTROL = r"(?:</?s>|\[/?INST\]|<</?SYS>>|\[ROLE:|\[/ROLE\])"
_ANY = re.compile(r"\\*" + _CONTROL)
_BARE = re.compile(r"(?<!\\)" + _CONTROL)
_ESCAPED = re.compile(r"\\(\\*" + _CONTROL + ")")
_FRAME = {"system": ("<<SYS>> ", " <</SYS>>"), "user": ("[INST] ", " [/INST]"), "assistant": (" ", " ")}
_HEAD = re.compile(r"<s>(?:(<<SYS>>) |(\[INST\]) |\[ROLE:([^\]]*)\] | )")
_ROLES = {"<<SYS>>": "system", "[INST]": "user"}


def escape(text: str) -> str:
    return _ANY.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def _frame(role: str) -> tuple[str, str]:
    return _FRAME.get(role) or (f"[ROLE:{quote(role, safe='')}] ", " [/ROLE]")


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """role, text and the text's place in ``formatted`` of every turn; ValueError if it breaks the grammar."""
    turns, at = [], 0
    while at < len(formatted):
        head = _HEAD.match(formatted, at)
        if not head:
            raise ValueError(f"no turn starts at character {at}")
        role = _ROLES.get(head[1] or head[2]) or ("assistant" if head[3] is None else unquote(head[3]))
        closing = _frame(role)[1] + "</s>"
        end = formatted.find(closing, head.end())
        if end < 0 or _BARE.search(formatted, head.end(), end):
            raise ValueError(f"the turn at character {at} holds a control string or has no end")
        turns.append((role, unescape(formatted[head.end():end]), head.end(), end))
        at = end + len(closing)
    return turns


def _reads_back(role: str, text: str, shown: str) -> bool:
    opening, closing = _frame(role)
    try:
        return [t[:2] for t in parse(f"<s>{opening}{shown}{closing}</s>")] == [(role, text)]
    except ValueError:
        return False


def render(turns: list[tuple[str, str]]) -> str:
    """The conversation as one text that ``parse`` turns back into ``turns``."""
    shown = [text if _reads_back(role, text, text) else escape(text) for role, text in turns]
    formatted = "".join(f"<s>{_frame(role)[0]}{text}{_frame(role)[1]}</s>" for (role, _), text in zip(turns, shown))
    if [t[:2] for t in parse(formatted)] != turns:
        raise ValueError("a conversation does not survive the round trip")
    return formatted


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): conv_id, formatted, loss_spans.

    ``loss_spans`` are start and end (in characters, one after the other) of
    the assistant's texts, the only ones to learn from. Turns are in ascending
    order, null first; equal turns are kept and ordered by role and text. Null
    roles and texts count as empty. A conversation is one training text and so
    must fit into a task's memory; conversations are streamed one by one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.large_string()), ("loss_spans", pa.list_(pa.int64()))])
        current, own, done = None, [], []

        def finish() -> None:
            formatted = render(own)
            spans = [x for role, _, start, end in parse(formatted) if role == "assistant" for x in (start, end)]
            done.append({"conv_id": current, "formatted": formatted, "loss_spans": spans})

        for rows in batches:
            for conv, role, text in zip(*(rows.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv != current:
                    if own:
                        finish()
                    current, own = conv, []
                own.append((role or "", text or ""))
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=schema).cast(pa.schema([schema.field(0), ("formatted", pa.string()), schema.field(2)]))
                done.clear()
        if own:
            finish()
            yield pa.RecordBatch.from_pylist(done, schema=schema).cast(pa.schema([schema.field(0), ("formatted", pa.string()), schema.field(2)]))

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, "conv_id long, formatted string, loss_spans array<long>")


def chat_digests(chats: DataFrame) -> DataFrame:
    """What a reader of ``format_chats``' output gets: turns and loss text of each conversation, as digests."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            out = []
            for chat in rows.to_pylist():
                turns = parse(chat["formatted"])
                said = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text, _, _ in turns).encode())
                spans = chat["loss_spans"]
                loss = "".join(unescape(chat["formatted"][a:b]) for a, b in zip(spans[::2], spans[1::2]))
                out.append({"conv_id": chat["conv_id"], "n_turns": len(turns), "turns_sha256": said.hexdigest(), "loss_chars": len(loss),
                            "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(), "formatted_chars": len(chat["formatted"])})
            if out:
                yield pa.RecordBatch.from_pylist(out)

    return chats.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
