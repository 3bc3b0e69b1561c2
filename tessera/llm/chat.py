"""Conversations as training texts: typed content parts in, marked-up turns out.

A message is a list of parts (text, image, audio or document).  A visitor with one
method per kind of part flattens them into ordered text: text parts are escaped,
the others become placeholders, and their references and expanded token counts are
recorded as attachments.  A turn is written as

    ### user: How are you? </turn>

A text may itself hold these control strings.  Every backslash, ``#``, ``<`` and
``[`` of a text gets a backslash before it, so no control string can arise from a
text, and :func:`read_back` gives each text exactly as it was.

Each turn is formatted on its own, so a conversation of any length needs no more
memory than its longest turn; its text is its turns' texts in order.

Defined cases: null texts and roles are empty; a null list has no parts; turns with
equal numbers are ordered by their formatted text, null numbers come first; an empty
table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A part as Spark has it: text parts have ``text``, attachments ``ref`` and ``units``.
PART = "struct<kind:string,text:string,ref:string,units:long>"
#: Tokens that one unit of an attachment takes: a tile of an image, a second of sound, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 800}
#: Roles whose texts a model is trained to write.
LEARNED = frozenset({"assistant"})

TURNS = ("conv_id long, turn long, formatted string, learn_from int, learn_to int, "
         "attachments array<struct<kind:string,ref:string,tokens:long>>")

_CONTROL = re.compile(r"[\\#<\[]")
_CONTROL_IN_ROLE = re.compile(r"[\\#<\[:]")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"### ((?:\\.|[^\\:])*): ((?:\\.|[^\\<])*) </turn>\n", re.DOTALL)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


class Flattener:
    """Visits the parts of a message in order, giving their text and keeping their attachments."""

    def __init__(self) -> None:
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> str:
        kind = part["kind"] or "text"
        if kind != "text" and kind not in TOKENS_PER_UNIT:
            raise ValueError(f"no such kind of part: {kind}")
        return getattr(self, f"visit_{kind}")(part)

    def visit_text(self, part: dict) -> str:
        return _CONTROL.sub(r"\\\g<0>", part["text"] or "")

    def visit_image(self, part: dict) -> str:
        return self._place(part, "image")

    def visit_audio(self, part: dict) -> str:
        return self._place(part, "audio")

    def visit_document(self, part: dict) -> str:
        return self._place(part, "document")

    def _place(self, part: dict, kind: str) -> str:
        self.attachments.append({"kind": kind, "ref": part["ref"], "tokens": TOKENS_PER_UNIT[kind] * (part["units"] or 0)})
        return f"[{kind} {len(self.attachments)}]"


def format_turn(role: str | None, parts: list[dict] | None) -> tuple[str, int, int, list[dict]]:
    """The turn's text, the span in it to learn (empty for other roles), and its attachments."""
    visitor = Flattener()
    head = "### " + _CONTROL_IN_ROLE.sub(r"\\\g<0>", role or "") + ": "
    body = "".join(map(visitor.visit, parts or []))
    return f"{head}{body} </turn>\n", len(head), len(head) + len(body) * (role in LEARNED), visitor.attachments


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns of formatted text; placeholders stay as they are."""
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn at character {at}")
        turns.append((unescape(found[1]), unescape(found[2])))
        at = found.end()
    return turns


def text_part(text: Column) -> Column:
    """A message of one text part."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("long").alias("units")))


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())]))
    for batch in batches:
        done = [format_turn(r, p) for r, p in zip(batch.column("role").to_pylist(), batch.column("parts").to_pylist())]
        text, begin, end, attached = zip(*done) if done else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("turn"), pa.array(text, pa.string()), pa.array(begin, pa.int32()), pa.array(end, pa.int32()), pa.array(attached, kinds)],
            ["conv_id", "turn", "formatted", "learn_from", "learn_to", "attachments"])


def format_turns(messages: DataFrame) -> DataFrame:
    """Each row of ``messages(conv_id, turn, role, parts)`` as its piece of the conversation's text, with its span to learn."""
    rows = messages.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", F.col("parts").cast(f"array<{PART}>").alias("parts"))
    return rows.mapInArrow(_format, TURNS)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation of turns that come in order, from what their formatted text says."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    now, state = None, None

    def row() -> list:
        n, turns, chars, loss, size = state
        return [now, n, turns.hexdigest(), chars, loss.hexdigest(), size]

    for batch in batches:
        done = []
        for conv, text, begin, end in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "learn_from", "learn_to"))):
            if state is None or conv != now:
                if state is not None:
                    done.append(row())
                now, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, said in read_back(text):
                state[0] += 1
                state[1].update(f"{role}\n{said}\n".encode())
            learned = unescape(text[begin:end])
            state[2] += len(learned)
            state[3].update(learned.encode())
            state[4] += len(text)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], names)
    if state is not None:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row()] if now is not None else
                                         [pa.array([None], pa.int64()), *(pa.array([x]) for x in row()[1:])], names)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Turns, characters and SHA-256 digests of each conversation, read back from :func:`format_turns`' output.

    Turns stream through in order, so no conversation is ever held as a whole.
    """
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInArrow(_digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
