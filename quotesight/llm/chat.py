"""Chat formatting with a loss mask, for any template that renders turns to text.

The template is a black box. A conversation is rendered turn by turn: what
each further turn appends to the output is that turn's span, and rendering the
turn once more with a probe in place of its text shows which part of the span
is the text itself. A template that changes what it wrote for earlier turns is
detected, and only turns after the last change keep their place in the mask.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Turns are (role, text) pairs.
Template = Callable[[list[tuple[str, str]]], str]
PROBE = "\ue000"
#: A bracket that begins a control string, or might with what comes after the text, and the backslashes behind it.
_CONTROL = re.compile(r"([<\[])(\\*)(?=/?(?:s(?:>|\Z)|INST|SYS|TURN|[IST]\w{0,3}\Z|\Z))")
_TURN = re.compile(
    r"\[INST\] (?P<user>.*?) \[/INST\]|\[TURN (?P<role>(?:[^\]\\]|\\.)*)\] (?P<other>.*?) \[/TURN\]| (?P<assistant>.*?)</s>", re.DOTALL
)


_ROLE_MARK, _BACKSLASHED = r"([\]\\])", r"\\\1"


def escape(text: str) -> str:
    """Make control strings in a text harmless: one more backslash after their first character."""
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _CONTROL.sub(lambda m: m[1] + m[2][1:], text)


def instruction_template(turns: list[tuple[str, str]]) -> str:
    """User turns in [INST] marks, assistant turns closed by </s>, others in [TURN role] marks."""
    marks = {"user": ("[INST] ", " [/INST]"), "assistant": (" ", "</s>")}
    parts = []
    for role, text in turns:
        before, after = marks.get(role) or (f"[TURN {re.sub(_ROLE_MARK, _BACKSLASHED, role)}] ", " [/TURN]")
        parts += [before, escape(text), after]
    return "".join(parts)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``instruction_template`` wrote, from its output alone; what follows an unreadable place is left out."""
    turns, at = [], 0
    while match := _TURN.match(formatted, at):
        kind = match.lastgroup
        role = re.sub(r"\\(.)", r"\1", match["role"], flags=re.DOTALL) if kind == "other" else kind
        turns.append((role, unescape(match[kind])))
        at = match.end()
    return turns


def locate_turns(turns: list[tuple[str, str]], template: Template) -> tuple[str, list[tuple[int, int] | None], bool]:
    """The rendered conversation, where each turn's text stands in it, and whether history was rewritten.

    A place is None if the template moved or changed the turn later, or left
    its text out or altered it beyond what the probe shows.
    """
    output, places, rewritten = template([]), [], False
    for i, (role, text) in enumerate(turns):
        longer = template(turns[: i + 1])
        if not longer.startswith(output):
            rewritten = True
            same = len(os.path.commonprefix([output, longer]))
            places = [p if p and p[1] <= same else None for p in places]
        probed = template([*turns[:i], (role, PROBE)])
        at = probed.rfind(PROBE)
        after = len(probed) - at - 1
        fits = at >= 0 and longer[:at] == probed[:at] and len(longer) >= at + after and longer.endswith(probed[at + 1 :])
        places.append((at, len(longer) - after) if fits else None)
        output = longer
    return output, places, rewritten


def format_conversations(
    turns: DataFrame, template: Template = instruction_template, read: Callable[[str], str] = unescape,
    parse: Callable[[str], list[tuple[str, str]]] = read_turns, key: str = "conv_id", trained: str = "assistant",
) -> DataFrame:
    """One row per conversation: its formatted text, its loss mask and what reads back from them.

    ``turns`` has ``key``, ``turn``, ``role`` and ``text``. Returned are
    ``formatted``, ``loss_spans`` (start and end of each text to learn, those
    of role ``trained``), ``rewritten``, ``n_turns``, ``formatted_chars``,
    ``turns_sha256`` (role, line break, text, line break of each turn) and
    ``loss_chars`` and ``loss_sha256`` of the masked text. All of these are read
    back from the formatted text, the turns by ``parse`` and a masked text by
    ``read``, so a template that loses or changes a turn shows in them.

    Turns are taken in the order of ``turn``, null last, then role and text;
    repeated rows are turns of their own. Null roles and texts are empty, and
    rows without a key form one conversation. A conversation is one output row,
    so it is gathered in one task, conversation after conversation.
    """
    schema = (
        f"{key} {turns.schema[key].dataType.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long, rewritten boolean, loss_spans array<struct<start: long, end: long>>, formatted string"
    )

    def formatted(conversation: object, own: list[tuple[str, str]]) -> dict:
        output, places, rewritten = locate_turns(own, template)
        seen = parse(output)
        spans = [p for (role, _), p in zip(own, places, strict=True) if p and role == trained]
        learnt = "".join(read(output[a:b]) for a, b in spans)
        digest = lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
        return {
            key: conversation, "n_turns": len(seen), "turns_sha256": digest("".join(f"{role}\n{text}\n" for role, text in seen)),
            "loss_chars": len(learnt), "loss_sha256": digest(learnt), "formatted_chars": len(output), "rewritten": rewritten,
            "loss_spans": [{"start": a, "end": b} for a, b in spans], "formatted": output,
        }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = pa.schema({
            key: kind, "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(),
            "formatted_chars": pa.int64(), "rewritten": pa.bool_(), "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})), "formatted": pa.string(),
        })
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        done = (formatted(k, [(role, text) for _, role, text in own]) for k, own in itertools.groupby(rows, key=lambda r: r[0]))
        while some := list(itertools.islice(done, 200)):
            yield pa.RecordBatch.from_pylist(some, schema=types)

    kind = pa.int64() if turns.schema[key].dataType.simpleString() == "bigint" else pa.string()
    rows = turns.select(key, "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartition(key).sortWithinPartitions(key, F.asc_nulls_last("turn"), "role", "text").select(key, "role", "text")
    return ordered.mapInArrow(run, schema)
