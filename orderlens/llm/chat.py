"""Chat transcripts rendered with turn marks that a parser reads back exactly."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.workers import ship_package

# A turn is "### ROLE\nTEXT\n</turn>\n". "### " and "</turn>" are its control strings; inside a
# text each gets one more backslash than it already has, and a mark after a backslash is text.
MARK = re.compile(r"(?<!\\)(?:### |</turn>)")
MARKED = re.compile(r"(\\*)(### |</turn>)")
ESCAPED = re.compile(r"\\(\\*)(### |</turn>)")


def render(role: str, text: str) -> tuple[str, int, int]:
    """One turn as the template writes it, and where its text starts and ends there.

    The text goes in as it is; if the parser does not read the same turn back, its control
    strings are escaped."""
    head = "### " + role.replace("\\", "\\\\").replace("\n", "\\n") + "\n"
    for body in (text, MARKED.sub(r"\\\1\2", text)):
        turn = f"{head}{body}\n</turn>\n"
        if parse(turn) == [(role, text)]:
            return turn, len(head), len(head) + len(body)
    raise ValueError("a turn cannot be read back")


def parse(formatted: str) -> list[tuple[str, str]] | None:
    """The turns of a formatted text, or None if it does not follow the template."""
    turns, at = [], 0
    while at < len(formatted):
        line = formatted.find("\n", at)
        mark = MARK.search(formatted, line + 1)
        if not formatted.startswith("### ", at) or line < 0 or mark is None or mark[0] != "</turn>":
            return None
        end = mark.start() - 1
        if end <= line and formatted[line:mark.start()] != "\n\n" or formatted[end] != "\n":
            return None
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], formatted[at + 4:line])
        turns.append((role, unescape(formatted[line + 1:end])))
        at = mark.end() + 1
        if formatted[mark.end():at] != "\n":
            return None
    return turns


def unescape(body: str) -> str:
    return ESCAPED.sub(r"\1\2", body)


def format_chats(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render every conversation; one row per turn, whose ``formatted`` texts in order of
    ``position`` make up the conversation.

    Columns: ``conv_id``, ``position`` (from 0), ``formatted``, and ``loss_start`` and
    ``loss_end``, the code points of ``formatted`` that a model is trained on: the text of the
    ``trained_role``, null for other turns. Every turn has been parsed back and found equal.
    Turns are taken by ``turn`` (null last), then role and text; repeated rows count each. A
    null role or text counts as empty, and rows without a ``conv_id`` form one conversation.
    A task reads its conversations turn by turn, so a very long one needs no more memory than
    its longest turn. An empty table gives no rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, position = object(), 0
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                position = position + 1 if conv_id == current else 0
                current = conv_id
                turn, start, end = render(role, text)
                rows.append((conv_id, position, turn, *((start, end) if role == trained_role else (None, None))))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [
                    batch.schema.field(0).type, pa.int64(), pa.string(), pa.int64(), pa.int64()], strict=True)],
                    ["conv_id", "position", "formatted", "loss_start", "loss_end"])

    ship_package(conversations.sparkSession)
    turns = (conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                  F.coalesce("text", F.lit("")).alias("text"))
             .repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text")
             .select("conv_id", "role", "text"))
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return turns.mapInArrow(run, f"conv_id {id_type}, position long, formatted string, loss_start long, loss_end long")


def chat_digests(formatted: DataFrame) -> DataFrame:
    """What the formatted conversations say when read back, one row per conversation: the number
    of turns, a digest of roles and texts, length and digest of the unescaped text under the
    loss mask, and the length of the whole."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sums = object(), None
        for batch in batches:
            rows = []
            for conv_id, text, start, end in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if conv_id != current or sums is None:
                    if sums:
                        rows.append(closed(current, sums))
                    current, sums = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in parse(text):
                    sums[0] += 1
                    sums[1].update(f"{role}\n{said}\n".encode())
                if start is not None:
                    learned = unescape(text[start:end])
                    sums[2] += len(learned)
                    sums[3].update(learned.encode())
                sums[4] += len(text)
            if rows:
                yield table(rows, batch.schema.field(0).type)
        if sums:
            yield table([closed(current, sums)], batch.schema.field(0).type)

    def closed(conv_id, sums) -> tuple:
        return conv_id, sums[0], sums[1].hexdigest(), sums[2], sums[3].hexdigest(), sums[4]

    def table(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        kinds = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds, strict=True)],
                                          ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    ship_package(formatted.sparkSession)
    turns = (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position")
             .select("conv_id", "formatted", "loss_start", "loss_end"))
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return turns.mapInArrow(run, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, "
                                 "loss_sha256 string, formatted_chars long")
