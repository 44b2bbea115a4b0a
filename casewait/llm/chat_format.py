"""Chat conversations as training text, with typed content parts.

A turn's content is a list of text, image, audio and document parts. A visitor
flattens it: text is escaped, anything else becomes a placeholder in order,
with its reference and the tokens it expands to. Turns are written as

    <|role|>\\n content <|end|>\\n

Control strings of this and other common templates inside texts are escaped
with a backslash, so they can always be told from markup and read back. Each
turn is one row; a conversation is its rows in order, so it never has to fit
into one value. The loss mask covers the assistants' content.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Control strings that may not appear in formatted text unescaped.
CONTROL = ["<|", "|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
ESCAPED = re.compile(r"\\|(?=" + "|".join(map(re.escape, CONTROL)) + ").", re.DOTALL)
UNESCAPED = re.compile(r"\\(.)", re.DOTALL)
TURN = re.compile(r"<\|(.*?)\|>\n(.*)<\|end\|>\n", re.DOTALL)

#: Types of a text part; without a type, a part is text.
TEXT_TYPES = ("text", "", None)

PART = "struct<type: string, text: string, reference: string, width: int, height: int, seconds: double, pages: int>"
FORMATTED = (
    "conv_id long, turn long, formatted string, loss_start long, loss_chars long, "
    "attachments array<struct<position: int, type: string, reference: string, tokens: long>>"
)


def escape(text: str) -> str:
    """Text without control strings: a backslash follows the first character of each, and each backslash."""
    return ESCAPED.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return UNESCAPED.sub(r"\1", text)


@dataclass
class PartVisitor:
    """Flattens content parts into text with placeholders and records the attachments.

    Tokens are those an attachment expands to: one per image patch, audio
    frame group or part of a document page.
    """

    patch: int = 28
    tokens_per_second: float = 12.5
    tokens_per_page: int = 1024
    attachments: list[dict] = field(default_factory=list)

    def flatten(self, parts: list[dict | None] | None) -> str:
        """A turn's content; texts that follow each other are joined first, as they may form a control string together."""
        joined: list[dict] = []
        for part in filter(None, parts or []):
            if joined and part["type"] in TEXT_TYPES and joined[-1]["type"] in TEXT_TYPES:
                joined[-1] = {**part, "text": (joined[-1]["text"] or "") + (part["text"] or "")}
            else:
                joined.append(part)
        return "".join(map(self.visit, joined))

    def visit(self, part: dict) -> str:
        return getattr(self, f"visit_{part['type'] or 'text'}", self.visit_other)(part)

    def visit_text(self, part: dict) -> str:
        return escape(part["text"] or "")

    def visit_image(self, part: dict) -> str:
        patches = [-(-(part[side] or 0) // self.patch) for side in ("width", "height")]
        return self._attached(part, patches[0] * patches[1])

    def visit_audio(self, part: dict) -> str:
        return self._attached(part, round((part["seconds"] or 0) * self.tokens_per_second))

    def visit_document(self, part: dict) -> str:
        return self._attached(part, (part["pages"] or 0) * self.tokens_per_page)

    def visit_other(self, part: dict) -> str:
        """A part of unknown type keeps its place but expands to nothing."""
        return self._attached(part, 0)

    def _attached(self, part: dict, tokens: int) -> str:
        position = len(self.attachments)
        kind, reference = part["type"], part["reference"]
        self.attachments.append({"position": position, "type": kind, "reference": reference, "tokens": tokens})
        return f"<|{escape(kind)}:{position}|>"


def text_part(text: Column) -> Column:
    """A text column as content of one part."""
    rest = "null as reference, null as width, null as height, null as seconds, null as pages"
    part = F.struct(F.lit("text").alias("type"), text.alias("text"), *map(F.expr, rest.split(", ")))
    return F.array(part).cast(f"array<{PART}>")


def _formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            visitor = PartVisitor()
            content = visitor.flatten(row["parts"])
            head = f"<|{escape(row['role'] or '')}|>\n"
            learned = len(content) if row["role"] == "assistant" else 0
            rows.append((row["conv_id"], row["turn"], f"{head}{content}<|end|>\n", len(head), learned, visitor.attachments))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), SCHEMA.types, strict=True)] if rows else [pa.array([], t) for t in SCHEMA.types],
            schema=SCHEMA,
        )


SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("turn", pa.int64()),
        ("formatted", pa.string()),
        ("loss_start", pa.int64()),
        ("loss_chars", pa.int64()),
        (
            "attachments",
            pa.list_(
                pa.struct([("position", pa.int32()), ("type", pa.string()), ("reference", pa.string()), ("tokens", pa.int64())])
            ),
        ),
    ]
)


def format_turns(turns: DataFrame) -> DataFrame:
    """One formatted row per turn from (conv_id, turn, role, parts).

    ``loss_start`` and ``loss_chars`` mark the characters to learn from. A null
    role is written as an empty one, null content as none.
    """
    return turns.select("conv_id", "turn", "role", "parts").mapInArrow(_formatted, FORMATTED)


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and content of a formatted turn; attachments stay placeholders."""
    role, content = TURN.fullmatch(formatted).groups()
    return unescape(role), unescape(content)


DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


class _Conversation:
    """Running sums over the turns of one conversation."""

    def __init__(self):
        self.n, self.chars, self.learned = 0, 0, 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int, length: int) -> None:
        role, text = read_turn(formatted)
        learned = unescape(formatted[start : start + length])
        self.n, self.chars, self.learned = self.n + 1, self.chars + len(formatted), self.learned + len(learned)
        self.turns.update(f"{role}\n{text}\n".encode())
        self.loss.update(learned.encode())

    def row(self) -> list:
        return [self.n, self.turns.hexdigest(), self.learned, self.loss.hexdigest(), self.chars]


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in DIGESTS.split(", ")]

    def out(rows: list) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)], names)

    now, sums = None, None
    for batch in batches:
        done = []
        for conv, formatted, start, length in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
            if sums is None or conv != now:
                if sums is not None:
                    done.append([now, *sums.row()])
                now, sums = conv, _Conversation()
            sums.add(formatted, start, length)
        yield out(done)
    if sums is not None:
        yield out([[now, *sums.row()]])


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and sum up each conversation.

    Turns stream through in order with one running hash per conversation, so a
    conversation of any length needs no more memory than a batch of turns.
    """
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_chars").mapInArrow(_digested, DIGESTS)
