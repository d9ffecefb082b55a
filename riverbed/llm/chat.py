"""Chat transcripts as training text, with typed content parts and a loss mask.

A turn's content is a list of parts.  A visitor turns texts into escaped text and
images, audio and documents into ordered placeholders, noting what each refers to
and how many tokens it expands to.  Every turn is formatted on its own; the turns
of a conversation in order are its text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

TURN, CONTENT, END = "<|turn|>", "<|content|>", "<|end|>"
_TURN = regex.compile(r"<\|turn\|>(.*?)<\|content\|>(.*)<\|end\|>", regex.DOTALL)
_PLACEHOLDER = regex.compile(r"<\|(?:image|audio|document) \d+\|>")
PARTS = "array<struct<type:string,text:string,ref:string,size:bigint>>"


def escape(text: str) -> str:
    """Control strings start with <| and a letter; in texts each <| gets a second bar."""
    return text.replace("<|", "<||")


def unescape(text: str) -> str:
    return text.replace("<||", "<|")


class ContentVisitor:
    """Flattens content parts; ``size`` is pixels, milliseconds or characters by type."""

    PIXELS_PER_TOKEN, MILLISECONDS_PER_TOKEN, CHARACTERS_PER_TOKEN = 784, 40, 4

    def __init__(self):
        self._pieces: list[str] = []
        self._texts: list[str] = []
        self.attachments: list[dict] = []

    def content(self) -> str:
        """All parts so far; texts that follow each other are escaped as one."""
        self._pieces.append(escape("".join(self._texts)))
        self._texts = []
        return "".join(self._pieces)

    def visit(self, part: dict | None) -> None:
        if part is None:
            return
        visit = getattr(self, f"visit_{part['type']}", None)
        if visit is None:
            raise ValueError(f"unknown content type {part['type']!r}")
        visit(part)

    def visit_text(self, part: dict) -> None:
        self._texts.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        self._attach("image", part, self.PIXELS_PER_TOKEN)

    def visit_audio(self, part: dict) -> None:
        self._attach("audio", part, self.MILLISECONDS_PER_TOKEN)

    def visit_document(self, part: dict) -> None:
        self._attach("document", part, self.CHARACTERS_PER_TOKEN)

    def _attach(self, kind: str, part: dict, per_token: int) -> None:
        self._pieces.append(f"{escape(''.join(self._texts))}<|{kind} {len(self.attachments) + 1}|>")
        self._texts = []
        self.attachments.append({"type": kind, "ref": part["ref"], "tokens": -(-(part["size"] or 0) // per_token)})


_FORMATTED = (StructType().add("formatted", StringType()).add("loss_start", LongType()).add("loss_length", LongType())
              .add("attachments", ArrayType(StructType().add("type", StringType()).add("ref", StringType())
                                            .add("tokens", LongType()))))


def format_turns(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``turns`` (conv_id, turn, role, parts: PARTS) with each turn's text.

    Adds formatted, loss_start and loss_length (the code points that are
    trained on: the content of ``trained_role``) and attachments (type, ref,
    tokens; numbered from 1 in each turn).  Null roles, parts and texts are
    empty.  Existing columns of those names are replaced.
    """
    @F.arrow_udf(_FORMATTED)
    def column(roles: pa.Array, parts: pa.Array) -> pa.Array:
        rows = []
        for role, content in zip(roles.to_pylist(), parts.to_pylist()):
            visitor = ContentVisitor()
            for part in content or []:
                visitor.visit(part)
            start, text = f"{TURN}{escape(role or '')}{CONTENT}", visitor.content()
            rows.append({"formatted": start + text + END, "loss_start": len(start),
                         "loss_length": len(text) if role == trained_role else 0, "attachments": visitor.attachments})
        return pa.array(rows, pa.struct([
            ("formatted", pa.string()), ("loss_start", pa.int64()), ("loss_length", pa.int64()),
            ("attachments", pa.list_(pa.struct([("type", pa.string()), ("ref", pa.string()),
                                                ("tokens", pa.int64())])))]))
    added = turns.withColumn("_formatted", column("role", "parts"))
    return added.withColumns({name: F.col(f"_formatted.{name}") for name in _FORMATTED.names}).drop("_formatted")


def written_text(content: str) -> str:
    """The text parts of formatted content."""
    return "".join(map(unescape, _PLACEHOLDER.split(content)))


def parse_turn(formatted: str) -> tuple[str, str]:
    """Role and content text of a formatted turn, without placeholders."""
    role, content = _TURN.fullmatch(formatted).groups()
    return unescape(role), written_text(content)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What each conversation says and trains on, read back from its formatted turns.

    Returns conv_id, n_turns, turns_sha256 (role, line end, text, line end of
    each turn), loss_chars and loss_sha256 (the unescaped text under the loss
    mask) and formatted_chars.  Turns of equal number go by their text.  Rows
    stream through a task in order, so a conversation may be of any length.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row():
            return pa.RecordBatch.from_pylist([dict(zip(names, (
                conv, n, turns.hexdigest(), chars, loss.hexdigest(), length)))], schema)
        schema = pa.schema([(name, pa.string() if "sha" in name else pa.int64()) for name in names])
        conv, n, chars, length, turns, loss = None, 0, 0, 0, hashlib.sha256(), hashlib.sha256()
        for batch in batches:
            done = []
            for own, text, start, size in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if n and own != conv:
                    done.append(row())
                    n, chars, length, turns, loss = 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                conv, n, length = own, n + 1, length + len(text)
                turns.update("{}\n{}\n".format(*parse_turn(text)).encode())
                trained = written_text(text[start:start + size])
                chars += len(trained)
                loss.update(trained.encode())
            yield from done
        if n:
            yield row()

    return (formatted.select("conv_id", "formatted", "loss_start", "loss_length", "turn").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long"))


def text_turns(conversations: DataFrame) -> DataFrame:
    """Plain rows (conv_id, turn, role, text) as turns whose content is one text part."""
    part = F.struct(F.lit("text").alias("type"), F.col("text"), F.lit(None).cast("string").alias("ref"),
                    F.lit(None).cast("bigint").alias("size"))
    return conversations.select("conv_id", "turn", "role", F.array(part).alias("parts"))
