"""Packing tokenised documents into training sequences of a fixed length.

Documents are tokenised and closed with an end id. Only documents longer than
a sequence are cut. The pieces are packed by best-two-fit: a sequence is
filled greedily with the longest pieces that fit; then its smallest piece is
replaced by two unpacked ones that together fill the larger gap more tightly.

Pieces of equal length are interchangeable, so the plan is made from the
number of pieces of each length: at most ``capacity`` counts, whatever the
size of the corpus. Equal sequences are planned once with their number.
Spark then numbers the pieces of each length and looks each one up.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, pre_tokenizers

from casewait.llm.common import Staging, number_rows, read_table

END_ID = 0

class TextEncoder:
    """Token ids of texts under a byte-level BPE tokenizer with word ends that drops white space.

    Lines of Latin letters, digits and marks take a short cut: their words are
    closed with a control character that stands for the word end, and
    tiktoken merges by the same ranks. All other lines take the tokenizer's
    whole path. Both give the same ids, as lines never share a token.
    """

    END = "\x1e"
    LATIN = r"[A-Za-zÀ-ÖØ-öø-ÿ \n!-&(-@\[-`{}~]*+"
    SHORT_CUT = re.compile(rf"{LATIN}(?:\|(?!>){LATIN})*+")
    # The most common kind of text: its marks stand alone, so plain replacements find them.
    LETTERS = r"[A-Za-zÀ-ÖØ-öø-ÿ \n]*+"
    PROSE = re.compile(rf"{LETTERS}(?:[.,](?![.,]){LETTERS})*+")
    MARKS = re.compile(r"[0-9]|[!-/:-@\[-`{-~]+")

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        written = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        # How the vocabulary writes each byte that occurs in a Latin text.
        latin = [chr(c) for c in range(256)]
        byte_of = {w: b for c in latin for w, b in zip(written.pre_tokenize_str(c)[0][0], c.encode(), strict=True)}
        ranks = {}
        for token, rank in self.tokenizer.get_vocab(with_added_tokens=False).items():
            word_end = token.endswith("</w>")
            data = [byte_of.get(c) for c in (token[:-4] if word_end else token)]
            if None not in data:
                ranks[bytes(data) + self.END.encode() * word_end] = rank
        pattern = rf"[^{self.END} \n]+{self.END}"
        self.short = tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    def _short_cut(self, text: str) -> bytes:
        if self.PROSE.fullmatch(text):
            closed = text.lower().replace(",", f"{self.END},{self.END}").replace(".", f"{self.END}.{self.END}")
        else:
            closed = self.MARKS.sub(rf"{self.END}\g<0>{self.END}", text.lower())
        closed = closed.replace(" ", f"{self.END} ").replace("\n", f"{self.END}\n") + self.END
        return self.short.encode_to_numpy(closed).astype("<u4", copy=False).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of the text as little-endian unsigned 32-bit integers."""
        text = text or ""
        if self.SHORT_CUT.fullmatch(text):
            return self._short_cut(text)
        return b"".join(
            self._short_cut(line)
            if self.SHORT_CUT.fullmatch(line)
            else np.array(self.tokenizer.encode(line, add_special_tokens=False).ids, "<u4").tobytes()
            for line in text.split("\n")
        )


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int, with_ids: bool = True) -> DataFrame:
    """Tokenise ``text`` and cut it: one row per piece with piece, start, length, ids_crc32 and ids.

    ``ids`` are 4 bytes each, little-endian; leave them out if only the layout
    is needed. A null or empty text is just the end id. The tokenizer's
    definition is read on the driver and sent along, so executors need no
    file. Other columns are kept.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    added = {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
    added |= {"ids": pa.binary()} if with_ids else {}
    own = [c for c in docs.columns if c not in ("text", "piece", "start", "length", "ids_crc32", "ids")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(definition.value)
        end, size = np.array([END_ID], "<u4").tobytes(), 4 * capacity
        for batch in batches:
            row, pieces = [], []
            for i, text in enumerate(batch.column(len(own))):
                ids = encoder.encode(text.as_py()) + end
                for n, at in enumerate(range(0, len(ids), size)):
                    part = ids[at : at + size]
                    row.append(i)
                    pieces.append((n, at // 4, len(part) // 4, zlib.crc32(part), part)[: len(added)])
            kept = batch.select(own).take(pa.array(row, pa.int64())).columns if own else []
            columns = [pa.array(c, t) for c, t in zip(zip(*pieces), added.values())] if pieces else [pa.array([], t) for t in added.values()]
            yield pa.RecordBatch.from_arrays([*kept, *columns], [*own, *added])

    schema = T.StructType([docs.schema[c] for c in own])
    for name, kind in added.items():
        schema = schema.add(name, {pa.int32(): T.IntegerType(), pa.int64(): T.LongType()}.get(kind, T.BinaryType()))
    return docs.select(*own, "text").mapInArrow(cut, schema)


@dataclass(frozen=True)
class PackingPlan:
    """For each length, in which sequences its pieces go.

    Row i of the arrays stands for equal sequences that take ``each[i]``
    pieces of ``length[i]`` at ``offset[i]``; there are ``times[i]`` of them
    from number ``sequence[i]`` on, and they take the pieces from number
    ``first[i]`` on. Rows are sorted by length and first.
    """

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    times: np.ndarray
    each: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and numbers among their length."""
        base = int(self.first.max(initial=0) + number.max(initial=0) + 1)
        row = np.searchsorted(self.length * base + self.first, length * base + number, side="right") - 1
        rest = number - self.first[row]
        turn = rest // self.times[row]
        return self.sequence[row] + rest % self.times[row], self.offset[row] + turn * length


def _fill(left: np.ndarray, capacity: int) -> list[int]:
    """Lengths of the next sequence: greedy, then the smallest swapped for two that fit better."""
    used = np.zeros_like(left)
    chosen, gap = [], capacity
    while gap > 0:
        fits = np.flatnonzero(left[: gap + 1] - used[: gap + 1] > 0)
        if not len(fits):
            break
        chosen.append(int(fits[-1]))
        used[fits[-1]] += 1
        gap -= chosen[-1]
    if gap == 0 or len(chosen) < 2:
        return chosen
    room = gap + chosen[-1]
    free = (left - used)[: room + 1] > 0
    large = np.flatnonzero(free)
    # For each possible partner, the longest free piece that still fits beside it.
    longest = np.maximum.accumulate(np.where(free, np.arange(room + 1), 0))
    partner = longest[room - large]
    twice = partner == large
    alone = (left - used)[large] < 2
    partner = np.where(twice & alone, np.where(large > 0, longest[np.maximum(large - 1, 0)], 0), partner)
    total = np.where(partner > 0, large + partner, 0)
    if len(total) and total.max() > chosen[-1]:
        best = int(total.argmax())
        chosen[-1:] = sorted((int(large[best]), int(partner[best])), reverse=True)
    return chosen


def plan_packing(counts: dict[int, int], capacity: int) -> PackingPlan:
    """Plan sequences for ``counts`` pieces of each length (1 to ``capacity``)."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    taken, rows, sequence = np.zeros_like(left), [], 0
    while left.any():
        lengths, each = np.unique(_fill(left, capacity), return_counts=True)
        times = int((left[lengths] // each).min())
        offset = 0
        for length, k in zip(lengths.tolist(), each.tolist(), strict=True):
            rows.append((length, taken[length], sequence, times, k, offset))
            taken[length] += k * times
            left[length] -= k * times
            offset += k * length
        sequence += times
    columns = np.array(sorted(rows), np.int64).reshape(-1, 6).T
    return PackingPlan(*columns, sequence)


def pack(pieces: DataFrame, capacity: int, tie: list[str]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    ``tie`` names columns that tell the pieces apart, so reruns agree. Stage
    ``pieces`` first: they are read several times.
    """
    plan = plan_packing({r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}, capacity)
    place = T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    @F.pandas_udf(place)
    def placed(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.place(length.to_numpy(np.int64), number.to_numpy(np.int64))
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    own = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    numbered = number_rows(pieces.select(*own), "_number", ["length"], F.xxhash64(*tie), [F.col(t) for t in tie])
    return numbered.select(*own, placed("length", "_number").alias("_place")).select(*own, "_place.*")


def default_tokenizer() -> str:
    """The tokenizer that the folder in ``TOKENIZER_DIR`` holds."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 2048) -> DataFrame:
    """Documents (doc_id, text) in as few sequences of ``capacity`` tokens as best-two-fit finds.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id
    and offset. A document that occurs several times is packed as often.
    """
    pieces = cut_documents(docs.select("doc_id", "text"), tokenizer_path or default_tokenizer(), capacity, with_ids=False)
    staged = Staging(docs.sparkSession, "packing").write(pieces, "pieces")
    return pack(staged, capacity, ["doc_id", "piece", "ids_crc32"])


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table in training sequences; one row per piece."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
