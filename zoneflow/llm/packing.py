"""Tokenised documents packed into training sequences by the sum-of-squares rule."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from zoneflow.llm.words import slices

#: Open sequences of a task beyond which they are closed, so that memory stays bounded.
MAX_OPEN = 4096
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_encoders: dict[int, tiktoken.Encoding] = {}


def byte_level_encoder(definition: str) -> tiktoken.Encoding:
    """A fast encoder from the JSON of a byte-level BPE tokenizer whose ids follow its merge order."""
    key = hash(definition)
    if key not in _encoders:
        spec = json.loads(definition)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        # In such files a printable byte stands for itself, and the others, in order, for the characters from 256 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in set(plain)]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        _encoders[key] = tiktoken.Encoding("byte-level", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return _encoders[key]


@dataclass
class Piece:
    """Tokens ``start`` on of a document with ``total`` tokens."""

    doc: object
    start: int
    total: int
    ids: np.ndarray


@dataclass
class Packer:
    """Places pieces one by one into sequences of ``size`` tokens.

    ``levels[f]`` counts the open sequences that hold f tokens. A document goes
    whole to the level, or to a new sequence, that leaves the smallest sum of
    squared counts: this keeps many different fill levels at hand, so that most
    sequences end exactly full. ``emit`` gets the pieces of each closed sequence.
    """

    size: int
    emit: Callable[[list[Piece]], None]
    levels: np.ndarray = field(init=False)
    open: list[list[list[Piece]]] = field(init=False)

    def __post_init__(self) -> None:
        self.levels = np.zeros(self.size + 1, dtype=np.int64)
        self.open = [[] for _ in range(self.size)]

    def add(self, doc: object, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.size
        for at in range(0, whole, self.size):
            self.emit([Piece(doc, at, len(ids), ids[at:at + self.size])])
        if whole < len(ids):
            self._place(Piece(doc, whole, len(ids), ids[whole:]))

    def _place(self, piece: Piece) -> None:
        n = len(piece.ids)
        fills = np.flatnonzero(self.levels[:self.size - n + 1])
        after = 2 * self.levels[fills + n] + 1
        after[fills + n == self.size] = 0  # a full sequence is closed and not counted
        change = after - 2 * self.levels[fills] + 1
        best = int(np.argmin(change)) if len(fills) else -1
        if best >= 0 and change[best] <= 2 * self.levels[n] + 1:
            fill = int(fills[best])
            pieces = self.open[fill].pop()
            self.levels[fill] -= 1
        else:
            fill, pieces = 0, []
        pieces.append(piece)
        if fill + n == self.size:
            self.emit(pieces)
            return
        self.open[fill + n].append(pieces)
        self.levels[fill + n] += 1
        if self.levels.sum() > MAX_OPEN:
            self.close()

    def close(self) -> None:
        """Fill the open sequences from each other, cutting where one is full; the last tokens go to powers of two."""
        left = [p for level in reversed(self.open) for pieces in level for p in pieces]
        self.__post_init__()
        rest = sum(len(p.ids) for p in left)
        room, pieces = min(self.size, 1 << max(0, rest.bit_length() - 1)), []
        for p in left:
            ids, start = p.ids, p.start
            while len(ids):
                part = ids[:room]
                pieces.append(Piece(p.doc, start, p.total, part))
                ids, start, room, rest = ids[len(part):], start + len(part), room - len(part), rest - len(part)
                if not room:
                    self.emit(pieces)
                    room, pieces = min(self.size, 1 << max(0, rest.bit_length() - 1)), []


def pack(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens (a power of two).

    ``docs`` needs ``doc_id`` and ``text``; ``tokenizer`` is the JSON text of a byte-level BPE
    tokenizer. Each document is its ids and then ``end_id``; a null or empty text is that id alone. A sequence
    is full or has a power of two of tokens, so nothing is padded.

    Returns a row for each piece: ``doc_id`` (null stays null), ``start`` (the document's tokens before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.

    Every task packs its own partition with a small table of fill levels, so there is no shuffle.
    A sequence id starts with the partition's number: read ``docs`` from files, so that a task that
    runs again gets the same rows in the same order.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(tokenizer)
        sequence, rows = TaskContext.get().partitionId() << 40, []

        def emit(pieces: list[Piece]) -> None:
            nonlocal sequence
            offset = 0
            for p in pieces:
                rows.append((p.doc, p.start, len(p.ids), zlib.crc32(p.ids.tobytes()), p.total, sequence, offset))
                offset += len(p.ids)
            sequence += 1

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [[]] * len(names)
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(columns[0], id_type), *(pa.array(c, pa.int64()) for c in columns[1:])], names=names)

        packer, id_type = Packer(size, emit), pa.int64()
        for batch in batches:
            id_type = batch.column("doc_id").type
            for part in slices(batch):
                for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = encoder.encode(text or "", allowed_special="all", disallowed_special=())
                    packer.add(doc, np.array([*ids, end_id], dtype="<u4"))
                yield flush()
        packer.close()
        if rows:
            yield flush()

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return docs.select("doc_id", "text").mapInArrow(packed, f"doc_id {kind}, " + ", ".join(f"{n} bigint" for n in names[1:]))
