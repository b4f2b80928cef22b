"""Exact token counts; huge texts are encoded in overlapping chunks, by many tasks."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.llm.packing import byte_level_encoder
from zoneflow.session import stored

#: Bytes of a chunk, and bytes of the next one that it also holds. Texts of up to a chunk are encoded whole.
CHUNK, OVERLAP = 1 << 15, 1 << 9

#: Places where the tokenizer's split pattern begins a new match wherever its scan began. A match holds characters
#: of one kind (letters, digits, white space, others), but for one space in front and for letters after an apostrophe.
_STABLE = regex.compile(
    r"(?<=\S)(?=\s)|(?<=[^\S ])(?=\S)|(?<=\p{L})(?=[^\s\p{L}])|(?<=\p{N})(?=[^\s\p{N}])|(?<=[^\s\p{L}\p{N}'])(?=[\p{L}\p{N}])")


def stable_places(text: bytes) -> list[int]:
    """The bytes of a text before which a token begins, whatever stands further left, unless within a special token."""
    shown, found, at, last = text.decode("utf-8", "ignore"), [], 0, 0
    for m in _STABLE.finditer(shown):
        at, last = at + len(shown[last:m.start()].encode()), m.start()
        found.append(at)
    return found


def _encode(encoder: tiktoken.Encoding, text: str) -> list[int]:
    return encoder.encode(text, allowed_special="all", disallowed_special=())


def _cut(batches: Iterator[pa.RecordBatch], chunk: int, overlap: int) -> Iterator[pa.RecordBatch]:
    """Each text as chunks that begin with a whole character; ``text`` also holds the overlap after the ``own`` bytes."""
    for batch in batches:
        for doc, text in zip(batch.column("doc_id"), batch.column("text")):
            data, key, start, part = text.as_buffer(), uuid.uuid4().hex, 0, 0
            view = memoryview(data)
            while start < len(view):
                end = min(start + chunk, len(view))
                while end < len(view) and view[end] & 0xC0 == 0x80:
                    end += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key]), pa.array([doc.as_py()], doc.type), pa.array([part]), pa.array([end - start]),
                     pa.array([bytes(view[start:end + overlap])])], names=["key", "doc_id", "part", "own", "text"])
                start, part = end, part + 1


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer: str, overlap: int) -> Iterator[pa.RecordBatch]:
    """For each chunk its tokens, and how many of them lie before each stable place in the overlaps at both ends.

    The last bytes of an overlap do not count: a longer match or a special token could begin there.
    """
    encoder = byte_level_encoder(tokenizer)
    margin = 3 + max([2, *(len(x.encode()) for x in encoder.special_tokens_set)])
    pairs = pa.map_(pa.int64(), pa.int64())
    for batch in batches:
        sums, heads, tails = [], [], []
        for own, text in zip(batch.column("own").to_pylist(), batch.column("text").to_pylist()):
            ids = _encode(encoder, text.decode("utf-8", "ignore"))
            before = dict(zip(accumulate(map(len, encoder.decode_tokens_bytes(ids)), initial=0), range(len(ids) + 1)))
            sums.append(len(ids))
            for out, at in ((heads, 0), (tails, own)):
                places = stable_places(text[at:at + overlap])
                out.append([(p, before[at + p]) for p in places if p <= overlap - margin and at + p in before])
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("key", "part", "own")), pa.array(sums), pa.array(heads, pairs), pa.array(tails, pairs)],
            names=["key", "part", "own", "tokens", "head", "tail"])


def _spliced(chunks: DataFrame, tokenizer: str, overlap: int) -> DataFrame:
    """The tokens of each text in ``chunks``, by its key.

    Neighbours are spliced at the first stable place where both have a token begin. Where their overlap has
    none, it is widened: everything between the next splices on both sides is encoded in one piece.
    """
    found = stored(chunks.repartition("key", "part").mapInArrow(
        lambda b: _encoded(b, tokenizer, overlap),
        "key string, part bigint, own bigint, tokens bigint, head map<bigint,bigint>, tail map<bigint,bigint>"), "chunk-tokens")
    order = Window.partitionBy("key").orderBy("part")
    common = F.array_min(F.array_intersect(F.map_keys("tail"), F.map_keys(F.lead("head").over(order))))
    found = found.withColumn("to", common).withColumn("next", F.lead("part").over(order))
    found = found.withColumn("from", F.lag("to").over(order))
    found = found.withColumn("piece", F.count("from").over(order))  # grows by one at each splice
    simple = "(part = 0 OR from IS NOT NULL) AND (next IS NULL OR to IS NOT NULL)"
    tokens = (F.when(F.col("next").isNull(), F.col("tokens")).otherwise(F.element_at("tail", F.col("to")))
              - F.when(F.col("part") == 0, 0).otherwise(F.element_at("head", F.col("from"))))

    def widened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(tokenizer)
        for batch in batches:
            for row in batch.to_pylist():
                *parts, end = row["parts"]
                text = b"".join([*(x["text"][:x["own"]] for x in parts), end["text"]])[row["parts"][0]["from"]:]
                stop = sum(x["own"] for x in row["parts"]) + end["to"] - row["parts"][0]["from"]
                ends = accumulate(map(len, encoder.decode_tokens_bytes(_encode(encoder, text.decode("utf-8", "ignore")))))
                yield pa.RecordBatch.from_arrays([pa.array([row["key"]]), pa.array([sum(x <= stop for x in ends)])],
                                                 names=["key", "tokens"])

    ends = [F.coalesce(c, F.lit(0)).alias(c) for c in ("from", "to")]
    wide = (found.where(f"NOT ({simple})").join(chunks.select("key", "part", "text"), ["key", "part"])
            .groupBy("key", "piece").agg(F.array_sort(F.collect_list(F.struct("part", "own", *ends, "text"))).alias("parts"))
            .mapInArrow(widened, "key string, tokens bigint"))
    return (found.where(simple).select("key", tokens.alias("tokens")).unionByName(wide)
            .groupBy("key").agg(F.sum("tokens").alias("n_tokens")))


def count_tokens(docs: DataFrame, tokenizer: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Count the tokens of every text, as if it were encoded whole.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``tokenizer`` is the JSON text of a
    byte-level BPE tokenizer. Strings of its special tokens count as such; none are added. Returns a row for
    each row, also where ids are null or repeat: ``doc_id``, ``n_bytes`` (as UTF-8) and ``n_tokens``, both 0 for a null or empty text.

    Texts of more than ``chunk`` bytes are cut into overlapping chunks, which are dealt to all
    tasks, so no text holds up a job. Only text without any change between letters, digits, spaces and signs over
    a whole ``overlap`` is encoded in longer pieces.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(tokenizer)
        for batch in batches:
            counts = [len(_encode(encoder, t or "")) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    short = (docs.where(size <= chunk).withColumn("n_bytes", size.cast("bigint"))
             .mapInArrow(counted, f"doc_id {kind}, n_bytes bigint, n_tokens bigint"))
    chunks = stored(docs.where(size > chunk).mapInArrow(
        lambda b: _cut(b, chunk, overlap), f"key string, doc_id {kind}, part bigint, own bigint, text binary"), "chunks")
    texts = chunks.groupBy("key").agg(F.first("doc_id").alias("doc_id"), F.sum("own").alias("n_bytes"))
    return short.unionByName(texts.join(_spliced(chunks, tokenizer, overlap), "key").drop("key"))
