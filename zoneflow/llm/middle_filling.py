"""Fill-in-the-middle training texts: a text is cut twice at unit boundaries, and its middle moves to the end."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.words import slices, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Classes of characters, by what ends with them. Each is held by the character's first byte.
INSIDE, WORD_END, SENTENCE_END, NEWLINE, LAST, CONTINUED = range(6)
#: The classes that together end the pieces of each unit.
UNITS = {
    "char": (INSIDE, WORD_END, SENTENCE_END, NEWLINE, LAST),
    "word": (WORD_END, SENTENCE_END, LAST),
    "sentence": (SENTENCE_END, NEWLINE, LAST),
    "line": (NEWLINE, LAST),
}
_IS_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
_ONE = np.uint64(1)
_STOPS = np.isin(np.arange(256), [ord(c) for c in ".!?"])


class WaveletMatrix:
    """Counts of a value in any range of a sequence of small integers, in three steps for three bits.

    Each level keeps one bit of every value, packed, with a running count for
    each 64 bits, and passes the values on with those of a 0 bit first.
    """

    def __init__(self, values: np.ndarray, bits: int = 3):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (values >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            packed = np.concatenate([packed, np.zeros(8 + -len(packed) % 8, np.uint8)]).view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((bit, packed, before, len(values) - int(before[-1])))
            values = np.concatenate([values[~ones], values[ones]])

    def count(self, value: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often ``value`` occurs from each ``start`` to before each ``end``."""
        for bit, packed, before, zeros in self.levels:
            ones = [before[at >> 6] + np.bitwise_count(packed[at >> 6] & ((_ONE << (at & 63).astype(np.uint64)) - _ONE))
                    for at in (start, end)]
            start, end = [zeros + n for n in ones] if value >> bit & 1 else (start - ones[0], end - ones[1])
        return end - start


def _follows(data: np.ndarray) -> np.ndarray:
    """Whether each byte continues a UTF-8 character."""
    return (data & 0xC0) == 0x80


def character_classes(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The class of each byte of some UTF-8 texts, which lie end to end."""
    follows = _follows(data)
    classes = np.where(follows, CONTINUED, INSIDE).astype(np.uint8)

    def first_byte(at: np.ndarray) -> np.ndarray:
        for _ in range(3):
            at = at - follows[at]
        return at

    space = _IS_SPACE[data]
    ends = first_byte(np.flatnonzero(~space[:-1] & space[1:]))
    classes[ends] = np.where(_STOPS[data[ends]], SENTENCE_END, WORD_END)
    classes[data == 0x0A] = NEWLINE
    classes[first_byte(bounds[1:][np.diff(bounds) > 0] - 1)] = LAST
    return classes


class Boundaries:
    """Where the units of some texts end."""

    def __init__(self, texts: pa.Array, unit: str):
        self.data, bounds = text_bytes(texts)
        self.start, self.end, self.classes = bounds[:-1], bounds[1:], UNITS[unit]
        self.follows = np.append(_follows(self.data), False)
        self.matrix = WaveletMatrix(character_classes(self.data, bounds))

    def units(self, end: np.ndarray) -> np.ndarray:
        """The units of each text that end before byte ``end``."""
        return sum(self.matrix.count(c, self.start, end) for c in self.classes)

    def chars(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return end - start - self.matrix.count(CONTINUED, start, end)

    def after(self, n: np.ndarray) -> np.ndarray:
        """The byte after the first ``n`` units of each text, by bisection on their count."""
        low, high = self.start, self.end
        while (low < high).any():
            mid = (low + high) >> 1
            enough = self.units(mid) >= n
            low, high = np.where(enough, low, np.minimum(mid + 1, high)), np.where(enough, mid, high)
        for _ in range(3):  # the rest of the last character
            low = low + self.follows[low]
        return low


def draws(seed: int, doc_id: str = "doc_id") -> Column:
    """Four numbers under 2**32 that depend on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    return F.array(*(F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("bigint") for k in range(4)))


def move_middle(docs: DataFrame, seed: int, unit: str = "line", percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """Cut each text into a prefix, a middle and a suffix, and put the middle last.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Both cuts lie at ends of a ``unit``:
    "char", "word" (with the white space before it), "sentence" or "line". ``percent`` of the texts are
    changed, and of these ``suffix_first`` percent begin with the suffix. A text that is null, empty or
    contains one of the three markers stays as it is. All draws come from ``seed`` and the id, so a run can be
    repeated; rows that repeat an id are cut alike, and rows without an id as if it were empty.

    Returns a row for each row: ``doc_id``, ``n`` (its units), ``form`` ("plain", "psm" or "spm"), ``prefix_chars`` and
    ``middle_chars`` (null if plain) and ``output``.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                ends = Boundaries(part.column("text"), unit)
                n = ends.units(ends.end)
                draw = np.array(part.column("draws").to_pylist(), dtype=np.int64)
                cuts = np.sort(draw[:, :2] % (n + 1)[:, None], axis=1)
                first, second = ends.after(cuts[:, 0]), ends.after(cuts[:, 1])
                texts = ends.data.tobytes()
                forms, outputs = [], []
                for a, p, m, b, (_, _, changed, order) in zip(ends.start, first, second, ends.end, draw):
                    text = texts[a:b]
                    if not text or changed % 100 >= percent or any(x.encode() in text for x in (PREFIX, SUFFIX, MIDDLE)):
                        forms.append("plain")
                        outputs.append(text)
                        continue
                    forms.append("spm" if order % 100 < suffix_first else "psm")
                    parts = [(PREFIX.encode(), texts[a:p]), (SUFFIX.encode(), texts[m:b])]
                    parts = (parts if forms[-1] == "psm" else parts[::-1]) + [(MIDDLE.encode(), texts[p:m])]
                    outputs.append(b"".join(x for pair in parts for x in pair))
                plain = np.array([f == "plain" for f in forms])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n), pa.array(forms), pa.array(ends.chars(ends.start, first), mask=plain),
                     pa.array(ends.chars(first, second), mask=plain), pa.array(outputs, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select("doc_id", "text", draws(seed).alias("draws")).mapInArrow(
        moved, f"doc_id {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restored(output: Column, form: Column) -> Column:
    """The text from which ``move_middle`` made ``output``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2))))
            .when(form == "spm", F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1))))
            .otherwise(output))
