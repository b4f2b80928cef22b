"""Near-duplicate groups by SuperMinHash signatures, banding and exact verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.words import long_lists, mix, shingles, slices, split_words
from zoneflow.operators.components import connected_components
from zoneflow.session import stored

BANDS, BAND_ROWS = 40, 4
#: A prime, so that "start + k * step" visits every slot once.
SLOTS = 163
#: Members of a split bucket that are compared with each other; those of larger ones are searched by their rare shingles.
PAIRWISE = 12
#: Slots of the table that tells rare shingles from common ones.
USE_SLOTS = 1 << 20

_U = np.uint64


def super_minhash(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """SuperMinHash signatures (documents x SLOTS) of sets of 64-bit hashes.

    Each element visits all slots in its own order. Its value in the k-th slot
    it visits is k plus a random fraction, so one element never has two low
    values by chance, which is what lowers the variance. After step k no value
    under k can come any more: a document whose slots are all below that is done.
    Two documents agree in a slot with a probability equal to their Jaccard similarity.
    """
    n = len(bounds) - 1
    table = np.full((n, SLOTS), np.iinfo(np.uint64).max, dtype=_U)
    flat = table.reshape(-1)
    owner = np.repeat(np.arange(n), np.diff(bounds))
    slot = (hashes % _U(SLOTS)).astype(np.int64)
    step = 1 + (mix(hashes) % _U(SLOTS - 1)).astype(np.int64)
    for k in range(SLOTS):
        value = (mix(hashes + _U(k * 0x632BE59BD9B4E019 % (1 << 64))) >> _U(16)) | _U(k << 48)
        np.minimum.at(flat, owner * SLOTS + slot, value)
        going = (table.max(axis=1) >= _U((k + 1) << 48))[owner]
        if not going.any():
            break
        hashes, owner, slot, step = hashes[going], owner[going], slot[going] + step[going], step[going]
        slot[slot >= SLOTS] -= SLOTS
    return table


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document: the size and identity of its shingle set, and a key for each band."""
    for batch in batches:
        for part in slices(batch):
            found, bounds = shingles(split_words(part.column("text")))
            sizes = np.diff(bounds)
            sums = [np.concatenate([np.zeros(1, _U), np.cumsum(mix(found ^ _U(seed)))]) for seed in (0x5BD1E995, 0xC2B2AE35)]
            keys = super_minhash(found, bounds)[:, :BANDS * BAND_ROWS].reshape(len(part), BANDS, BAND_ROWS)
            band = np.broadcast_to(mix(np.arange(1, BANDS + 1, dtype=_U)), (len(part), BANDS))
            for k in range(BAND_ROWS):
                band = mix(band * _U(0x9FB21C651E98DF25) + keys[:, :, k])
            band = band[sizes > 0].reshape(-1)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes.astype(np.int64)),
                 *(pa.array((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64)) for s in sums),
                 long_lists(band, np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]))],
                names=["doc_id", "n_shingles", "set_1", "set_2", "bands"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            found, bounds = shingles(split_words(part.column("text")))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), long_lists(found, bounds)],
                                             names=["doc_id", "shingles"])


def _shared(rows: DataFrame) -> DataFrame:
    """The rows of buckets with two documents or more, with the bucket's first and last one and its size.

    If the rows have a ``component``, only buckets that span several count.
    """
    part = "component" if "component" in rows.columns else "doc_id"
    known = (rows.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last"), F.count("*").alias("members"),
                                        F.min(part).alias("_low"), F.max(part).alias("_high"))
             .where("_low < _high").drop("_low", "_high"))
    return rows.join(known, "bucket")


def _split(shared: DataFrame, components: DataFrame) -> DataFrame:
    """Smaller buckets for the documents between which a link may still be missing.

    Such a link joins two components, so each bucket that both documents share spans
    several. Similar documents share ten buckets on average, chance neighbours mostly one; so the new
    buckets hold the documents that share two. Less than two has a pair at the limit in 5 of a million cases.
    """
    rows = shared.select("bucket", "doc_id", "n_shingles").join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    rows = _shared(rows.withColumn("component", F.coalesce("component", "doc_id")))
    rows = stored(rows.select("doc_id", "n_shingles", "component", "bucket"), "open")
    return _shared(rows.join(rows.select("doc_id", F.col("bucket").alias("other")), "doc_id").where("bucket < other")
                   .select("doc_id", "n_shingles", "component", F.xxhash64("bucket", "other").alias("bucket")))


def _with_hub(rows: DataFrame) -> DataFrame:
    """Pair each member of a bucket with the bucket's smallest and its largest document."""
    return (rows.select(F.explode(F.array(F.struct(F.col("hub").alias("a"), F.col("doc_id").alias("b")),
                                          F.struct(F.col("doc_id").alias("a"), F.col("last").alias("b")))).alias("pair"))
            .select("pair.*").where("a < b"))


def _with_each_other(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs across components within buckets of at most PAIRWISE members, if their sizes allow a link."""
    few = rows.where(F.col("members") <= PAIRWISE)
    left = few.select("bucket", F.col("doc_id").alias("a"), F.col("component").alias("_a"), F.col("n_shingles").alias("_n"))
    right = few.select("bucket", F.col("doc_id").alias("b"), F.col("component").alias("_b"), F.col("n_shingles").alias("_m"))
    return (left.join(right, "bucket").where(f"a < b AND _a != _b AND 100 * least(_n, _m) >= {percent} * greatest(_n, _m)")
            .select("a", "b"))


def _shingle_use(crowd: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For each slot of a fixed table: the uses of the shingles that fall into it, and whether several components have one."""
    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, low, high = np.zeros(USE_SLOTS, np.int64), np.full(USE_SLOTS, np.iinfo(np.int64).max), np.full(USE_SLOTS, np.iinfo(np.int64).min)
        for batch in batches:
            slot = _slot(batch.column("shingles").flatten())
            part = np.repeat(batch.column("part").to_numpy(), batch.column("n_shingles").to_numpy())
            n += np.bincount(slot, minlength=USE_SLOTS)
            np.minimum.at(low, slot, part)
            np.maximum.at(high, slot, part)
        seen = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, n[seen], low[seen], high[seen])], names=["slot", "n", "low", "high"])

    table = (crowd.select("shingles", "n_shingles", F.xxhash64("component").alias("part"))
             .mapInArrow(used, "slot bigint, n bigint, low bigint, high bigint").groupBy("slot")
             .agg(F.sum("n").alias("n"), (F.min("low") < F.max("high")).alias("spans")).toArrow())
    uses, spans = np.zeros(USE_SLOTS, np.int64), np.zeros(USE_SLOTS, bool)
    uses[table["slot"].to_numpy()], spans[table["slot"].to_numpy()] = table["n"].to_numpy(), table["spans"].to_numpy()
    return uses, spans


def _slot(shingles: pa.Array) -> np.ndarray:
    return (shingles.to_numpy().view(_U) % _U(USE_SLOTS)).astype(np.int64)


def _rare_shingles(crowd: DataFrame, percent: int) -> DataFrame:
    """The shingles of each set that can be the first one it shares with a similar set, from its rarest on.

    All sets are ordered alike: by the uses of a shingle's slot, then by the shingle. So the order is complete
    whatever the table says, and what a whole crowd has in common comes last. ``after`` is the number of shingles
    from this one on. Shingles that only one component has bring no new link.
    """
    uses, spans = _shingle_use(crowd)

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, n = batch.column("shingles").flatten(), batch.column("n_shingles").to_numpy()
            row, slot = np.repeat(np.arange(len(n)), n), _slot(shingles)
            order = np.lexsort((shingles.to_numpy(), uses[slot], row))
            after = np.cumsum(n)[row] - np.arange(len(row))
            order, row, after = (x[(100 * after >= percent * n[row]) & spans[slot[order]]] for x in (order, row, after))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(row)) for c in ("doc_id", "component", "n_shingles")), pa.array(after),
                 shingles.take(pa.array(order))], names=["doc_id", "component", "n_shingles", "after", "bucket"])

    kind = crowd.schema["doc_id"].dataType.simpleString()
    return crowd.mapInArrow(rare, f"doc_id {kind}, component {kind}, n_shingles bigint, after bigint, bucket bigint")


def _with_rare_shingles(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs across components among the members of larger buckets, complete for ``percent``.

    Sets of n and m shingles that are similar enough share percent * (n + m) / (100 + percent) or more, and all
    of them come at or after the first shared one. So that one has a place near the start of both sets, nearest in
    the smaller. The largest component of a shingle is never compared with itself.
    """
    members = rows.where(F.col("members") > PAIRWISE).select("doc_id", "component", "n_shingles").distinct()
    crowd = stored(members.join(sets, "doc_id").select("doc_id", "component", "n_shingles", "shingles"), "crowded")
    rare = stored(_rare_shingles(crowd, percent), "rare")
    largest = (rare.groupBy("bucket", "component").agg(F.count("*").alias("_n")).groupBy("bucket")
               .agg(F.max_by("component", "_n").alias("_largest"), F.count("*").alias("_parts")).where("_parts > 1").drop("_parts"))
    rare = stored(rare.join(largest, "bucket").withColumn("_in", F.col("component") == F.col("_largest")).drop("_largest"), "shared")
    small = (rare.where(f"{100 + percent} * after >= {2 * percent} * n_shingles")
             .select("bucket", F.col("doc_id").alias("_s"), F.col("component").alias("_a"), F.col("n_shingles").alias("_n"),
                     F.col("after").alias("_i"), "_in"))
    large = rare.select("bucket", F.col("doc_id").alias("_l"), F.col("component").alias("_b"), F.col("n_shingles").alias("_m"),
                        F.col("after").alias("_j"), F.col("_in").alias("_also"))
    met = (small.where("NOT _in").join(large, "bucket")
           .unionByName(small.where("_in").join(large.where("NOT _also"), "bucket")))
    return (met.where(f"(_n < _m OR _n = _m AND _s < _l) AND _a != _b AND {100 + percent} * least(_i, _j) >= {percent} * (_n + _m)")
            .select(F.least("_s", "_l").alias("a"), F.greatest("_s", "_l").alias("b")).distinct())


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    return (pairs.join(left, "a").join(right, "b")
            .withColumn("same", F.size(F.array_intersect("left", "right")))
            .where(100 * F.col("same") >= percent * (F.size("left") + F.size("right") - F.col("same")))
            .select("a", "b"))


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are ignored. Returns one row per
    row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that
    can be reached over such links) and ``kept`` (true for that document). A
    text without words is in no group. A row without an id has no
    ``component_id`` and is kept. Rows that repeat an id count as one document.

    1. Documents with equal shingle sets become one class, so copies cost one row each.
    2. SuperMinHash signatures are cut into bands; classes that agree in a band
       share a bucket. Each is compared with its bucket's first and last member: links grow with
       the members, not with their square.
    3. A bucket that still spans several components may hide a link between
       two others. Their members are dealt anew by each two buckets that they have. Small groups
       are compared member by member, and in larger ones those that share a rare shingle.
    4. Every candidate is verified on the full sets, and components are built from the links.

    ``percent`` under 60 needs other band settings. At 75, a pair shares none of the 40 bands with a
    probability of 3 in ten million.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    info = stored(docs.mapInArrow(_describe, f"doc_id {kind}, n_shingles bigint, set_1 bigint, set_2 bigint, bands array<bigint>"),
                  "signatures")
    classes = stored(info.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_1", "set_2").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")), "classes")
    shared = stored(_shared(classes.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))), "buckets")

    pairs = stored(_with_hub(shared).distinct(), "pairs")
    members = shared.select("doc_id").distinct()
    sets = stored(docs.join(members, "doc_id").mapInArrow(_shingle_sets, f"doc_id {kind}, shingles array<bigint>"), "sets")
    links = stored(_verified(pairs, sets, percent), "links")

    split = stored(_split(shared, connected_components(links)), "split")
    more = (_with_each_other(split, percent).unionByName(_with_rare_shingles(split, sets, percent)).distinct()
            .join(pairs, ["a", "b"], "left_anti"))
    links = links.unionByName(_verified(more, sets, percent))

    grouped = connected_components(links).withColumnRenamed("node", "_class")
    labels = (classes.select("set_1", "set_2", F.col("doc_id").alias("_class")).join(grouped, "_class", "left")
              .select("set_1", "set_2", F.coalesce("component", "_class").alias("component")))
    return (info.select("doc_id", "n_shingles", "set_1", "set_2").join(labels, ["set_1", "set_2"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component")))
                    .otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
