"""Collocations: phrases whose words occur together more often than apart.

Phrases are counted by dynamic itemset counting. The texts are dealt into shards that are
scanned in a cycle. Single words are counted from the first shard on. As soon as both parts
of a longer phrase (without its last and without its first word) have reached the threshold,
the phrase is counted too, from the next shard on and for one full cycle. So phrases of all
lengths are counted in the same scans, each exactly once per shard, and those with a rare
part are never counted at all.

Which parts have reached the threshold, and when, is kept in a table of fixed size with one
slot for many phrases. A slot that two phrases share can only start a phrase earlier, which
costs work but never changes a count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convorec.llm.shared import hash_bitmap, in_bitmap, map_batches, release, written
from convorec.llm.textblocks import _LOWER, Block, Words, blocks, mix, windows, words

UNKNOWN = "und"
# Texts are cut into pieces at .,;:!? and U+000A to U+000D; spaces and tabs part words within a piece.
PIECE_ENDS = np.zeros(256, dtype=bool)
PIECE_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
INSIDE_WORDS = ~PIECE_ENDS
INSIDE_WORDS[[0x20, 0x09]] = False

LOG_SLOTS = 23
NEVER = 255
# Text that is hashed at once, so that its arrays stay in a core's cache.
HASHED_BYTES = 1 << 18
# Phrases that a task gathers before it counts them.
GATHERED = 1 << 22
# Text for which there is one range of keys. One task adds up the counts of a range.
RANGE_BYTES = 1 << 23
RANGES_PER_CORE = 2
# Phrases that a task remembers to have spelled.
SPELLED_SLOTS = 1 << 20
# Groups in which a language's phrases are ranked before the best of each are ranked together.
RANKING_GROUPS = 64


def _phrases(block: Block, tongues: np.ndarray, longest: int):
    """The words of a block and, for each length, the key of the phrase at each word and whether there is one.

    A key stands for a language and a sequence of words. Length 0 stands for the language alone.
    """
    found = words(block, INSIDE_WORDS)
    tongue = np.repeat(tongues[block.first : block.first + len(block)], np.diff(found.bounds))
    ends = np.concatenate(([0], np.cumsum(PIECE_ENDS[block.data], dtype=np.int64)))
    piece = ends[found.starts] + np.repeat(np.arange(len(block)), np.diff(found.bounds))
    keys, whole = [tongue], [np.ones(len(tongue), dtype=bool)]
    for size in range(1, longest + 1):
        own = windows(found.hashes, size)
        keys.append(mix(own + tongue[: len(own)]))
        whole.append(piece[: len(own)] == piece[size - 1 :][: len(own)])
    return found, keys, whole


def _slot(keys: np.ndarray) -> np.ndarray:
    return (keys & np.uint64((1 << LOG_SLOTS) - 1)).astype(np.int64)


def _tongues(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(0).to_numpy().view(np.uint64)


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Neighbouring slices of 64-bit values as binary values."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((8 * bounds).astype(np.int32)), pa.py_buffer(values)])


def _unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(value.as_buffer(), dtype=kind) for value in column])


def _count_shard(texts: DataFrame, shared: Broadcast, step: int, shards: int, longest: int, ranges: int) -> DataFrame:
    """Occurrences in one shard of the phrases that are being counted at this step.

    Each row has the sorted keys of one range and their counts, packed as 64-bit integers.
    """
    edges = np.array([(i << 64) // ranges for i in range(1, ranges)], dtype=np.uint64)

    def counted(held: dict[tuple[int, int], list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for (size, started), keys in held.items():
            keys, n = np.unique(np.concatenate(keys), return_counts=True)
            bounds = np.concatenate(([0], np.searchsorted(keys, edges), [len(keys)]))
            batch = pa.RecordBatch.from_arrays(
                [pa.array(np.arange(ranges, dtype=np.int32)), pa.array(np.full(ranges, size, dtype=np.int8)),
                 pa.array(np.full(ranges, started, dtype=np.int16)), _packed(keys, bounds), _packed(n.astype(np.int64), bounds)],
                ["range", "words", "started", "keys", "counts"])
            yield batch.filter(pa.array(np.diff(bounds) > 0))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, gathered = defaultdict(list), 0
        for batch in batches:
            for block in blocks(batch.column(1), HASHED_BYTES):
                _, keys, whole = _phrases(block, _tongues(batch), longest)
                for size in range(longest + 1):
                    if size < 2:
                        started = np.zeros(len(keys[size]), dtype=np.uint8)
                    else:
                        parts = shared.value[_slot(keys[size - 1])]
                        started = np.maximum(parts[:-1], parts[1:])
                    for start in range(max(0, step - shards + 1), step + 1):
                        counts = whole[size] & (started == start)
                        if counts.any():
                            held[size, start].append(keys[size][counts])
                            gathered += len(held[size, start][-1])
                if gathered >= GATHERED:
                    yield from counted(held)
                    held, gathered = defaultdict(list), 0
        yield from counted(held)

    return texts.mapInArrow(scan, "range int, words tinyint, started smallint, keys binary, counts binary")


def _added_up(counts: DataFrame, threshold: int) -> DataFrame:
    """One row for each range of keys, with those that occur `threshold` times also as a list `often` (all, for languages)."""
    often = pa.list_(pa.struct([("key", pa.int64()), ("n", pa.int64())]))

    def add(rows: pa.Table) -> pa.Table:
        keys, n = _unpacked(rows["keys"], np.uint64), _unpacked(rows["counts"], np.int64)
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        keys, n = keys[first], np.add.reduceat(n[order], first)
        listed = (n >= threshold) | (rows["words"][0].as_py() == 0)
        pairs = pa.StructArray.from_arrays([pa.array(keys[listed].view(np.int64)), pa.array(n[listed])], ["key", "n"])
        whole = np.array([0, len(keys)])
        return pa.table({
            **{name: rows[name].slice(0, 1) for name in ("range", "words", "started")},
            "keys": _packed(keys, whole), "counts": _packed(n, whole),
            "often": pa.ListArray.from_arrays(pa.array([0, len(pairs)], pa.int32()), pairs).cast(often)})

    return counts.groupBy("range", "words", "started").applyInArrow(
        add, "range int, words tinyint, started smallint, keys binary, counts binary, often array<struct<key: bigint, n: bigint>>")


def _count_phrases(texts: DataFrame, threshold: int, longest: int, shards: int) -> DataFrame:
    """(key, words, n) of every phrase that occurs `threshold` times, and of every language (no words)."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(RANGES_PER_CORE * texts.sparkSession.sparkContext.defaultParallelism, size // RANGE_BYTES)
    reached = np.full(1 << LOG_SLOTS, NEVER, dtype=np.uint8)
    counting, complete = None, []
    step = latest = 0
    while step < latest + shards:
        shared = texts.sparkSession.sparkContext.broadcast(reached)
        shard = texts.where(F.col("shard") == step % shards).select("tongue", "text")
        every = _count_shard(shard, shared, step, shards, longest, ranges)
        if counting is not None:
            every = every.unionByName(counting.where(F.col("started") + shards > step).drop("often"))
        done = counting
        counting = written(_added_up(every, threshold))
        shared.destroy()
        if done is not None:
            release(done)
        step += 1
        often = counting.select("words", "started", F.inline("often"))
        if step >= shards:
            complete.append(written(often.where(F.col("started") + shards == step).select("key", "words", "n")))
        parts = often.where((F.col("words") > 0) & (F.col("words") < longest))
        bits = hash_bitmap(parts, "key", LOG_SLOTS)
        fresh = (reached == NEVER) & np.unpackbits(bits.view(np.uint8), bitorder="little").astype(bool)
        if fresh.any():
            reached[fresh] = step
            latest = step
    release(counting)
    return reduce(DataFrame.unionByName, complete)


def _spelled(texts: DataFrame, wanted: DataFrame, longest: int) -> DataFrame:
    """The words of the wanted phrases that occur in these texts, and the keys of their two parts at each cut."""
    shared = texts.sparkSession.sparkContext.broadcast(hash_bitmap(wanted, "key"))
    recent = []  # keys that this task has spelled, each in the slot of its last bits until another takes that

    def spell(batch: pa.RecordBatch) -> Iterator[dict]:
        if not recent:
            recent.append(np.zeros(SPELLED_SLOTS, dtype=np.uint64))
            recent[0][0] = 1  # Key 0 has not been spelled.
        slot = lambda keys: (keys & np.uint64(SPELLED_SLOTS - 1)).astype(np.int64)
        for block in blocks(batch.column(1), HASHED_BYTES):
            found, keys, whole = _phrases(block, _tongues(batch), longest)
            for size in range(2, longest + 1):
                at = np.flatnonzero(whole[size])
                at = at[in_bitmap(shared.value, keys[size][at])]
                at = at[recent[0][slot(keys[size][at])] != keys[size][at]]
                if not len(at):
                    continue
                own, first = np.unique(keys[size][at], return_index=True)
                at = at[first]
                recent[0][slot(own)] = own
                cuts = np.arange(0, len(at) * (size - 1) + 1, size - 1, dtype=np.int32)
                heads = np.stack([keys[cut][at] for cut in range(1, size)], axis=1).ravel().view(np.int64)
                tails = np.stack([keys[size - cut][at + cut] for cut in range(1, size)], axis=1).ravel().view(np.int64)
                source = np.searchsorted(found.bounds, at, side="right") - 1 + block.first
                yield {"key": own, "lang": batch.column(2).take(pa.array(source)),
                       "phrase": _joined(block.data, found, at, size),
                       "heads": pa.ListArray.from_arrays(cuts, heads), "tails": pa.ListArray.from_arrays(cuts, tails)}

    spelled = map_batches(texts.select("tongue", "text", "lang"), spell,
                          "key bigint, lang string, phrase string, heads array<bigint>, tails array<bigint>")
    columns = ["lang", "phrase", "heads", "tails"]
    return (spelled.groupBy("key").agg(F.first(F.struct(*columns)).alias("one")).join(wanted, "key")
            .select("key", "words", F.col("n").alias("a"), *[f"one.{c}" for c in columns]))


def _joined(data: np.ndarray, found: Words, at: np.ndarray, size: int) -> pa.Array:
    """The `size` words from each of the given ones on, in lower case and joined by single spaces."""
    member = (at[:, None] + np.arange(size)).ravel()
    last = np.arange(1, len(member) + 1) % size == 0
    lengths = found.ends[member] - found.starts[member] + ~last
    ends = np.cumsum(lengths)
    source = np.arange(ends[-1]) + np.repeat(found.starts[member] - ends + lengths, lengths)
    text = _LOWER[data[source]]
    text[ends[~last] - 1] = 0x20
    bounds = np.concatenate(([0], ends[last])).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(bounds), pa.py_buffer(text)])


def _best_of_each_language(scored: DataFrame, top: int) -> DataFrame:
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    group = Window.partitionBy("lang", F.pmod("key", F.lit(RANKING_GROUPS))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(group)).where(F.col("rank") <= top)
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", threshold: int = 30, longest: int = 4,
                 top: int = 2000, covered: int = 80, shards: int = 3) -> DataFrame:
    """The `top` phrases of each language whose words most belong together.

    ASCII letters are lower-cased. A phrase has 2 to `longest` neighbouring words without
    .,;:!? or a line end between them, and occurs at least `threshold` times in its language.
    It is cut in two where that gives the lowest score, which is twice its count `a` over the
    counts `l` and `r` of the two parts, in millionths, rounded down. Phrases that occur inside
    one longer phrase in at least `covered` percent of all cases are left out.

    Returns (lang, rank, phrase, a, l, r, n, score); n is the number of words in the language.
    Ties go to the more frequent phrase, then to the first in byte order. A null language is
    'und', a null text empty; a language without such phrases has no rows. Phrases are told
    apart by 64-bit hashes. Other columns are ignored.
    """
    shard = (F.monotonically_increasing_id() % shards).cast("int")
    docs = docs.select(F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text"), shard.alias("shard"))
    stored = written(docs.where("text IS NOT NULL"), "shard")
    texts = stored.withColumn("tongue", F.xxhash64("lang"))
    counts = written(_count_phrases(texts, threshold, longest, shards))
    # Nearly all frequent phrases occur in the first shard; the others are only searched for the rest.
    wanted = counts.where("words > 1")
    common = written(_spelled(texts.where("shard = 0"), wanted, longest))
    rare = wanted.join(common.select("key"), "key", "left_anti")
    phrases = written(common.unionByName(_spelled(texts.where("shard > 0"), rare, longest)))
    release(stored, common)

    of_part = counts.where("words > 0").select(F.col("key").alias("part"), "n")
    cuts = phrases.select("key", "a", F.posexplode(F.arrays_zip("heads", "tails")).alias("cut", "parts")).select("key", "a", "cut", "parts.*")
    cuts = cuts.join(of_part.select(F.col("part").alias("heads"), F.col("n").alias("l")), "heads")
    cuts = cuts.join(of_part.select(F.col("part").alias("tails"), F.col("n").alias("r")), "tails")
    score = F.expr("cast(2000000 AS decimal(20, 0)) * cast(a AS decimal(18, 0)) div (l + r)")
    weakest = cuts.groupBy("key").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))

    # A phrase that is covered by a much longer one is also covered by the part of it with one more word.
    inner = F.explode(F.array(F.element_at("heads", -1), F.element_at("tails", 1)))
    longer = phrases.where("words > 2").select(inner.alias("key"), "a").groupBy("key").agg(F.max("a").alias("inside"))
    scored = (phrases.drop("heads", "tails").join(weakest, "key").join(longer, "key", "left")
              .where(F.col("inside").isNull() | (100 * F.col("inside") < covered * F.col("a")))
              .select("key", "lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score"))
    totals = counts.where("words = 0").select(F.col("key").alias("tongue"), "n")
    best = _best_of_each_language(scored, top).withColumn("tongue", F.xxhash64("lang")).join(totals, "tongue")
    return best.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
