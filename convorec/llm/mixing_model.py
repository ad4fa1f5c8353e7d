"""Language-model scores by logistic mixing of context predictors.

A token is coded as `DEPTH` binary decisions on a path down a tree over the vocabulary,
then by its share of the leaf. The tree's words are ordered by their endings, so a branch
holds words that are used alike. Several predictors estimate each decision, each from the
outcomes seen in one hashed context: the ending of the last word, of the one before it,
and the last word itself. A mixer adds their log odds with weights chosen by the depth of
the decision, and a last stage corrects the result by what followed similar predictions.

Before its words are coded, a passage is compared with what the corpus knows. Texts are cut
into passages of about `PASSAGE` tokens at places that depend on the three tokens before
them alone, so copies are cut alike. One more decision says whether the text goes on as it
mostly did after the same three tokens; if so, it codes the whole passage. These contexts
are kept in full, in a table that grows with the corpus, and are joined to the texts. How
far to trust them is learned by how often each was right and wrong before.

Training runs online over the texts of a task: predict, compare, adjust the weights, then
count the outcomes. Counts add up over all tasks; weights are averaged by tokens. Frequent
words have their counts in every task; all others are looked up by a join, so every token
of every text is scored with its exact count.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convorec.llm.shared import map_batches, written
from convorec.llm.textblocks import _LOWER, Block, RollingHash, blocks, mix, windows, words

DEPTH = 8
NODES = 1 << DEPTH
CONTEXTS = 3
CONTEXT_BITS = 12
# Frequent words are looked up in a table with this many bits of slot numbers.
SLOT_BITS = 21
MOST_WORDS = 1 << 19
STEPS = 24  # of predicted log odds, for the last stage
ORDER = 3  # tokens before a passage that predict it
PASSAGE = 8
LEVELS = 16  # of how often a prediction was right, and of how often it was wrong
# A context with more than this share of all passages is sent to every task; there are fewer than 1 / HOT of them.
HOT = 1 / 4096
END = np.uint64(0x5851F42D4C957F2D)
PART = 1 << 14
COUNTED = 1 << 20
# Tokens between two updates of the mixer and the counts.
FIRST_STEP = 1 << 8
LAST_STEP = 1 << 13
_TABLE = CONTEXTS * NODES << CONTEXT_BITS


@dataclass
class Vocabulary:
    """Frequent words by slot (hash, count, leaf), the tree's masses and corpus totals."""

    words: np.ndarray
    counts: np.ndarray
    leaves: np.ndarray
    masses: np.ndarray
    rare_leaf: int
    rare: float
    unseen: float
    tokens: int
    distinct: int


def tokens(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and endings of all words of a block, an end mark after each text, and the texts' bounds."""
    found = words(block)
    text = np.repeat(np.arange(len(block)), np.diff(found.bounds))
    place = np.arange(len(text)) + text
    bounds = found.bounds + np.arange(len(block) + 1)
    hashes = np.full(len(text) + len(block), END, dtype=np.uint64)
    endings = np.zeros(len(hashes), dtype=np.int64)
    hashes[place] = found.hashes
    for k in range(1, 4):
        at = found.ends - k
        own = at >= found.starts
        endings[place] = endings[place] * 256 + np.where(own, _LOWER[block.data[np.maximum(at, 0)]] if len(text) else 0, 0)
    return hashes, endings, bounds


def count_tokens(texts: DataFrame) -> DataFrame:
    """(token, ending, n) over all texts."""

    def count(batches):
        held, size = [], 0

        def counted():
            value = np.concatenate([h for h, _ in held])
            value, first, n = np.unique(value, return_index=True, return_counts=True)
            ending = np.concatenate([e for _, e in held])[first]
            return pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), pa.array(ending), pa.array(n)], ["token", "ending", "n"])

        for batch in batches:
            for block in blocks(batch.column(0)):
                hashes, endings, _ = tokens(block)
                held.append((hashes, endings))
                size += len(hashes)
                if size >= COUNTED:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    return (texts.mapInArrow(count, "token bigint, ending bigint, n bigint")
            .groupBy("token").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")))


def passages(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all passages of a block, hashes of what precedes and of what fills them, and which have a context.

    The first passage of each text has none. What fills a passage is only compared under one
    context, so 32 bits tell it apart.
    """
    before = windows(hashes, ORDER)[:-1]
    at = np.flatnonzero(before % np.uint64(PASSAGE) == 0) + ORDER
    text = np.searchsorted(bounds, at, side="right") - 1
    at = at[at - bounds[text] >= ORDER]
    starts = np.union1d(bounds[:-1], at)
    known = np.isin(starts, at, assume_unique=True)
    context = np.zeros(len(starts), dtype=np.uint64)
    context[known] = before[at - ORDER]
    filled = RollingHash(np.arange(len(hashes)), hashes).ranges(starts, np.append(starts[1:], len(hashes)))
    return starts, context, (filled >> np.uint64(32)).astype(np.uint32), known


def passage_contexts(texts: DataFrame) -> DataFrame:
    """What mostly follows each context: (context, passage, hits, n, kinds).

    `passage` is the most frequent of the `kinds` passages seen there, in `hits` of `n` cases.
    """

    def count(batches):
        for batch in batches:
            for block in blocks(batch.column(0)):
                hashes, _, bounds = tokens(block)
                _, context, filled, known = passages(hashes, bounds)
                context, filled = context[known], filled[known]
                _, first, n = np.unique(mix(context) + filled, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(context[first].view(np.int64)), pa.array(filled[first].view(np.int32)), pa.array(n)],
                    ["context", "passage", "n"])

    pairs = texts.mapInArrow(count, "context bigint, passage int, n bigint").groupBy("context", "passage").agg(F.sum("n").alias("n"))
    top = pairs.groupBy("context").agg(F.max(F.struct("n", "passage")).alias("top"), F.sum("n").alias("n"), F.count("*").alias("kinds"))
    return top.select("context", "top.passage", F.col("top.n").alias("hits"), "n", "kinds")


def _level(right: F.Column, wrong: F.Column) -> F.Column:
    """Number of the group of predictions that were right and wrong about as often."""
    step = lambda n: F.least(F.floor(F.log2(n + 1)), F.lit(LEVELS - 1))
    return (step(right) * LEVELS + step(wrong)).cast("int")


def _prediction(same: F.Column, own: F.Column) -> F.Column:
    """Level of the prediction at a context, and whether it comes true; null without a prediction.

    A context predicts the passage that followed in more than half of all cases. `same`: the
    text goes on with the most frequent passage. `own` is 1 for a case that is itself among
    those counted and 0 for others; a case is left out of what predicts it.
    """
    hits, n = F.col("hits"), F.col("n")
    right, others = hits - own, n - own
    fails = F.struct(_level(hits, others - hits).alias("level"), F.lit(False).alias("true"))
    # With two passages seen equally often, leaving out a case of one makes the other predicted.
    even = (own == 1) & (2 * hits == n) & (F.col("kinds") == 2)
    return (F.when(same & (2 * right > others), F.struct(_level(right, others - right).alias("level"), F.lit(True).alias("true")))
            .when((same & even) | (~same & (2 * hits > others)), fails))


def _trust(contexts: DataFrame) -> list[float]:
    """How often predictions of each level come true, over all training passages."""
    case = lambda same, n: contexts.select(_prediction(F.lit(same), F.lit(1)).alias("p"), n.alias("cases"))
    cases = case(True, F.col("hits")).unionByName(case(False, F.col("n") - F.col("hits"))).where("p is not null and cases > 0")
    true, total = np.zeros(LEVELS**2), np.zeros(LEVELS**2)
    for row in cases.groupBy("p.level", "p.true").agg(F.sum("cases").alias("cases")).collect():
        total[row["level"]] += row["cases"]
        true[row["level"]] += row["cases"] * row["true"]
    return ((true + 0.5) / (total + 1)).tolist()


def _vocabulary(counts: DataFrame) -> Vocabulary:
    total = counts.agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1)).first()
    n, distinct, once = (int(x or 0) for x in total)
    top = counts.orderBy(F.desc("n"), "token").limit(MOST_WORDS).toArrow()
    word, ending, count = top["token"].to_numpy().view(np.uint64), top["ending"].to_numpy(), top["n"].to_numpy().astype(float)
    # The most frequent word of a slot keeps it; the others count as rare.
    _, kept = np.unique(word >> np.uint64(64 - SLOT_BITS), return_index=True)
    word, ending, count = word[kept], ending[kept], count[kept]
    order = np.lexsort((word, -count, ending))
    word, count = word[order], count[order]
    unseen = max(float(once), 0.5)
    rare = n - count.sum() + unseen
    mass = np.append(count, rare)
    leaf = np.minimum((np.cumsum(mass) - mass / 2) / mass.sum() * NODES, NODES - 1).astype(np.int64)
    slot = (word >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    held, counted, leaves = np.zeros(1 << SLOT_BITS, np.uint64), np.zeros(1 << SLOT_BITS), np.zeros(1 << SLOT_BITS, np.uint8)
    held[slot], counted[slot], leaves[slot] = word, count, leaf[:-1]
    return Vocabulary(held, counted, leaves, np.bincount(leaf, mass, minlength=NODES), int(leaf[-1]), rare, unseen, n, distinct)


def _coded(block: Block, own: Vocabulary):
    """Tokens of a block: hash, count (0: rare), leaf, and contexts (one row each)."""
    hashes, endings, bounds = tokens(block)
    slot = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    known = own.words[slot] == hashes
    count = np.where(known, own.counts[slot], 0)
    leaf = np.where(known, own.leaves[slot], own.rare_leaf).astype(np.int64)
    last, ending = np.full(len(hashes), END), np.zeros((2, len(hashes)), dtype=np.int64)
    last[1:] = hashes[:-1]
    ending[0, 1:] = endings[:-1]
    ending[1, 2:] = endings[:-2]
    starts = bounds[:-1]
    ending[1, starts] = 0
    ending[1, np.minimum(starts + 1, bounds[1:] - 1)] = 0
    shift = np.uint64(64 - CONTEXT_BITS)
    contexts = [(mix(x.view(np.uint64)) >> shift).astype(np.int64) for x in (ending[0], ending[1], last)]
    return hashes, count, leaf, contexts, bounds


def _stretch(p):
    p = np.clip(p, 3e-4, 1 - 3e-4)
    return np.log(p / (1 - p))


def _odds(table: np.ndarray, at: list[np.ndarray], base: np.ndarray) -> np.ndarray:
    """Log odds of each predictor; contexts without outcomes fall back on the node's own odds."""
    p = 1 / (1 + np.exp(-base))
    rows = [_stretch(p)]
    for index in at:
        zero, one = table[0, index], table[1, index]
        rows.append(_stretch((one + 2 * p) / (zero + one + 2)))
    return np.stack(rows)


def _node_odds(masses: np.ndarray) -> np.ndarray:
    out = np.zeros(NODES, dtype=np.float32)
    for depth in range(DEPTH):
        halves = masses.reshape(1 << (depth + 1), -1).sum(axis=1).reshape(-1, 2) + 0.1
        out[1 << depth : 2 << depth] = np.log(halves[:, 1] / halves[:, 0])
    return out


def _decisions(leaf: np.ndarray, contexts: list[np.ndarray], depth: int):
    """Node, outcome and table places of the decision at one depth."""
    node = (1 << depth) | (leaf >> (DEPTH - depth))
    bit = (leaf >> (DEPTH - 1 - depth)) & 1
    return node, bit, [(((k << CONTEXT_BITS) + c) << DEPTH) + node for k, c in enumerate(contexts)]


def _bucket(z: np.ndarray, node: np.ndarray) -> np.ndarray:
    return node * STEPS + np.clip((z + 6) * (STEPS / 12), 0, STEPS - 1).astype(np.int64)


def _train(texts: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Outcome counts of all contexts, mixing weights by depth, and the last stage's counts."""
    shared = texts.sparkSession.sparkContext.broadcast(astuple(vocabulary))

    def learn(batches):
        own = Vocabulary(*shared.value)
        base = _node_odds(own.masses)
        table, last = np.zeros((2, _TABLE), np.float32), np.zeros((2, NODES * STEPS), np.float32)
        weights, seen = np.tile(np.array([0.1, 0.5, 0.3, 0.3]), (DEPTH, 1)), 0
        for batch in batches:
            for block in blocks(batch.column(0)):
                _, _, leaf, contexts, _ = _coded(block, own)
                start = 0
                while start < len(leaf):
                    # Steps grow with what the task has seen, so short tasks learn too.
                    step = slice(start, start + min(max(seen, FIRST_STEP), LAST_STEP))
                    places = ([], [])
                    for depth in range(DEPTH):
                        node, bit, at = _decisions(leaf[step], [c[step] for c in contexts], depth)
                        odds = _odds(table, at, base[node])
                        z = weights[depth] @ odds
                        error = bit - 1 / (1 + np.exp(-z))
                        weights[depth] += 0.3 * (odds @ error) / (1 + (odds * odds).sum(axis=1))
                        bucket = _bucket(z, node)
                        for k in (0, 1):
                            np.add.at(last[k], bucket[bit == k], np.float32(1))
                            places[k].extend(a[bit == k] for a in at)
                    for k in (0, 1):
                        np.add.at(table[k], np.concatenate(places[k]), np.float32(1))
                    seen += len(leaf[step])
                    start = step.stop
        if seen:
            everything = np.concatenate((table.ravel(), last.ravel(), (weights * seen).ravel(), [seen])).astype(np.float32)
            everything = np.append(everything, np.zeros(-len(everything) % PART, np.float32)).reshape(-1, PART)
            used = np.flatnonzero(everything.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([everything[k].tobytes() for k in used], pa.binary())], ["part", "numbers"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.float32).astype(np.float64) for x in rows["numbers"])
        return pd.DataFrame({"part": rows["part"].iloc[:1], "numbers": [total.astype(np.float32).tobytes()]})

    schema = "part bigint, numbers binary"
    # Two rounds of sums keep each group small however many tasks there are.
    sums = (texts.mapInArrow(learn, schema).withColumn("task", F.spark_partition_id() % 64)
            .groupBy("part", "task").applyInPandas(add, schema).groupBy("part").applyInPandas(add, schema).toArrow())
    sizes = (2 * _TABLE, 2 * NODES * STEPS, DEPTH * (CONTEXTS + 1), 1)
    everything = np.zeros(-(-sum(sizes) // PART) * PART, np.float32)
    for part, numbers in zip(sums["part"].to_pylist(), sums["numbers"].to_pylist(), strict=True):
        everything[part * PART : (part + 1) * PART] = np.frombuffer(numbers, np.float32)
    table, last, weights, seen = np.split(everything[: sum(sizes)], np.cumsum(sizes)[:-1])
    weights = weights.reshape(DEPTH, -1) / max(seen[0], 1)
    return table.reshape(2, -1), weights if seen[0] else weights + [1, 0, 0, 0], last.reshape(2, -1)


def score(docs: DataFrame, training: DataFrame, id: str = "doc_id", text: str = "text", learned: F.Column | None = None) -> DataFrame:
    """Log10 probabilities of texts under a model learned from `training`.

    Tokens are the words between ASCII white space, with ASCII letters lower-cased, and
    one end mark. Every token that the training texts lack is the same unknown token.
    `learned` says which rows of `docs` are also in `training` (default: none). Their own
    passages are left out of what predicts them, so that their scores compare with those
    of other texts, and texts that occur more than once stand out in both.
    Returns one row per input row: the id, n_tokens, n_known (tokens that occur in
    training), train_tokens, n_bytes, base_score (add-one-half estimates of single
    tokens), score (the mixing model) and bits_per_byte (of `score`; null for an empty text).
    Null texts are empty.
    """
    kind = docs.schema[id].dataType.simpleString()
    training = training.select(F.col(text))
    counts = written(count_tokens(training))
    vocabulary = _vocabulary(counts)
    shared = docs.sparkSession.sparkContext.broadcast((astuple(vocabulary), *_train(training, vocabulary)))
    n, distinct = vocabulary.tokens, vocabulary.distinct
    floor = float(np.log10(n + 0.5 * (distinct + 1)))

    def evaluate(batches):
        fields, table, weights, last = shared.value
        own = Vocabulary(*fields)
        base = _node_odds(own.masses)
        share = np.log(own.rare / own.masses[own.rare_leaf])
        for batch in batches:
            for block in blocks(batch.column(1)):
                hashes, count, leaf, contexts, bounds = _coded(block, own)
                known = count > 0
                total = np.where(known, np.log(np.maximum(count, 1) / own.masses[leaf]), share)
                for depth in range(DEPTH):
                    node, bit, at = _decisions(leaf, contexts, depth)
                    z = weights[depth] @ _odds(table, at, base[node])
                    p = 1 / (1 + np.exp(-z))
                    bucket = _bucket(z, node)
                    zero, one = last[0, bucket], last[1, bucket]
                    p = np.clip((p + (one + 50 * p) / (zero + one + 50)) / 2, 1e-6, 1 - 1e-6)
                    total += np.log(np.where(bit, p, 1 - p))
                single = np.where(known, np.log10(count + 0.5) - floor, 0)
                starts, context, filled, followed = passages(hashes, bounds)
                rare = np.flatnonzero(~known)
                parts = pa.StructArray.from_arrays([
                    pa.array(context.view(np.int64), mask=~followed), pa.array(filled.view(np.int32)),
                    pa.array((np.add.reduceat(total, starts) / np.log(10)).astype(np.float32)),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, np.append(starts, len(hashes))), pa.int32()),
                                             pa.array(hashes[rare].view(np.int64)))], ["context", "filled", "words", "rare"])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, len(block)), batch.column(2).slice(block.first, len(block)),
                    pa.array(np.diff(bounds)), pa.array(np.add.reduceat(known, bounds[:-1], dtype=np.int64)),
                    pa.array(np.diff(block.offsets)), pa.array(np.add.reduceat(single, bounds[:-1])),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, bounds), pa.int32()), parts)],
                    ["id", "own", "n_tokens", "n_known", "n_bytes", "base", "parts"])

    own = F.lit(0) if learned is None else F.coalesce(learned, F.lit(False)).cast("int")
    scored = written(docs.select(F.col(id).alias("id"), F.col(text), own.alias("own")).mapInArrow(
        evaluate, f"id {kind}, own int, n_tokens bigint, n_known bigint, n_bytes bigint, base double, "
        "parts array<struct<context: bigint, filled: int, words: float, rare: array<bigint>>>")
        .withColumn("row", F.monotonically_increasing_id()))
    parts = written(_follow(scored.select("row", "own", F.inline("parts")), training))
    found = F.coalesce("n", F.lit(0))
    rare = (
        parts.select("row", "copied", F.explode("rare").alias("token")).join(counts.select("token", "n"), "token", "left")
        .select("row", (found > 0).cast("int").alias("known"), (F.log10(found + 0.5) - floor).alias("base"),
                F.when(F.col("copied"), 0.0).otherwise(
                    F.log10(F.when(found > 0, found).otherwise(vocabulary.unseen) / vocabulary.rare)).alias("score"))
    )
    sums = (parts.select("row", F.lit(0).alias("known"), F.lit(0.0).alias("base"), "score").union(rare)
            .groupBy("row").agg(F.sum("known").alias("more_known"), F.sum("base").alias("more_base"), F.sum("score").alias("score")))
    return scored.drop("parts").join(sums, "row").select(
        F.col("id").alias(id), "n_tokens", (F.col("n_known") + F.col("more_known")).alias("n_known"),
        F.lit(n).cast("bigint").alias("train_tokens"), "n_bytes", (F.col("base") + F.col("more_base")).alias("base_score"), "score",
        F.when(F.col("n_bytes") > 0, -F.col("score") * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"))


def _follow(parts: DataFrame, training: DataFrame) -> DataFrame:
    """(row, score, copied, rare) of all passages; `copied` ones are coded by their context, others by their words."""
    contexts = written(passage_contexts(training))
    trust = F.lit(_trust(contexts))
    most = int((contexts.agg(F.sum("n")).first()[0] or 0) * HOT)
    hot = contexts.where(F.col("n") > most)
    met = parts.join(F.broadcast(hot), "context", "left")
    decided = F.col("n").isNotNull() | F.col("context").isNull()
    # Contexts whose passages never agree predict nothing, so the join leaves them out.
    other = met.where(~decided).select(parts.columns).join(contexts.where((F.col("n") <= most) & (2 * F.col("hits") >= F.col("n"))), "context", "left")
    p = F.get(trust, F.col("p.level"))
    copied = F.coalesce("p.true", F.lit(False))
    return (met.where(decided).unionByName(other)
            .withColumn("p", F.when(F.col("n").isNotNull(), _prediction(F.col("filled") == F.col("passage"), F.col("own"))))
            .select("row", F.when(copied, F.log10(p)).otherwise(F.col("words") + F.coalesce(F.log10(1 - p), F.lit(0.0))).alias("score"),
                    copied.alias("copied"), "rare"))
