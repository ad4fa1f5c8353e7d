"""Credentials in texts, told apart by who holds them.

Patterns find candidates in every text. A candidate's value is then counted over
the whole corpus by distinct repositories and owners: a value that many owners
hold is a copied example, a value that one owner holds looks live. The same count
decides about random-looking strings that no pattern names: only those that a
single owner holds are reported.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convorec.llm.shared import free_name, map_batches, written

# Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")
_FLAGS = re.ASCII | re.IGNORECASE
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", _FLAGS)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
HEX_START = re.compile(r"[0-9a-f]{32}")
RANDOM = re.compile(r"[A-Za-z0-9_-]{24,}")
_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

CANDIDATE = "struct<kind:int,start:bigint,end:bigint,value:bigint>"


def _entropy(text: str) -> float:
    return -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())


def _looks_random(value: str) -> bool:
    return (any("a" <= c <= "z" for c in value) and any("A" <= c <= "Z" for c in value)
            and any("0" <= c <= "9" for c in value) and _entropy(value) >= 3.5)


def _hex_runs(text: str):
    """Whole runs of 32 or more hexadecimal digits."""
    at = 0
    while found := HEX_START.search(text, at):
        run = HEX.match(text, found.start())
        yield run
        at = run.end()


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """(kind, start, end, value) of all candidates, in code points, by start and kind.

    Matches of one kind do not overlap. A match that is too short is dropped after
    matching, so it still takes up its characters.
    """
    out = []
    low = text.lower()
    if any(word in low for word in _WORDS):
        out += [(0, m.start(), m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        out += [(1, m.start(), m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    out += [(2, m.start(), m.end(), m[0]) for m in _hex_runs(text)]
    covered = [(s, e) for _, s, e, _ in out]
    out += [(3, m.start(), m.end(), m[0]) for m in RANDOM.finditer(text)
            if _looks_random(m[0]) and not any(s < m.end() and m.start() < e for s, e in covered)]
    return sorted(out, key=lambda x: (x[1], x[0]))


def _hash(value: str) -> int:
    return int.from_bytes(hashlib.blake2b(value.encode(), digest_size=8).digest(), "little", signed=True)


def find_secrets(docs: DataFrame, repository: str, owner: str, id: str = "doc_id", text: str = "text",
                 example_owners: int = 5) -> DataFrame:
    """All credentials of every text with the ownership of their values.

    Returns one row per input row: the id and `secrets`, an array of structs by
    start and kind: kind (see KINDS), start, end (code points, end exclusive),
    repositories and owners (how many distinct ones hold the value; a null one
    counts as one holder of its own) and `example`, true where at least `example_owners`
    owners hold it. A null or empty text has an empty array. Random-looking strings
    are reported only when one owner holds them.
    """
    kind = docs.schema[id].dataType.simpleString()

    def scan(batch: pa.RecordBatch):
        found = [[] if t is None else [{"kind": k, "start": s, "end": e, "value": _hash(v)}
                                       for k, s, e, v in candidates(t)] for t in batch.column(1).to_pylist()]
        yield {"id": batch.column(0), "repository": batch.column(2), "owner": batch.column(3), "found": found}

    columns = [F.col(id), F.col(text), F.col(repository).cast("string"), F.col(owner).cast("string")]
    scanned = map_batches(docs.select(*[c.alias(f"c{i}") for i, c in enumerate(columns)]), scan,
                          f"id {kind}, repository string, owner string, found array<{CANDIDATE}>")
    scanned = written(scanned.withColumn("row", F.monotonically_increasing_id()))
    each = scanned.select("row", "repository", "owner", F.explode("found").alias("f")).select("row", "repository", "owner", "f.*")
    name = lambda c: F.coalesce(F.concat(F.lit("="), c), F.lit(""))
    # Distinct holders first: the values of a hot credential shrink to one row per holder.
    holders = each.select("value", name("repository").alias("r"), name("owner").alias("o")).distinct()
    owned = holders.groupBy("value").agg(F.count_distinct("r").alias("repositories"), F.count_distinct("o").alias("owners"))
    spans = (
        each.join(owned, "value").where((F.col("kind") < 3) | (F.col("owners") == 1))
        .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
            "start", "kind", "end", "repositories", "owners",
            (F.col("owners") >= example_owners).alias("example")))).alias("secrets"))
    )
    names = F.array(*[F.lit(k) for k in KINDS])
    ordered = F.transform("secrets", lambda s: F.struct(
        F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        s["repositories"].alias("repositories"), s["owners"].alias("owners"), s["example"].alias("example")))
    joined = scanned.select("row", "id").join(spans, "row", "left")
    return joined.select(F.col("id").alias(id), F.coalesce(ordered, F.array().cast(
        "array<struct<kind:string,start:bigint,end:bigint,repositories:bigint,owners:bigint,example:boolean>>")).alias("secrets"))


def redact(docs: DataFrame, repository: str, owner: str, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Documents with `mark` in place of every credential that is not a widely copied example.

    All rows and columns stay; texts without such credentials do not change.
    """
    key, hide = free_name(docs, "row_hash"), free_name(docs, "spans")
    keyed = docs.withColumn(key, F.xxhash64(*docs.columns))
    found = find_secrets(keyed, repository, owner, key, text)
    spans = written(found.select(key, F.filter("secrets", lambda s: ~s["example"]).alias(hide))
                    .where(F.size(hide) > 0).dropDuplicates([key]))
    whole = F.col(text)
    state = lambda done, at: F.struct(done.alias("done"), at.cast("bigint").alias("at"))
    piece = lambda first, last: F.substring(whole, first.cast("int") + 1, F.greatest(last - first, F.lit(0)).cast("int"))
    # Spans of different kinds may overlap: what lies inside the last one adds nothing.
    hidden = F.aggregate(
        hide, state(F.lit(""), F.lit(0)),
        lambda s, x: F.when(x["start"] < s["at"], state(s["done"], F.greatest(s["at"], x["end"])))
        .otherwise(state(F.concat(s["done"], piece(s["at"], x["start"]), F.lit(mark)), x["end"])),
        lambda s: F.concat(s["done"], piece(s["at"], F.length(whole).cast("bigint"))))
    return keyed.join(spans, key, "left").withColumn(text, F.when(F.col(hide).isNull(), whole).otherwise(hidden)).select(*docs.columns)
