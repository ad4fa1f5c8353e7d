"""Reader of JSON files that each hold one array of objects.

A file may be larger than any task's memory, and need not have line breaks. It is read
as text cut at every `}`, which Spark can split like lines. Whether such a brace ends an
element depends on all text before it: it may lie inside a string or a nested object. So
a first pass sums up each block of a file for both cases, outside and inside a string;
these few rows give every block its starting point, from which a second pass cuts out and
numbers the elements.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_ESCAPED = re.compile(r"\\.", re.DOTALL)
# What follows the last element, and the whole text of an array without elements.
_END = re.compile(r"[ \t\r\n]*\][ \t\r\n]*")
_EMPTY = re.compile(r"[ \t\r\n]*\[[ \t\r\n]*\][ \t\r\n]*")
_BLOCK = ["file", "block"]


def _passed(piece: str, inside: bool) -> tuple[bool, int]:
    """Whether a piece ends inside a string, and how many objects it opens, given how it starts."""
    parts = _ESCAPED.sub("", piece).split('"')
    return bool((len(parts) - 1 + inside) % 2), sum(part.count("{") for part in parts[inside::2])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _summed_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block: per way to start it, the change in depth and the depths after closing braces."""
    block, sides = None, []

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([block[0]]), pa.array([block[1]]), pa.array([int(sides[0][0])], pa.int32()),
             pa.array([[side[1] for side in sides]], pa.list_(pa.int32())),
             pa.array([[list(side[2].items()) for side in sides]], pa.list_(pa.map_(pa.int32(), pa.int64())))],
            ["file", "block", "odd", "depths", "closings"])

    for file, start, piece in _pieces(batches):
        if (file, start) != block:
            if block:
                yield row()
            block, sides = (file, start), [[False, 0, Counter()], [True, 0, Counter()]]
        for side in sides:
            side[0], opened = _passed(piece, side[0])
            side[1] += opened
            if not side[0]:
                side[1] -= 1
                side[2][side[1]] += 1
    if block:
        yield row()


def _starting_points(pieces: DataFrame) -> DataFrame:
    """Per block: whether it starts inside a string, at which depth, and after how many elements."""
    sums = pieces.mapInArrow(_summed_up, "file string, block bigint, odd int, depths array<int>, closings array<map<int, bigint>>")
    file = Window.partitionBy("file").orderBy("block")
    before = lambda column: F.coalesce(F.sum(column).over(file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = sums.withColumn("inside", (before("odd") % 2).cast("int")).withColumn("own", F.col("depths")[F.col("inside")])
    blocks = blocks.withColumn("depth", before("own").cast("int"))
    ended = F.coalesce(F.element_at(F.col("closings")[F.col("inside")], -F.col("depth")), F.lit(0))
    # The text behind the last element counts as one more closing brace.
    whole = F.sum("own").over(Window.partitionBy("file")) == -1
    return blocks.withColumn("ended", ended).select(
        *_BLOCK, (F.col("inside") == 1).alias("inside"), "depth",
        F.when(whole, before("ended")).otherwise(
            F.raise_error(F.concat(F.lit("not one whole JSON array: "), "file")).cast("bigint")).alias("done"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The elements of each block with their position; those cut by a block's edge come in parts."""
    out, size, block, parts = [], 0, None, []

    def ready() -> pa.RecordBatch:
        names = ["file", "folders", "block", "position", "whole", "part"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _CUT_TYPES)], names)

    for file, start, _, piece, folders, starts_inside, starts_depth, done in _pieces(batches):
        if (file, start) != block:
            if parts:
                out.append((*held, position + 1, False, "".join(parts)))
            block, parts, held = (file, start), [], (file, folders, start)
            inside, depth, position = starts_inside, starts_depth, done
            whole = not inside and depth == 0
        inside, opened = _passed(piece, inside)
        depth += opened - (not inside)
        if depth < 0:
            if parts or not (_END if position else _EMPTY).fullmatch(piece):
                raise ValueError(f"unexpected text at the end of {file}: {piece[:80]!r}")
            continue
        parts.append(piece + "}")
        size += len(piece)
        if depth == 0 and not inside:
            out.append((*held, position + 1, whole, "".join(parts)))
            parts, position, whole = [], position + 1, True
        if size > 1 << 22:
            if out:
                yield ready()
            out, size = [], 0
    if parts:
        out.append((*held, position + 1, False, "".join(parts)))
    if out:
        yield ready()


_CUT_TYPES = [pa.string(), pa.list_(pa.string()), pa.int64(), pa.int64(), pa.bool_(), pa.string()]


def read_json_arrays(spark: SparkSession, *paths: str, folders: str = "") -> DataFrame:
    """The elements of JSON files that each hold one array of objects.

    Returns (file, position, element): position counts from 1 within a file, element is the
    object's JSON text as written. `folders` names columns kept in `name=value` folders above the
    files, such as "run_id string"; they are returned too. An empty array has no rows. A missing file,
    a file that ends early and an element that is no object are errors.
    """
    names = [part.split()[0] for part in folders.split(",") if part.strip()]
    text = (spark.read.schema("value string" + (f", {folders}" if names else "")).option("lineSep", "}").text(list(paths))
            .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("row"), "value",
                    F.array(*[F.col(n).cast("string") for n in names]).cast("array<string>").alias("folders")))
    ordered = text.join(_starting_points(text.select(*_BLOCK, "value")), _BLOCK).sortWithinPartitions(*_BLOCK, "row")
    cut = ordered.mapInArrow(_cut, "file string, folders array<string>, block bigint, position bigint, whole boolean, part string")
    in_order = F.array_sort(F.collect_list(F.struct("block", "part")))
    joined = cut.where("NOT whole").groupBy("file", "folders", "position").agg(
        F.array_join(F.transform(in_order, lambda p: p["part"]), "").alias("part"))
    elements = cut.where("whole").select("file", "folders", "position", "part").unionByName(joined)
    space = r"[ \t\r\n]*"
    opening = F.when(F.col("position") == 1, F.regexp_extract("part", rf"^{space}\[{space}(?=\{{)", 0)).otherwise(
        F.regexp_extract("part", rf"^{space},{space}(?=\{{)", 0))
    element = F.when(opening != "", F.substr("part", F.length(opening) + 1)).otherwise(
        F.raise_error(F.concat(F.lit("not an array of objects: "), "file")))
    return elements.select(*[F.col("folders")[i].alias(n) for i, n in enumerate(names)], "file", "position", element.alias("element"))
