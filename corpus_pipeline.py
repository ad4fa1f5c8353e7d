"""From raw documents to training sequences, stage by stage.

Every stage is a function of (spark, docs, source folder). It works on all documents
that the stage before it kept. All but the last return documents with their columns;
the last returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convorec.llm import contamination, credentials, language, packing, similar_sets
from convorec.llm.shared import free_name, written
from convorec.sources.tables import read_table


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key of their own per row, since ids may repeat or be missing, and its column's name.

    They are written, so that every later read finds the same keys.
    """
    key = free_name(docs, "row_key")
    return written(docs.withColumn(key, F.monotonically_increasing_id())), key


def _without(rows: DataFrame, rejected: DataFrame, key: str) -> DataFrame:
    """Rows of `_keyed` whose key is not rejected, without the key.

    The keys are written first, so Spark knows their size when it plans the join.
    """
    return rows.join(written(rejected.select(key)), key, "left_anti").drop(key)


def keep_identified(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop texts in which no language can be identified, such as empty ones or bare symbols.

    The model learns from the documents whose language is stated; where none is, all stay.
    """
    model = language.train(docs)
    if not model.languages:
        return docs
    rows, key = _keyed(docs)
    return _without(rows, language.identify(rows, model, id=key).where(F.col("lang_pred") == language.UNDETERMINED), key)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: that with the smallest id, if any has one.

    Texts are near copies when they share 80 % of their five-word shingles.
    """
    rows, key = _keyed(docs)
    groups = similar_sets.near_copies(rows, id=key, shingle_words=5, percent=80).select(key, "component_id")
    named = written(groups.join(rows.select(key, "doc_id"), key))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(key).alias("key"))
    first = named.groupBy("component_id").agg(F.min(order).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    return _without(rows, named.join(first, "component_id").where(F.col(key) != F.col("first.key")), key)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    rows, key = _keyed(docs)
    found = contamination.find_contamination(rows, read_table(spark, source_dir, "benchmark"), id=key)
    return _without(rows, found.where("contaminated"), key)


def hide_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace credentials, except examples that many sources share; all documents stay.

    A column `n_chars`, if there is one, gets the new lengths.
    """
    hidden = credentials.redact(docs, "source", "source")
    if "n_chars" not in docs.columns:
        return hidden
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences of 4,096 tokens."""
    return packing.pack(docs)


STAGES = [
    ("language identification", keep_identified),
    ("near copies", keep_one_of_copies),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a source folder."""
    docs = read_table(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, source_dir))
    return docs
