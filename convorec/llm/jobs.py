"""Jobs over the text tables of a source folder: `job(spark, source_dir) -> DataFrame`.

Each job applies one operator with its production settings to a whole table and
derives compact columns (counts, checksums, joined lists) from the operator's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convorec.llm import (
    collocations, contamination, credentials, exact_top_k, language, mixing_model, packing, piece_counts, quality,
    repeated_text, similar_sets, vector_graph,
)
from convorec.sources.tables import read_table


def held_out(share: int, rest: int, id: str = "doc_id"):
    """True for the ids that a model must not learn from: those whose checksum leaves `rest`."""
    return F.coalesce(F.crc32(F.col(id).cast("string")) % share == rest, F.lit(False))


def _sha256(column) -> F.Column:
    return F.sha2(column.cast("binary"), 256)


def near_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents grouped by nearly equal sets of three-word shingles."""
    return similar_sets.near_copies(read_table(spark, source_dir, "documents"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labelled ones."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    model = quality.train(docs, labels.where(~held_out(4, 2)))
    return quality.score(docs, model).select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def word_piece_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words and word pieces of every document."""
    return piece_counts.count_pieces(read_table(spark, source_dir, "documents"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    found = contamination.find_contamination(
        read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        _sha256(F.array_join("items", ",")).alias("items_sha256"), "contaminated")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training sequences of 4,096 tokens from all documents."""
    return packing.pack(read_table(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, source_dir, "documents")
    model = language.train(docs.where(~held_out(5, 0)))
    return language.identify(docs, model).select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document, with how many of them look live.

    The source of a document stands for both its repository and its owner.
    """
    found = credentials.find_secrets(read_table(spark, source_dir, "documents"), repository="source", owner="source")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    named = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        _sha256(joined(named)).alias("base_sha256"), joined(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: ~s["example"])).cast("bigint").alias("n_live"))


def texts_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document earlier documents already hold in strings of 50 bytes."""
    found = repeated_text.remove_repeats(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_vector_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Embeddings grouped by a cosine of 0.9 or more."""
    return vector_graph.near_vectors(read_table(spark, source_dir, "embeddings"))


def text_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from four fifths of them."""
    docs = read_table(spark, source_dir, "documents")
    scored = mixing_model.score(docs, docs.where(~held_out(5, 1)), learned=~held_out(5, 1))
    return scored.select("doc_id", held_out(5, 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "bits_per_byte")


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together."""
    return collocations.collocations(read_table(spark, source_dir, "documents"))


def highest_inner_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every hundredth embedding, the ten others with the highest inner product; exact."""
    vectors = read_table(spark, source_dir, "embeddings")
    return exact_top_k.highest_products(vectors.where("vec_id % 100 = 0"), vectors)
