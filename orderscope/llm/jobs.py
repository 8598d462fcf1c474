"""Ready-to-run document jobs: each takes a session and the folder that holds the input tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.llm import near_copies as near_copies_of
from orderscope.llm import (decontamination, hard_negatives, katz, near_lines, pieces, quality, ranked_search, repeats, token_counts,
                            token_files, toxicity, vectors)
from orderscope.session import shared_dir

TOKEN_LIMIT = 2048

# Ends each document in token files.
END_ID = 2


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold, from 0: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def encoded(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Piece ids of every text of ``docs``, and the text that they decode to."""
    vocabulary = pieces.read_vocabulary(model or tokenizer_file("piece_bpe_32k.model"))
    coded = pieces.encode(docs, vocabulary, keep=["doc_id"])
    return pieces.decode(coded.select("row.doc_id", "pieces", F.coalesce(F.size("pieces"), F.lit(0)).alias("n_pieces")), vocabulary)


def encoded_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and the text that they decode to."""
    return encoded(read(spark, data_dir, "documents"))


def _classified(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("row.doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; fold 1 of 3 is held out from training."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = quality.fit_quality(docs, labels.where(fold("doc_id", 3) != 1))
    return _classified(quality.score_quality(docs, model, keep=["doc_id"]), fold("row.doc_id", 3) == 1)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; fold 0 of 5 is held out from training."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(fold("doc_id", 5) != 0))
    return _classified(toxicity.score_toxicity(docs, model, keep=["doc_id"]), fold("row.doc_id", 5) == 0)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``TOKEN_LIMIT`` tokens."""
    counted = token_counts.count_tokens(read(spark, data_dir, "documents"),
                                        tokenizer or tokenizer_file("word_bpe_49k.json"), keep=["doc_id"])
    return counted.select("row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie inside a passage of a benchmark item, and a digest of those items."""
    found = decontamination.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), keep=["doc_id"])
    return found.select("row.doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier one holds, and where those stood."""
    return repeats.remove_repeats(read(spark, data_dir, "documents")).select("row.doc_id", "text", "removed")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 vectors with the highest inner product for every 50th vector."""
    return vectors.top_inner_products(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, those that repeat an earlier one, and the links between near lines."""
    return near_lines.remove_repeated_lines(read(spark, data_dir, "documents")).select("row.doc_id", "n_lines", "removed", "links")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the class of its near copies and whether it's the one to keep."""
    return near_copies_of.with_classes(read(spark, data_dir, "documents")).select("row.doc_id", F.col("class").alias("class_id"), "members", "first")


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document by a language model; fold 0 of 10 is held out from training."""
    model, scored = katz.score_documents(read(spark, data_dir, "documents"), fold("doc_id", 10) != 0)
    return scored.select("row.doc_id", (fold("row.doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def tokenised_corpus(spark: SparkSession, data_dir: str, tokenizer: str | None = None, path: str | None = None) -> DataFrame:
    """Write all documents as token files, and return each one's place, length and checksum as read back from them."""
    path = path or f"{shared_dir(spark)}/tokens-{uuid.uuid4().hex}"
    token_files.write_tokens(read(spark, data_dir, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"), path, END_ID)
    return token_files.read_tokens(spark, path).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                                       F.crc32("ids").alias("ids_crc32"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 documents that share most with each benchmark item."""
    return ranked_search.best_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), 10)


def negatives_for_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every 100th vector.  Every 7th vector counts under the next label, as a share of wrong ones."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors_ = read(spark, data_dir, "embeddings").withColumn("label", label)
    return hard_negatives.mine_hard_negatives(vectors_, F.col("vec_id") % 100 == 0)
