"""Each operator applied to the corpus tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import byte_pairs, exact_search, line_dedup, mixing, one_bit_search, shingle_join, subword_classifier, substring_dedup, token_counts, toxicity, vector_codes
from eventlens.llm.vocabulary import read_ranks

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every 20th vector."""
    vectors = _table(spark, folder, "embeddings")
    return one_bit_search.nearest_by_codes(vectors, vectors.where("vec_id % 20 = 0"), 20)


def top_integer_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 largest integer inner products of every 100th vector."""
    vectors = _table(spark, folder, "embeddings")
    return exact_search.top_k_by_terms(vectors, vectors.where("vec_id % 100 = 0"), 10)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learnt from four fifths of the labels."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(documents, _table(spark, folder, "labels"), ~held_out)
    scored = toxicity.score_documents(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")


def longest_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy longest-match pieces of every document."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.token_report(token_counts.count_pieces(documents, read_ranks(VOCABULARY)))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the weighted mix takes of every document."""
    documents = _table(spark, folder, "documents")
    words = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
    return mixing.mix(documents, words, F.array("source")).select("doc_id", "size", "source_size", "target", "taken")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = read_ranks(VOCABULARY)
    encoded = byte_pairs.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    digests = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), "ids")
    return byte_pairs.decode_ids(digests, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near copies and its number of links."""
    return shingle_join.similar_documents(_table(spark, folder, "documents"))


def unique_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without runs of 20 words that occur earlier."""
    cut = substring_dedup.remove_repeated_words(_table(spark, folder, "documents"), 20)
    return cut.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", "kept_sha256")


def unique_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without runs of 50 bytes that an earlier document has."""
    cut = substring_dedup.remove_repeated_bytes(_table(spark, folder, "documents"), 50)
    return cut.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", "kept_sha256")


def unique_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines that repeat fuzzily."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learnt from four fifths of the labels."""
    documents = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = subword_classifier.train(documents, _table(spark, folder, "labels"), "quality", ~held_out)
    scored = subword_classifier.score_documents(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def vector_codes_with_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code and error, its label's total error, and a digest of the codebooks."""
    codes, codebooks = vector_codes.compress_vectors(_table(spark, folder, "embeddings"), ("vec_id", "label"))
    totals = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    entries = ",".join(map(str, codebooks.ravel().tolist()))
    joined = codes.join(totals, F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.sha2(F.lit(entries), 256).alias("codebooks_sha256"))
