"""Jobs of this subpackage: each applies one operator to a whole table below ``folder``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lieux.llm import (bpe, decontamination, language_id, license_templates, near_duplicates, neighbours, phrases, secrets_scan,
                       sharding, token_counts, toxicity)
from lieux.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by a hash of the id, is held out of training."""
    docs = read(spark, folder, "documents").select(
        "doc_id", "text", "lang", (F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2).alias("held_out"))
    model = language_id.train(docs.where("not held_out"), "text", "lang")
    return language_id.predict(docs.select("doc_id", "held_out", "text"), model, ["doc_id", "held_out"])


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark, and where."""
    docs, benchmark = read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark")
    return decontamination.find_passages(docs, benchmark, ["doc_id"]).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "removal_spans")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License wording in every document: places of the plain phrases, and all labels found.

    The score is the share of a document's words that stand in license wording.
    """
    found = license_templates.find_licenses(read(spark, folder, "documents").select("doc_id", "text"), ["doc_id"])
    plain = F.filter("matches", lambda m: m["template"] < len(license_templates.PHRASES))

    def joined(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    covered = F.size(F.array_distinct(F.flatten(F.transform("matches", lambda m: F.sequence(m["start"], m["end"] - 1)))))
    return found.withColumn("plain", plain).select(
        "doc_id", "n_words", F.size("plain").cast("long").alias("n_base"),
        F.array_min(F.transform("plain", lambda m: m["start"])).alias("first_word"),
        F.array_max(F.transform("plain", lambda m: m["start"])).alias("last_word"),
        joined("plain").alias("base_labels"), joined("matches").alias("labels"),
        F.when(F.col("n_words") > 0, covered / F.col("n_words")).otherwise(0.0).alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in every document, and whether it is to be rejected."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return toxicity.grade(docs, toxicity.train(docs, read(spark, folder, "labels")), ["doc_id"])


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return bpe.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), ["doc_id"]).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: four words to a shingle, similarity 0.8 or more."""
    return near_duplicates.near_duplicate_components(read(spark, folder, "documents"), n_words=4)


def _count_of_kind(spans: str, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with how many are live or copied; a source owns its documents."""
    base = F.filter("spans", lambda s: s["kind"] < 3)
    return secrets_scan.scan(read(spark, folder, "documents")).withColumn("base", base).select(
        "doc_id", *(_count_of_kind("base", i).alias(f"n_{k.name}") for i, k in enumerate(secrets_scan.KINDS[:3])),
        F.sha2(secrets_scan.joined_spans(F.col("base")), 256).alias("base_sha256"),
        secrets_scan.joined_spans(F.col("spans")).alias("spans"), "n_live", "n_copied")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents shuffled into eight shards whose row counts differ by one at most."""
    rows = read(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return sharding.shuffle_into_shards(rows, "doc_id", 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = read(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def document_phrases(spark: SparkSession, folder: str, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of every language whose words belong together, strongest first."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    found = phrases.mine_phrases(read(spark, folder, "documents"))
    return (found.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_token_counts(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether its tokens exceed ``limit``."""
    docs = read(spark, folder, "documents").select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = token_counts.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), ["doc_id", "n_bytes"])
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
