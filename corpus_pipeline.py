"""Prepares a document corpus for training: toxic, repeated and benchmark documents go, secrets are masked,
and what is left is tokenised.

Each stage takes the documents that the one before it kept and returns a table of the same columns, but
for the last, which adds tokens. Stages meet only in written tables, so a lost executor costs one stage
at the most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lieux.llm import bpe, decontamination, near_duplicates, secrets_scan, textmap, toxicity
from lieux.llm.jobs import TOKENIZER, read
from lieux.session import shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic, by a model fitted on the labelled ones."""
    model = toxicity.train(docs, read(spark, sf_dir, "labels"))
    rejected = textmap.fresh_name(docs, "toxic")
    return toxicity.grade(docs, model, docs.columns).where(~F.col(rejected)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates exactly one row: one with the smallest id, or without an id if none has one."""
    row = textmap.fresh_name(docs, "row")
    # Written once, so that a row keeps its number.
    folder = f"{shared_dir(spark)}/numbered-{uuid.uuid4().hex}"
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(folder)
    numbered = spark.read.parquet(folder)
    groups = near_duplicates.near_duplicate_components(numbered, id_col=row).select(row, "component_id")
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row"))
    first = groups.join(numbered.select(row, "doc_id"), row).groupBy("component_id").agg(F.min(rank).alias("first"))
    return numbered.join(first.select(F.col("first.row").alias(row)), row, "left_semi").select(*docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark."""
    contaminated = textmap.fresh_name(docs, "contaminated")
    found = decontamination.find_passages(docs, read(spark, sf_dir, "benchmark"), docs.columns)
    return found.where(~F.col(contaminated)).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mark; examples that many sources share get one of their own."""
    spans, examples = (textmap.fresh_name(docs, n) for n in ("spans", "examples"))
    masked = secrets_scan.mask(F.col("text"), F.col(spans), F.col(examples))
    return secrets_scan.scan(docs, docs.columns).withColumn("text", masked).select(*docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, lang and source of every document with its token ids and the text they decode to."""
    return bpe.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), ["doc_id", "lang", "source"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark),
    ("secrets", mask_secrets),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``, each from the written result of the last."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
