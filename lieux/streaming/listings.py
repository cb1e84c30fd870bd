"""Scores listings that arrive as a stream with a saved quality model, each listing once."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lieux.operators import ml


def score_listings(listings: DataFrame, model: PipelineModel, meta: dict) -> DataFrame:
    """external_id, split, quality_score (as the model gives it), confidence and model_version of every listing.

    A null feature counts as 0. The model must have been trained on exactly the listing profile.
    """
    ml.require_profile(meta, ml.LISTING_PROFILE)
    scored = model.transform(listings.fillna(0, subset=ml.LISTING_PROFILE))
    return scored.select("external_id", ml.training_side("external_id").alias("split"), F.round("prediction", 2).alias("quality_score"),
                         F.round("confidence", 3).alias("confidence"), F.lit(meta["version"]).alias("model_version"))


def score_stream(arriving: DataFrame, model: PipelineModel, meta: dict, scores: str, checkpoint: str) -> StreamingQuery:
    """Append scores of ``arriving`` listings (a streaming table) to the table at ``scores``; ends when all are read.

    Started again with the same ``checkpoint``, it goes on where it stopped. Each batch writes a partition of its
    own, which a repeated batch replaces, and leaves out listings that earlier batches scored, so a listing has
    one score however often it arrives. A listing without an id is not scored.
    """
    ml.require_profile(meta, ml.LISTING_PROFILE)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.where("external_id is not null").dropDuplicates(["external_id"])
        if batch_id:
            earlier = (spark.read.schema("external_id string, batch long").parquet(scores)
                       .where(F.col("batch") < batch_id).select("external_id"))
            fresh = fresh.join(earlier, "external_id", "left_anti")
        score_listings(fresh, model, meta).write.mode("overwrite").parquet(f"{scores}/batch={batch_id}")

    return (arriving.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
