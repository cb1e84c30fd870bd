"""Chat-log jobs: slots, dialogue, history, retrieval and water-temperature questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lieux.operators import chat
from lieux.plans.catalog import outdoor_candidates, snapshot
from lieux.sources.tables import read_table


def _turns(spark, folder):
    return read_table(spark, folder, "chat_turns")


def _territories(spark, folder):
    return read_table(spark, folder, "territories")


def territory_config_flatten(spark: SparkSession, folder: str) -> DataFrame:
    return chat.water_bodies(_territories(spark, folder)).drop("slug")


def extract_slots(spark: SparkSession, folder: str) -> DataFrame:
    return chat.extract_slots(_turns(spark, folder), _territories(spark, folder))


def recent_history(spark: SparkSession, folder: str) -> DataFrame:
    return chat.recent_history(_turns(spark, folder), 3)


def dialogue(spark: SparkSession, folder: str) -> DataFrame:
    """Batch form of the dialogue fold over the whole turn log."""
    return chat.dialogue_progress(_turns(spark, folder))


def match_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    return chat.match_restaurants(_turns(spark, folder), snapshot(spark, folder), _territories(spark, folder))


def retrieve_for_intents(spark: SparkSession, folder: str) -> DataFrame:
    return chat.retrieve_for_intents(dialogue(spark, folder), _turns(spark, folder), snapshot(spark, folder),
                                     outdoor_candidates(spark, folder), _territories(spark, folder))


def water_body_resolve(spark: SparkSession, folder: str) -> DataFrame:
    return chat.resolve_water_bodies(_turns(spark, folder), _territories(spark, folder)).select(
        "session_id", "turn", "position", "name")


def water_conditions(spark: SparkSession, folder: str) -> DataFrame:
    return chat.water_conditions(chat.resolve_water_bodies(_turns(spark, folder), _territories(spark, folder)))


def swimming_advice(spark: SparkSession, folder: str) -> DataFrame:
    return chat.swimming_advice(_turns(spark, folder), _territories(spark, folder))
