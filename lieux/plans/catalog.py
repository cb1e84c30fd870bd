"""Catalog jobs: canonical snapshot, territories, selection, validation and map links."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lieux.functions import jsonfields as J
from lieux.operators import catalog, extract, links, places
from lieux.operators.quality import DEFAULT_AS_OF
from lieux.plans.features import features
from lieux.plans.sources import osm_pois
from lieux.session import job_dir
from lieux.sources.tables import read_table, write_table


def build_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Lazy canonical snapshot: the catalog merged into an empty target (with ``city``)."""
    raw = read_table(spark, folder, "raw_pois")
    return catalog.upsert_pois(None, catalog.catalog_rows(raw), read_table(spark, folder, "territories"))


# Snapshot tables written by this application, keyed by (application id, source folder).
_WRITTEN: dict[tuple[str, str], str] = {}


def snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The canonical snapshot as a written table, built once per application and source folder.

    Many jobs start from the snapshot (several times within one plan); they
    share one Parquet copy instead of each re-parsing the catalog, and
    lineage stops at the written table.
    """
    key = (spark.sparkContext.applicationId, os.path.abspath(folder))
    out = job_dir(spark, "poi_snapshot_view", folder)
    if key not in _WRITTEN:
        write_table(build_snapshot(spark, folder), out)
        _WRITTEN[key] = out
    return spark.read.parquet(out)


def poi_catalog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the catalog into the newest snapshot and write the result as a new snapshot version."""
    base = job_dir(spark, "poi_snapshot", folder)
    target = catalog.read_latest_snapshot(spark, base)
    raw = read_table(spark, folder, "raw_pois")
    merged = catalog.upsert_pois(target, catalog.catalog_rows(raw), read_table(spark, folder, "territories"))
    path = catalog.write_snapshot(spark, merged, base)
    return spark.read.parquet(path).select(*catalog.SNAPSHOT_COLUMNS)


def assign_territories(spark: SparkSession, folder: str) -> DataFrame:
    pts = snapshot(spark, folder)
    return catalog.assign_territories(pts, read_table(spark, folder, "territories")).select(
        "external_id", "territory_id")


def record_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate snapshot rows; rejects and valid rows are written apart."""
    checked = catalog.validate_records(snapshot(spark, folder))
    out = job_dir(spark, "record_validation", folder)
    write_table(checked.where(~F.col("valid")), f"{out}/rejects")
    write_table(checked.where(F.col("valid")).drop("errors", "valid"), f"{out}/valid")
    return checked.select("external_id", "valid", "errors")


def select_active_pois(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.select_pois(snapshot(spark, folder), territory="ter_0000", limit=10).select(
        "external_id", "name", "type")


def search_pois_text(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.search_pois(snapshot(spark, folder), "ter_0000", "mont", 5).select("external_id", "name")


def outdoor_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Latest feature row per uuid with the territory of its snapshot row."""
    feats = catalog.latest_by_key(features(spark, folder, keep_order_columns=True), "uuid", ["page", "pos"])
    terr = snapshot(spark, folder).select(F.col("external_id").alias("uuid"), "territory_id")
    return feats.join(terr, "uuid", "left")


def select_outdoor_activities(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.select_activities(outdoor_candidates(spark, folder), "ter_0001", 8).select("uuid", "type")


def _links(spark: SparkSession, folder: str) -> DataFrame:
    return links.map_links(snapshot(spark, folder))


def map_link_enrichment(spark: SparkSession, folder: str, dry_run: bool = False) -> DataFrame:
    """Build links for POIs lacking valid ones, put the good ones into the next version of the snapshot and report.

    A dry run computes the links but writes nothing.
    """
    base = job_dir(spark, "poi_snapshot", folder)
    pois = build_snapshot(spark, folder) if dry_run else snapshot(spark, folder)
    todo = pois.join(catalog.needs_links(pois.withColumns({
        "gmaps_url": F.lit(None).cast("string"), "apple_url": F.lit(None).cast("string")}),
        force=False, limit=None).select("external_id"), "external_id", "left_semi")
    result = links.map_links(todo)
    if not dry_run:
        out = job_dir(spark, "map_links", folder)
        write_table(result, f"{out}/links")
        written = spark.read.parquet(f"{out}/links")
        current = catalog.read_latest_snapshot(spark, base)
        catalog.write_snapshot(spark, links.apply_link_updates(pois if current is None else current, written, DEFAULT_AS_OF), base)
        write_table(links.enrichment_report(written), f"{out}/report")
        return written
    return result


def deliveries(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The catalog as two deliveries: the first version of half of the objects, then everything else."""
    first = raw.where(F.col("uuid").rlike("^[0-7]")).groupBy("uuid").agg(F.min(F.struct("page", "pos")).alias("at")).select("uuid", "at.*")
    keys = ["uuid", "page", "pos"]
    return raw.join(first, keys, "left_semi"), raw.join(first, keys, "left_anti")


def catalog_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Merge two deliveries of the catalog into a new snapshot that keeps the map links it has."""
    base = f"{job_dir(spark, 'catalog_refresh', folder)}/{uuid.uuid4().hex}"
    territories = read_table(spark, folder, "territories")
    for number, delivery in enumerate(deliveries(read_table(spark, folder, "raw_pois")), 1):
        catalog.refresh_snapshot(spark, base, catalog.catalog_rows(delivery), number, territories)
    return catalog.read_latest_snapshot(spark, base).select(
        "external_id", "name", "description", "type", "latitude", "longitude", "last_update", "gmaps_url", "apple_url", "links_from")


def catalog_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """What changed, and what got lost, between successive versions of each catalog object."""
    return catalog.change_log(catalog.catalog_rows(read_table(spark, folder, "raw_pois")).withColumnRenamed("external_id", "uuid"))


def pois_needing_links(spark: SparkSession, folder: str) -> DataFrame:
    pois = snapshot(spark, folder)
    with_links = pois.join(_links(spark, folder).select("external_id", "gmaps_url", "apple_url"),
                           "external_id", "left")
    return catalog.needs_links(with_links, force=False, limit=100).select("external_id")


def link_summary(spark: SparkSession, folder: str) -> DataFrame:
    return links.link_summary(snapshot(spark, folder), _links(spark, folder))


def enrichment_report(spark: SparkSession, folder: str) -> DataFrame:
    return links.enrichment_report(_links(spark, folder))


def catalog_stats(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.catalog_stats(snapshot(spark, folder), read_table(spark, folder, "territories"))


def merge_poi_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog and map POIs as one list of places: records of one place share its id."""
    columns = ["name", "latitude", "longitude"]
    listed = snapshot(spark, folder).select(F.lit("catalog").alias("source"), F.col("external_id").alias("record_id"), *columns)
    mapped = osm_pois(spark, folder).select(F.lit("map").alias("source"), F.col("id").alias("record_id"), *columns)
    return places.merge_sources(listed.unionByName(mapped))


def poi_density_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Dense tourist areas of any shape, as clusters of neighbouring POIs."""
    return places.density_clusters(snapshot(spark, folder))


def categorize_pois(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_table(spark, folder, "raw_pois")
    types = J.get(J.parse("type"), "$", "array<string>")
    return raw.select("page", "pos", catalog.categorize_types(types).alias("category"))


def classify_poi_nature(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_table(spark, folder, "raw_pois")
    types = J.get(J.parse("type"), "$", "array<string>")
    cats = catalog.latest_by_key(
        raw.select(F.col("uuid").alias("external_id"), catalog.categorize_types(types).alias("category"),
                   "page", "pos"), "external_id", ["page", "pos"])
    pois = snapshot(spark, folder).join(cats.select("external_id", "category"), "external_id", "left")
    return pois.select("external_id", catalog.poi_nature(F.col("category"), F.col("name"),
                                                         F.col("description")).alias("nature"))


def catalog_page_order(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.catalog_page_order(read_table(spark, folder, "raw_pois"), 50_000)


def catalog_json_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Flag unparseable JSON fields; rows with any are written to a quarantine table."""
    checked = extract.json_field_errors(read_table(spark, folder, "raw_pois")).withColumn(
        "ok", F.size("bad_fields") == 0)
    write_table(checked.where(~F.col("ok")), f"{job_dir(spark, 'catalog_quarantine', folder)}")
    return checked.select("page", "pos", "uuid", "bad_fields", "ok")


def type_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """How often each type label appears across every object's full type list."""
    raw = read_table(spark, folder, "raw_pois")
    types = J.get(J.parse("type"), "$", "array<string>")
    return (raw.select(F.explode(types).alias("type")).where(F.col("type").isNotNull())
            .groupBy("type").agg(F.count(F.lit(1)).alias("count")))


def resolve_tenants(spark: SparkSession, folder: str) -> DataFrame:
    requests = read_table(spark, folder, "api_usage").dropDuplicates(["request_id"]).select(
        "request_id", "partner_id", "territory_slug")
    return catalog.resolve_tenants(requests, read_table(spark, folder, "territories"))


def map_source_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Map-extract elements renamed to catalog fields, gated on name, point and quality."""
    elements = read_table(spark, folder, "osm_elements")

    def tag(k: str):
        return F.try_element_at(F.col("tags"), F.lit(k))
    mapping = {
        "external_id": F.concat(F.lit("osm_"), F.col("type"), F.lit("_"), F.col("id").cast("string")),
        "name": F.when(F.length(tag("name")) > 0, tag("name")),
        "latitude": F.coalesce(F.col("lat"), F.col("center.lat")),
        "longitude": F.coalesce(F.col("lon"), F.col("center.lon")),
        "city": F.coalesce(tag("addr:city"), tag("is_in:city")),
        "website": F.coalesce(tag("website"), tag("contact:website"), tag("url")),
        "phone": F.coalesce(tag("phone"), tag("contact:phone")),
        "email": tag("email"),
    }
    return catalog.map_source_fields(elements, mapping, ["name", "latitude", "longitude"], 0.5)


def result_set_profile(spark: SparkSession, folder: str) -> DataFrame:
    from lieux.plans.chat import retrieve_for_intents
    natures = classify_poi_nature(spark, folder)
    return catalog.result_set_profile(retrieve_for_intents(spark, folder), natures, DEFAULT_AS_OF)
