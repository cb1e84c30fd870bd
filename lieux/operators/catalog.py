"""Canonical POI snapshot: merge by source id, territory assignment, selection and search."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lieux.functions import jsonfields as J
from lieux.operators.dimensions import box_join
from lieux.operators.extract import extract_fields, first_locality_of
from lieux.operators.links import fill_links

SNAPSHOT_COLUMNS = ["external_id", "name", "description", "type", "latitude", "longitude",
                    "last_update", "territory_id"]


def catalog_rows(raw: DataFrame) -> DataFrame:
    """Incoming catalog rows in canonical shape, with the catalog order kept as ``page``, ``pos``."""
    df = extract_fields(raw).withColumn("city", first_locality_of(J.parse("isLocatedAt")))
    return df.select(F.col("uuid").alias("external_id"), "name", "description",
                     F.col("type_main").alias("type"), "latitude", "longitude",
                     F.col("lastUpdate").alias("last_update"), "city", "page", "pos")


def latest_by_key(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The last row per ``key`` in ``order`` (every column from that row, nulls included).

    ``max_by`` is a partial aggregate, so each key's versions are folded map-side
    before the shuffle.
    """
    payload = [c for c in rows.columns if c != key]
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*payload), F.struct(*order)).alias("_row"))
    return latest.select(key, *[F.col("_row").getField(c).alias(c) for c in payload])


def assign_territories(points: DataFrame, territories: DataFrame, key: str = "external_id") -> DataFrame:
    """Every (point, territory) whose box contains the point (inclusive; null bound = no bound)."""
    boxes = territories.select(F.col("id").alias("territory_id"), "active", "south", "north", "west", "east")
    return box_join(points.select(key, "latitude", "longitude"), boxes).select(key, "territory_id", "active")


def first_active_territory(points: DataFrame, territories: DataFrame, key: str = "external_id") -> DataFrame:
    """Per point, the first active territory by id whose box contains it."""
    matches = assign_territories(points, territories.where(F.col("active")), key)
    return matches.groupBy(key).agg(F.min("territory_id").alias("territory_id"))


def upsert_pois(target: DataFrame | None, incoming: DataFrame, territories: DataFrame,
                key: str = "external_id", order: tuple[str, ...] = ("page", "pos")) -> DataFrame:
    """Merge ``incoming`` rows into ``target`` by ``key``; the last incoming version wins.

    Matched keys take every incoming column (an incoming null overwrites) and
    keep the target's columns that the feed does not carry, such as map links;
    unmatched target rows survive unchanged; the territory is re-stamped from
    the winning point. Merging the same input again changes nothing.
    """
    latest = latest_by_key(incoming, key, list(order)).drop(*order)
    latest = latest.withColumn("_incoming", F.lit(True))
    if target is not None:
        tgt = target.drop("territory_id").withColumn("_incoming", F.lit(False))
        kept = tgt.join(latest.select(key), key, "left_anti")
        own = [c for c in tgt.columns if c not in latest.columns]
        latest = latest.join(tgt.select(key, *own), key, "left") if own else latest
        latest = kept.unionByName(latest, allowMissingColumns=True)
    terr = first_active_territory(latest, territories, key)
    return latest.join(terr, key, "left").drop("_incoming")


def read_latest_snapshot(spark: SparkSession, base: str) -> DataFrame | None:
    """The newest complete ``version=N`` snapshot below ``base``, or None when there is none."""
    try:
        versions = spark.read.option("mergeSchema", True).parquet(base)  # later versions may have more columns
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    latest = versions.agg(F.max("version")).first()[0]
    return None if latest is None else versions.where(F.col("version") == latest).drop("version")


def write_snapshot(spark: SparkSession, df: DataFrame, base: str) -> str:
    """Write ``df`` as the next ``version=N`` below ``base``; never overwrites the version being read.

    A stopped write leaves only hidden temporary files, so a restart simply
    writes the same next version again.
    """
    current = read_latest_snapshot(spark, base)
    nxt = 0
    if current is not None:
        nxt = spark.read.parquet(base).agg(F.max("version")).first()[0] + 1
    path = f"{base}/version={nxt}"
    df.write.mode("overwrite").parquet(path)
    return path


def refresh_snapshot(spark: SparkSession, base: str, delivery: DataFrame, number: int, territories: DataFrame,
                     dry_run: bool = False) -> DataFrame:
    """Merge a delivery of ``catalog_rows`` into the snapshot below ``base`` and link the POIs that lack map links.

    Writes the next version of the snapshot and, beside it, how many links were due, made and not possible. Returns
    that report. A dry run returns it too and writes nothing.
    """
    merged = fill_links(upsert_pois(read_latest_snapshot(spark, base), delivery, territories), number)
    if dry_run:
        return link_report(merged, number)
    path = write_snapshot(spark, merged, base)
    report = link_report(spark.read.parquet(path), number)
    report.write.mode("append").parquet(f"{base}-reports")
    return report


def link_report(pois: DataFrame, number: int) -> DataFrame:
    return pois.agg(F.lit(number).alias("delivery"), F.count("linked").alias("processed"), F.count_if("linked").alias("succeeded"),
                    F.count_if(~F.col("linked")).alias("failed"))


def change_log(versions: DataFrame) -> DataFrame:
    """(uuid, page, pos, changed, lost) of every version of an object that differs from the one before it.

    ``versions`` has uuid, page, pos (their order), name, description, type, latitude, longitude and last_update; rows
    equal in page and pos count once. ``changed`` names the fields that differ, ``lost`` those that became null.
    """
    fields = {"name": F.col("name"), "description": F.col("description"), "type": F.col("type"),
              "point": F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), F.struct("latitude", "longitude")),
              "last_update": F.col("last_update")}
    in_order = Window.partitionBy("uuid").orderBy("page", "pos")
    rows = versions.dropDuplicates(["page", "pos"]).select("uuid", "page", "pos", F.struct(*(c.alias(n) for n, c in fields.items())).alias("now"))
    pairs = rows.withColumn("before", F.lag("now").over(in_order)).where("before is not null")

    def named(differs) -> Column:
        return F.array_compact(F.array(*(F.when(differs(F.col(f"before.{n}"), F.col(f"now.{n}")), n) for n in fields)))
    return pairs.select("uuid", "page", "pos", named(lambda a, b: ~a.eqNullSafe(b)).alias("changed"),
                        named(lambda a, b: a.isNotNull() & b.isNull()).alias("lost")).where(F.size("changed") > 0)


def select_pois(pois: DataFrame, territory: str | None = None, type_: str | None = None,
                id_: str | None = None, limit: int = 10) -> DataFrame:
    """Active POIs of a territory (and optional exact type), or one POI by id, in id order."""
    rows = pois.where(F.coalesce(F.col("active"), F.lit(True))) if "active" in pois.columns else pois
    if id_ is not None:
        rows = rows.where(F.col("external_id") == id_)
    if territory is not None:
        rows = rows.where(F.col("territory_id") == territory)
    if type_ is not None:
        rows = rows.where(F.col("type") == type_)
    return rows.orderBy("external_id").limit(limit)


def text_match(text: Column, *fields: str) -> Column:
    """Any of ``fields`` contains ``text`` literally, ignoring case."""
    needle = F.lower(text)
    hits = [F.coalesce(F.contains(F.lower(F.col(f)), needle), F.lit(False)) for f in fields]
    return reduce(lambda a, b: a | b, hits)


def _grams(text: Column, n: int) -> Column:
    """Distinct substrings of ``n`` characters of ``text``, overlapping, in one pass (a lookahead per position)."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))"), 1))


def _docs_by_gram(docs: DataFrame, text: Column, wanted: DataFrame, group: str, key: str, n: int) -> DataFrame:
    """``(group, key, _g)``: each doc of ``docs`` with those of its ``n``-character grams that ``wanted`` (group, _g) lists.

    A text has about as many grams as characters. They are matched with the list of the group inside the doc's row, so
    that only the few listed ones become rows of their own.
    """
    lists = wanted.groupBy(group).agg(F.collect_set("_g").alias("_wanted"))
    return docs.join(lists, group).select(group, key, F.explode(F.array_intersect(_grams(text, n), "_wanted")).alias("_g"))


def contains_top_k(needles: DataFrame, docs: DataFrame, group: str, key: str, fields: list[str], k: int,
                   gram: int = 3, sample_fraction: float = 0.05) -> DataFrame:
    """``(group, needle, key)``: the first ``k`` docs by ``key`` of the needle's group with a field containing it.

    Case is ignored; ``needle`` is lower-cased in the output. Rather than
    pairing every needle with every doc of its group, docs are indexed by the
    ``gram``-character substrings that some needle uses: a doc holding a
    needle holds all of its grams, so each distinct needle is joined only to
    the docs holding one of its grams, the rarest in a ``sample_fraction``
    sample of the docs, and the exact containment test runs on those
    candidates. Needles
    shorter than ``gram`` (a bounded set per group) and the empty needle, which
    every non-null field contains, are tested against the docs of their group.
    The per-needle limit is a ranking window that Spark applies before the
    shuffle.
    """
    low = needles.select(group, F.lower("needle").alias("needle")).where(F.col("needle").isNotNull()).distinct()
    d = docs.select(group, key, *[F.lower(F.col(f)).alias(f"_f{i}") for i, f in enumerate(fields)])
    hit = reduce(lambda a, b: a | b, [F.coalesce(F.contains(F.col(f"_f{i}"), F.col("needle")), F.lit(False))
                                      for i in range(len(fields))])
    long_n = low.where(F.length("needle") >= gram)
    ng = long_n.select(group, "needle", F.explode(_grams(F.col("needle"), gram)).alias("_g"))
    text = F.concat_ws("\u0001", *[F.col(f"_f{i}") for i in range(len(fields))])
    # Gram frequencies from a sample of docs only steer which gram a needle is joined on (an unseen
    # gram counts as rarest); every candidate still passes the exact test, so results stay exact.
    sample_needed = ng.select(group, "_g").distinct()
    freq = (d.sample(fraction=sample_fraction, seed=17).select(group, F.explode(_grams(text, gram)).alias("_g"))
            .join(sample_needed, [group, "_g"], "left_semi").groupBy(group, "_g").agg(F.count(F.lit(1)).alias("_df")))
    rare = (ng.join(freq, [group, "_g"], "left").groupBy(group, "needle")
            .agg(F.min_by("_g", F.struct(F.coalesce("_df", F.lit(0)), "_g")).alias("_g")))
    dg = _docs_by_gram(d, text, rare, group, key, gram)
    long_hits = rare.join(dg, [group, "_g"]).select(group, "needle", key).join(d, [group, key]).where(hit)
    short_hits = low.where(F.length("needle") < gram).join(d, group).where(hit)
    hits = long_hits.select(group, "needle", key).unionByName(short_hits.select(group, "needle", key))
    w = Window.partitionBy(group, "needle").orderBy(key)
    return hits.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= k).drop("_k")


def search_pois(pois: DataFrame, territory: str, text: str, limit: int = 5) -> DataFrame:
    """POIs of a territory whose name or description contains ``text`` (case ignored) or whose type is it."""
    rows = pois.where(F.col("territory_id") == territory)
    hit = text_match(F.lit(text), "name", "description") | F.coalesce(F.col("type") == F.lit(text), F.lit(False))
    return rows.where(hit).orderBy("external_id").limit(limit)


def strip_type_prefix(t: Column) -> Column:
    """Type name without its vocabulary prefix (``schema:``, ``urn:resource#``)."""
    return F.regexp_replace(t, r"^.*[:#]", "")


OUTDOOR_TYPES = ("HikingTrail", "SportsActivityLocation", "NaturalHeritage", "Beach", "SkiResort", "Camping")


def select_activities(rows: DataFrame, territory: str, limit: int = 8, key: str = "uuid",
                      types: tuple[str, ...] = OUTDOOR_TYPES) -> DataFrame:
    """Activity-like POIs of a territory, first ``limit`` by key."""
    sel = rows.where((F.col("territory_id") == territory) & strip_type_prefix(F.col("type")).isin(*types))
    return sel.orderBy(key).limit(limit)


def validate_records(pois: DataFrame) -> DataFrame:
    """Every broken rule per row, in rule order; ``valid`` when there is none."""
    rules = F.array_compact(F.array(
        F.when(F.col("name").isNull() | (F.length(F.trim("name")) == 0), F.lit("name_missing")),
        F.when(F.char_length("name") > 200, F.lit("name_too_long")),
        F.when(F.char_length("description") > 1000, F.lit("description_too_long")),
        F.when(F.col("latitude").isNull(), F.lit("no_location")),
        F.when(F.abs("latitude") > 90, F.lit("latitude_range")),
        F.when(F.abs("longitude") > 180, F.lit("longitude_range")),
        F.when(F.col("type").isNull(), F.lit("unknown_type")),
    ))
    return pois.withColumn("errors", rules).withColumn("valid", F.size("errors") == 0)


def needs_links(pois_with_links: DataFrame, force: bool = False, limit: int | None = 100) -> DataFrame:
    """POIs whose map links are missing or not https (all when ``force``): the first ``limit`` by id, or every one."""
    def bad(c: str) -> Column:
        return F.col(c).isNull() | ~F.col(c).startswith("https://")
    rows = pois_with_links if force else pois_with_links.where(bad("gmaps_url") | bad("apple_url"))
    return rows if limit is None else rows.orderBy("external_id").limit(limit)


def catalog_stats(pois: DataFrame, territories: DataFrame) -> DataFrame:
    """POI counts per (territory, type) with territory subtotals and a grand total.

    Each row carries the water bodies of its territory (total row: bodies of
    active territories) and the number of active territories.
    """
    grouped = (pois.rollup("territory_id", "type")
               .agg(F.count(F.lit(1)).alias("pois"),
                    F.grouping_id("territory_id", "type").alias("_g")))
    level = F.when(F.col("_g") == 0, "detail").when(F.col("_g") == 1, "territory").otherwise("all")
    grouped = grouped.withColumn("level", level)
    bodies = territories.select(F.col("id").alias("territory_id"),
                                F.coalesce(F.size("water_bodies"), F.lit(0)).cast("long").alias("_wb"), "active")
    active_count = territories.select(F.count_if(F.col("active"))).scalar()
    active_bodies = bodies.select(F.coalesce(F.sum(F.when(F.col("active"), F.col("_wb"))), F.lit(0))).scalar()
    out = grouped.join(bodies.select("territory_id", "_wb"), "territory_id", "left")
    water = F.when(F.col("level") == "all", active_bodies).otherwise(F.coalesce(F.col("_wb"), F.lit(0)))
    return out.select("level", "territory_id", "type", "pois", water.cast("long").alias("water_bodies"),
                      active_count.cast("long").alias("active_territories"))


# Coarse category by type name (prefix stripped up to the last ':').
TYPE_CATEGORY = {
    "HotelTrade": "accommodation", "Accommodation": "accommodation",
    "FoodEstablishment": "restaurant", "Restaurant": "restaurant",
    "PointOfInterest": "activity", "SportsAndLeisurePlace": "activity",
    "PlaceOfInterest": "culture", "CulturalSite": "culture",
    "NaturalHeritage": "nature", "Store": "shop", "LocalTouristOffice": "service",
}


def categorize_types(types: Column, mapping: dict[str, str] = TYPE_CATEGORY, default: str = "activity") -> Column:
    """Category of the first type (prefix up to the last ':' stripped) found in ``mapping``."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    cats = F.transform(types, lambda t: F.element_at(lookup, F.regexp_replace(t, r"^.*:", "")))
    return F.coalesce(F.try_element_at(F.array_compact(cats), F.lit(1)), F.lit(default))


# Keyword vocabularies of POI natures (lower-case, no accent folding).
PHYSICAL_TYPES = ("restaurant", "hotel", "shop", "accommodation", "store", "cafe", "bar", "museum")
PHYSICAL_WORDS = ("restaurant", "hotel", "magasin", "cafe", "bar", "musee", "shop", "store")
EVENT_TYPES = ("event", "festival", "concert")
EVENT_WORDS = ("fete", "festival", "marche", "concert", "spectacle", "evenement")
ACTIVITY_TYPES = ("activity", "sport", "nature", "outdoor")
ACTIVITY_WORDS = ("randonnee", "trail", "sentier", "parcours", "piste", "sport")


def _any_word(text: Column, words: tuple[str, ...]) -> Column:
    return F.greatest(*[F.contains(text, F.lit(w)) for w in words])


def poi_nature(t: Column, name: Column, description: Column) -> Column:
    """physical_location, event, activity or information, by type then name keywords."""
    n = F.lower(F.coalesce(name, F.lit("")))
    d = F.lower(F.coalesce(description, F.lit("")))
    tt = F.coalesce(t, F.lit(""))
    return (F.when(tt.isin(*PHYSICAL_TYPES) | _any_word(n, PHYSICAL_WORDS), "physical_location")
            .when(tt.isin(*EVENT_TYPES) | _any_word(n, EVENT_WORDS) | _any_word(d, EVENT_WORDS), "event")
            .when(tt.isin(*ACTIVITY_TYPES) | _any_word(n, ACTIVITY_WORDS), "activity")
            .otherwise("information"))


def catalog_page_order(raw: DataFrame, limit: int = 50_000) -> DataFrame:
    """The first ``limit`` objects in fetch order (page, pos) numbered 1..limit."""
    first = raw.orderBy("page", "pos").limit(limit)
    w = Window.orderBy("page", "pos")
    return first.select(F.row_number().over(w).cast("long").alias("seq"), "uuid")


def resolve_tenants(requests: DataFrame, territories: DataFrame, key: str = "territory_slug") -> DataFrame:
    """Attach the active territory (its tenant and widget scope) named by slug or by id to each request.

    Slug matches win over id matches; unresolved requests keep null territory columns.
    """
    from lieux.operators.dimensions import broadcast_if_small
    active = territories.where(F.col("active")).select("id", "slug", F.trim("name").alias("territory_name"))
    dim, _ = broadcast_if_small(active)
    by_slug = dim.select(F.col("slug").alias("_ref"), F.col("id").alias("_sid"), F.col("territory_name").alias("_sname"))
    by_id = dim.select(F.col("id").alias("_ref"), F.col("id").alias("_iid"), F.col("territory_name").alias("_iname"))
    out = (requests.join(by_slug, requests[key] == by_slug["_ref"], "left").drop("_ref")
           .join(by_id, requests[key] == by_id["_ref"], "left").drop("_ref"))
    return out.withColumns({
        "territory_id": F.coalesce("_sid", "_iid"), "territory_name": F.coalesce("_sname", "_iname"),
        "matched_by": F.when(F.col("_sid").isNotNull(), "slug").when(F.col("_iid").isNotNull(), "id"),
    }).withColumn("resolved", F.col("territory_id").isNotNull()).drop("_sid", "_iid", "_sname", "_iname")


def map_source_fields(raw: DataFrame, mapping: dict[str, Column], required: list[str],
                      min_quality: float = 0.5) -> DataFrame:
    """Rename an external source's fields by ``mapping`` and gate rows.

    quality = share of mapped fields present; a row passes when every required
    field is present and quality reaches ``min_quality``.
    """
    df = raw.select(*[c.alias(name) for name, c in mapping.items()])
    present = [F.col(n).isNotNull().cast("int") for n in mapping]
    quality = sum(present) / F.lit(float(len(mapping)))
    ok = F.lit(True)
    for r in required:
        ok = ok & F.col(r).isNotNull()
    return df.withColumn("quality", quality).withColumn("passed", ok & (F.col("quality") >= min_quality))


def flag_event_dates(rows: DataFrame, as_of: str, date_cols: tuple[str, ...] = ("start_date", "date_debut", "date"),
                     past_days: int = 7, ahead_days: int = 365) -> DataFrame:
    """Flag rows whose event date (first present of ``date_cols``) lies over a week past or a year ahead.

    Unparseable or absent dates are not flagged.
    """
    from lieux.functions.timeparse import parse_utc
    present = [F.col(c).cast("string") for c in date_cols if c in rows.columns]
    when = parse_utc(F.coalesce(*present)) if present else F.lit(None).cast("timestamp")
    now = F.lit(as_of).cast("timestamp")
    flag = (F.when(when < now - F.expr(f"INTERVAL {past_days} DAYS"), "past")
            .when(when > now + F.expr(f"INTERVAL {ahead_days} DAYS"), "far_future"))
    return rows.withColumns({"event_time": when, "date_flag": flag})


def result_set_profile(results: DataFrame, natures: DataFrame, as_of: str) -> DataFrame:
    """Per request: whether results include places or events, their natures in result order and date flags."""
    rows = flag_event_dates(results.join(natures, results["poi_id"] == natures["external_id"], "left"), as_of)
    return rows.groupBy("session_id", "turn", "route").agg(
        F.count(F.lit(1)).alias("results"),
        F.coalesce(F.bool_or(F.col("nature") == "physical_location"), F.lit(False)).alias("has_places"),
        F.coalesce(F.bool_or(F.col("nature") == "event"), F.lit(False)).alias("has_events"),
        F.transform(F.sort_array(F.collect_list(F.struct("poi_id", "nature"))), lambda s: s["nature"]).alias("natures"),
        F.count("date_flag").alias("date_warnings"))
