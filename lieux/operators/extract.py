"""Field extraction from landed catalog objects (nested fields stored as JSON text).

Each JSON field is parsed once into a VARIANT column; the typed fields are then
read from it with higher-order functions, so the whole extraction is one
projection that Catalyst fuses with the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lieux.functions import jsonfields as J

GENERIC_TYPES = ("schema:Thing", "schema:Place", "olo:OrderedList")
JSON_FIELDS = ("label", "type", "isLocatedAt", "hasDescription", "hasContact")


def name_of(label_v: Column) -> Column:
    """'@fr', else 'fr' of a label object; the text of a JSON string label; else null."""
    return (F.when(J.as_object(label_v).isNotNull(), J.text_field(label_v, "@fr", "fr"))
            .when(J.is_string(label_v), J.get(label_v, "$", "string")))


def language_count_of(label_v: Column) -> Column:
    """Keys starting with '@' of a label object; 1 for anything else."""
    obj = J.as_object(label_v)
    return (F.when(obj.isNotNull(), F.size(F.filter(F.map_keys(obj), lambda k: k.startswith("@"))))
            .otherwise(F.lit(1))).cast("int")


def _geo_value(loc: Column, axis: str, prefix: str = "") -> Column:
    return J.numeric_truthy_value(J.get(loc, f'$["{prefix}geo"]["{prefix}{axis}"]'))


def first_location_of(located_v: Column, prefix: str = "") -> Column:
    """(latitude, longitude) of the first location whose coordinates, under keys with ``prefix``, are both usable."""
    points = F.transform(J.as_array(located_v), lambda x: F.struct(
        _geo_value(x, "latitude", prefix).alias("lat"), _geo_value(x, "longitude", prefix).alias("lon")))
    good = F.filter(points, lambda p: p["lat"].isNotNull() & p["lon"].isNotNull())
    return F.try_element_at(good, F.lit(1))


def description_of(desc_v: Column) -> Column:
    """Short description of the first element that carries a shortDescription key."""
    with_key = F.filter(J.as_array(desc_v), lambda x: J.get(x, "$.shortDescription").isNotNull())
    sd = J.get(F.try_element_at(with_key, F.lit(1)), "$.shortDescription")
    sch = F.schema_of_variant(sd)
    return (F.when(sch.startswith("OBJECT"), J.text_field(sd, "@fr", "fr"))
            .when(sch == "STRING", J.get(sd, "$", "string")))


def main_type_of(type_v: Column, generic: tuple[str, ...] = GENERIC_TYPES) -> Column:
    """Last type outside the generic ones, else the first type; null for an empty list."""
    types = J.get(type_v, "$", "array<string>")
    specific = F.filter(types, lambda t: ~t.isin(*generic))
    return F.coalesce(F.try_element_at(specific, F.lit(-1)), F.try_element_at(types, F.lit(1)))


def contact_flag_of(contact_v: Column, key: str) -> Column:
    """1 when any contact object has a truthy value under ``key``, else 0."""
    arr = J.as_array(contact_v)
    return F.coalesce(F.exists(arr, lambda x: J.truthy(J.get(x, f"$.{key}"))), F.lit(False)).cast("int")


def parse_catalog(raw: DataFrame) -> DataFrame:
    """Add one VARIANT column per JSON field (``_v_<field>``)."""
    return raw.withColumns({f"_v_{c}": J.parse(c) for c in JSON_FIELDS})


def extract_fields(raw: DataFrame) -> DataFrame:
    """All typed catalog fields: name, description(+length), coordinates, type, contact flags, languages.

    Input columns are kept; the VARIANT helpers are dropped.
    """
    df = parse_catalog(raw)
    df = df.withColumns({
        "name": name_of(F.col("_v_label")),
        "nb_languages": language_count_of(F.col("_v_label")),
        "_loc": first_location_of(F.col("_v_isLocatedAt")),
        "description": description_of(F.col("_v_hasDescription")),
        "type_main": main_type_of(F.col("_v_type")),
        "has_email": contact_flag_of(F.col("_v_hasContact"), "email"),
        "has_phone": contact_flag_of(F.col("_v_hasContact"), "telephone"),
        "has_website": contact_flag_of(F.col("_v_hasContact"), "homepage"),
    })
    df = df.withColumns({
        "latitude": F.col("_loc.lat"),
        "longitude": F.col("_loc.lon"),
        "description_length": F.coalesce(F.char_length("description"), F.lit(0)).cast("int"),
    })
    return df.drop("_loc", *[f"_v_{c}" for c in JSON_FIELDS])


def first_locality_of(located_v: Column) -> Column:
    """addressLocality of the first address of the first location, else null."""
    return J.get(located_v, "$[0].address[0].addressLocality", "string")


def json_field_errors(raw: DataFrame, fields: tuple[str, ...] = JSON_FIELDS) -> DataFrame:
    """List, per row, the non-null fields whose text is not valid JSON (in field order)."""
    checks = [F.when(F.col(c).isNotNull() & J.parse(c).isNull(), F.lit(c)) for c in fields]
    return raw.withColumn("bad_fields", F.array_compact(F.array(*checks)))


def exploration_reading(raw: DataFrame) -> DataFrame:
    """(page, pos, type, description, latitude, longitude, differs): catalog fields as first explored, before the feature build.

    The exploration takes the first specific type, also from a plain text; a description from the first element that
    has a text or translations, in one more spelling; and points from prefixed keys only. ``differs`` names the fields
    (type, description, point) that ``extract_fields`` reads otherwise.
    """
    df = parse_catalog(extract_fields(raw))
    types = J.get(F.col("_v_type"), "$", "array<string>")
    first_type = F.coalesce(F.get(F.filter(types, lambda t: ~t.isin(*GENERIC_TYPES)), F.lit(0)), F.get(types, F.lit(0)))
    type_ = (F.when(J.as_array(F.col("_v_type")).isNotNull(), first_type)
             .when(J.is_string(F.col("_v_type")), J.get(F.col("_v_type"), "$", "string")).otherwise(F.col("type")))
    short = F.transform(J.as_array(F.col("_v_hasDescription")), lambda x: J.get(x, "$.shortDescription"))
    told = F.get(F.filter(short, lambda v: F.schema_of_variant(v).startswith("OBJECT") | J.is_string(v)), F.lit(0))
    translated = F.coalesce(*(F.nullif(J.get(told, f'$["{k}"]', "string"), F.lit("")) for k in ("fr", "@fr", "fr-FR")))
    point = first_location_of(F.col("_v_isLocatedAt"), "schema:")
    read = df.select("page", "pos", type_.alias("type"), F.when(J.is_string(told), J.get(told, "$", "string")).otherwise(translated).alias("description"),
                     point["lat"].alias("latitude"), point["lon"].alias("longitude"),
                     F.struct("type_main", F.col("description").alias("text"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).alias("built"))
    same_point = F.col("latitude").eqNullSafe(F.col("built.lat")) & F.col("longitude").eqNullSafe(F.col("built.lon"))
    differs = F.array_compact(F.array(F.when(~F.col("type").eqNullSafe(F.col("built.type_main")), "type"),
                                      F.when(~F.col("description").eqNullSafe(F.col("built.text")), "description"), F.when(~same_point, "point")))
    return read.withColumn("differs", differs).drop("built")
