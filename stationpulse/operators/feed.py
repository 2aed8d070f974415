"""Validating, flattening and profiling raw feed documents.

A feed document is one JSON object listing the whole network, so it can be
far larger than the 16 MiB a Spark variant value may hold. Whole documents
are therefore only ever read with streaming JSON functions:
``json_array_length`` on the bracketed text (1 only for exactly one valid
JSON value) and ``from_json`` with an explicit schema that returns 'fields' and the text of
each element of 'values'. Each element, small by nature, is then parsed on
its own: into the station columns with the explicit record schema, or into a
variant where the JSON kind of a value matters. A document is handled inside
one task; its stations become rows, spread by the shuffles that follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationpulse.functions.numbers import decimal_value
from stationpulse.functions.ratios import open_only_ratio
from stationpulse.sources.feed import RECORD_FIELDS, STATION_RECORD_SCHEMA

# Checks in order; the first failure is the reason a file is rejected.
FEED_REJECT_REASONS = ["invalid_utf8", "malformed_json", "missing_fields", "missing_values"]

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Strict JSON has double quotes only; a text that breaks this is left in the column.
_STRICT = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "broken"}
# What stands before a number outside of strings, and the number.
_BARE_NUMBER = r'\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'

# 'fields' as text and every element of 'values' as its own JSON text.
_DOCUMENT_OUTLINE = T.StructType([
    T.StructField("fields", T.ArrayType(T.StringType())),
    T.StructField("values", T.ArrayType(T.StringType())),
])


def classify_documents(docs: DataFrame) -> DataFrame:
    """Adds ``text`` (the decoded body), ``declared`` (the 'fields' array),
    ``elements`` (the JSON text of each element of 'values') and ``reason``
    (null for a valid file). A valid file is UTF-8, exactly one JSON object,
    and holds a 'fields' array and a 'values' array."""
    utf8 = F.is_valid_utf8(F.col("body"))
    staged = (docs.withColumn("_utf8", utf8)
              .withColumn("text", F.when(F.col("_utf8"), F.col("body").cast("string")))
              .withColumn("_values", F.json_array_length(F.concat(F.lit("["), F.col("text"), F.lit("]"))))
              .withColumn("_more", F.json_array_length(F.concat(F.lit("["), F.col("text"), F.lit(",0]"))))
              .withColumn("_strict", F.from_json(F.col("text"), "broken string", _STRICT))
              .withColumn("_outline", F.from_json(F.col("text"), _DOCUMENT_OUTLINE)))
    # Wrapped in brackets, one JSON value makes an array of length 1, while
    # truncated text or a second value glued after the first does not. A text
    # that closes the bracket itself leaves no room for another element. A
    # value that starts with '{' is an object.
    one_object = ((F.col("_values") == 1) & (F.col("_more") == 2) & F.col("_strict.broken").isNull()
                  & F.col("text").rlike(r"^\s*\{"))
    reason = (F.when(~F.col("_utf8"), "invalid_utf8")
              .when(~F.coalesce(one_object, F.lit(False)), "malformed_json")
              .when(F.col("_outline.fields").isNull(), "missing_fields")
              .when(F.col("_outline.values").isNull(), "missing_values"))
    return (staged.withColumn("reason", reason)
            .withColumn("declared", F.col("_outline.fields"))
            .withColumn("elements", F.col("_outline.values"))
            .drop("_utf8", "_values", "_more", "_strict", "_outline"))


def valid_documents(docs: DataFrame) -> DataFrame:
    return classify_documents(docs).where(F.col("reason").isNull())


def flatten_documents(valid: DataFrame) -> DataFrame:
    """One row per element of 'values' of each valid file, repeats kept:
    ``doc_id, fetched_at, position`` (1-based) and the station fields as
    text (JSON numbers as they are written in the file, JSON null and missing
    keys as null). An empty 'values' gives no rows."""
    quoted = F.regexp_replace("text", _BARE_NUMBER, '$1"$2"')
    elements = F.from_json(quoted, _DOCUMENT_OUTLINE)["values"]
    rows = valid.select("doc_id", "fetched_at", F.posexplode(elements).alias("pos", "elem"))
    parsed = rows.select("doc_id", "fetched_at", (F.col("pos") + 1).cast("int").alias("position"),
                         F.from_json("elem", STATION_RECORD_SCHEMA).alias("rec"))
    return parsed.select("doc_id", "fetched_at", "position",
                         *[F.col(f"rec.{f}").alias(f) for f in RECORD_FIELDS])


def feed_fields(valid: DataFrame) -> DataFrame:
    """The declared field names of each valid file, in order, repeats kept."""
    return (valid.select("doc_id", F.posexplode("declared").alias("pos", "field"))
            .select("doc_id", (F.col("pos") + 1).cast("int").alias("position"), "field"))


def _element_map(elem: Column) -> Column:
    """An element's keys and JSON values (variants); null unless it is an
    object."""
    return F.try_variant_get(F.try_parse_json(elem), "$", "map<string,variant>")


def _is_number(kind: Column) -> Column:
    return kind.isin(*_INTEGER_KINDS, "FLOAT", "DOUBLE") | kind.startswith("DECIMAL")


def _is_integer(kind: Column, value: Column) -> Column:
    """A JSON integer in the JSON Schema sense: a number without a fractional
    part, however it is written (12, 3.0 and 1e2 all are)."""
    as_double = F.try_variant_get(value, "$", "double")
    return (kind.isin(*_INTEGER_KINDS) | kind.rlike(r"^DECIMAL\(\d+,0\)$")
            | (kind.isin("FLOAT", "DOUBLE") & (as_double == F.floor(as_double))))


def document_field_drift(valid: DataFrame) -> DataFrame:
    """Per valid file: declared names, records, records lacking a declared
    key, keys found but not declared (sorted) and values that are JSON
    numbers. Computed with higher-order functions inside each document's
    row, element by element, so no shuffle is needed."""
    maps = F.transform(F.col("elements"), _element_map)
    staged = valid.select("doc_id", F.array_distinct("declared").alias("declared_names"),
                          maps.alias("maps"))
    keys = F.flatten(F.transform(F.col("maps"), lambda m: F.coalesce(F.map_keys(m), F.array())))
    missing = F.size(F.filter(
        F.col("maps"),
        lambda m: F.exists(F.col("declared_names"),
                           lambda f: ~F.coalesce(F.array_contains(F.map_keys(m), f), F.lit(False)))))
    numbers = F.aggregate(
        F.col("maps"), F.lit(0).cast("bigint"),
        lambda acc, m: acc + F.size(F.filter(
            F.coalesce(F.map_values(m), F.array()),
            lambda v: F.coalesce(_is_number(F.schema_of_variant(v)), F.lit(False)))).cast("bigint"))
    return staged.select(
        "doc_id",
        F.size("declared_names").cast("int").alias("declared"),
        F.size("maps").cast("int").alias("records"),
        missing.cast("int").alias("records_missing_declared"),
        F.array_sort(F.array_except(F.array_distinct(keys), F.col("declared_names")))
        .alias("undeclared_keys"),
        numbers.alias("numeric_values"))


def infer_station_schema(valid: DataFrame) -> DataFrame:
    """For every key found in any station record: the type its non-null
    values share ('bigint' when all are numbers without a fractional part,
    'double' when all are numbers, 'boolean', else 'string') and whether
    some record lacks it or holds null. Records become rows and the per-key
    summary is a combinable aggregate."""
    elems = (valid.select(F.explode("elements").alias("elem"))
             .select(_element_map(F.col("elem")).alias("kv")))
    total = elems.select(F.count(F.lit(1))).scalar()
    entries = elems.select(F.explode("kv").alias("key", "value")) \
        .withColumn("kind", F.schema_of_variant("value"))
    non_null = F.col("kind") != "VOID"
    per_key = entries.groupBy("key").agg(
        F.count(F.when(non_null, 1)).alias("present"),
        F.count(F.when(non_null & ~_is_integer(F.col("kind"), F.col("value")), 1)).alias("not_int"),
        F.count(F.when(non_null & ~_is_number(F.col("kind")), 1)).alias("not_number"),
        F.count(F.when(non_null & (F.col("kind") != "BOOLEAN"), 1)).alias("not_bool"))
    data_type = (F.when(F.col("present") == 0, "string")
                 .when(F.col("not_int") == 0, "bigint")
                 .when(F.col("not_number") == 0, "double")
                 .when(F.col("not_bool") == 0, "boolean")
                 .otherwise("string"))
    return per_key.select(F.col("key").alias("field"), data_type.alias("data_type"),
                          (F.col("present") < total).alias("nullable"))


def feed_field_factors(valid: DataFrame, field: str) -> DataFrame:
    """Distinct values of one key across the station records of the files
    that declare it, null included (a missing key or JSON null reads as
    null), as text. Keys outside the station columns work too. When no file
    declares the field, the result is empty."""
    declaring = valid.where(F.array_contains("declared", F.lit(field)))
    elems = declaring.select(F.explode("elements").alias("elem"))
    picked = elems.select(_element_map(F.col("elem"))[field].alias("v"))
    text = F.when(F.col("v").isNull() | (F.schema_of_variant("v") == "VOID"), F.lit(None)) \
        .otherwise(F.coalesce(F.try_variant_get("v", "$", "string"), F.to_json("v")))
    return picked.select(text.cast("string").alias("value")).distinct()


def feed_availability_by_town(stations: DataFrame) -> DataFrame:
    """Open-only percent per file and town from flattened feed rows."""
    scored = stations.where(F.col("commune").isNotNull()).select(
        "doc_id", "fetched_at", F.col("commune").alias("town"),
        open_only_ratio(F.col("status"), decimal_value("available_bikes"),
                        decimal_value("available_bike_stands")).alias("ratio"))
    return scored.groupBy("doc_id", "town").agg(
        F.max("fetched_at").alias("fetched_at"),
        (F.avg("ratio") * F.lit(100.0)).alias("percent"),
        F.count(F.lit(1)).alias("stations")) \
        .select("doc_id", "fetched_at", "town", "percent", "stations")


def document_dedup(docs: DataFrame) -> DataFrame:
    """For every file, the first file (smallest fetched_at, then doc_id) with
    the same bytes. Files are grouped by a SHA-256 digest and length of the
    body, so only the digest is shuffled, never the bodies."""
    keyed = docs.select("doc_id", "fetched_at",
                        F.sha2(F.col("body"), 256).alias("digest"),
                        F.length("body").alias("size"))
    first = keyed.groupBy("digest", "size").agg(
        F.min(F.struct("fetched_at", "doc_id")).alias("k"))
    return (keyed.join(first, ["digest", "size"])
            .select("doc_id", F.col("k.doc_id").alias("keep_doc_id"))
            .withColumn("duplicate", F.col("doc_id") != F.col("keep_doc_id")))
