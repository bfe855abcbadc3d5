"""Landed JSON reading records: parsing, validation and retry detection.

Records are parsed once into Spark's VARIANT type, which keeps each value's
JSON type (string, integer, decimal, double, null), so validation can tell
``71.2`` from ``"71.2"`` -- something a schema-driven ``from_json`` cannot,
since it coerces numbers into string fields and accepts ``"NaN"`` as a
double. Everything runs as built-in expressions inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.constants import NUMBER_FIELDS, READING_FIELDS, REQUIRED_FIELDS, STRING_FIELDS

MALFORMED = "malformed"
MISSING_REQUIRED = "missing_required"
UNKNOWN_FIELD = "unknown_field"

_END = "~end~"
_JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _field_type(field: str) -> Column:
    """JSON type of a top-level field: 'STRING', 'BIGINT', 'DECIMAL(p,s)',
    'DOUBLE', 'VOID' for a JSON null; NULL when absent. Field names match
    case-sensitively."""
    return F.schema_of_variant(F.variant_get(F.col("_v"), f"$.{field}", "variant"))


def _is_number(type_name: Column) -> Column:
    return type_name.isin(*_NUMBER_TYPES) | type_name.startswith("DECIMAL")


def _typed_ok(field: str) -> Column:
    """True when the field is absent, null, or of its expected JSON type."""
    t = F.col(f"_t_{field}")
    expected = (t == "STRING") if field in STRING_FIELDS else _is_number(t)
    return t.isNull() | (t == "VOID") | expected


def _present(field: str) -> Column:
    t = F.col(f"_t_{field}")
    return t.isNotNull() & (t != "VOID")


def parse_records(landing: DataFrame, body: str = "body") -> DataFrame:
    """Adds ``_v`` (the parsed VARIANT, NULL unless the body is exactly one JSON
    object, white space around it allowed), ``_keys`` (its top-level keys)
    and ``_t_<field>`` (the JSON type of each reading field)."""
    text = F.col(body)
    # try_parse_json stops after the first value. Inside an array with an end mark,
    # whatever else the body holds either breaks the array or moves the mark.
    boxed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    df = landing.withColumn("_p", boxed)
    first = F.try_variant_get("_p", "$[0]", "variant")
    one_object = (
        F.coalesce(F.schema_of_variant(first).startswith("OBJECT"), F.lit(False))
        & F.coalesce(F.try_variant_get("_p", "$[1]", "string") == _END, F.lit(False))
        & F.try_variant_get("_p", "$[2]", "variant").isNull()
    )
    df = df.withColumn("_v", F.when(one_object, first)).drop("_p")
    df = df.withColumn("_keys", F.when(F.col("_v").isNotNull(), F.json_object_keys(text)))
    for field in READING_FIELDS:
        df = df.withColumn(f"_t_{field}", _field_type(field))
    return df


def reading_columns() -> list[Column]:
    """The seven fields, each NULL unless present with its expected JSON type;
    numbers become doubles, strings are kept exactly as decoded."""
    cols = []
    for field in READING_FIELDS:
        t = F.col(f"_t_{field}")
        if field in STRING_FIELDS:
            value = F.when(t == "STRING", F.variant_get(F.col("_v"), f"$.{field}", "string"))
        else:
            value = F.when(_is_number(t), F.variant_get(F.col("_v"), f"$.{field}", "double"))
        cols.append(value.alias(field))
    return cols


def reject_reason() -> Column:
    """Verdict of a parsed record; NULL means accepted. Earlier reasons win."""
    types_ok = F.lit(True)
    for field in READING_FIELDS:
        types_ok = types_ok & _typed_ok(field)
    required = F.lit(True)
    for field in REQUIRED_FIELDS:
        required = required & _present(field)
    known = F.array(*[F.lit(f) for f in READING_FIELDS])
    extra = F.size(F.array_except(F.col("_keys"), known)) > 0
    return (
        F.when(F.col("_v").isNull() | ~types_ok, F.lit(MALFORMED))
        .when(~required, F.lit(MISSING_REQUIRED))
        .when(extra, F.lit(UNKNOWN_FIELD))
    )


def ingest_json(landing: DataFrame) -> DataFrame:
    """Every record as a typed reading row, without validation."""
    return parse_records(landing).select("record_id", *reading_columns())


def validate_records(landing: DataFrame) -> DataFrame:
    """Every record with its verdict, plus the parsed reading fields."""
    return parse_records(landing).select(
        "record_id", "landed_at", "source_file", "body", reject_reason().alias("reason"), *reading_columns()
    )


def ingest_validate(landing: DataFrame) -> DataFrame:
    return validate_records(landing).select("record_id", "reason")


def mend_records(rejected: DataFrame) -> DataFrame:
    """Rejected records with the ``reason`` they were rejected for, the reason that is
    ``left`` once their form is mended (NULL: none) and their reading fields. Unknown keys are
    left out, and a number given as a string counts if the whole string is one JSON number."""
    df = parse_records(rejected)
    for field in NUMBER_FIELDS:
        text = F.when(F.col(f"_t_{field}") == "STRING", F.variant_get(F.col("_v"), f"$.{field}", "string"))
        number = F.schema_of_variant(F.try_parse_json(F.when(text.rlike(_JSON_NUMBER), text)))
        df = df.withColumn(f"_t_{field}", F.coalesce(number, F.col(f"_t_{field}")))
    df = df.withColumn("_keys", F.array_intersect("_keys", F.array(*[F.lit(x) for x in READING_FIELDS])))
    return df.select("record_id", "landed_at", "reason", reject_reason().alias("left"), *reading_columns())


def reject_summary(landing: DataFrame) -> DataFrame:
    """Records per verdict with the files and landing times each verdict spans.

    Distinct files are counted after a (reason, file) pre-aggregation, so the
    shuffle carries one row per file, not per record."""
    judged = validate_records(landing)
    per_file = judged.groupBy("reason", "source_file").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("landed_at").alias("first"),
        F.max("landed_at").alias("last"),
    )
    return per_file.groupBy("reason").agg(
        F.sum("n").alias("n_records"),
        F.count(F.lit(1)).alias("n_files"),
        F.min("first").alias("first_landed_at"),
        F.max("last").alias("last_landed_at"),
    )


def landing_duplicates(landing: DataFrame) -> DataFrame:
    """Bodies, compared as exact strings, that landed more than once."""
    per_body = landing.groupBy("body").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.min("record_id").alias("first_record_id"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return per_body.where(F.col("n_copies") >= 2)
