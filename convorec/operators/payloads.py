"""Landing-file JSON lines parsed into the eight record fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convorec.functions.json import as_json_string, is_object, is_single_value, json_type, numbers_as_text, parse_object
from convorec.operators.validate import RECORD_FIELDS, error_text, fields_at_fault

NOT_AN_OBJECT = "payload: Input should be a valid dictionary"


def parse_payloads(raw: DataFrame, repair_types: bool = False) -> DataFrame:
    """One row per line: parse_ok, the eight string fields and type_errors.

    With `repair_types`, a number counts as the text it was written as and null as an absent field.
    """
    text = numbers_as_text(F.col("payload")) if repair_types else F.col("payload")
    strings = ("STRING", "VOID") if repair_types else ("STRING",)
    parsed = raw.withColumn("_j", parse_object(text, RECORD_FIELDS))
    ok = is_object(F.col("_j")) & is_single_value(F.col("payload"))
    fields = [F.when(ok, as_json_string(F.col("_j")[f])).alias(f) for f in RECORD_FIELDS]
    bad_type = [
        F.when(ok & F.col("_j")[f].isNotNull() & ~json_type(F.col("_j")[f]).isin(*strings), F.lit(f))
        for f in RECORD_FIELDS
    ]
    type_errors = F.filter(F.array(*bad_type), lambda x: x.isNotNull())
    return parsed.select(
        "payload_id", "file_name", "line_no", "received_at", "payload",
        ok.alias("parse_ok"), *fields, type_errors.alias("type_errors"),
    )


def validate_payloads(parsed: DataFrame) -> DataFrame:
    """Add error and accepted; lines that are not one object are rejected."""
    err = F.when(~F.col("parse_ok"), F.lit(NOT_AN_OBJECT)).otherwise(
        error_text({f: F.col(f) for f in RECORD_FIELDS}, F.col("type_errors"))
    )
    return parsed.withColumn("error", err).withColumn("accepted", F.col("error").isNull())


def repair_rejected(raw: DataFrame) -> DataFrame:
    """Every rejected line with its repaired record: replayed (it now passes) and error_fields (still at fault)."""
    rejected = validate_payloads(parse_payloads(raw)).filter(~F.col("accepted")).select(*raw.columns)
    repaired = validate_payloads(parse_payloads(rejected, repair_types=True))
    faults = fields_at_fault({f: F.col(f) for f in RECORD_FIELDS}, F.col("type_errors"))
    nothing = F.array().cast("array<string>")
    return repaired.withColumn("error_fields", F.when(F.col("parse_ok"), faults).otherwise(nothing)).withColumnRenamed("accepted", "replayed")
