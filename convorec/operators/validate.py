"""Record validation as column expressions.

Each field is checked in declaration order and yields at most one error, the
first rule that applies. Errors are joined with '; ' into one text, null when
the record is valid. Everything is a `when` chain, so validation runs inside
whole-stage code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convorec.functions.text import strip_outer_whitespace

# The eight fields of an input record, in declaration order.
RECORD_FIELDS = ("user_id", "message", "campaign_id", "intent", "channel", "timestamp", "message_id", "lineage_id")
# Fields without a default.
REQUIRED_FIELDS = ("user_id", "message", "campaign_id", "intent")
# Maximum length in characters of the length-limited fields.
MAX_LENGTH = {"user_id": 64, "campaign_id": 64, "intent": 128}
# Fields that must not contain U+0020.
ID_FIELDS = ("user_id", "campaign_id")

# Error texts, 'F' standing for the field name.
FIELD_REQUIRED = "Field required"
NOT_A_STRING = "Input should be a valid string"
TOO_SHORT = "String should have at least 1 character"
TOO_LONG = "String should have at most {n} characters"
ID_HAS_SPACE = "Value error, IDs must not contain spaces"
MESSAGE_BLANK = "Value error, message must not be blank or whitespace only"


def _err(field: str, reason: str) -> Column:
    return F.lit(f"{field}: {reason}")


def field_error(field: str, value: Column, not_string: Column | None = None) -> Column:
    """The error of one field, or null. `not_string` marks a present non-string value."""
    chain = None

    def add(cond: Column, reason: str):
        nonlocal chain
        chain = F.when(cond, _err(field, reason)) if chain is None else chain.when(cond, _err(field, reason))

    if not_string is not None:
        add(not_string, NOT_A_STRING)
    if field in REQUIRED_FIELDS:
        add(value.isNull(), FIELD_REQUIRED)
        add(F.length(value) == 0, TOO_SHORT)
        if field in MAX_LENGTH:
            n = MAX_LENGTH[field]
            add(F.length(value) > n, TOO_LONG.format(n=n))
        if field in ID_FIELDS:
            add(value.contains(" "), ID_HAS_SPACE)
        if field == "message":
            add(F.length(strip_outer_whitespace(value)) == 0, MESSAGE_BLANK)
    if chain is None:
        return F.lit(None).cast("string")
    return chain


def error_text(fields: dict[str, Column], type_errors: Column | None = None) -> Column:
    """All field errors joined by '; ', null when there are none.

    `type_errors`, when given, is an array of field names whose values are
    present but not strings.
    """
    parts = []
    for name in RECORD_FIELDS:
        not_string = F.array_contains(type_errors, name) if type_errors is not None else None
        if name not in REQUIRED_FIELDS and not_string is None:
            continue
        parts.append(field_error(name, fields[name], not_string))
    return F.nullif(F.concat_ws("; ", *parts), F.lit(""))


def fields_at_fault(fields: dict[str, Column], type_errors: Column) -> Column:
    """Names of the fields that have an error, in declaration order."""
    wrong = [F.when(field_error(f, fields[f], F.array_contains(type_errors, f)).isNotNull(), F.lit(f)) for f in RECORD_FIELDS]
    return F.array_compact(F.array(*wrong))


def distinct_arrivals(inbound: DataFrame) -> DataFrame:
    """One row per seq. Rows equal in seq are identical copies, so any one is kept.

    The shuffle is keyed on seq, which holds at most a couple of rows, so it
    cannot skew.
    """
    return inbound.dropDuplicates(["seq"])


def with_validation(arrivals: DataFrame) -> DataFrame:
    """Add `error` and `accepted` to typed arrival rows."""
    err = error_text({f: F.col(f) for f in RECORD_FIELDS})
    return arrivals.withColumn("error", err).withColumn("accepted", F.col("error").isNull())


def validated_arrivals(inbound: DataFrame) -> DataFrame:
    """Distinct arrivals with `error` and `accepted`.

    Validation runs before copies are dropped: copies are identical rows, so
    the result is the same, and columns needed only by the rules (the message
    text above all) are pruned before the shuffle on seq when a job does not
    use them.
    """
    return distinct_arrivals(with_validation(inbound))


def validate_messages(inbound: DataFrame) -> DataFrame:
    """seq, user_id, accepted, error for every distinct arrival."""
    return validated_arrivals(inbound).select("seq", "user_id", "accepted", "error")


def accepted_arrivals(inbound: DataFrame) -> DataFrame:
    """Distinct arrivals that pass validation, with their original columns."""
    return validated_arrivals(inbound).filter(F.col("accepted")).drop("error", "accepted")


def rejected_arrivals(inbound: DataFrame) -> DataFrame:
    return validated_arrivals(inbound).filter(~F.col("accepted")).drop("accepted")


def dead_letter_payload() -> Column:
    """JSON text of the eight original input fields; null fields are left out."""
    return F.to_json(F.struct(*[F.col(f) for f in RECORD_FIELDS]), {"ignoreNullFields": "true"})


def dead_letters(inbound: DataFrame) -> DataFrame:
    """seq, run_id, payload, error of every rejected distinct arrival."""
    return rejected_arrivals(inbound).select("seq", "run_id", dead_letter_payload().alias("payload"), "error")


def validation_counts_by_run(inbound: DataFrame) -> DataFrame:
    """Per run: arrivals, accepted, rejected and the run status."""
    v = validated_arrivals(inbound.select("seq", "run_id", *REQUIRED_FIELDS))
    agg = v.groupBy("run_id").agg(
        F.count("*").alias("records_in"),
        F.count_if(F.col("accepted")).alias("records_ok"),
    )
    return agg.select(
        "run_id", "records_in", "records_ok",
        (F.col("records_in") - F.col("records_ok")).alias("records_dlq"),
        F.when(F.col("records_in") == F.col("records_ok"), "success").otherwise("partial").alias("status"),
    )


def reject_reason_counts(inbound: DataFrame) -> DataFrame:
    """Per arrival day, field and reason: number of rejected arrivals with that error."""
    from convorec.functions.text import utc_date

    rej = rejected_arrivals(inbound).select("seq", utc_date(F.col("received_at")).alias("day"), "error")
    entries = rej.select("seq", "day", F.explode(F.split(F.col("error"), "; ")).alias("entry"))
    parsed = entries.select(
        "seq", "day",
        F.expr("substring(entry, 1, instr(entry, ': ') - 1)").alias("field"),
        F.expr("substring(entry, instr(entry, ': ') + 2)").alias("reason"),
    )
    # An arrival has at most one error per field, so rows and distinct seqs agree.
    return parsed.groupBy("day", "field", "reason").agg(F.count("*").alias("rejects"))
