"""Parse raw API responses, whose bodies are JSON of the form ``[metadata, [record, ...]]``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.functions.labels import first_match
from macropanel.functions.parsing import parse_finite_number
from macropanel.sizes import input_bytes

RECORDS_SCHEMA = "array<struct<country: struct<id: string, value: string>, date: string, value: string>>"
HAS_RECORDS = "has_records"

# Reasons a response yields no records, in order of precedence.
FAILURE_OUTCOMES = (
    *("timeout", "error_status", "empty_body", "not_a_json_array"),
    *("no_record_list", "malformed_records", "empty_record_list"),
)
OUTCOMES = (*FAILURE_OUTCOMES, HAS_RECORDS)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MIN_SPLIT_BYTES = 2 * 2**20


def _repartition_for_parsing(responses: DataFrame) -> DataFrame:
    """Repartition small batch inputs: JSON compresses so well that even a small file can bottleneck one core."""
    parallelism = responses.sparkSession.sparkContext.defaultParallelism
    if (
        responses.isStreaming
        or input_bytes(responses) >= parallelism * _MIN_SPLIT_BYTES
    ):
        return responses
    return responses.repartition(parallelism, "response_id")


def _classify_response() -> Column:
    """Return the first matching failure outcome for a response, or ``HAS_RECORDS`` if none applies."""
    status = F.col("status_code")
    body = F.col("body")
    records = F.col("records")
    is_single_array = F.slice("values", 2, 2).eqNullSafe(F.array(F.array("end_mark")))
    # A string containing a JSON array parses like the array itself, so re-parse the rare bodies that might have one.
    is_quoted_list = (
        body.contains('"[') | body.contains('"\\u005')
    ) & F.get_json_object(body, "$[1][0]").isNull()
    conditions = {
        "timeout": status.isNull(),
        "error_status": status != 200,
        "empty_body": body.isNull() | (body == ""),
        "not_a_json_array": ~is_single_array,
        "no_record_list": F.isnull("listing")
        | ~F.col("listing").startswith("[")
        | is_quoted_list,
        "malformed_records": records.isNull() | F.exists(records, F.isnull),
        "empty_record_list": F.size(records) == 0,
    }
    return first_match(
        [(conditions[failure], failure) for failure in FAILURE_OUTCOMES], HAS_RECORDS
    )


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Return one row per response with its ``outcome`` and, if that is ``HAS_RECORDS``, its ``records``.

    Malformed bodies never raise an error. The other outcomes explain why a response has no records.
    """
    # from_json stops after the first value, so append a sentinel: reaching it proves the whole body is valid JSON.
    # The sentinel is the body's own hash, which the body cannot contain.
    wrapped = F.when(
        F.col("status_code") == 200,
        F.concat(F.lit("["), "body", F.lit(',["'), "end_mark", F.lit('"]]')),
    )
    valid_records = F.when(F.col("outcome") == HAS_RECORDS, F.col("records"))
    return (
        _repartition_for_parsing(responses)
        .withColumn("end_mark", F.md5("body"))
        .withColumn(
            "values", F.from_json(wrapped, "array<array<string>>", _STRICT_JSON_OPTIONS)
        )
        .withColumn("listing", F.get(F.get("values", 0), 1))
        .withColumn(
            "records", F.from_json("listing", RECORDS_SCHEMA, _STRICT_JSON_OPTIONS)
        )
        .withColumn("outcome", _classify_response())
        .select(
            "response_id", "indicator_code", "outcome", valid_records.alias("records")
        )
    )


def flatten_records(parsed_df: DataFrame) -> DataFrame:
    """Explode ``parse_bodies`` output into one row per record. ``value`` is null unless it is a finite number."""
    # An inner explode would make Spark infer a filter on the array, which parses every body again.
    exploded_df = parsed_df.select(
        "*", F.posexplode_outer("records").alias("record_index", "record")
    )
    return exploded_df.filter(F.col("record_index").isNotNull()).select(
        "response_id",
        "record_index",
        "indicator_code",
        F.col("record.country.id").alias("country_code"),
        F.col("record.country.value").alias("country_name"),
        F.col("record.date").alias("obs_date"),
        parse_finite_number("record.value").alias("value"),
    )


def count_outcomes(parsed_df: DataFrame) -> DataFrame:
    """Count the responses in ``parse_bodies`` output by outcome."""
    return parsed_df.groupBy("outcome").agg(F.count("*").alias("responses"))
