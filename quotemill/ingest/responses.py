"""Helpers shared by all feeds for validating responses and building reject records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.arrays import let
from quotemill.functions.json_values import to_json_text, parse_object
from quotemill.functions.urls import hide_tokens

RESPONSE_COLUMNS = ("response_id", "run_id", "fetched_at")

# Sort key that orders records by arrival. It also uniquely identifies a record.
ARRIVAL_ORDER = ("fetched_at", "response_id", "position")

# Identifies the requested stock. If present on the responses, this column is propagated to the checked rows.
REQUEST_KEY_COLUMN = "asked"


def get_lineage_columns(df: DataFrame) -> list[str]:
    """Return the columns that a record inherits from its response."""
    return (
        [*RESPONSE_COLUMNS, REQUEST_KEY_COLUMN]
        if REQUEST_KEY_COLUMN in df.columns
        else list(RESPONSE_COLUMNS)
    )


def reject(stage: str, reason: Column, payload: Column) -> Column:
    """Build a ``reject`` struct from the failure stage, reason and rejected payload."""
    return F.struct(
        F.lit(stage).alias("stage"), reason.alias("reason"), payload.alias("payload")
    )


def build_constraint_reject(payload: Column, *errors: Column) -> Column:
    """Build a constraint reject from the first non-null error, or null if there is none."""
    first_error = F.coalesce(*errors)
    return F.when(first_error.isNotNull(), reject("constraint", first_error, payload))


def describe_type_errors() -> Column:
    """Return an error message for a conformed record with failed type conversions, otherwise null."""
    return F.when(
        F.col("misfits") != "", F.concat(F.lit("values of the wrong type: "), "misfits")
    )


def build_transport_reject() -> Column:
    """Build a transport reject if the request failed, otherwise null."""
    error = F.col("fetch_error")
    return F.when(
        error.isNotNull(),
        reject("transport", F.concat(F.lit("the request failed: "), error), error),
    )


def build_response_reject(reason: Column) -> Column:
    """Build a reject for a response that was received but is unusable."""
    return reject(
        "response", reason, F.coalesce(F.nullif("body", F.lit("")), F.lit("(no body)"))
    )


def parse_envelopes(responses: DataFrame, array_key: str) -> DataFrame:
    """Add the JSON values of the array at ``array_key`` as ``elements``, or a ``reject`` if the response failed.

    Any non-null ``error``, including ``false``, fails the response.
    """
    document = F.col("_document")
    response_reject = (
        build_transport_reject()
        .when(
            document.error.isNotNull(),
            build_response_reject(
                F.concat(F.lit("error: "), to_json_text(document.error))
            ),
        )
        .when(
            document[array_key].isNull(),
            build_response_reject(
                F.lit(f"the body is no JSON object with a list {array_key}")
            ),
        )
    )
    is_error_free = F.col("fetch_error").isNull() & document.error.isNull()
    return (
        responses.withColumn(
            "_document", parse_object(F.col("body"), _build_envelope_schema(array_key))
        )
        .withColumns(
            {
                "elements": F.when(is_error_free, document[array_key]),
                "reject": response_reject,
            }
        )
        .drop("_document")
    )


def parse_valid_elements(array_key: str) -> Column:
    """Parse only the ``elements``, for jobs that do not need reject reasons. Returns null for failed responses."""
    document = parse_object(F.col("body"), _build_envelope_schema(array_key))
    return F.when(
        F.col("fetch_error").isNull(),
        let(document, lambda doc: F.when(doc.error.isNull(), doc[array_key])),
    )


def explode_responses(
    responses: DataFrame, array_key: str, *passthrough_columns: str
) -> DataFrame:
    """Return one row per ``element`` with a 1-based ``position``, plus a reject row at 0 per failed response."""
    return explode_elements(parse_envelopes(responses, array_key), *passthrough_columns)


def explode_elements(parsed_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode ``elements``, keeping a row at position 0 for each response that has a ``reject``."""
    elements = F.posexplode_outer("elements").alias("at", "element")
    exploded_df = parsed_df.select(
        *get_lineage_columns(parsed_df), *passthrough_columns, "reject", elements
    )
    indexed_df = exploded_df.withColumn("position", F.zeroifnull(F.col("at") + 1)).drop(
        "at"
    )
    return indexed_df.filter("position > 0 OR reject IS NOT NULL")


def select_rejects(
    checked_df: DataFrame, target: str, *extra_columns: Column
) -> DataFrame:
    """Project a feed's rejected rows to the rejects table schema, with access tokens redacted."""
    return checked_df.filter("reject IS NOT NULL").select(
        F.lit(target).alias("target"),
        "response_id",
        "position",
        "run_id",
        "reject.stage",
        hide_tokens(F.col("reject.reason")).alias("reason"),
        hide_tokens(F.col("reject.payload")).alias("payload"),
        *extra_columns,
    )


def _build_envelope_schema(array_key: str) -> dict[str, str]:
    return {"error": "string", array_key: "array<string>"}
