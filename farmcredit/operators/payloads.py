"""Strict parsing of loan application forms from raw JSON payloads. Malformed input never raises an error."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farmcredit.domain import APPLICATION_FEATURES, FORM_FIELDS
from farmcredit.functions.json_text import extract_scalar_fields
from farmcredit.functions.parsing import parse_integer
from farmcredit.sources.workspace import ship_library

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Spark's JSON parser rejects numbers with more digits than this, and values nested deeper than this.
_PARSER_LIMIT = 1000


def _trim_to_parser_limits(payload_col: str) -> Column:
    """Prune payloads long enough to exceed a parser limit to just the application fields; pass others through."""

    @F.arrow_udf("string")
    def prune_fields(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                text and extract_scalar_fields(text, APPLICATION_FEATURES)
                for text in batch.to_pylist()
            ],
            pa.string(),
        )

    is_long = F.octet_length(payload_col) > _PARSER_LIMIT
    # Mark as nondeterministic, or the optimizer merges this call with a later one and repeats the parsing per field.
    pruned = prune_fields.asNondeterministic()(F.when(is_long, F.col(payload_col)))
    return F.when(is_long, pruned).otherwise(F.col(payload_col))


def _parse_with_sentinel(payload_col: str) -> Column:
    """Parse a payload, with all fields as strings, as the first element of an array that ends in a sentinel.

    On its own, ``from_json`` stops after the first value and ignores trailing content. Inside the
    array, trailing content causes a syntax error, an extra element or a missing sentinel. The
    sentinel is the payload's own hash, so the payload can't forge it.
    """
    fields_ddl = ", ".join(f"{name}: string" for name in APPLICATION_FEATURES)
    return F.from_json(
        F.concat(
            F.lit('{"_items":['),
            payload_col,
            F.lit(',{"_seal":"'),
            "_seal",
            F.lit('"}]}'),
        ),
        f"_items array<struct<{fields_ddl}, _seal: string>>, _broken string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_broken"},
    )


def _extract_string_field(payload_col: str, name: str) -> Column:
    """Return a field's value if it is a JSON string, and null otherwise.

    Parsed as strings, 5 and "5" are indistinguishable. Only a JSON string can start with an uppercase
    letter, so only the remaining values are parsed a second time to check their type.
    """
    variant = F.from_json(payload_col, f"{name} variant", _STRICT_JSON_OPTIONS)[name]
    is_string = F.expr(f"_form.{name} RLIKE '^[A-Z]'") | (
        F.schema_of_variant(variant) == "STRING"
    )
    return F.when(F.isnotnull(f"_form.{name}") & is_string, F.col(f"_form.{name}"))


def parse_payloads(requests: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Replace the payload column with ``is_malformed`` and the typed form fields.

    A payload must be exactly one JSON object. Numbers may be quoted but must be integers within
    their type's range. Fields that are missing or have the wrong type become null.
    """
    form_sql = """CASE WHEN _envelope._broken IS NULL AND size(_envelope._items) = 2
                           AND get(_envelope._items, 1)._seal = _seal THEN get(_envelope._items, 0) END"""
    ship_library(requests.sparkSession)
    hashed = requests.withColumn(
        payload_col, _trim_to_parser_limits(payload_col)
    ).withColumn("_seal", F.sha2(payload_col, 256))
    parsed = hashed.withColumn(
        "_envelope", _parse_with_sentinel(payload_col)
    ).withColumn("_form", F.expr(form_sql))
    fields = {
        field.name: (
            _extract_string_field(payload_col, field.name)
            if field.sql_type == "string"
            else parse_integer(f"_form.{field.name}", field.sql_type)
        )
        for field in FORM_FIELDS
    }
    typed = parsed.withColumns({"is_malformed": F.isnull("_form"), **fields})
    return typed.drop(payload_col, "_seal", "_envelope", "_form")
