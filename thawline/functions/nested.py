"""Helpers for expensive column expressions, such as parsing an entire document."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json(text: Column, schema: str) -> Column:
    """Parse ``text`` as exactly one complete JSON value of type ``schema``, or return null.

    ``from_json`` stops after the first value and may return partial results on error. To verify that the entire input
    was parsed, wrap it in an outer document with a trailing marker. The marker is a hash of the input, so the input
    cannot spoof it.
    """
    end_marker = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit('{"documents":['),
        text,
        F.lit('],"mark":'),
        end_marker.cast("string"),
        F.lit("}"),
    )
    parsed_wrapper = F.from_json(
        wrapped_json, f"documents array<{schema}>, mark bigint", _STRICT_JSON_OPTIONS
    )

    def extract_single_document(parsed: Column) -> Column:
        return F.when(
            (parsed["mark"] == end_marker) & (F.size(parsed["documents"]) == 1),
            F.get(parsed["documents"], 0),
        )

    return F.get(F.transform(F.array(parsed_wrapper), extract_single_document), 0)


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expression only once per row.

    Catalyst inlines a column's expression into every filter that references it, which would reparse a document for
    each filter. Wrapping the expression in a generator blocks this predicate pushdown.
    """
    return F.explode(F.array(expr))
