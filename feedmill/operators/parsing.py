"""Parse delimited records, flagging malformed ones that Spark's CSV reader would silently accept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from feedmill.functions.conversion import SourceValue
from feedmill.functions.sql import count_true, literal, quoted
from feedmill.functions.text import clean_text

# Matches a quoted or unquoted field and its trailing pipe. \G anchors to the previous match, so matching
# stops at the first malformed field. Possessive quantifiers avoid stack overflows on long fields.
_FIELD_PATTERN = literal(r'(?s)\G("(?:[^"\\]++|\\.)*+"|(?!")[^|]*+)\|')
_ESCAPE_PATTERN = literal(r'\\(["\\])')
_TIMESTAMP_PATTERN = literal(r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z\z")


def parse_records(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Split each ``line_text`` into the schema's typed columns, and add ``is_malformed``.

    A record is malformed if it has invalid quoting, the wrong number of fields, or a non-empty
    field that can't be cast. Its typed columns are then all null. Input columns are preserved.
    """
    input_cols = [quoted(column) for column in records_df.columns]
    unquoted_expr = f"regexp_replace(substring(field, 2, length(field) - 2), {_ESCAPE_PATTERN}, '$1')"
    cleaned_expr = f"""if(startswith(field, '"'), {clean_text(unquoted_expr)}, {clean_text("field")})"""
    cast_failure_count = count_true(
        f"fields[{index}] IS NOT NULL AND {quoted(field.name)} IS NULL"
        for index, field in enumerate(schema)
    )
    # explode(array(x)) blocks predicate pushdown, which would repeat the split for every field.
    split_df = records_df.selectExpr(
        *input_cols,
        f"explode(array(regexp_extract_all(line_text || '|', {_FIELD_PATTERN}, 1))) AS written",
    ).selectExpr(
        *input_cols,
        f"explode(array(if(size(written) = {len(schema)} AND array_join(written, '|') = line_text, "
        f"transform(written, field -> {cleaned_expr}), NULL))) AS fields",
    )
    typed_df = split_df.selectExpr(
        "*",
        *(
            _cast_field_expr(f"fields[{index}]", field)
            for index, field in enumerate(schema)
        ),
    ).selectExpr("*", f"fields IS NULL OR {cast_failure_count} > 0 AS is_malformed")
    return typed_df.selectExpr(
        *input_cols,
        "is_malformed",
        *(
            f"if(is_malformed, NULL, {name}) AS {name}"
            for name in map(quoted, schema.names)
        ),
    )


def _cast_field_expr(text_expr: str, field: StructField) -> str:
    target_type = field.dataType.simpleString()
    if target_type == "timestamp":
        text_expr = f"if({text_expr} RLIKE {_TIMESTAMP_PATTERN}, {text_expr}, NULL)"
    value_expr = (
        text_expr
        if target_type == "string"
        else SourceValue(text_expr, "string", target_type).value
    )
    return f"{value_expr} AS {quoted(field.name)}"
