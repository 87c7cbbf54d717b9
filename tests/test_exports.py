import re
from datetime import datetime
from itertools import product

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from feedmill.frames import create_local_df
from feedmill.functions.text import TRIM_CHARS
from feedmill.functions.types import INTEGER_BITS
from feedmill.operators.comparison import compute_snapshot_delta
from feedmill.operators.parsing import parse_records
from feedmill.plans.expected import with_shared_tables
from feedmill.plans.exports.jobs import export_delta, read_published_export
from tests.support import rows, run_sql


def reference_split(line):
    """Split a pipe-delimited record with a state machine. Raise ValueError on invalid quoting."""
    fields, state = [""], "start"
    for character in line:
        if state == "escaped":
            fields[-1] += character if character in '"\\' else "\\" + character
            state = "quoted"
        elif state == "quoted":
            state = {"\\": "escaped", '"': "closed"}.get(character, "quoted")
            fields[-1] += character if state == "quoted" else ""
        elif character == "|":
            fields.append("")
            state = "start"
        elif state == "closed":
            raise ValueError("text after a closing quote")
        elif state == "start" and character == '"':
            state = "quoted"
        else:
            fields[-1] += character
            state = "bare"
    if state in ("quoted", "escaped"):
        raise ValueError("unclosed quote")
    return fields


def reference_convert(field, type_name):
    text = field.strip(TRIM_CHARS)
    if not text or type_name == "string":
        return text or None
    if type_name == "timestamp":
        if re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z", text):
            return datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%f%z")
    elif re.fullmatch(r"[+-]?[0-9]+", text):
        limit = 2 ** (INTEGER_BITS[type_name] - 1)
        if -limit <= int(text) < limit:
            return int(text)
    raise ValueError(f"{text} is no {type_name}")


def reference_parse(line, schema):
    types = [field.dataType.simpleString() for field in schema]
    try:
        fields = zip(reference_split(line), types, strict=True)
        return False, *[
            reference_convert(field, type_name) for field, type_name in fields
        ]
    except ValueError:
        return True, *[None] * len(schema)


def assert_matches_reference_parser(spark, lines, ddl):
    schema = StructType.fromDDL(ddl)
    parsed_df = parse_records(
        create_local_df(spark, zip(lines), "line_text string"), schema
    )
    assert rows(parsed_df) == [
        (line, *reference_parse(line, schema)) for line in sorted(lines)
    ]


def test_splitting_matches_reference_parser_for_all_short_records(spark):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in product('a|"\\\n', repeat=length)
    ]
    long_record = '"' + 'x\\"|' * 20_000 + '"|b'
    assert_matches_reference_parser(
        spark, [*lines, long_record], "first string, second string"
    )


def test_marks_record_malformed_when_non_blank_field_fails_conversion(spark):
    # Synthetic test data with deliberately malformed values.
    timestamps = [
        "2023-12-07T06:30:12.345Z",
        "2023-02-30T06:30:12.345Z",
        "2023-12-07T24:00:00.000Z",
    ]
    timestamps += [
        "2023-12-07T06:30:60.000Z",
        "2023-12-07T06:30:12Z",
        "2023-12-07",
        " ",
        "now",
    ]
    counts = ["1", '" +01 "', '""', "128", "1.0", "x"]
    lines = [f"{timestamp}|{count}" for timestamp, count in product(timestamps, counts)]
    assert_matches_reference_parser(spark, lines, "at timestamp, count tinyint")


def read_export_lines(data_dir):
    table = pq.read_table(f"{data_dir}/prior_export.parquet").sort_by("line_no")
    return dict(zip(table["line_no"].to_pylist(), table["line_text"].to_pylist()))


def test_loads_prior_export_and_quarantines_malformed_records(
    spark, data_dir, dictionary, tmp_path
):
    lines = read_export_lines(data_dir)
    schema = dictionary.subject("indiv_dtl").schema
    expected = [
        (line_number, *reference_parse(line, schema))
        for line_number, line in lines.items()
    ]
    assert rows(read_published_export(spark, data_dir, str(tmp_path))) == expected
    quarantined_rows = rows(spark.read.parquet(f"{tmp_path}/_quarantine/prior_export"))
    assert (
        quarantined_rows
        == [(row[0], lines[row[0]]) for row in expected if row[1]]
        != []
    )


def test_snapshot_delta_is_null_safe_and_case_sensitive(spark):
    old = [
        ("same", None),
        ("filled", None),
        ("recased", "a"),
        ("gone", "x"),
        ("gone_empty", None),
    ]
    new = [("same", None), ("filled", "a"), ("recased", "A"), ("added", None)]
    old, new = (
        create_local_df(spark, snapshot, "key string, value string")
        for snapshot in (old, new)
    )
    assert rows(compute_snapshot_delta(old, new, "key")) == [
        ("added", "I", None),
        ("filled", "U", "a"),
        ("gone", "D", "x"),
        ("gone_empty", "D", None),
        ("recased", "U", "A"),
    ]


def test_applying_delta_to_prior_export_yields_current_consumers(
    spark, data_dir, dictionary
):
    schema = dictionary.subject("indiv_dtl").schema
    prior_records = [
        reference_parse(line, schema)[1:]
        for line in read_export_lines(data_dir).values()
    ]
    snapshot = {
        record[0]: (record[4], *record[7:]) for record in prior_records if record[0]
    }
    for key, change_type, *values in rows(export_delta(spark, data_dir)):
        assert (key in snapshot) == (change_type != "I")
        assert (snapshot.pop(key, None) == tuple(values)) == (change_type == "D")
        if change_type != "D":
            snapshot[key] = tuple(values)
    query = with_shared_tables("SELECT consumer_key, address_key, person.* FROM people")
    current_rows = [tuple(row.values()) for row in run_sql(data_dir, query).to_pylist()]
    assert snapshot == {row[0]: row[1:] for row in current_rows}
