from datetime import datetime, timezone
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feedmill.dictionary import Attribute, Subject
from feedmill.errors import DefinitionError, OverlappingZonesError
from feedmill.frames import create_local_df
from feedmill.operators.projection import pack_subject
from feedmill.sources.delimited import LOSSLESS
from feedmill.sources.loader_zone import LoaderZone
from feedmill.sources.product_zone import ProductZone
from tests.support import make_feed, rows, settings, read_output_text

SAMPLE_TIMESTAMP = datetime(2024, 1, 2, 3, 4, 5, 678912, tzinfo=timezone.utc)
EDGE_CASE_STRINGS = [
    *(
        "".join(chars)
        for length in range(5)
        for chars in product('a |"\\\n\r#', repeat=length)
    ),
    *(
        None,
        "NULL",
        "\\N",
        "\x00",
        "\t",
        "\xa0",
        "é垊😀",
        "\N{LINE SEPARATOR}",
        'x|"\\' * 50_000,
    ),
    "\N{BYTE ORDER MARK}a",
]


def encode_expected_field(text):
    if text is None:
        return ""
    if text and not set(text) & set('|"\r\n'):
        return text
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'


def numbers(spark, *values):
    return create_local_df(spark, zip(values), "number int")


def test_number_and_timestamp_formats_ignore_session_time_zone(spark, tmp_path):
    zone = ProductZone(spark, str(tmp_path))
    schema = "share decimal(3,2), flag tinyint, gap int, at timestamp"
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        zone.replace(
            "t",
            create_local_df(
                spark, [(Decimal("0.5"), -7, None, SAMPLE_TIMESTAMP)], schema
            ),
        )
    assert read_output_text(zone.folder("t")) == "0.50|-7||2024-01-02T03:04:05.678Z\n"


def test_strings_are_quoted_only_when_required(spark, tmp_path):
    zone = ProductZone(spark, str(tmp_path))
    df = create_local_df(
        spark, zip(EDGE_CASE_STRINGS, EDGE_CASE_STRINGS), "first string, last string"
    )
    zone.replace("t", df.coalesce(1))
    expected = [
        f"{encode_expected_field(text)}|{encode_expected_field(text)}"
        for text in EDGE_CASE_STRINGS
    ]
    assert read_output_text(zone.folder("t")).split("\n") == "\n".join(
        [*expected, ""]
    ).split("\n")
    assert rows(zone.read_records("t", df.schema)) == sorted(zip(expected))


def test_packed_numeric_output_matches_csv_writer(spark, tmp_path):
    zone = ProductZone(spark, f"{tmp_path}/zone")
    values = [(Decimal("0.5"), -7), (None, None), (Decimal("-0.01"), None)]
    records = [
        (text, *pair, text, pair[1], text)
        for text in EDGE_CASE_STRINGS[:80]
        for pair in values
    ]
    records += [(None, None, 1, None, None, None)]
    schema = "a string, b decimal(3,2), c tinyint, d string, e tinyint, f string"
    df = create_local_df(spark, records, schema).coalesce(1)
    zone.replace(
        "t", df.selectExpr("a", "array(b) b", "array(c) c", "d", "array(e, c) e", "f")
    )
    unpacked_df = df.selectExpr("a", "b", "c", "d", "e", "c AS again", "f")
    unpacked_df.write.options(comment="\n", **zone.dialect.options).csv(
        f"{tmp_path}/plain"
    )
    assert read_output_text(zone.folder("t")) == read_output_text(tmp_path / "plain")


def test_lossless_dialect_round_trips_all_values(spark, tmp_path):
    zone = ProductZone(spark, str(tmp_path), LOSSLESS)
    records = [(text, SAMPLE_TIMESTAMP, text, text) for text in EDGE_CASE_STRINGS]
    df = create_local_df(
        spark, records, "first string, at timestamp, middle string, last string"
    )
    zone.replace("t", df)
    assert rows(zone.read("t", df.schema)) == rows(df)


@pytest.mark.parametrize("rest", ["", "key", "back\\slash", 'a|"b'])
def test_lossless_dialect_preserves_bom_at_start_of_file(spark, tmp_path, rest):
    zone = ProductZone(spark, str(tmp_path), LOSSLESS)
    df = create_local_df(
        spark, [("\N{BYTE ORDER MARK}" + rest, 1)] * 2, "key string, number int"
    )
    zone.replace("t", df.coalesce(1))
    assert rows(zone.read("t", df.schema)) == rows(df)


@pytest.mark.parametrize(
    ("time_zone", "ansi"), [("UTC", "true"), ("Asia/Kolkata", "false")]
)
def test_timestamp_and_small_decimal_output_ignores_session_config(
    spark, tmp_path, time_zone, ansi
):
    cases = {
        "'2024-01-02 03:04:05'": ("timestamp", "2024-01-02T03:04:05.000Z"),
        "' 2024-01-02 '": ("timestamp", "2024-01-02T00:00:00.000Z"),
        "'2024-01-02T03:04:05.5+01:00'": ("timestamp", "2024-01-02T02:04:05.500Z"),
        "DATE '2024-01-02'": ("timestamp", "2024-01-02T00:00:00.000Z"),
        "'soon'": ("timestamp", ""),
        "TIMESTAMP '2024-01-02 03:04:05Z'": ("string", "2024-01-02 03:04:05"),
        "'0'": ("decimal(10,8)", "0.00000000"),
        "'1e-8'": ("decimal(10,8)", "0.00000001"),
    }
    columns = (f"{sql} AS c{i}" for i, sql in enumerate(cases))
    delivery_df = make_feed(spark, [{}]).selectExpr("*", *columns)
    attributes = (
        Attribute(f"a{i}", f"c{i}", data_type)
        for i, (data_type, _) in enumerate(cases.values())
    )
    zone = ProductZone(spark, str(tmp_path))
    session_conf = {
        "spark.sql.session.timeZone": time_zone,
        "spark.sql.ansi.enabled": ansi,
    }
    with settings(spark, session_conf):
        zone.replace(
            "t",
            pack_subject(
                delivery_df, Subject("t", tuple(attributes)), SAMPLE_TIMESTAMP
            ),
        )
    fields = read_output_text(zone.folder("t")).rstrip("\n").split("|")
    assert fields[7:] == [expected for _, expected in cases.values()]


def test_standard_dialect_reads_empty_string_as_null(spark, tmp_path):
    zone = ProductZone(spark, str(tmp_path))
    df = create_local_df(
        spark, [(1, ""), (2, None), (3, "NULL")], "id int, text string"
    )
    zone.replace("t", df)
    assert rows(zone.read("t", df.schema)) == [(1, None), (2, None), (3, "NULL")]


@pytest.mark.parametrize("layout", [ProductZone, LoaderZone])
def test_replace_fully_overwrites_only_target_table(spark, tmp_path, layout):
    zone = layout(spark, str(tmp_path))
    schema = numbers(spark).schema
    zone.replace("t", numbers(spark, 1, 2))
    zone.replace("other", numbers(spark, 9))
    assert zone.replace("t", numbers(spark, 3)) == {"rows_written": 1}
    assert rows(zone.read("t", schema)) == [(3,)]
    assert Path(zone.folder("t"), "_SUCCESS").exists()
    assert zone.replace("t", numbers(spark)) == {"rows_written": 0}
    assert rows(zone.read("t", schema)) == []
    assert rows(zone.read("other", schema)) == [(9,)]
    assert Path(zone.folder("t")).name == ("table=t" if layout is ProductZone else "t")


@pytest.mark.parametrize("layout", [ProductZone, LoaderZone])
def test_failed_write_preserves_previous_snapshot(spark, tmp_path, layout):
    zone = layout(spark, str(tmp_path))
    zone.replace("t", numbers(spark, 1))
    failing_df = spark.range(1000, numPartitions=4).select(
        F.when(F.col("id") == 999, F.raise_error("failed by the test")).otherwise(
            F.col("id")
        )
    )
    with pytest.raises(Exception, match="failed by the test"):
        zone.replace("t", failing_df)
    assert read_output_text(zone.folder("t")) == "1\n"


@pytest.mark.parametrize("name", ["", "..", "a/b", "_hidden", "a*"])
def test_rejects_unsafe_table_names(spark, name):
    with pytest.raises(DefinitionError):
        LoaderZone(spark, "/product").folder(name)


@pytest.mark.parametrize(
    "location", ["raw", "raw/", "raw/inner", ".", "other/../raw", "alias"]
)
def test_rejects_product_zone_overlapping_raw_zone(spark, tmp_path, location):
    (tmp_path / "raw").mkdir()
    (tmp_path / "alias").symlink_to(tmp_path / "raw")
    with pytest.raises(OverlappingZonesError):
        ProductZone(spark, f"{tmp_path}/{location}").require_apart_from(
            f"file://{tmp_path}/raw"
        )
    ProductZone(spark, f"{tmp_path}/raw2").require_apart_from(f"{tmp_path}/raw")
