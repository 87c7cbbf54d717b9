import re
from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import product

import pytest

from feedmill.frames import create_local_df
from feedmill.functions.conversion import SourceValue
from feedmill.functions.sql import literal, quoted
from feedmill.functions.text import TRIM_CHARS
from tests.support import settings

NAN, INFINITY = float("nan"), float("inf")

CASES = {
    ("string", "tinyint"): [
        *[
            ("1", 1),
            (" 1 ", 1),
            ("\t0", 0),
            ("+1", 1),
            ("01", 1),
            ("-128", -128),
            ("127", 127),
        ],
        *[
            (invalid, None)
            for invalid in (
                None,
                "",
                " ",
                "Y",
                "NULL",
                "128",
                "90210",
                "1.9",
                "1.0",
                "1e2",
            )
        ],
        *[
            (invalid, None)
            for invalid in (
                "１",
                "1\x7f",
                "1\xa0",
                "+",
                "1 1",
                "0x1",
                "1,200",
                "9" * 40,
            )
        ],
    ],
    ("string", "smallint"): [
        ("0042", 42),
        ("32767", 32767),
        ("32768", None),
        ("0" * 30 + "7", 7),
    ],
    ("string", "int"): [("2147483647", 2**31 - 1), ("2147483648", None)],
    ("string", "decimal(3,2)"): [
        ("0.125", Decimal("0.13")),
        ("-0.005", Decimal("-0.01")),
        (".5", Decimal("0.50")),
        ("1.25e-1", Decimal("0.13")),
        ("9.994", Decimal("9.99")),
        ("0.1249999999999999999999", Decimal("0.12")),
        ("     0.25     ", Decimal("0.25")),
        *[
            (invalid, None)
            for invalid in (
                "9.995",
                "45.6",
                "NaN",
                "0,35",
                "12%",
                "１",
                "1d",
                "1e99999999",
            )
        ],
    ],
    ("string", "decimal(4,2)"): [("99.99", Decimal("99.99")), ("100", None)],
    ("string", "decimal(5,2)"): [("100", Decimal("100.00"))],
    ("string", "string"): [
        (" a b\t\r\n", "a b"),
        ("\x00a\xa0", "a\xa0"),
        ("NULL", "NULL"),
        (" \t", None),
    ],
    ("int", "tinyint"): [(127, 127), (90210, None)],
    ("int", "string"): [(7, "7"), (None, None)],
    ("boolean", "tinyint"): [(True, 1), (False, 0), (None, None)],
    ("double", "tinyint"): [
        (1.9, 1),
        (-1.9, -1),
        (127.5, 127),
        (128.0, None),
        (NAN, None),
    ],
    ("double", "int"): [(3e9, None), (INFINITY, None), (-0.9, 0)],
    ("double", "decimal(3,2)"): [(1.005, Decimal("1.01")), (9.995, None), (NAN, None)],
}


def evaluate(spark, values, source_type, *expressions):
    df = create_local_df(spark, enumerate(values), f"place int, raw {source_type}")
    # Force a shuffle so the expressions run through codegen instead of being folded at plan time.
    results = df.repartition(2).selectExpr("place", *expressions).collect()
    return [row[1] if len(expressions) == 1 else row[1:] for row in sorted(results)]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(("source_type", "target_type"), CASES)
def test_safe_conversion(spark, source_type, target_type, ansi):
    inputs, expected = zip(*CASES[source_type, target_type])
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = evaluate(
            spark,
            inputs,
            source_type,
            SourceValue("raw", source_type, target_type).value,
        )
    assert actual == list(expected)


def test_conversion_matches_reference_grammar_for_all_short_strings(spark):
    inputs = [
        "".join(chars)
        for length in range(6)
        for chars in product("0159+-.e ", repeat=length)
    ]

    def parse_integer(text):
        is_valid = re.fullmatch(r"[+-]?[0-9]+", text) and -128 <= int(text) <= 127
        return int(text) if is_valid else None

    def parse_decimal(text):
        if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?", text):
            return None
        number = Decimal(text).quantize(
            Decimal("0.01"), ROUND_HALF_UP, Context(prec=2000)
        )
        return number if abs(number) < 100 else None

    expressions = [
        SourceValue("raw", "string", target_type).value
        for target_type in ("tinyint", "decimal(4,2)")
    ]
    actual = evaluate(spark, inputs, "string", *expressions)
    mismatches = [
        (text, values)
        for text, values in zip(inputs, actual)
        if values
        != (
            parse_integer(text.strip(TRIM_CHARS)),
            parse_decimal(text.strip(TRIM_CHARS)),
        )
    ]
    assert mismatches == []


def test_extreme_exponent_does_not_hang_task(spark):
    source_value = SourceValue("raw", "string", "decimal(3,2)")
    assert evaluate(
        spark, ["1e-99999999", "1e-999999999"], "string", source_value.value
    ) == [0, 0]


@pytest.mark.parametrize("target_type", ["tinyint", "smallint", "int", "bigint"])
@pytest.mark.parametrize(
    ("source_type", "values"),
    [
        (
            "string",
            [
                "1.9",
                "-1.9",
                " 7. ",
                ".5",
                "-.5",
                "128",
                "90210",
                "1e2",
                "Y",
                "",
                "1.2.3",
            ],
        ),
        ("bigint", [90210, -129, 2**31, -(2**63), 2**63 - 1, 5, None]),
        (
            "double",
            [3e9, -3e9, 300.0, 127.5, -1.9, 1e30, NAN, INFINITY, -INFINITY, None],
        ),
        ("boolean", [True, False, None]),
    ],
)
def test_legacy_conversion_matches_non_ansi_cast(
    spark, source_type, values, target_type
):
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        expected = evaluate(spark, values, source_type, f"cast(raw AS {target_type})")
    source_value = SourceValue("raw", source_type, target_type)
    assert evaluate(spark, values, source_type, source_value.legacy_value) == expected


def test_is_lost_flags_only_non_blank_values_that_fail_conversion(spark):
    source_value = SourceValue("raw", "string", "tinyint")
    actual = evaluate(
        spark, [None, " ", "1", "Y", "300"], "string", source_value.is_lost
    )
    assert actual == [False, False, False, True, True]


def test_strict_conversion_error_includes_attribute_and_value(spark):
    strict_expr = SourceValue("raw", "string", "tinyint", literal("zip")).strict_value
    assert evaluate(spark, [None, " ", "1"], "string", strict_expr) == [None, None, 1]
    with pytest.raises(Exception, match="zip is no tinyint: 90210"):
        evaluate(spark, ["90210"], "string", strict_expr)


def test_escapes_special_characters_in_literals_and_identifiers(spark):
    text = "it's \\n ${spark.app.name} `é`\n\x00"
    row = spark.range(1).selectExpr(f"{literal(text)} AS {quoted('a `b`.c')}").first()
    assert row["a `b`.c"] == text


def test_malformed_integers_are_rejected_before_cast(spark):
    unsafe_cast_expr = SourceValue("text", "string", "tinyint").value.replace(
        "try_cast", "cast"
    )
    df = create_local_df(
        spark, zip(["N/A", "", " ", "1.0", "１", "300", " 7"]), "text string"
    )
    with settings(spark, {"spark.sql.ansi.enabled": "true"}):
        assert [row[0] for row in df.selectExpr(unsafe_cast_expr).collect()] == [
            None
        ] * 6 + [7]
