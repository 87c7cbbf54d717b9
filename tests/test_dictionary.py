from collections import Counter

import pytest

from feedmill.dictionary import Attribute, Dictionary, Subject
from feedmill.errors import DefinitionError, UnknownTableError
from feedmill.sources.tables import read_dictionary
from tests.support import AREA, PERSON, SMALL_DICTIONARY


def test_tables_have_expected_column_counts_and_types(dictionary):
    assert {subject.name: len(subject.schema) for subject in dictionary.subjects} == {
        "poptn_dtl": 205,
        "hshld_purchs_dtl": 187,
        "hshld_int_dtl": 116,
        "hshld_pct_dtl": 98,
        "age_dtl": 168,
        "indiv_dtl": 46,
    }
    assert Counter(attribute.type for attribute in dictionary.attributes) == {
        "string": 30,
        "tinyint": 396,
        "smallint": 5,
        "int": 8,
        "decimal(3,2)": 321,
        "decimal(4,2)": 10,
        "decimal(5,2)": 8,
    }


def test_schema_starts_with_key_and_audit_columns():
    assert " ".join(AREA.schema.names) == (
        "area_key cret_ts chnl_cd chnl_src_cd addr_lnk_key hshld_lnk_key curr_rcd_ind "
        "share_pct a_flag same_flag"
    )


def test_corrected_types_are_opt_in():
    assert PERSON.schema["zip"].dataType.simpleString() == "tinyint"
    assert PERSON.corrected().schema["zip"].dataType.simpleString() == "string"


def test_in_groups_returns_attributes_in_requested_group_order():
    attributes = SMALL_DICTIONARY.in_groups("names", "flags")
    assert [attribute.name for attribute in attributes] == [
        "name",
        "a flag",
        "same_flag",
    ]
    with pytest.raises(DefinitionError, match="pets"):
        SMALL_DICTIONARY.in_groups("pets")


@pytest.mark.parametrize("name", ["PERSON", "person ", "vehicle", None])
def test_table_names_must_match_exactly(name):
    with pytest.raises(UnknownTableError):
        SMALL_DICTIONARY.subject(name)


@pytest.mark.parametrize(
    "type_name", ["float", "decimal(2,3)", "decimal(39,2)", "int) + (1"]
)
def test_rejects_unsupported_types(type_name):
    with pytest.raises(DefinitionError):
        Attribute("a", "source", type_name)


@pytest.mark.parametrize(
    "names", [("a", "A"), ("a b", "a_b"), ("cret_ts",), ("t_key",)]
)
def test_rejects_duplicate_column_names(names):
    with pytest.raises(DefinitionError):
        Subject("t", tuple(Attribute(name, "source", "int") for name in names))


def test_rejects_duplicate_column_positions():
    with pytest.raises(DefinitionError):
        Dictionary(
            Attribute(name, "source", "int", subject="t", position=8) for name in "ab"
        )


HEADER = "subject,col_pos,source_column,output_name,target_type\n"


def test_reads_dictionary_from_csv_with_only_required_columns(spark, tmp_path):
    path = tmp_path / "dictionary.csv"
    path.write_text(HEADER + 't,10,y,b,"decimal(3,2)"\nt,9,x,a,int\n')
    assert read_dictionary(spark, str(path)).subject("t").schema.names[-2:] == [
        "a",
        "b",
    ]


@pytest.mark.parametrize(
    "entry", [None, "t,8,,a,int", "t,eighth,x,a,int", "t,8,x,a,number"]
)
def test_rejects_missing_or_invalid_dictionary(spark, tmp_path, entry):
    path = tmp_path / "dictionary.csv"
    if entry:
        path.write_text(HEADER + entry)
    with pytest.raises(DefinitionError):
        read_dictionary(spark, str(path))
