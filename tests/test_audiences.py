"""Test tie-breaking and null handling in the reporting jobs against hand-computed results."""

import shutil

import pytest

from feedmill import attributes as names
from feedmill.frames import create_local_df
from feedmill.plans.history.jobs import mover_flows
from feedmill.plans.marketing import jobs
from feedmill.sources.pointer import POINTER_SCHEMA
from tests.support import START, make_feed, rows

TRAVEL = "hshld_int_domstc_trvl_ind"
VACATION = "hshld_int_trvl_vacatn_ind"
POLITICS_COLUMN = "hshld_int_curr_affr_or_pltcl_ind"
INCOME = names.AREA_INCOME
BUYER = names.MAIL_BUYER
RANK = names.HOUSEHOLD_RANK


@pytest.fixture
def tables_of(spark, data_dir, dictionary, tmp_path):
    """Return a function that writes a directory of input tables from column names and rows."""

    def write_input_tables(
        columns: list[str], *input_rows: tuple, **defaults: str
    ) -> str:
        records = [defaults | dict(zip(columns, row)) for row in input_rows]
        feed_df = make_feed(spark, records, dictionary)
        feed_df.coalesce(1).write.parquet(f"{tmp_path}/consumer_feed.parquet")
        pointer_df = create_local_df(spark, [(1, "d1", START)], POINTER_SCHEMA)
        pointer_df.write.parquet(f"{tmp_path}/feed_pointer.parquet")
        shutil.copyfile(
            f"{data_dir}/feed_dictionary.parquet", tmp_path / "feed_dictionary.parquet"
        )
        return str(tmp_path)

    return write_input_tables


def test_selects_addressee_by_lowest_non_null_rank_then_smallest_key(spark, tables_of):
    input_dir = tables_of(
        ["key", "address", RANK, INCOME],
        ("unranked", "h1", None, "30000"),
        ("b", "h1", "2", "30000"),
        ("B", "h1", "2", "30000"),
        ("poorer", "h1", "1", "29999"),
        ("unknown", "h2", "1", None),
        ("homeless", None, "1", "90000"),
        **{TRAVEL: "1", BUYER: "Y", "addr_ln_1": "1 Way", "postl_cd": "007"},
    )
    mailing_list_df = jobs.household_mailing_list(spark, input_dir)
    assert rows(mailing_list_df, "consumer_key", "postl_cd", "qualifying_members") == [
        ("B", "007", 3)
    ]


def test_presence_counts_distinct_non_null_households(spark, tables_of):
    input_dir = tables_of(
        ["key", "address", "st_cd", "adult_age_rng_pres_btwn_18_24_fem_ind"],
        ("a", "h1", "XK", "1"),
        ("b", "h1", "XK", "01"),
        ("c", None, "XK", "1"),
        ("d", "h2", None, "1"),
        ("e", "h3", "xk", "2"),
    )
    counts_df = jobs.age_gender_presence(spark, input_dir)
    assert counts_df.count() == 3 * 36
    nonzero_df = counts_df.filter("observed_households + inferred_households > 0")
    assert rows(nonzero_df) == [(None, 18, "F", 1, 0), ("XK", 18, "F", 1, 0)]


def test_rollup_distinguishes_null_city_from_subtotal(spark, tables_of):
    input_dir = tables_of(
        ["key", "address", "city_nm", BUYER, INCOME],
        ("a", "h1", "Vosk", "Y", "10"),
        ("b", "h1", None, "y", None),
        ("c", None, "Vosk", None, "20"),
        st_cd="XK",
    )
    assert rows(
        jobs.geography_rollup(spark, input_dir).filter("geo_level < 3").drop("postl_cd")
    ) == [
        (0, None, None, 3, 1, 1, 15.0),
        (1, "XK", None, 3, 1, 1, 15.0),
        (2, "XK", None, 1, 1, 0, None),
        (2, "XK", "Vosk", 2, 1, 1, 15.0),
    ]


def test_interest_index_breaks_ties_by_position_and_includes_null_states_in_baseline(
    spark, tables_of
):
    input_dir = tables_of(
        ["key", "st_cd", TRAVEL, POLITICS_COLUMN, VACATION],
        ("a", "XK", "1", "1", "1"),
        ("b", None, "0", None, "1"),
    )
    assert rows(
        jobs.interest_index_by_state(spark, input_dir, top=2, min_holders=1)
    ) == [
        ("XK", POLITICS_COLUMN, 1, 200.0, 1),
        ("XK", TRAVEL, 1, 200.0, 2),
    ]


def test_unpivots_only_flags_set_in_latest_record(spark, tables_of):
    input_dir = tables_of(
        ["key", TRAVEL, VACATION, POLITICS_COLUMN],
        ("a", "1", " +1", "1"),
        ("b", "1", "1", "1"),
        ("b", "2", "Y", None),
        (" ", "1", "1", "1"),
    )
    flags_df = jobs.flags_long_form(spark, input_dir)
    actual = rows(flags_df, "consumer_key", "output_name", "flags_in_group")
    assert actual == [("a", POLITICS_COLUMN, 1), ("a", TRAVEL, 2), ("a", VACATION, 2)]


def test_mover_flows_skips_null_addresses_and_keeps_null_states(spark, tables_of):
    input_dir = tables_of(
        ["key", "delivery", "address", "st_cd", INCOME],
        ("a", "d1", "h1", "XK", "10"),
        ("a", "d2", None, "QA", "99"),
        ("a", "d3", "H1", None, "14"),
        ("b", "d1", "h2", "XK", None),
        ("b", "d3", "h3", None, "50"),
        ("c", "d1", "h4", "XK", "10"),
        ("c", "d2", "overwritten", "QA", "10"),
        ("c", "d2", "h4", "QA", "20"),
    )
    assert rows(mover_flows(spark, input_dir)) == [("d3", "XK", None, 2, 4.0)]
