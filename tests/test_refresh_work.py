"""Tests that the validation fast path used by loads for plain records matches full validation."""

from tallylake.functions.records import is_complete, is_plain, is_well_formed
from tallylake.plans import cleaning
from tallylake.schemas import BRONZE_SCHEMA, TYPED_FIELDS
from tests.compare import assert_dataframes_equal
from tests.support import create_df, make_raw_file, make_record


def test_fast_path_for_plain_records_matches_full_validation(spark):
    # Synthetic test data: boundary values and deliberately corrupted values.
    boundary_values = [
        "0",
        "1",
        "2",
        "99999",
        "999999",
        "1000000",
        "9" * 15 + ".999",
        "9" * 16,
        "1.",
        ".5",
        "-1",
        "1e3",
    ]
    corrupted_values = [
        None,
        "",
        " ",
        " 1",
        "1\n",
        "1;1",
        ";",
        "1.2.3",
        "1d",
        "١",
        "1e99",
        "NaN",
        "yes",
    ]
    records = (
        make_record(**{field: value})
        for field in TYPED_FIELDS
        for value in boundary_values + corrupted_values
    )
    raw_df = create_df(
        spark, make_raw_file("odd.csv", 1, make_record(), *records), BRONZE_SCHEMA
    )
    assert raw_df.filter("line_no = 2").filter(is_plain()).count() == 1
    assert_dataframes_equal(
        cleaning.filter_valid_rows(raw_df),
        raw_df.filter(is_complete() & is_well_formed()),
    )
    assert_dataframes_equal(
        cleaning.get_malformed_rows(raw_df).select(*raw_df.columns),
        raw_df.filter(is_complete() & ~is_well_formed()),
    )
