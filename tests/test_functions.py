import datetime as dt

import pytest
from pyspark.sql.functions import array, col, lit

from caseloom.functions import dates, recode, text
from caseloom.functions.columns import make_unique_column_names
from caseloom.plans.sms.responses import reply_code
from caseloom.plans.training.sign_ups import slot_start
from caseloom.sources.tables import create_local_df
from tests.support import assert_rows

at = dt.datetime.fromisoformat
day = dt.date.fromisoformat
CUTOFF_TIME = dt.time(15, 45)


@pytest.fixture
def check(spark):
    def assert_column_mapping(function, expected, data_type="STRING"):
        input_df = create_local_df(
            spark, [(value,) for value in expected], f"given {data_type}"
        )
        assert_rows(
            input_df.select("given", function("given").alias("result")),
            expected.items(),
        )

    return assert_column_mapping


def test_white_space_normalization(check):
    check(
        text.trim_white_space,
        {"\xa0\t a b\n": "a b", " ": "", "\x1fa": "\x1fa", None: None},
    )
    check(text.squeeze_white_space, {" a \t b\tc ": "a b\tc", "a\xa0\xa0b": "a b"})


def test_missing_value_handling(check):
    check(lambda c: text.fill_missing(c, "-"), {"": "-", None: "-", " ": " "})
    check(lambda c: text.fill_missing(c, "-", nulls=False), {"": "-", None: None})
    check(lambda c: text.fill_missing(c, "-", empties=False), {"": "", None: "-"})
    check(
        lambda c: text.is_populated(c, ["NA"]),
        {" NA ": False, "na": True, "\t": True, "  ": False, None: False},
    )


def test_email_pattern(check):
    cases = {
        "a@b.c": True,
        "a@b": False,
        "a@b.c\n": False,
        "a\xa0@b.c": False,
        "a@@b.c": False,
        "": False,
    }
    check(lambda c: col(c).rlike(text.EMAIL_PATTERN), cases)


def test_percent_decoding(check):
    decoded = {"a+b%20%C3%A9": "a+b é", "%2541": "%41", "%EF%BF%BD": "�", None: None}
    check(
        text.percent_decode,
        decoded | {name: name for name in ("100%", "%E9%20", "%-0%20", "%4")},
    )


def test_key_value_split_uses_first_colon_only(check):
    check(
        lambda c: array(*text.split_key_value(c)),
        {" Notes :\xa0at 10:30 ": ["Notes", "at 10:30"], ":": ["", ""]},
    )


def test_concat_propagates_null_and_template_renders_it_as_empty(check):
    check(lambda c: text.concat_or_null(c, c, separator=" "), {"a": "a a", None: None})
    check(
        lambda c: text.render_template("{{100%}} {given}/{n}", n=lit(2)),
        {"a": "{100%} a/2", None: "{100%} /2"},
    )


def test_serial_ids_are_zero_padded_without_truncation(check):
    check(
        text.serial_id, {1: "N-00001", 99999: "N-99999", 100000: "N-100000"}, "BIGINT"
    )


def test_date_parsing_rejects_invalid_and_malformed_values(check):
    invalid = [
        "2021-02-30",
        "2021-2-3",
        "2021-02-03 ",
        "2021-02-03\n",
        "0000-01-01",
        "٢٠٢١-02-03",
        "",
        None,
    ]
    check(dates.iso_date, {"2020-02-29": day("2020-02-29")} | dict.fromkeys(invalid))
    check(
        dates.month_day_year,
        {"3-05-2021": day("2021-03-05"), "13-1-2021": None, "3-5-21": None},
    )
    check(
        dates.leading_time,
        {"2021-03-14T02:30:00.9": at("2021-03-14 02:30"), "2021-03-14 10:00:60": None},
    )


def test_previous_month_handles_year_boundary(check):
    cases = {
        at("2021-11-30 23:59:59"): False,
        at("2021-12-01"): True,
        at("2022-01-01"): False,
    }
    check(
        lambda c: dates.in_previous_month(c, day("2022-01-10")), cases, "TIMESTAMP_NTZ"
    )


def test_cutoff_windows(check):
    timestamps = [
        at(f"2020-12-{suffix}")
        for suffix in ("18 15:45:00", "18 15:45:01", "21 15:45:00", "21 15:45:01")
    ]
    for as_of, expected in [
        ("2020-12-21", [False, True, True, False]),
        ("2020-12-22", [False, False, False, True]),
    ]:
        in_window = dates.in_cutoff_window("given", day(as_of), CUTOFF_TIME)
        check(
            lambda _, in_window=in_window: in_window,
            dict(zip(timestamps, expected)),
            "TIMESTAMP_NTZ",
        )
    report_dates = [day(f"2020-12-{day_of_month}") for day_of_month in (18, 21, 21, 22)]
    check(
        lambda c: dates.next_cutoff_day(c, CUTOFF_TIME),
        dict(zip(timestamps, report_dates)),
        "TIMESTAMP_NTZ",
    )


def test_business_date_rolls_over_before_midnight(check):
    cases = {
        at("2021-04-05 18:59:59"): day("2021-04-05"),
        at("2021-04-05 19:00"): day("2021-04-06"),
    }
    check(lambda c: dates.business_date(c, 300), cases, "TIMESTAMP_NTZ")


def test_local_time_in_session_dst_gap_is_formatted_unchanged(check):
    cases = {
        at("2021-03-14 02:30"): "3/14/21 at 2:30 AM",
        at("2021-10-04 00:05"): "10/4/21 at 12:05 AM",
        None: None,
    }
    check(
        lambda c: dates.format_local_time(c, dates.DATE_AT_TIME_FORMAT),
        cases,
        "TIMESTAMP_NTZ",
    )


def test_year_is_inferred_from_month_only(check):
    cases = {
        "01-15": day("2022-01-15"),
        "03-01": day("2021-03-01"),
        "02-29": None,
        "3-1": None,
    }
    check(
        lambda c: dates.infer_upcoming_date(
            c, dates.timestamp_ntz_literal(day("2021-03-20"))
        ),
        cases,
    )


def test_utc_interval_handles_dst_transitions(check):
    cases = {
        at("2021-01-15 23:30"): [at("2021-01-16 04:30"), at("2021-01-16 05:30")],
        at("2021-03-14 02:30"): [at("2021-03-14 07:30"), at("2021-03-14 08:30")],
        at("2021-11-07 01:30"): [at("2021-11-07 05:30"), at("2021-11-07 07:30")],
    }
    check(
        lambda c: array(*dates.utc_interval(col(c), lit(60), "America/New_York")),
        cases,
        "TIMESTAMP_NTZ",
    )


def test_slot_label_parsing(check):
    valid = {
        "Mon 3/22/21 3:00 PM": at("2021-03-22 15:00"),
        "??? 03/02/99 12:05 AM": at("2099-03-02 00:05"),
    }
    check(
        slot_start,
        valid
        | dict.fromkeys(
            ["Mon 2/30/21 3:00 PM", "Mon 3/22/21 0:00 AM", "Monday 3/22/21 3:00 PM"]
        ),
    )


def test_recode_text_uses_first_match(check):
    cases = {"A  ": "whole", " a": "part", "xAx": "part", "b": "b", None: None}
    check(lambda c: recode.recode_text(c, {"a": "whole"}, {"A": "part"}), cases)


def test_reply_codes(check):
    check(
        reply_code,
        {
            " Y es": "1",
            "N": "2",
            "Not Sure": "notsure",
            "y\t": "y\t",
            " ": "",
            None: "NA",
        },
    )


def test_column_names_are_deduplicated_case_insensitively():
    assert make_unique_column_names(["a", "A", "", "id", "a"], taken=["ID"]) == {
        "a": "a",
        "A": "A_2",
        "": "unnamed",
        "id": "id_2",
    }
