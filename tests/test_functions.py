from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.support.rows import at
from tillhouse.functions import cells, file_names, money, text, times


@pytest.fixture
def check(strained_spark):
    def assert_cases(column_fn, data_type, cases):
        input_df = strained_spark.createDataFrame(
            [(value,) for value in cases], f"value {data_type}"
        )
        assert (
            dict(input_df.select("value", column_fn(col("value"))).collect()) == cases
        )

    return assert_cases


def test_from_epoch_millis_ignores_session_timezone_and_nulls_out_of_range_values(
    check,
):
    cases = {
        1_700_000_000_123: at("2023-11-14 22:13:20.123"),
        1_710_037_800_000: at("2024-03-10 02:30"),
        -1: at("1969-12-31 23:59:59.999"),
        253_402_300_799_999: at("9999-12-31 23:59:59.999"),
        253_402_300_800_000: None,
        -62_135_596_800_001: None,
        2**63 - 1: None,
    }
    check(times.from_epoch_millis, "bigint", cases)


def test_daypart_boundaries(check):
    cases = {
        at("2024-01-01 05:59:59.999999"): "Dini Hari",
        at("2024-01-01 06:00"): "Pagi",
        at("2024-01-01 12:00"): "Siang-Sore",
        at("2024-01-01 23:59:59"): "Malam",
        None: "Unknown",
    }
    check(times.daypart, "timestamp_ntz", cases)


def test_day_of_month_is_not_day_of_year(check):
    check(
        times.day_of_month,
        "timestamp_ntz",
        {at("2023-02-05 23:59"): "05", at("2023-12-31"): "31", None: None},
    )


def test_window_start_rounds_down_before_epoch(check):
    cases = {
        at("1969-12-31 23:59:59.5"): at("1969-12-31 23:55"),
        at("2024-03-10 02:35"): at("2024-03-10 02:35"),
    }
    check(
        lambda timestamp: times.window_start(timestamp, timedelta(minutes=5)),
        "timestamp_ntz",
        cases,
    )


def test_whole_percent_of_truncates_toward_zero(check):
    check(
        lambda units: money.whole_percent_of(units, lit(15)),
        "bigint",
        {7: 1, -7: -1, 6: 0, None: None},
    )


def test_whole_number_parses_without_precision_loss(check):
    cases = {
        "17": 17,
        "+17.00": 17,
        "-0": 0,
        "9007199254740993.0": 2**53 + 1,
        str(-(2**63)): -(2**63),
    }
    invalid_values = [str(2**63), "17.5", " 17", "17\n", "1,0", "n/a", "", "١٧"]
    check(cells.whole_number, "string", cases | dict.fromkeys(invalid_values))


@pytest.mark.parametrize(
    "data_type, cases",
    [
        (
            "decimal(12,2)",
            {
                "2.675": Decimal("2.68"),
                "-2.675": Decimal("-2.68"),
                "1e2": 100,
                "1e10": None,
            },
        ),
        (
            "float",
            {
                ".5": 0.5,
                "5.": 5.0,
                "12,50": None,
                "NaN": None,
                "1e50": None,
                "1f": None,
            },
        ),
        ("int", {"3.0": 3, str(2**31): None}),
        ("boolean", {"TRUE": True, "false": False, "1": None, "yes": None}),
    ],
)
def test_parse_casts_untyped_cells_or_returns_null(check, data_type, cases):
    check(lambda cell: cells.parse(cell, lit(None), data_type), "string", cases)


def test_tidy_normalizes_case_and_whitespace(check):
    check(text.tidy, "string", {" Aña \t\r\n LEE ": "aña lee", " \n": None, None: None})


def test_matches_glob_treats_only_asterisk_as_wildcard(check):
    cases = {
        "a_[1].csv": True,
        "a_\n[1].csv": True,
        "ab[1].csv": False,
        "a_1.csv": False,
        "a_[1].csv\n": False,
    }
    check(lambda name: file_names.matches_glob(name, "a_*[1].csv"), "string", cases)


def test_file_name_percent_encoding_round_trips(check):
    check(file_names.storable, "string", {"_a:b": "%5Fa%3Ab", "a_b c.d": "a_b c.d"})
    names = ["_a", ".b", "50%25 + c", "../d", "é:"]
    check(
        lambda name: file_names.percent_decode(file_names.storable(name)),
        "string",
        dict(zip(names, names)),
    )


@pytest.mark.parametrize("path", ["notes.txt", "orders.CSV", "csv", "orders.csv.bak"])
def test_get_reader_format_rejects_unsupported_extensions(path):
    with pytest.raises(ValueError, match="supported extensions"):
        file_names.get_reader_format(path)
