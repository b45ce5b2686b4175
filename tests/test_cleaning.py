"""Tests for parsing and cleaning raw values for staging. The malformed values are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from emberlake import schemas
from emberlake.functions import addresses, cells, measures
from emberlake.operators import cleaning
from emberlake.operators.inference import with_inferred_types
from tests.building import collect_as_map, records, table

LONG_NOTE = "1" * 200_000 + " pasted note"

PARSER_CASES = {
    cells.value: {
        "x": "x",
        " ": " ",
        "none": "none",
        "NA ": "NA ",
        **dict.fromkeys(["", None, *schemas.NULL_TOKENS]),
    },
    cells.identifier: {
        **{
            "007.0": "7",
            "7.0": "7",
            "000": "0",
            "0.0": "0",
            "0" + "9" * 30: "9" * 30,
            "N/A": None,
        },
        **{
            text: text
            for text in ("7", "7.00", "7.", ".0", "-07", " 7", "07\n", "０7", "PENDING")
        },
    },
    cells.number: {
        **{"1e3": 1000.0, "5.": 5.0, ".5": 0.5, "+7": 7.0, " -2.5\t": -2.5},
        **dict.fromkeys(
            [
                "2,400",
                "15f",
                "1d",
                "$5",
                "inf",
                "NaN",
                "1e999",
                "0x10",
                "1_0",
                "２",
                ".",
                LONG_NOTE,
            ]
        ),
    },
    cells.whole_number: {
        **{
            "2.9": 2,
            "-2.9": -2,
            "1e3": 1000,
            "007": 7,
            "9007199254740993": 9007199254740993,
        },
        **dict.fromkeys(["9223372036854775808", "1e19", "-1e19", "many"]),
    },
    cells.time: {
        "2024-02-29": datetime(2024, 2, 29),
        "2023-03-12T02:30:00": datetime(2023, 3, 12, 2, 30),
        "2023-03-12 02:30:00.25": datetime(2023, 3, 12, 2, 30, 0, 250_000),
        "2024/1/5 7:08:09": datetime(2024, 1, 5, 7, 8, 9),
        "1/5/2024 12:08:09 AM": datetime(2024, 1, 5, 0, 8, 9),
        "12/12/2024 12:12:12 PM": datetime(2024, 12, 12, 12, 12, 12),
        "01/05/2024 11:59:59 PM": datetime(2024, 1, 5, 23, 59, 59),
        **dict.fromkeys(
            [
                "2023-02-29",
                "2023",
                "2023-3-1",
                "2023-03-01T24:00:00",
                "2023-03-01T10:00:00Z",
            ]
        ),
        **dict.fromkeys(
            [
                "13/1/2023",
                "1/5/24",
                "1/5/2024 0:30:00 AM",
                "1/5/2024 13:00:00 PM",
                "2023-03-01\n",
            ]
        ),
    },
    cells.point: {
        **dict.fromkeys(
            ["POINT (1 2)", "POINT (1 2", "x( 1e0  2. 3)", "(1 2("],
            {"longitude": 1, "latitude": 2},
        ),
        **dict.fromkeys(
            [
                "POINT (1)",
                "POINT EMPTY",
                "POLYGON((1 2))",
                "(1 2d)",
                "(1, 2)",
                "(1e999 2)",
                LONG_NOTE,
            ]
        ),
    },
}


def clean_row(spark, **raw_values: str | None) -> dict:
    """Clean a source row containing only the key and the given columns, and return the staging row."""
    row = {schemas.KEY: "1", **raw_values}
    return records(cleaning.clean(table(spark, dict.fromkeys(row, "string"), [row])))[0]


@pytest.mark.parametrize("read", PARSER_CASES)
def test_parses_raw_values(spark, read):
    df = table(
        spark, {"a.b `c`": "string"}, ([raw_value] for raw_value in PARSER_CASES[read])
    )
    assert (
        collect_as_map(df.withColumn("read", read("a.b `c`")), "a.b `c`", "read")
        == PARSER_CASES[read]
    )


def test_parses_address_parts(spark):
    expected = {
        "100 Oak St": ("100", "Oak St", None),
        "100 ": ("100", "", None),
        "100  Main\nRear": ("100", " Main\nRear", None),
        " 100 Main": ("", " 100 Main", None),
        "12A Pine St": ("", "12A Pine St", None),
        "500": ("", "500", None),
        "100 1/2 Main": ("", "100 1/2 Main", "INTERSEC"),
    }
    result_df = cleaning.with_address_parts(
        table(
            spark, {"address": "string"}, ([address] for address in [*expected, "N/A"])
        )
    )
    assert collect_as_map(
        result_df, "address", "block", "street", "intersection_directions"
    ) == {**expected, "": ("", "", None)}


def test_address_normalization_is_idempotent(spark):
    normalized = addresses.standard_form(lit(" oak  st / Élm st/"))
    assert (
        tuple(
            spark.range(1)
            .select(normalized, addresses.standard_form(normalized))
            .first()
        )
        == ("/OAK ST/ÉLM ST",) * 2
    )


@pytest.mark.parametrize(
    ("raw", "expected"),
    [
        (
            {},
            {
                "actions_taken": [],
                "property_loss": 0,
                "civilian_injuries": 0,
                "address": None,
                "latitude": None,
            },
        ),
        (
            {
                "incident_date": "2024-01-05 09:00:00",
                "alarm_dttm": "2024-01-06 00:02:00.9",
            },
            {"incident_datetime": datetime(2024, 1, 5, 0, 2)},
        ),
        (
            {"incident_date": "2024-01-05", "alarm_dttm": None},
            {"incident_datetime": None},
        ),
        (
            {"incident_date": "2024-01-05 09:00:00.5"},
            {"incident_datetime": datetime(2024, 1, 5, 9, 0, 0, 500_000)},
        ),
        (
            {"point": "POINT (1 x)", "latitude": "5", "longitude": "6"},
            {"latitude": 0, "longitude": 0},
        ),
        ({"latitude": "x", "longitude": "3"}, {"latitude": 0, "longitude": 3}),
        ({"latitude": "4"}, {"latitude": 4, "longitude": None}),
        ({"block": "0400"}, {"block": "0400", "street": None}),
        ({"block": "0400", "address": "Pier 9"}, {"block": "", "street": "Pier 9"}),
        (
            dict(zip(schemas.ACTION_FIELDS, ["Tow ", "\t　", "Tow "])),
            {"actions_taken": ["Tow ", "Tow "]},
        ),
    ],
)
def test_cleaning_rules_depend_on_available_source_columns(spark, raw, expected):
    row = clean_row(spark, **raw)
    assert list(row) == list(schemas.STAGING)
    assert {name: row[name] for name in expected} == expected


def test_header_matching_is_case_sensitive(spark):
    df = table(spark, {"Incident Number": "string", "CALL NUMBER": "string"}, [])
    assert cleaning.rename_columns(df).columns == ["incident_number", "CALL NUMBER"]


def test_infers_narrowest_type_that_fits_all_values(spark):
    schema = dict.fromkeys(["codes", "gappy", "fractions", "words"], "string")
    typed_df = with_inferred_types(
        table(spark, schema, [("04101", "1", "1", "1"), ("7", "NA", "2.5", "x")])
    )
    assert [data_type for _, data_type in typed_df.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
    ]
    assert collect_as_map(typed_df, "codes", "gappy", "fractions", "words") == {
        4101: (1.0, 1.0, "1"),
        7: (None, 2.5, "x"),
    }


def test_severity_levels_and_currency_formatting(spark):
    expected = {
        -0.125: ("Low", "$-0.13"),
        0.0: ("No losses", "$0.00"),
        2.675: ("Low", "$2.68"),
        1000.0: ("Medium", "$1000.00"),
        9999.995: ("Medium", "$10000.00"),
        10_000.0: ("High", "$10000.00"),
        None: ("High", "N/A"),
    }
    loss_col = col("loss")
    losses_df = table(spark, {"loss": "double"}, ([value] for value in expected))
    result_df = losses_df.withColumns(
        {
            "level": measures.severity_level(loss_col),
            "text": measures.formatted(loss_col, 2, "$"),
        }
    )
    assert collect_as_map(result_df, "loss", "level", "text") == expected
