"""Tests for the cell parsers and classifiers. Values are synthetic, and many are intentionally malformed."""

from __future__ import annotations

import random
import unicodedata
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from nutrilake.functions.classify import (
    age_band,
    grouping_band,
    malnutrition_level,
    surrogate_id,
    completed_months_between,
)
from nutrilake.functions.compare import checksum, row_digest
from nutrilake.functions.parsing import (
    parse_code,
    parse_date,
    parse_integer_id,
    parse_number,
    round_down,
)
from nutrilake.functions.text import WHITE_SPACE, clean_text
from nutrilake.sources.landing import matches_pattern
from tests.handmade import NBSP

INVALID_NUMBERS = [
    None,
    "",
    "12,5",
    "9 kg",
    "nan",
    "Infinity",
    "1e999",
    "1d",
    "0x10",
    "1_0",
    f"{NBSP}1",
    ".",
]
INVALID_DATES = [
    None,
    "",
    "2021-02-29",
    "0000-01-01",
    "04/03/2021",
    "2021-3-4",
    "44259",
    " 2021-03-04",
    "2021-03-04\n",
]

TEXT_CASES = {
    parse_number: {" 12 ": 12.0, "5.": 5.0, ".5": 0.5, "1E3": 1000.0, "-99": -99.0}
    | dict.fromkeys(INVALID_NUMBERS),
    parse_integer_id: {
        "0042": "42",
        "42.0": "42",
        "1e1": "10",
        "-0": "0",
        "2.5": None,
        "1e15": None,
        "S/N": None,
    },
    parse_code: {
        "12.0": "12",
        "0012.00": "0012",
        "1.0.0": "1.0",
        "1.05": "1.05",
        "1.0 ": "1.0 ",
        "": "",
        None: None,
    },
    parse_date: {"2020-02-29": date(2020, 2, 29), "0001-01-01 23:59:59": date(1, 1, 1)}
    | dict.fromkeys(INVALID_DATES),
    clean_text: {
        " e44.0 ": "E440",
        "- x -": " X ",
        "NaN": "",
        "nan.": "NAN",
        "Straße ½": "STRASSE ½",
        None: "",
    },
    malnutrition_level: {
        "LEVE O SEVERA": "SEVERA",
        "MODERADA": "MODERADA",
        "RELEVE": "LEVE",
        "": "NO ESPECIFICADA",
    },
    surrogate_id: {
        "0-12 meses": "000-1",
        "Mayor a 60 meses": "00MAY",
        "SEVERA": "00SEV",
    },
}
NUMBER_CASES = {
    age_band: {
        -1.0: "0-12 meses",
        12.0: "0-12 meses",
        12.5: "13-24 meses",
        60.01: "Mayor a 60 meses",
        None: None,
    },
    grouping_band: {36.0: "25-36 meses", 60.0: "37-60 meses", None: "Mayor a 60 meses"},
    round_down: {2.9: 2.0, -0.5: -1.0, 1e300: 1e300},
}


def apply_to_values(spark, function, values, data_type="string") -> dict:
    df = spark.createDataFrame([(value,) for value in values], f"cell {data_type}")
    return dict(df.select("cell", function(col("cell"))).collect())


@pytest.mark.parametrize("function", TEXT_CASES)
def test_string_functions(spark, function):
    assert (
        apply_to_values(spark, function, TEXT_CASES[function]) == TEXT_CASES[function]
    )


@pytest.mark.parametrize("function", NUMBER_CASES)
def test_numeric_functions(spark, function):
    assert (
        apply_to_values(spark, function, NUMBER_CASES[function], "double")
        == NUMBER_CASES[function]
    )


def test_clean_text_matches_python_reference_implementation(spark):
    def clean_text_reference(text: str) -> str:
        upper = text.strip(WHITE_SPACE).upper()
        valid_chars = [
            c
            for c in upper
            if unicodedata.category(c)[0] in "LN" or c in WHITE_SPACE + "_"
        ]
        return "" if upper == "NAN" else "".join(valid_chars)

    rng = random.Random(1)
    tokens = [
        *"AÑÉªº7  añß½_.-\t\n²я漢",
        "NAN",
        "nan",
        NBSP,
        "\N{EM SPACE}",
        "\N{COMBINING TILDE}",
        "\N{BABY}",
    ]
    texts = {"".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(5000)}
    assert apply_to_values(spark, clean_text, texts) == {
        text: clean_text_reference(text) for text in texts
    }


def test_completed_months_between_counts_month_end_to_month_end_as_complete(spark):
    expected = {
        date(2021, 1, 30): -1,
        date(2021, 1, 31): 0,
        date(2021, 2, 27): 0,
        date(2021, 2, 28): 1,
        date(2021, 3, 30): 1,
        None: None,
    }
    assert (
        apply_to_values(
            spark,
            lambda end: completed_months_between(lit(date(2021, 1, 31)), end),
            expected,
            "date",
        )
        == expected
    )


def test_file_patterns_are_case_sensitive_and_match_non_wildcards_literally(spark):
    expected = {
        "in/a_1.xlsx": True,
        "in/a_1.XLSX": False,
        "in/ab1.xlsx": False,
        "in/a_12.xlsx": False,
    }
    assert (
        apply_to_values(
            spark, lambda path: matches_pattern(path, "*a_?.xlsx"), expected
        )
        == expected
    )


def test_digest_and_checksum_are_sensitive_to_null_position(spark):
    df = spark.createDataFrame(
        [(1, "x", None), (2, None, "x"), (3, "x", "")], "id int, a string, b string"
    )
    assert df.select(row_digest("a", "b")).distinct().count() == 3
    assert df.groupBy("id").agg(checksum("a", "b")).drop("id").distinct().count() == 3
