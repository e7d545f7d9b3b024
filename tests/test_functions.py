"""Test SQL expressions against explicit cases and exact Python arithmetic. Malformed values are synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest

from plumbline import RunParams
from plumbline.functions import dates, labels, numeric, parsing
from plumbline.operators.frames import create_literal_df


def evaluate(spark, expr, schema, rows):
    return [
        row[0]
        for row in create_literal_df(spark, rows, schema).selectExpr(expr).collect()
    ]


PARSER_CASES = {
    "text": (
        parsing.parse_text,
        {" a  b ": "a  b", "\ta\n": "\ta\n", "  ": None, "": None},
    ),
    "date": (
        parsing.parse_date,
        {
            **dict.fromkeys(
                ["2026-09-03", " 2026-9-3 ", "09/03/2026", "9/3/2026"], date(2026, 9, 3)
            ),
            "2024-02-29": date(2024, 2, 29),
            "1500-01-01": date(1500, 1, 1),
            **dict.fromkeys(
                [
                    "2026-02-30",
                    "13/1/2026",
                    "26-9-3",
                    "2026-09",
                    "20260903",
                    "0000-01-01",
                ]
            ),
            **dict.fromkeys(
                [
                    "2026-09-03 00:00",
                    "2026-09-03T",
                    "2026-09-03\n",
                    "\t2026-09-03",
                    "２０２６-09-03",
                ]
            ),
        },
    ),
    "money": (
        parsing.parse_money,
        {
            **dict.fromkeys(
                ["1234.5", " $1,234.50 ", "$ 1234.495", "+12.345e2"], Decimal("1234.50")
            ),
            **dict.fromkeys(["-$12.345", "$-12.35"], Decimal("-12.35")),
            **dict.fromkeys(
                ["-0.004", "0e50", "1e-999999999", "0e99999999999"], Decimal(0)
            ),
            "9999999999999999.99": Decimal("9999999999999999.99"),
            **dict.fromkeys(
                [
                    "9999999999999999.995",
                    "1e999999999",
                    "(5)",
                    "12a",
                    "1.2.3",
                    "NaN",
                    "$",
                    "７",
                    "7\t",
                ]
            ),
        },
    ),
    "int": (
        parsing.parse_int,
        {
            "3.5": 4,
            "-3.5": -4,
            "1e3": 1000,
            " 007 ": 7,
            "2147483647": 2147483647,
            "2147483648": None,
            "3A": None,
        },
    ),
    "code": (
        parsing.parse_cost_code,
        {
            **dict.fromkeys(
                ["03-300", " 03300 ", "03.300", "CC 0-3-3-0-0", "03-300\n"], "03-300"
            ),
            **dict.fromkeys(["0330", "033000", "２１-１１５", ""]),
        },
    ),
    "vendor": (
        parsing.vendor_match_key,
        {
            "A&B, Inc.": "a and b",
            "a and b COMPANY ": "a and b",
            "X Co Inc": "x co",
            "Co": "co",
            "Café": "caf",
            "建": "",
        },
    ),
    "sentence": (
        parsing.sentence_case,
        {" ON HOLD ": "On hold", "éTÉ": "Été", " ": None},
    ),
    "yes": (parsing.parse_yes, {" Y ": True, "y": False, "": None}),
    "one": (parsing.parse_one, {"1.4": True, "2": False, "yes": None}),
    "label": (
        parsing.label_parser({"neg": "Negotiation"}),
        {" NEG.": "Negotiation", "in negotiation": None},
    ),
}


@pytest.mark.parametrize("rule", PARSER_CASES)
def test_parsing(spark, rule):
    parse, cases = PARSER_CASES[rule]
    cases = {**cases, None: None}
    assert (
        dict(
            zip(
                cases,
                evaluate(spark, parse("raw"), "raw string", zip(cases)),
                strict=True,
            )
        )
        == cases
    )


def test_parsers_are_callable_from_sql(spark):
    parsing.register_sql_functions(spark)
    query = "SELECT parse_date('1/2/2026'), parse_money('$1,000'), parse_cost_code('03300'), vendor_match_key('A Co')"
    assert tuple(spark.sql(query).first()) == (date(2026, 1, 2), 1000, "03-300", "a")


def _money_pairs():
    rng = random.Random(1)
    cents = [
        (rng.randint(-bound, bound), rng.randint(-bound, bound))
        for bound in (40, 10**6, 10**17)
        for _ in range(300)
    ]
    just_below_midpoint = [(5 * 10**11 - 1, 10 ** (12 + places)) for places in range(5)]
    cents += [*just_below_midpoint, (1, 0), (10**18, 1)]
    return [
        (Decimal(numerator) / 100, Decimal(denominator) / 100)
        for numerator, denominator in cents
    ]


@pytest.mark.parametrize("places", [0, 1, 2, 4])
def test_rounded_ratio_is_exact(spark, places):
    def compute_expected(numerator, denominator):
        scaled = Fraction(numerator) / Fraction(denominator) * 10**places
        return Fraction(
            math.floor(abs(scaled) + Fraction(1, 2)) * (1 if scaled > 0 else -1),
            10**places,
        )

    pairs = _money_pairs()
    actual = evaluate(
        spark,
        numeric.rounded_ratio("a", "b", places),
        "a decimal(38,2), b decimal(38,2)",
        pairs,
    )
    assert actual == [
        compute_expected(numerator, denominator) if denominator else None
        for numerator, denominator in pairs
    ]


def test_ratio_threshold_comparison_is_exact(spark):
    boundary_cases = [
        ("5.00", "100.00"),
        ("0.05", "0.99"),
        ("-5.01", "-100.00"),
        ("50000000000000.01", "1000000000000000.00"),
    ]
    pairs = [
        *_money_pairs(),
        *(
            (Decimal(numerator), Decimal(denominator))
            for numerator, denominator in boundary_cases
        ),
    ]
    expr = numeric.compare_ratio("a", "b", ">", Decimal("0.05"))
    expected = [
        (
            Fraction(numerator) / Fraction(denominator) > Fraction(1, 20)
            if denominator
            else None
        )
        for numerator, denominator in pairs
    ]
    assert evaluate(spark, expr, "a decimal(38,2), b decimal(38,2)", pairs) == expected


def test_money_labels(spark):
    cases = {
        "1240000": "$1.2M",
        "1250000": "$1.3M",
        "1249999.99": "$1.2M",
        "1000000": "$1.0M",
        "999800": "$1000K",
        "2500": "$3K",
        "2499.99": "$2K",
        "-1000": "-$1K",
        "999.50": "$1000",
        "-0.40": "-$0",
        "0": "$0",
    }
    actual = evaluate(
        spark, labels.format_money("a"), "a decimal(38,2)", zip(map(Decimal, cases))
    )
    assert actual == list(cases.values())


def test_quoted_strings_round_trip(spark):
    texts = ["it's", "back\\slash", "\\'", "100%", "line\nbreak"]
    assert list(spark.range(1).selectExpr(*map(labels.quoted, texts)).first()) == texts


def test_date_expressions(spark):
    days = [date(2024, 2, 20) + timedelta(offset) for offset in range(45)]
    start = dates.date_literal(date(2024, 1, 31))
    expr = f"struct({dates.date_key('d')}, {dates.week_ending('d')}, {dates.month_ends_passed(start, 'd')})"
    month_ends = [date(2024, 1, 31), date(2024, 2, 29), date(2024, 3, 31)]
    assert [tuple(row) for row in evaluate(spark, expr, "d date", zip(days))] == [
        (
            int(f"{day:%Y%m%d}"),
            day + timedelta((5 - day.weekday()) % 7),
            sum(end <= day for end in month_ends),
        )
        for day in days
    ]


def test_aging_buckets(spark):
    cases = {
        -1: "1 Current",
        0: "1 Current",
        1: "2 1-30",
        30: "2 1-30",
        60: "3 31-60",
        90: "4 61-90",
        91: "5 90+",
    }
    cases[None] = "5 90+"
    assert evaluate(spark, dates.aging_bucket("d"), "d bigint", zip(cases)) == list(
        cases.values()
    )


def test_params_round_trip_and_quarter_ends():
    params = RunParams(
        date(2026, 2, 14), billing_threshold=Decimal("0.035"), cluster_days=30
    )
    assert RunParams.from_text(params.to_text()) == params
    quarter_ends = [params.at_quarter_end(offset).as_of for offset in (-1, 0, 3)]
    assert quarter_ends == [date(2025, 12, 31), date(2026, 3, 31), date(2026, 12, 31)]
