from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.functions import documents
from tallyhouse.functions.naming import to_camel_case, is_safe_name
from tallyhouse.functions.numbers import (
    as_integer,
    difference,
    plain_number,
    try_cast_strict,
)
from tallyhouse.functions.times import (
    age_at,
    parse_time,
    utc_date,
    utc_hour,
    to_local_time,
)
from tallyhouse.schemas import LONG, MONEY, TEXT, build_schema
from tallyhouse.sources.tables import create_local_df
from tests.odd_shop import HOUR, BASE_TIME_MS


@pytest.fixture
def check(spark):
    def check_cases(column_fn, cases: dict, input_type=TEXT) -> None:
        df = create_local_df(
            spark, [(value,) for value in cases], build_schema(x=input_type)
        )
        assert dict(df.select("x", column_fn(col("x"))).collect()) == cases

    return check_cases


def test_parse_time_accepts_only_valid_timestamps_and_epoch_millis(check):
    invalid = [
        None,
        "",
        "2024-13-01 00:00:00",
        "2023-02-29 00:00:00",
        "0000-01-01 00:00:00",
    ]
    invalid += [
        "2024-03-10",
        "2024-3-10 00:00:00",
        "2024-03-10T00:00:00",
        "171002880000",
    ]
    invalid += ["2024-03-10 00:00:00.0", "2024-03-10 00:00:00\n", "2024-03-10 24:00:00"]
    valid = {
        "2024-03-10 00:00:00": BASE_TIME_MS,
        str(BASE_TIME_MS + 1): BASE_TIME_MS + 1,
        "1969-12-31 23:59:59": -1000,
    }
    check(parse_time, {**dict.fromkeys(invalid), **valid})


def test_parse_time_uses_given_time_zone(check):
    check(
        lambda text: parse_time(text, "Asia/Shanghai"),
        {"2024-03-10 08:00:00": BASE_TIME_MS},
    )


def test_dates_and_hours_round_down_before_1970(check):
    check(utc_date, {-1: date(1969, 12, 31), 0: date(1970, 1, 1), None: None}, LONG)
    check(utc_hour, {-1: 23, BASE_TIME_MS + 9 * HOUR: 9}, LONG)


def test_to_local_time_handles_daylight_saving(check):
    cases = {
        BASE_TIME_MS + 6 * HOUR: BASE_TIME_MS + HOUR,
        BASE_TIME_MS + 7 * HOUR: BASE_TIME_MS + 3 * HOUR,
    }
    check(lambda ms: to_local_time(ms, "America/New_York"), cases, LONG)


def test_extreme_timestamps_convert_correctly_without_overflow_errors(check):
    cases = {
        ms: ms + 8 * HOUR for ms in (1000 * BASE_TIME_MS, 10**6 * BASE_TIME_MS)
    } | {2**63 - 1: None, None: None}
    check(lambda ms: to_local_time(ms, "Asia/Shanghai"), cases, LONG)
    check(
        lambda ms: difference(ms, lit(5)), {-(2**63): -(2**63), 7: 2, None: None}, LONG
    )
    check(lambda ms: difference(ms, lit(-5)), {2**63 - 1: 2**63 - 1}, LONG)


def test_age_uses_365_day_years_and_truncates_toward_zero(check):
    cases = {
        "2000-01-01": 20,
        "2000-01-01 00:00:01": 19,
        "2020-06-01": 0,
        "2021-06-01": -1,
    }
    cases.update(dict.fromkeys(["2000-02-30", "unknown", None]))
    check(lambda birthday: age_at(birthday, datetime(2019, 12, 27)), cases)


def test_numbers_are_parsed_strictly(check):
    invalid = dict.fromkeys([" 1", "1 ", "1\n", "1.0", "", "n/a", "9" * 19, None])
    check(as_integer, {"-7": -7, "007": 7, str(2**62): 2**62, **invalid})
    amounts = {
        "1.005": Decimal("1.01"),
        "1e2": Decimal(100),
        "1" + "0" * 14: None,
        "NaN": None,
    }
    check(lambda text: try_cast_strict(text, MONEY), amounts)


def test_plain_number_normalizes_arbitrary_precision_numbers(check):
    cases = {"1e2": "100", "100.0": "100", "-2.50": "-2.5", "-0.0e7": "0", "0.00": "0"}
    cases |= {
        "0.0120e+2": "1.2",
        "1.234567890123456789e16": "12345678901234567.89",
        None: None,
    }
    check(
        plain_number,
        cases | {"5E-3": "0.005", "1e50": "1" + "0" * 50, "10e99999": "0.1e100001"},
    )


def test_is_object_requires_exactly_one_json_object(check):
    # The malformed inputs are synthetic.
    malformed = [
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1}}',
        '{"a":1',
        "{'a':1}",
        "[{}]",
        "",
        None,
    ]
    malformed += [
        "{1.5:2}",
        '{"a":01.5}',
        '{"a":1.}',
        '{"a":+1.5}',
        '{"a":1.5.2}',
        '{"a":1.5"b"}',
    ]
    malformed += ['{"a":1},"b":2', '{"a":1}},{"b":2', '{"a":1}}] x']
    check(
        documents.is_object,
        {' {"a":1}\n': True, "{}": True, **dict.fromkeys(malformed, False)},
    )


def test_fields_preserve_precision_and_explicit_nulls(check):
    text = '{"a":12345678901234567.80,"b":null,"c":"1.50 \\"x\\"","d":1.5e3,"e":{"f":[2.0]}}'
    common_fields = {"b": None, "c": '1.50 "x"', "e": '{"f":[2.0]}'}
    check(
        documents.plain_fields,
        {text: {"a": "12345678901234567.8", "d": "1500", **common_fields}},
    )
    check(
        documents.text_fields,
        {text: {"a": "12345678901234567.80", "d": "1.5e3", **common_fields}},
    )
    large_number = "1" * 45 + "0"
    check(
        documents.plain_fields,
        {f'{{"a":{large_number}}}': {"a": large_number}, "[1.5e3]": None},
    )


def test_long_strings_are_parsed_without_truncation(check):
    body = 'a\\"' * 50_000
    cases = {f'{{"n":1.50,"body":"{body}"}}': {"n": "1.50", "body": 'a"' * 50_000}}
    check(documents.text_fields, cases)


def test_equivalent_objects_have_same_canonical_form(check):
    variants = ['{"b":1.50,"a":"x"}', '{"a":"\\u0078","c":null,"b":15e-1}']
    check(documents.canonical_object, dict.fromkeys(variants, '{"a":"x","b":1.5}'))


@pytest.mark.parametrize(
    "name, renamed",
    [("ID", "id"), ("CATEGORY3_ID", "category3Id"), ("ISO_3166_2", "iso31662")],
)
def test_camel_case(name, renamed):
    assert to_camel_case(name) == renamed


def test_safe_names():
    assert is_safe_name("Dim_3")
    assert not any(map(is_safe_name, ["", "a b", "a'", "../a", "é", "a\n"]))
