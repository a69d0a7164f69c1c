"""Test column functions against hand-calculated values and Python's decimal and json modules."""

import json
import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from mintmark.execution import create_literal_dataframe
from mintmark.functions import dates, money
from mintmark.functions.json_bodies import extract_nested_integers, parse_body
from mintmark.functions.keys import coin_slug, date_key, surrogate_key
from tests.support import day, instant


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function on each case in order, casting all arguments to one SQL type."""

    def evaluate(function, dtype: str, cases) -> list:
        cases = [case if isinstance(case, tuple) else (case,) for case in cases]
        columns = [f"c{n}" for n in range(len(cases[0]))]
        string_rows = [
            tuple(None if value is None else str(value) for value in case)
            for case in cases
        ]
        typed_df = create_literal_dataframe(
            spark, string_rows, ", ".join(f"{name} string" for name in columns)
        ).selectExpr(*(f"CAST({name} AS {dtype}) AS {name}" for name in columns))
        return typed_df.select(function(*columns)).toArrow().column(0).to_pylist()

    return evaluate


def to_decimals(values) -> list:
    return [None if value is None else Decimal(value) for value in values]


@pytest.mark.parametrize(
    ("product", "left", "right"),
    [(money.position_value, (12, 8), (12, 6)), (money.to_local, (18, 6), (6, 8))],
)
def test_decimal_products_are_exact_across_operand_range(apply, product, left, right):
    rng = random.Random(1)

    def generate_operand(integer_digits: int) -> str:
        sign = rng.choice("+-")
        integer_part = rng.randrange(10 ** rng.randint(0, integer_digits + 1))
        return f"{sign}{integer_part}.{rng.randrange(10**18):018}"

    def try_cast_decimal(text: str, integer_digits: int, scale: int) -> Decimal | None:
        value = Decimal(text).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
        return value if abs(value) < 10**integer_digits else None

    max_operands = tuple(
        f"{'9' * integer_digits}.{'9' * scale}"
        for integer_digits, scale in (left, right)
    )
    cases = [
        max_operands,
        *((generate_operand(left[0]), generate_operand(right[0])) for _ in range(300)),
    ]
    with localcontext(prec=60):
        operands = [
            (try_cast_decimal(a, *left), try_cast_decimal(b, *right)) for a, b in cases
        ]
        expected = [None if a is None or b is None else a * b for a, b in operands]
    assert None in expected
    assert apply(product, money.STORAGE_DECIMAL, cases) == expected


def test_percentage_change(apply):
    cases = {
        ("110", "100"): "10",
        ("513", "512"): "0.195313",
        ("511", "512"): "-0.195313",
        ("0.0000014", "0.0000005"): "0",
        ("1", "0.0000004"): None,
        ("0.0000004", "1"): "-100",
        ("100000", "0.000001"): None,
        (None, "1"): None,
    }
    assert apply(money.pct_change, money.STORAGE_DECIMAL, cases) == to_decimals(
        cases.values()
    )


def test_display_rounding_uses_exact_value(apply):
    amounts = [
        "1005000000",
        "1004999999.999999999999999999",
        "-1005000000",
        "99999999999999999999",
    ]
    assert apply(money.in_billions, money.STORAGE_DECIMAL, amounts) == to_decimals(
        ["1.01", "1.00", "-1.01", "100000000000"]
    )
    pct_cases = {("1005", "100000"): "1.01", ("1", "3"): "33.33", ("1", "0"): None}
    *typical_pcts, extreme_pct = apply(
        money.percent_of, money.STORAGE_DECIMAL, [*pct_cases, ("1000", "1e-18")]
    )
    assert typical_pcts == to_decimals(pct_cases.values())
    assert float(extreme_pct) == pytest.approx(1e23, rel=1e-15)


def test_parse_decimal_preserves_precision_and_returns_null_for_invalid_input(apply):
    cases = {
        "78727": "78727",
        "-1.23e-7": "-0.000000123",
        "+.5": "0.5",
        "0.1234567890123456785": "0.123456789012345679",
        "-0.0000000000000000005": "-1e-18",
        "99999999999999999999.999999999999999999": "99999999999999999999.999999999999999999",
        "0." + "0" * 60 + "1e61": "1",
        "0e99": "0",
        "1e-999999999": "0",
        **dict.fromkeys(
            [
                "1e20",
                "1e999999999",
                "1,204.5",
                "NaN",
                "Infinity",
                "",
                "1d",
                " 1",
                "1\n",
                "١",
                None,
            ]
        ),
    }
    assert apply(money.parse_decimal, "string", cases) == to_decimals(cases.values())


def test_parse_day_accepts_only_valid_iso_dates(apply):
    cases = {
        "2024-02-29": day("2024-02-29"),
        **dict.fromkeys(["2023-02-29", "2024-2-9", "2024", "2024-02-29 x", ""]),
    }
    assert apply(dates.parse_day, "string", cases) == list(cases.values())


def test_timestamps_without_offset_default_to_utc(apply):
    cases = {
        "2024-01-22T10:01:58.250Z": instant("2024-01-22T10:01:58.250"),
        "2024-01-22T03:01:58+07:00": instant("2024-01-21T20:01:58"),
        "2024-01-22T10:01-0130": instant("2024-01-22T11:31"),
        "2024-01-22T10:01:58": instant("2024-01-22T10:01:58"),
        **dict.fromkeys(
            [
                "2023-13-45T00:00:00Z",
                "2024-01-22T10:01:61Z",
                "10:30",
                "2024",
                "now",
                "",
                None,
            ]
        ),
    }
    assert apply(dates.parse_instant, "string", cases) == list(cases.values())


def test_epoch_millis_round_down_and_return_null_on_overflow(apply):
    epoch_millis = [86_399_999, 86_400_000, -1, 2**63 - 1]
    expected_days = [*map(day, ["1970-01-01", "1970-01-02", "1969-12-31"]), None]
    assert apply(dates.day_of_millis, "bigint", epoch_millis) == expected_days
    expected_hours = [
        *map(instant, ["1970-01-01T23:00", "1970-01-02", "1969-12-31T23:00"]),
        None,
    ]
    assert apply(dates.hour_of_millis, "bigint", epoch_millis) == expected_hours


def test_key_functions(apply):
    assert apply(coin_slug, "string", ["  FulΩ ", "\ta"]) == ["fulω", "\ta"]
    assert apply(surrogate_key, "string", ["a"]) == ["0cc175b9c0f1b6a831c399e269772661"]
    assert apply(date_key, "date", ["2024-02-09"]) == [20240209]


def test_parse_body_preserves_numeric_precision_and_escaped_text(apply):
    body = r'{"a": 1.23456789012345678901234e-3, "b": "say \"1.5\", \\", "c": 12345678901234567890123}'
    (parsed,) = apply(
        lambda column: parse_body(column, "struct<a:string,b:string,c:string>"),
        "string",
        [body],
    )
    assert parsed == {
        "a": "1.23456789012345678901234e-3",
        "b": 'say "1.5", \\',
        "c": "12345678901234567890123",
    }


def test_parse_body_does_not_truncate_large_payload(apply):
    body = json.dumps({"name": 'x"' * 200_000, "points": [*range(200_000), 0.5]})
    (parsed,) = apply(
        lambda column: parse_body(column, "struct<name:string,points:array<string>>"),
        "string",
        [body],
    )
    assert (len(parsed["name"]), len(parsed["points"]), parsed["points"][-1]) == (
        400_000,
        200_001,
        "0.5",
    )


def test_parse_body_accepts_valid_and_rejects_malformed_json(apply):
    # Fuzz the parser with random corruptions of a synthetic body.
    valid_body = '[{"a": -1.5e3, "n": 7, "b": "x\\ny"}, {"n": "7", "r": {"k": [0.25, true]}, "a": "z"}]'
    rng = random.Random(3)
    bodies = [valid_body[:length] for length in range(len(valid_body))]
    bodies += [valid_body + suffix for suffix in (" ", "]", "x", ",[]", "]}")]
    bodies += [
        valid_body + '],"x":[1',
        valid_body + ',"x":1',
        valid_body + ',"seal":1}',
    ]
    for _ in range(4000):
        index = rng.randrange(len(valid_body))
        bodies.append(
            valid_body[:index]
            + rng.choice([*"[]{}\",:.0e-+\\\t'x ", "", "NaN"])
            + valid_body[index + rng.randrange(3) :]
        )

    def is_array_of_objects(body: str) -> bool:
        try:
            value = json.loads(body, parse_constant=int)
        except ValueError:
            return False
        return isinstance(value, list) and all(isinstance(item, dict) for item in value)

    parsed = apply(
        lambda column: parse_body(column, "array<struct<a:string,n:int,b:string>>"),
        "string",
        bodies,
    )
    assert [
        body
        for body, value in zip(bodies, parsed)
        if (value is not None) != is_array_of_objects(body)
    ] == []


def test_extract_nested_integers_matches_field_at_any_depth(apply):
    # Synthetic error response bodies.
    cases = {
        '{"a": [{"code": 7}, {"b": {"code" : -2}}], "code": 7}': [-2, 7],
        '{"code": {"code": 1}, "c\\u006fde": 2}': [1, 2],
        '[{"code": "5"}, {"code": 5.0}, {"code": 1e2}, {"code": [5]}, {"code": 9223372036854775808}]': [],
        '{"barcode": 1, "Code": 2, "text": "{\\"code\\":3}"}': [],
        '"{\\"code\\":3}"': [],
        '{"code": 4': [],
        None: [],
    }
    assert apply(
        lambda column: extract_nested_integers(column, "code"), "string", cases
    ) == list(cases.values())
