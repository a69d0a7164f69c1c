"""Synthetic market datasets for tests: one valid and one full of edge cases."""

import json
import random
from datetime import timedelta

from tests.support import (
    day,
    load,
    make_lot,
    to_epoch_millis,
    price,
    rate,
    make_response,
    make_snapshot,
)


def make_valid_market() -> dict[str, list[dict]]:
    """Build a dataset of two coins over three days that passes all data quality checks."""
    days = ("2024-02-27", "2024-02-28", "2024-02-29")
    return {
        "load_ledger": [load()],
        "coin_market_chart_raw": [
            price(coin, price_date, 10 * n)
            for coin in "ab"
            for n, price_date in enumerate(days, start=1)
        ],
        "coins_markets_raw": [
            make_snapshot(coin, "2024-02-29T02:00", 30) for coin in "ab"
        ],
        "fx_rates_raw": [rate("EUR", days[0], "0.5")],
        "portfolio_holdings": [make_lot(1, "a", 2, days[1], 10)],
        "market_responses": [
            make_response(1, '[{"id":"a","symbol":"a","current_price":40}]')
        ],
        "chart_responses": [
            make_response(
                1, json.dumps({"prices": [[to_epoch_millis("2024-03-01"), 40]]})
            )
        ],
        "fx_responses": [
            make_response(
                1, '[{"date":"2024-03-01","base":"USD","quote":"EUR","rate":0.25}]'
            )
        ],
    }


def awkward_market(seed: int = 7) -> dict[str, list[dict]]:
    """Generate low-cardinality rows to cover combinations of ties, duplicates, nulls, gaps and late-arriving loads."""
    rng = random.Random(seed)
    load_dates = {"1": "02-01", "10": "02-15", "2": "02-25", "3": "03-01"}
    coins = ["a", "b", "c", "flat", "dust", "é", "😀", "￮", "", "a\t"]

    def vary_format(identifier: str) -> str:
        return rng.choice(
            [identifier, identifier, identifier.upper(), f" {identifier}  "]
        )

    def random_load_metadata() -> dict:
        ingested_at = rng.choice(
            ["2024-02-01T02:00", "2024-02-18T23:59:59.999999", "2024-02-29T02:00"]
        )
        return {
            "_ingested_at": ingested_at,
            "_load_id": rng.choice([*load_dates, *load_dates, "failed", "unlisted"]),
        }

    def random_date(lookback_days: int):
        return day("2024-03-02") - timedelta(days=rng.randrange(lookback_days))

    def random_price(coin: str):
        valid_prices = {
            "flat": [1],
            "dust": ["0.0000004", "0.0000005", "0.000002"],
        }.get(coin, [2, 4, 5, 8, "8.0000005"])
        return rng.choice([*valid_prices * 8, None, 0, -1])

    def random_amount():
        return rng.choice([None, 0, 5_000_000, 1_005_000_000, 1_005_000_000])

    history = []
    for coin in rng.choices(coins, k=2500):
        price_date = random_date(110)
        measures = {
            "market_cap_usd": random_amount(),
            "total_volume_usd": random_amount(),
        }
        timestamp_ms = to_epoch_millis(str(price_date)) + rng.choice(
            [0, 0, 1, 3_600_000]
        )
        history.append(
            price(
                vary_format(coin),
                price_date,
                random_price(coin),
                price_ts_ms=timestamp_ms,
                **measures,
                **random_load_metadata(),
            )
        )
    history += [
        row | {"coin_id": "twin"}
        for row in history
        if row["coin_id"].strip().lower() == "b"
    ]
    history += [
        *history[:50],
        price("lonely", "2024-01-05", 3),
        price("ancient", "1969-12-31", 1, price_ts_ms=-1),
    ]

    snapshots = [
        make_snapshot(
            coin and vary_format(coin),
            f"{random_date(25)}T{rng.choice(['00:00', '00:30', '23:59'])}",
            rng.choice([None, 0, 4, "4.2", "4.200001", 8]),
            symbol=rng.choice(["x", " x", "y", None]),
            name=rng.choice(["N", "N", " N ", None]),
            max_supply=rng.choice([None, None, 21]),
            market_cap=random_amount(),
            total_volume=random_amount(),
            high_24h=rng.choice([None, 9, "8.0004"]),
            low_24h=rng.choice([None, 0, 8]),
            market_cap_rank=rng.choice([None, 1, 999, 1000]),
            ath_date=rng.choice(
                [None, "", "2024-02-30T00:00:00Z", "2024-01-01T00:00:00+07:00"]
            ),
            _load_id=random_load_metadata()["_load_id"],
        )
        for coin in rng.choices([*coins[1:], "unpriced", None], k=1200)
    ]

    rates = [
        rate(
            vary_format(rng.choice(["EUR", "IDR", "USD", "XXX"])),
            rng.choice([*[random_date(100)] * 9, "2024-02-30", "2024-1-5"]),
            rng.choice([None, 0, "0.5", "0.123456785", 15_000, 1_000_000]),
            base=rng.choice(["USD", " usd", "USD", "EUR"]),
            **random_load_metadata(),
        )
        for _ in range(250)
    ]

    holdings = [
        make_lot(
            rng.choice([None, *range(40)]),
            rng.choice(
                [
                    None,
                    "nothing",
                    "lonely",
                    "unpriced",
                    *["a"] * 6,
                    *map(vary_format, coins),
                ]
            ),
            rng.choice([None, 1, 3, -2, "0.000000005", "1e12"]),
            rng.choice([None, *[random_date(120)] * 9]),
            rng.choice([None, 0, 10, "12.3456785"]),
        )
        for _ in range(70)
    ]

    # Synthetic response bodies and numeric values that mimic real-world malformed data.
    numeric_literals = [
        "1",
        "2.50",
        "1e-7",
        '"3.25"',
        '"1,000"',
        '"NaN"',
        "null",
        "true",
        "1e30",
        "0.1234567890123456785",
    ]
    invalid_bodies = [
        None,
        "",
        "<html>",
        '"later"',
        "[1]",
        '[{"id":"a"',
        '{"error":{"error_code":10012}}',
        "[]",
        "{}",
    ]

    def generate_responses(make_body) -> list[dict]:
        return [
            make_response(
                response_id,
                rng.choice(invalid_bodies) if rng.random() < 0.3 else make_body(),
                load_id=rng.choice(["20", "21", "failed", "unlisted", "1"]),
                run_ts=rng.choice(["2024-03-02T02:00", "2024-03-04T02:00"]),
                http_status=rng.choice([200, 200, 200, 200, 429, 500]),
                coin_id=vary_format(rng.choice("ab")),
            )
            for response_id in range(40)
        ]

    def make_json_array(make_item) -> str:
        return f"[{','.join(make_item() for _ in range(rng.randrange(7)))}]"

    def make_chart_point() -> str:
        epoch_ms = to_epoch_millis(str(random_date(4)))
        return rng.choice(
            [
                *[f"[{epoch_ms},{rng.choice(numeric_literals)}]"] * 6,
                f"[{epoch_ms}]",
                "[]",
                "null",
                "[null,1]",
                f'["{epoch_ms}",1]',
            ]
        )

    def make_market_record() -> str:
        coin = rng.choice("ab")
        usd = rng.choice(numeric_literals)
        rank = rng.choice(numeric_literals)
        return f'{{"id":"{coin}","current_price":{usd},"market_cap_rank":{rank}}}'

    def make_fx_record() -> str:
        return f'{{"date":"{random_date(4)}","base":"USD","quote":"{vary_format("eur")}","rate":{rng.choice(numeric_literals)}}}'

    csv_lines = [
        "1,a,1,2024-02-01,5",
        "2, B ,2e0,,1",
        "5,b,3,2024-01-01,0",
        None,
        "",
        '3,"a",1,,"1,000"',
        "4,a,1",
    ]
    return {
        "load_ledger": [
            *(
                load(load_id, at=f"2024-{month_day}T12:00")
                for load_id, month_day in load_dates.items()
            ),
            load("failed", status=2),
        ],
        "coin_market_chart_raw": history,
        "coins_markets_raw": snapshots,
        "fx_rates_raw": rates,
        "portfolio_holdings": [
            *holdings,
            *holdings[:5],
            *[make_lot(99, "a", 1, "2024-02-20", 4)] * 40,
        ],
        "market_responses": generate_responses(
            lambda: make_json_array(make_market_record)
        ),
        "chart_responses": generate_responses(
            lambda: f'{{"prices":{make_json_array(make_chart_point)},"total_volumes":{make_json_array(make_chart_point)}}}'
        ),
        "fx_responses": generate_responses(lambda: make_json_array(make_fx_record)),
        "holdings_csv_lines": [
            {"line_no": line_no, "line_text": text}
            for line_no, text in enumerate(csv_lines)
        ],
        "tracked_lists": [
            {"list_id": list_id, "kind": kind, "entries": entries}
            for list_id, (kind, entries) in enumerate(
                [
                    ("coins", "B, b,,É,new"),
                    ("coins", None),
                    ("currencies", "eur, USD,JPY,"),
                    ("metals", "gold"),
                ]
            )
        ],
    }
