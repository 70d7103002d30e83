"""Small input tables covering edge cases: ties, duplicates, a skewed symbol, and malformed JSON and CSV.

All data is synthetic, including the token and the deliberately corrupted text.
"""

import csv
import io
import json
import math
from datetime import date, timedelta
from random import Random

from quotemill.ingest.feeds import PROVIDER_KEYS
from quotemill.tables import STORED_TABLES
from tests.rows import make_export_file, quote, response, stored

TOKEN = "made-up-secret"
SKEWED_SYMBOL = "HOTT3"
LISTED_SYMBOLS = [
    SKEWED_SYMBOL,
    "AAAA3",
    "BBBB4",
    "CÇCC3",
    "DDDD3",
    "FLAT3",
    "ABCDEFGH",
    "AB",
    "NONE3",
    *[f"PEER{n}" for n in range(12)],
]
UNLISTED = ["aaaa3", "ÁAAA3", "AAAA3 ", "CCCC3", "ZZZZ3"]

_NAMES = [
    None,
    "",
    "Alfa",
    " alfa ",
    "Beta, S\\A",
    'Gama "G"',
    "Delta\nLtda",
    "Épsilon\r\nS.A.",
    "'quoted",
]
_BAD_TIMES = [
    None,
    None,
    "",
    "N/A",
    "2023-02-30T10:00:00Z",
    " 2023-03-01T10:00:00Z",
    "2023-03-01T10:00:00Z\n",
    "2023-03-01T24:00:00Z",
]
_EQUIVALENT_TIMESTAMPS = [
    "2023-03-02T01:30:00.000Z",
    "2023-03-01T22:30:00-03:00",
    "2023-03-01 22:30:00",
]
_FETCH_ERRORS = [
    "timed out",
    "",
    f"no route to https://feed.example/x?token={TOKEN}&page=1",
]
_BAD_BODIES = [
    None,
    "",
    "  ",
    "null",
    "[]",
    "{}",
    f'<a href="/?token={TOKEN}">502</a>',
    '{"KEY": [',
    '{"KEY": []} trailing',
    '{"KEY": []}{"KEY": []}',
    '{"KEY": []}]',
    "{'KEY': []}",
    '[{"KEY": ["AAAA3"]}]',
    '{"KEY": "[]"}',
    '{"KEY": {"symbol": "AAAA3"}}',
    '{"KEY": null}',
    '{"KEY": [], "error": false}',
    '{"KEY": [], "error": ""}',
    '{"KEY": ["bad \\q escape"]}',
]
_EDGE_CASE_ITEMS = [
    "null",
    "7",
    "[]",
    "{}",
    json.dumps('{"symbol": "AAAA3"}'),
    '{"symbol": "AAAA3", "symbol": "BBBB4"}',
    '{"symbol": "AAAA3", "marketCap": 1, "marketCap": "one"}',
    '{"symbol": "AAAA3", "SYMBOL": "AAAA3"}',
    '{"symbol": "AAAA3", "history": {"a": 1, "a": 2}}',
    '{"\\u0073ymbol": "A\\u00c7AA3", "LOGOURL": "x\\": y"}',
    '{"symbol": 33}',
    '{"symbol": null}',
    '{"symbol": "ABCDEFGHIJK"}',
    '{"symbol": "AAAA3", "currency": true}',
    '{"symbol": "AAAA3", "id": 1}',
    *[
        f'{{"symbol": "AAAA3", "error": {error}}}'
        for error in ("null", "false", "0", "0.0", '""', "[ ]", "{}", '"false"', "[0]")
    ],
    f'{{"symbol": "ZZZZ3", "error": true, "message": "see /?token={TOKEN}"}}',
    *[
        f'{{"symbol": "AAAA3", "marketCap": {value}}}'
        for value in (
            '"+1.5e3"',
            '"1."',
            '" 1"',
            '"NaN"',
            '"1e999"',
            '""',
            "true",
            "[1]",
            "1E2",
        )
    ],
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)
    tables = {
        "stock": [stored(symbol) for symbol in LISTED_SYMBOLS],
        "stock_quotes": _generate_quotes(rng),
        "stock_indicators": _generate_indicators(rng),
        "stock_dividends": _generate_dividends(rng),
        "listing_responses": _generate_listing_responses(rng),
        "quote_responses": _generate_quote_responses(rng),
        "indicator_responses": _generate_attribute_responses(rng),
        "dividend_responses": _generate_dividend_responses(rng),
    }
    tables["export_files"] = _generate_export_files(rng, tables)
    for table_name, rows in tables.items():
        if table_name not in ("stock", "stock_indicators"):
            rows += rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 20
        rng.shuffle(rows)
    return tables


def _generate_quotes(rng: Random) -> list[dict]:
    def generate_quote(symbol: str, time: str | None, price: float | None) -> dict:
        low, high = rng.choices([None, 0.0, 9.5, 12.0, price], k=2)
        names = (
            _NAMES
            if symbol in (SKEWED_SYMBOL, "AAAA3", "aaaa3")
            else [None, f"{symbol} S.A."]
        )
        return quote(
            symbol,
            time,
            price,
            shortName=rng.choice(names[:3]),
            longName=rng.choice(names),
            logourl=rng.choice([None, "logo.svg"]),
            currency=rng.choice(["BRL", "BRL", "brl", None]),
            regularMarketDayLow=low,
            regularMarketDayHigh=high,
            regularMarketDayRange=rng.choice(
                [None, "", f"{low} - {high}", f"{low} - {high} - 1", "9,5 - 12"]
            ),
            regularMarketOpen=rng.choice([None, -1.0, 10.5]),
            regularMarketPreviousClose=rng.choice([None, 10.0]),
            regularMarketChange=rng.choice([None, 0.0, -0.0, -0.5]),
            regularMarketChangePercent=rng.choice(
                [None, 0.0, 5.0, -5.0, 4.99, 7.5, -12.0]
            ),
            regularMarketVolume=rng.choice([None, 0.0, 100.0, 2500.0]),
            marketCap=rng.choice([None, 0.0, 1e6, 1e6, 1e6, 5e7, 5e7, 5e7]),
            priceEarnings=rng.choice([None, -3.0, 8.0, 12.0]),
            updatedAt=rng.choice([None, "2023-03-02T01:30:00.25Z", "soon"]),
        )

    rows = []
    for symbol in [*LISTED_SYMBOLS[:6], *LISTED_SYMBOLS[9:], "aaaa3"]:
        price, day = 10.0, date(2023, 1, 2)
        for step in range(70):
            day += timedelta(
                364
                if (symbol, step) == ("BBBB4", 66)
                else rng.choice([1] * 30 + [5, 6])
            )
            if symbol != "FLAT3":
                price = rng.choice(
                    [
                        price * 2,
                        price / 2,
                        price,
                        *[round(price * rng.uniform(0.9, 1.1), 2)] * 40,
                    ]
                )
            rows.append(generate_quote(symbol, f"{day}T20:00:00Z", price))
    prices = [None, 0.0, -1.0, 0.9, 100.0, *[10.0, 10.5, 11.0] * 5]
    rows += [
        generate_quote(
            SKEWED_SYMBOL, rng.choice(_EQUIVALENT_TIMESTAMPS), rng.choice(prices)
        )
        for _ in range(600)
    ]
    rows += [
        generate_quote(symbol, time, 10.0)
        for symbol in ["AAAA3", "AB", *UNLISTED]
        for time in rng.sample(_BAD_TIMES + _EQUIVALENT_TIMESTAMPS, 6)
    ]
    return rows


def _generate_indicators(rng: Random) -> list[dict]:
    return [
        stored(
            ticker,
            website=rng.choice(
                [
                    None,
                    "",
                    "alfa",
                    f"{ticker}.example",
                    f"{ticker}.example",
                    " Parent.example",
                    "parent.example",
                ]
            ),
            sector=rng.choice(
                [None, "Unknown", "All", "Finance", "Finance", "Finance"]
            ),
            industry=(
                "Banks"
                if ticker.startswith(("PEER", "FLAT"))
                else rng.choice([None, "All", "Mining"])
            ),
            dy=rng.choice([None, 0.0, 0.02, 0.02, 0.05, 0.07]),
            ebitda=rng.choice([None, 0.0, -5.0, 10.0, 20.0]),
            debt=rng.choice([None, 0.0, 10.0, 20.0]),
            recomendation=rng.choice([None, "", "buy", "hold"]),
        )
        for ticker in [
            *[f"{symbol}.SA" for symbol in LISTED_SYMBOLS if len(symbol) < 8],
            "aaaa3.SA",
            "BBBB4.sa",
            "DDDD3",
            "AB",
        ]
    ]


def _generate_dividends(rng: Random) -> list[dict]:
    payment_dates = [
        None,
        "2023-02-30",
        "2023-1-5",
        "2019-05-05",
        "2021-05-05",
        "2022-01-20",
        "2025-01-01",
    ]
    payment_dates += [
        f"2023-0{month}-{day}" for month in (1, 2, 3) for day in ("03", "20")
    ]
    tickers = [f"{SKEWED_SYMBOL}.SA"] * 4 + [
        "AAAA3.SA",
        "BBBB4.SA",
        "CCCC3.SA",
        "AAAA3.sa",
        "DDDD3",
        "AB",
    ]
    amounts = [None, 0.0, 0.1, 0.25, 0.25, 50.0]
    return [
        stored(
            rng.choice(tickers),
            paymentDate=rng.choice(payment_dates),
            amount=rng.choice(amounts),
        )
        for _ in range(150)
    ]


def _generate_responses(
    rng: Random,
    bodies: list[str],
    list_key: str,
    run_ids: list[int],
    **key_values: list[str],
) -> list[dict]:
    """Generate a mix of valid, malformed and failed responses with frequent timestamp ties."""
    malformed_bodies = [body and body.replace("KEY", list_key) for body in _BAD_BODIES]
    outcomes = [(body, None) for body in bodies + malformed_bodies * 2] + [
        (bodies[0], error) for error in _FETCH_ERRORS * 3
    ]
    return [
        response(
            body,
            rng.randrange(40),
            rng.choice(run_ids),
            fetch_error=error,
            **{key: rng.choice(values) for key, values in key_values.items()},
        )
        for body, error in outcomes
    ]


def _generate_listing_responses(rng: Random) -> list[dict]:
    elements = [
        *LISTED_SYMBOLS[:7],
        *UNLISTED,
        "NEWW3",
        "neww3",
        "AAAA3F",
        "aaaa3f",
        "ABCDEFGHIJK",
        "ABCDEFGHIJF",
        "12",
        12,
        None,
        ["AAAA3"],
        {"a": "F"},
    ]
    bodies = [
        json.dumps(
            {"stocks": rng.choices(elements, k=rng.randrange(9)), "error": None},
            indent=1,
        )
        for _ in range(25)
    ]
    return _generate_responses(rng, bodies, "stocks", [1, 2, 3])


def _generate_quote_responses(rng: Random) -> list[dict]:
    def generate_quote_json() -> str:
        timestamps = [
            None,
            "N/A",
            "n/a ",
            *_EQUIVALENT_TIMESTAMPS,
            "2023-03-02t01:30:00.000z",
            "2024-04-01T15:00:00Z",
            "2024-05-01T15:00:00Z",
        ]
        fields = {
            rng.choice(["symbol", "Symbol"]): rng.choice(
                [SKEWED_SYMBOL, SKEWED_SYMBOL, "AAAA3", "NEWW3", *UNLISTED]
            ),
            "regularMarketTime": rng.choice(timestamps),
            "regularMarketPrice": rng.choice([None, 10, "10.0", 11.5]),
            "longName": rng.choice([*_NAMES, "é" * 100, "x" * 101]),
        }
        return json.dumps(fields, ensure_ascii=rng.random() < 0.5)

    result_lists = [
        [generate_quote_json() for _ in range(rng.randrange(4))] for _ in range(90)
    ] + [[generate_quote_json(), edge_case] for edge_case in _EDGE_CASE_ITEMS]
    bodies = [
        f'{{"took": "1 ms", "results" : [{", ".join(items)}]}}\n'
        for items in result_lists
    ]
    return _generate_responses(
        rng,
        bodies,
        "results",
        [1, 2, 3],
        symbol=[
            SKEWED_SYMBOL,
            SKEWED_SYMBOL,
            SKEWED_SYMBOL,
            "AAAA3",
            "BBBB4",
            "NEWW3",
            "aaaa3",
        ],
    )


def _generate_attribute_responses(rng: Random) -> list[dict]:
    payloads = [
        *[{"sector": "Finance", "dividendYield": 0.02, "other": {"sector": 1}}] * 12,
        {"sector": "Mining", "recommendationKey": "buy", "totalDebt": "1e3"},
        {"dividendYield": 0},
        {"website": ""},
        {"Sector": "Finance", "dy": 1},
        dict.fromkeys(PROVIDER_KEYS.values()),
        {"website": "x" * 101},
        {"country": 55},
        {"ebitda": {"raw": 1}},
        *[
            {"fullTimeEmployees": count}
            for count in (12.0, "1e2", 12.5, 3_000_000_000, -(2**31), True)
        ],
    ]
    tickers = [
        f"{symbol}.SA" for symbol in [*LISTED_SYMBOLS[:8], *UNLISTED[:2], "NEWW3"]
    ]
    return _generate_responses(
        rng,
        [json.dumps(payload) for payload in payloads * 4],
        "results",
        [1, 2, 3, 4],
        ticker=tickers,
    )


def _generate_dividend_responses(rng: Random) -> list[dict]:
    payment_dates = [
        None,
        "NaT",
        "2023-02-30T00:00:00-03:00",
        "2023-01-03T22:30:00-03:00",
        "2023-01-20",
        "2024-04-02T00:00:00-03:00",
    ]
    amounts = [None, math.nan, math.inf, 0.1, 0.25, 0.5]

    def sample_or_none(values: list) -> list | None:
        return None if rng.random() < 0.1 else rng.choices(values, k=rng.randrange(6))

    tickers = [
        f"{symbol}.SA"
        for symbol in [SKEWED_SYMBOL, *LISTED_SYMBOLS[:8], *UNLISTED[:2], "NEWW3"]
    ]
    return [
        response(
            None,
            rng.randrange(9),
            rng.choice([2, 3]),
            ticker=rng.choice(tickers),
            dates=sample_or_none(payment_dates),
            amounts=sample_or_none(amounts),
            fetch_error=error,
        )
        for error in [None] * 80 + _FETCH_ERRORS
    ]


def _generate_export_files(rng: Random, tables: dict[str, list[dict]]) -> list[dict]:
    def generate_cell(row: dict, column: str):
        edge_case_values = [
            "",
            " 1",
            "1.",
            "12,50",
            "NaN",
            "99999999999999999999",
            "+7",
            "2023-02-30",
        ]
        value = (
            rng.choice(edge_case_values)
            if rng.random() < 0.01
            else row.get(column, "TRUE" if column == "active" else None)
        )
        return (
            value.replace("\r", "").replace("\n", " ")
            if isinstance(value, str)
            else value
        )

    def generate_csv(columns: list[str], rows: list[dict]) -> str:
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=rng.choice(["\n", "\r\n"]),
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow([rng.choice([column, column.upper()]) for column in columns])
        for row in rows:
            cells = [generate_cell(row, column) for column in columns]
            writer.writerow(
                rng.choice([cells] * 20 + [cells[:-1], [*cells, "surplus"], []])
            )
        return buffer.getvalue()

    files = [make_export_file("elsewhere", "id,when\n1,2023-01-05\n3000000000,\n")]
    for spec in STORED_TABLES:
        columns, rows = spec.columns, tables[spec.name]
        extended_columns = [
            *columns,
            "active",
            "",
            "symbol",
            "a.b`c",
            "file_id",
            "values",
        ]
        for header in (
            columns,
            rng.sample(columns, len(columns)),
            columns[:6],
            extended_columns,
        ):
            files.append(
                make_export_file(
                    spec.name,
                    generate_csv(header, rng.choices(rows[:40], k=15)),
                    rng.randrange(2),
                )
            )
        files += [
            make_export_file(spec.name, content)
            for content in ("", "id,symbol", "symbol,id\nNEWW3,9999999\n,\n")
        ]
    return [
        *files,
        make_export_file(
            "stock_quotes",
            generate_csv(STORED_TABLES[1].columns, tables["stock_quotes"][100:1300]),
        ),
    ]
