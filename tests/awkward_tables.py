"""A small but complete set of input tables covering edge cases.

All symbols, prices, vendor messages and malformed lines are synthetic test data.
"""

from __future__ import annotations

import math
import random
from datetime import UTC, date, datetime, timedelta

from marketframe.sources.quote_files import STORED_FIELDS, VENDOR_FIELDS
from tests.building import make_vendor_line

SYMBOLS = [
    "AAA",
    "BBB",
    "aaa",
    "AAA ",
    "_HID",
    ".DOT",
    "A/B",
    "A+B",
    "50%",
    "x:y",
    "ÄÖ株",
    "FLAT",
    "TWIN",
]
BAD_PRICES = [None, math.nan, math.inf, -math.inf, 0.0, -3.0]
EDGE_CASE_NUMBERS = [
    "N/A",
    "NaN",
    "Infinity",
    "inf",
    "",
    "-",
    ".",
    "1.2.3",
    "1e",
    "1d",
    "0x1p3",
    "１２",
    "1e999",
    "\t7",
    "1 2",
]
EDGE_CASE_NUMBERS += ["0", "-0", "-4", "+5.", ".5", " 6 ", "1.5E+1"]
EDGE_CASE_DATES = [
    "2023-02-30",
    "02/03/2023",
    "2023-2-3",
    " 2023-02-03",
    "2023-02-03 00:00:00",
    "２０２３-02-03",
    "0000-01-01",
]
EDGE_CASE_LINES = [
    "",
    ",,,",
    '{"Note": "try again"}',
    "<html>" + "é" * 5000,
    "timestamp",
    ",".join(VENDOR_FIELDS),
]
BASE_TIMESTAMP = datetime(2024, 3, 22, tzinfo=UTC)

DATES = [date(2019, 12, 31), date(2020, 1, 2), date(2020, 2, 29), date(2022, 2, 28)]
DATES += [
    day
    for offset in range(640)
    if (day := date(2022, 7, 18) + timedelta(offset)).weekday() < 5 or offset % 97 == 0
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    fetch_log, feed_lines = _make_feed(rng)
    return {
        "daily_bars": _make_daily_bars(rng),
        "bar_updates": _make_bar_updates(rng),
        "fetch_log": fetch_log,
        "feed_lines": feed_lines,
        "stored_lines": _make_stored_lines(rng),
        "listings": [
            dict(
                symbol=symbol,
                sector=["Tech", "tech", None][index % 3],
                industry=["one", "one", "two", "one", None][index % 5],
            )
            for index, symbol in enumerate(
                ["AAA", "TWIN", "NEVER", "FLAT", *SYMBOLS[4:-2], "BBB"]
            )
        ],
        "portfolios": _make_portfolios(rng),
        "scenarios": [
            dict(scenario_id=name, daily_limit=limit, trading_window=window)
            for name, limit, window in [
                ("all", 35.0, 2**31 - 1),
                ("a/b c+%41", 10.0, 64),
                ("", 5.0, 65),
                ("short", -20.0, 9),
                ("idle", 0.0, 3),
                ("two", 7.0, 2),
                ("one", 7.0, 1),
                ("none", 7.0, 0),
                ("reversed", 7.0, -(2**31)),
            ]
        ],
    }


def _make_daily_bars(rng: random.Random) -> list[dict]:
    rows = []
    last_prices = dict.fromkeys(SYMBOLS, 50.0)
    for day in DATES:
        market_return = -0.15 if rng.random() < 0.01 else rng.gauss(0.002, 0.015)
        for rank, symbol in enumerate(SYMBOLS[:-1]):
            open_price = last_prices[symbol]
            close = (
                open_price
                if symbol == "FLAT"
                else round(
                    open_price * (1 + market_return + rng.gauss(0, 0.004 * rank)), 1
                )
            )
            last_prices[symbol] = max(close, 5.0)
            bar = dict(
                symbol=symbol,
                trade_date=day,
                open_price=open_price,
                high_price=max(open_price, close),
                low_price=min(open_price, close),
                close_price=close,
                adj_close=close,
                volume=rng.choice([100, None]),
                dividend_amount=rng.choices([0.0, 0.4], [60, 1])[0],
                split_coefficient=rng.choices([1.0, 2.0], [300, 1])[0],
            )
            num_copies = rng.choices([0, 1, 2, 3], [5, 90, 4, 1])[0]
            rows += [_corrupt_bar(bar, rng) for _ in range(num_copies)]
            if symbol == "AAA":
                rows.append(bar | {"symbol": "TWIN"})
    rows += [rows[3000] | {"adj_close": 50.0 + index} for index in range(40)]
    rows.append(rows[0] | {"symbol": "ONCE", "trade_date": date(2021, 6, 6)})
    rng.shuffle(rows)
    return [row | {"bar_id": index - 100} for index, row in enumerate(rows)]


def _corrupt_bar(bar: dict, rng: random.Random) -> dict:
    if rng.random() > 0.12:
        return bar
    column = rng.choice(
        [name for name, value in bar.items() if isinstance(value, float)]
    )
    return bar | {column: rng.choice([*BAD_PRICES, bar[column] * 1.25])}


def _make_bar_updates(rng: random.Random) -> list[dict]:
    days = [
        *DATES[-8:],
        DATES[100],
        DATES[101],
        DATES[300],
        date(2021, 1, 4),
        date(2024, 6, 3),
    ]
    changes = [
        (
            rng.choice(SYMBOLS),
            rng.choice(days),
            *rng.choices(_make_price_pairs(rng), [8, 2, 1, 1])[0],
        )
        for _ in range(500)
    ]
    for tombstone_date in (DATES[0], DATES[200], DATES[201], DATES[-3]):
        changes += [(symbol, tombstone_date, None, None) for symbol in SYMBOLS]
    rows = []
    for update_id, (symbol, day, open_price, close) in enumerate(changes):
        sent_at = BASE_TIMESTAMP + timedelta(minutes=5 * update_id)
        delay = timedelta(seconds=rng.choice([-5, 1, 600, 600.000001, 90_000]))
        bar = dict(
            symbol=symbol,
            trade_date=day,
            open_price=open_price,
            adj_close=close,
            volume=rng.choice([5, None]),
        )
        rows += [
            bar
            | dict(update_id=update_id, sent_at=sent_at, received_at=sent_at + delay)
        ] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return rows


def _make_price_pairs(rng: random.Random) -> list[tuple]:
    valid_pair = (50.0, rng.choice([49.0, 50.0, round(rng.uniform(46, 54), 2)]))
    return [
        valid_pair,
        (None, None),
        (rng.choice(BAD_PRICES), 50.0),
        (50.0, rng.choice(BAD_PRICES)),
    ]


def _make_line(day: date, rng: random.Random, suffix: str = "") -> str:
    open_price = rng.choice(["10.1", "10.10", "10.3"])
    close = rng.choice(["10.2", "10.2", "9.9"])
    valid_line = make_vendor_line(day, open_price, close) + suffix
    corrupted_lines = [
        make_vendor_line(day, rng.choice(EDGE_CASE_NUMBERS), close) + suffix,
        make_vendor_line(day, open_price, rng.choice(EDGE_CASE_NUMBERS)) + suffix,
        make_vendor_line(rng.choice(EDGE_CASE_DATES), open_price, close) + suffix,
        valid_line.replace("1000", '"1,000"'),
        valid_line[: rng.randrange(len(valid_line))],
        valid_line + rng.choice([",", ",,,", ",7"]),
        rng.choice(EDGE_CASE_LINES),
    ]
    return rng.choice(corrupted_lines) if rng.random() < 0.3 else valid_line


def _make_feed(rng: random.Random) -> tuple[list[dict], list[dict]]:
    days = [date(2024, 5, 17), date(2024, 4, 15), *DATES[:25], DATES[5]]
    requests, rows = [], []
    for fetch_id, symbol in enumerate([*rng.choices(SYMBOLS, k=60), "AAA", "BBB"]):
        lines = [",".join(VENDOR_FIELDS), *(_make_line(day, rng) for day in days), None]
        lines = {0: [], 1: EDGE_CASE_LINES, 2: [None], 3: lines[:9]}.get(
            fetch_id % 12, lines
        )
        requested_at = BASE_TIMESTAMP + timedelta(minutes=fetch_id)
        size = sum(len(line.encode()) + 1 for line in lines if line is not None)
        if fetch_id != 5:
            failure = dict(kind="io", detail=None) if fetch_id % 9 == 0 else None
            content_length = rng.choice([size, size, size + 3, size - 3, None])
            requests.append(
                dict(
                    fetch_id=fetch_id,
                    symbol=symbol,
                    requested_at=requested_at,
                    content_length=content_length,
                    failure=failure,
                )
            )
        delays = rng.sample([-1, 0, 300, 300.000001, 100_000], 2)
        for line_no, line in enumerate(lines):
            received_at = requested_at + timedelta(seconds=rng.choice(delays))
            row = dict(
                fetch_id=fetch_id,
                line_no=line_no,
                symbol=symbol,
                received_at=received_at,
                line=line,
            )
            rows += [row] * rng.choice([1, 1, 1, 3])
    rng.shuffle(rows)
    return requests, rows


def _make_stored_lines(rng: random.Random) -> list[dict]:
    header = ",".join(STORED_FIELDS)
    symbol_by_file = {f"{symbol}.csv": symbol for symbol in SYMBOLS[:-2]}
    symbol_by_file |= {
        "AAA (1).csv": "AAA",
        "AAA.csv.bak": "AAA",
        "LOUD.CSV": "LOUD",
        "nameless.csv": "",
    }
    files = {
        name: [
            header,
            *(
                _make_line(day, rng, f",{symbol},0.1")
                for day in rng.choices(DATES[:90], k=70)
            ),
        ]
        for name, symbol in symbol_by_file.items()
    }
    files |= {"BARE.csv": [header], "notes.csv": ["see the other files"]}
    return [
        dict(file_name=name, line_no=line_no, line=line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines)
    ]


def _make_portfolios(rng: random.Random) -> list[dict]:
    full_range = (date(1900, 1, 1), date(9999, 12, 31))
    cases = [
        (SYMBOLS, 1000.0, full_range),
        (["AAA", None, "AAA", "UNKNOWN", "aaa", None], 50.0, full_range),
        (["FLAT"], 10.0, full_range),
        (["AAA", "TWIN"], 10.0, full_range),
        (["ONCE"], 10.0, full_range),
        *((symbols, 10.0, full_range) for symbols in (None, [], [None], ["UNKNOWN"])),
        *((["AAA", "BBB"], fund, full_range) for fund in BAD_PRICES),
        *(
            (["AAA", "BBB"], 10.0, (DATES[50], DATES[50 + length]))
            for length in (-9, 0, 1, 2, 3, 22)
        ),
        *(
            (rng.sample(SYMBOLS, 3), 99.0, sorted(rng.sample(DATES, 2)))
            for _ in range(12)
        ),
    ]
    return [
        dict(
            portfolio_id=index,
            symbols=symbols,
            fund=fund,
            start_date=start,
            end_date=end,
        )
        for index, (symbols, fund, (start, end)) in enumerate(cases)
    ]
