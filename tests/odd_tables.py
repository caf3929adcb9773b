"""Generate small input tables of edge-case rows. All data, including the malformed text, is synthetic."""

import json
import random
from datetime import date, timedelta
from pathlib import Path

from hearthmart.sources import tables
from tests.support import (
    HEADER,
    START,
    make_listing,
    make_listing_message,
    message,
    observation,
    make_observation_message,
    write_table,
)

TYPED_LISTINGS = tables.Table(
    "bronze_listings_typed",
    dict.fromkeys(("run_id", "city", "state"), "string")
    | dict.fromkeys(("zip_code", "price", "bed", "bath", "house_size"), "double"),
)
INPUT_TABLES = (
    tables.BRONZE_LISTINGS,
    TYPED_LISTINGS,
    tables.BRONZE_INDICATORS,
    tables.TOPIC_MESSAGES,
    tables.LISTING_CSV_LINES,
    tables.SERIES_RESPONSES,
    tables.LISTING_NOTICES,
)

RUNS = [f"202503{day:02d}_020000" for day in range(1, 8)]

_STATES = ["Arvia", "Arvia", "Belmor", "arvia", " Arvia", "", "Ünland", None]
_CITIES = [
    "Oak Hill",
    "oak  hill ",
    "Cañada",
    "Cañada",
    "Port",
    "",
    "\U0001f3e0 Town",
    "ｚ Town",
    "L" * 400,
    None,
]
_STREET_TEMPLATES = [
    "{n} Elm St",
    "{n} elm st.",
    "{n}  Elm  Sr",
    "{n} Elms St",
    "{n} Fir Ave, Unit 2",
    "Not disclosed",
    "",
]
_EDGE_CASE_PRICES = [
    "TBD",
    "",
    " 2 ",
    "2.499e+05",
    "249_900",
    "0",
    "-1.0",
    "1",
    "$5",
    "1.5F",
    "95000000",
    "1000.005",
    None,
]
_BEDS = [
    "0",
    "1",
    "2.0",
    "2.5",
    "3",
    "3.0",
    "3.0",
    "4",
    "5",
    "12",
    "-1",
    "3+",
    "nan",
    "3000000000",
    None,
]
_SIZES = [
    "900",
    "1000",
    "1000.0",
    "1100",
    "1200",
    "1450.5",
    "2000",
    "2600",
    "0",
    "-800",
    "n/a",
    None,
]
_ZIPS = [
    "601.0",
    "00601",
    "00601-0042",
    "602",
    "603",
    "7",
    "unknown",
    "1234567",
    "",
    None,
]
_SALE_DATES = [
    "2019-05-05",
    "2022/3/4",
    "2023-01-05 10:00",
    "2023-02-30",
    "2099-01-01",
    None,
]

MALFORMED_MESSAGES = [
    None,
    b"",
    b"\xff\xfe{}",
    b"not json",
    b'{"source": "dataset", "payload": {"price": 1',
    b'{"price": 5} trailing',
    b"{'price': 5}",
    b"[1]",
    b"null",
    b" { } ",
    b'{"source": "dataset"}',
    b'{"source": "dataset", "payload": [{"price": 5}]}',
    b'{"source": "Dataset", "payload": {"price": 5}, "price": "7", "state": "Bare"}',
    b'{"source": "api", "series_id": "X"}',
    b'{"source": "api", "series_id": "X", "payload": null}',
    b'{"source":"api","payload": {"date": "2024-01-01", "value": "1", "series_id": "OWN", "state": "No", "price": 1}}',
    b'{"source": "dataset", "series_id": "MORTGAGE30US", "payload": {"date": "2030-01-01", "value": "99", "a": [1]}}',
]


def _generate_homes(rng: random.Random) -> list[dict]:
    """Generate homes with a skewed distribution: a third are in a single city."""
    homes = []
    for i in range(330):
        is_hot_key = i % 3 == 0
        street_template = rng.choice([*_STREET_TEMPLATES, None])
        home = make_listing(
            state="Arvia" if is_hot_key else rng.choice(_STATES),
            city="Big City" if is_hot_key else rng.choice(_CITIES),
            street=street_template and street_template.format(n=rng.randrange(25)),
            price=(
                rng.choice(_EDGE_CASE_PRICES)
                if rng.random() < 0.15
                else round(rng.lognormvariate(12.5, 0.6), -3)
            ),
            bed=rng.choice(_BEDS),
            bath=rng.choice(["1", "1.5", "2.0", "inf", "2 1/2", None]),
            house_size=rng.choice(_SIZES),
            acre_lot=rng.choice([".25", "0.1", "1.75", "0", None]),
            zip_code=rng.choice(_ZIPS) if rng.random() < 0.3 else None,
            prev_sold_date=rng.choice(_SALE_DATES),
            remarks=rng.choice([None, None, "", 'a "long" view, ' * 200]),
        )
        homes.append(home)
        if street_template and i % 4 == 0:
            homes.append(
                home
                | {"street": home["street"][:-1] + rng.choice(["", "x", "xé", "."])}
            )
    return homes


def _build_edge_case_listings() -> list[dict]:
    prices_by_location = {
        "Nan": ["1", "nan", "nan"],
        "Infinite": ["inf", "-inf", "5", "-0.0"],
        "Unreadable": ["TBD"],
        "Zero": ["0", "0"],
        "Equal": ["250000"] * 12,
        "On the limit": ["250000"] * 9 + ["9"],
    }
    price_rows = [
        make_listing(state=name, city=name, price=price)
        for name, prices in prices_by_location.items()
        for price in prices
    ]
    size_rows = [
        make_listing(state="Sizes", city=size, house_size=size, acre_lot=size)
        for size in ("nan", "inf")
    ]
    zip_chain_rows = [
        make_listing(state="Chain", city=f"c{n * 7 % 20}", zip_code=n + step)
        for n in range(20)
        for step in (0, 1)
    ]
    return price_rows + size_rows + zip_chain_rows


def _generate_listings(rng: random.Random) -> list[dict]:
    """Generate snapshots with inserts, deletes and price updates. Run 5 replays run 2, and run 1 has no prices."""
    homes = _generate_homes(rng)
    listings_by_run = {RUNS[0]: [make_listing(price=None)]}
    for run_id in RUNS[1:-1]:
        for home in rng.sample(homes, 40):
            home["price"] = rng.choice(["200000", "200000.0", "180000", "TBD"])
        listings_by_run[run_id] = [
            dict(home)
            for home in homes + _build_edge_case_listings()
            if rng.random() < 0.9
        ]
    listings_by_run[RUNS[4]] = listings_by_run[RUNS[1]][::-1]
    return [
        home | {"run_id": run_id}
        for run_id, rows in listings_by_run.items()
        for home in rows
    ]


def _generate_observations(rng: random.Random) -> list[dict]:
    rows = []
    for run_index, run_id in enumerate(RUNS[2:]):
        for week in range(130 + run_index):
            rate = round(4 + week % 17 / 4 + run_index % 2, 2)
            value = rng.choice([".", "ND", None, "0"]) if rng.random() < 0.1 else rate
            rows.append(
                observation(
                    "MORTGAGE30US",
                    str(date(2021, 1, 7) + timedelta(weeks=week)),
                    value,
                    run_id,
                )
            )
        for month in range(6, 36 + run_index):
            if month % 9 and run_index != 3:
                month_start = f"{2021 + month // 12}/{month % 12 + 1}/1"
                rows.append(
                    observation(
                        "CSUSHPINSA", month_start, 200 + month + run_index, run_id
                    )
                )
        rows += [
            observation(
                "MORTGAGE30US", "2024-01-04 08:00", 6.5 + run_index / 10, run_id
            ),
            observation(
                "QUARTERLY",
                f"{2020 + run_index}-01-01",
                rng.choice(["0", " 7 ", "nan"]),
                run_id,
            ),
            observation("QUARTERLY", f"{2020 + run_index}-01-01", "3", run_id),
            observation(
                "UNDATED",
                rng.choice(["2024-01", "20240105", "2024-02-30", None]),
                run_index,
                run_id,
            ),
            observation("WITHDRAWN", "2024-01-01", ".", run_id),
            observation(None, "2024-06-01", run_index, run_id),
        ]
    return rows


def generate_edge_case_messages() -> list[dict]:
    """Generate messages with gaps of exactly and just over ten seconds, late arrivals and a burst spanning midnight."""
    rng = random.Random(2)
    values = list(MALFORMED_MESSAGES)
    for record in rng.sample(_generate_listings(rng), 900):
        payload = {
            name: text
            for name, text in record.items()
            if text is not None and name != "run_id"
        }
        if payload.get("bed") == "3.0":
            payload |= {
                "bed": 3.0,
                "furnished": True,
                "last_offer": {"price": 1, "state": "withdrawn"},
            }
        values.append(
            json.dumps(payload).encode()
            if rng.random() < 0.05
            else make_listing_message(**payload)
        )
    values += [
        make_observation_message(o["series_id"], o["date"], o["value"])
        for o in _generate_observations(rng)[::3]
    ]
    rng.shuffle(values)
    elapsed_seconds, messages = 22 * 3600 - 1500.0, []
    for i, value in enumerate(values):
        elapsed_seconds += (
            rng.choice([0, 0, 0.5, 1, 1, 10]) if rng.random() < 0.99 else 10.000001
        )
        delay = rng.choice([300, 86400]) if rng.random() < 0.02 else 0
        messages.append(message(3 * i, value, elapsed_seconds - delay))
    return messages


def _build_csv_lines() -> list[dict]:
    lines = [
        HEADER,
        '250000,3,2,0.2,1 Elm St,"Oak Hill, Town of",Arvia,00601,1500,2020-01-01,"a ""quiet"" street"',
        "310000,2,1,NA,2 Elm St,Oak Hill,Arvia,null,900,,",
        "310000,2,1,NA,2 Elm St,Oak Hill,Arvia,null,900,,",
        '"TBD","","N/A",, 3 Elm St ,Port,Belmor',
        "180000,4",
        ",,,",
        "",
        "   ",
        HEADER,
        "1,2,3,4,5,6,7,8,9,10,11,12",
        '99000,1,1,0.1,"4 Elm',
    ]
    return [{"line_no": 2 * i, "line": line} for i, line in enumerate(lines)]


def _build_api_responses() -> list[dict]:
    observations = [
        {"date": "2024-01-04", "value": "5.25", "note": None},
        7,
        {"date": None, "value": "."},
        {},
    ]
    body = json.dumps({"count": 4, "observations": observations}, indent=1)
    responses = [
        ("MORTGAGE30US", 200, body),
        ("MORTGAGE30US", 200, body),
        ('ODD "ID"}', 200, body),
        ("CSUSHPINSA", 206, body),
        ("CSUSHPINSA", 200, body[:-3]),
        ("CSUSHPINSA", 200, '{"observations": []}'),
        ("CSUSHPINSA", 200, '{"count": 0}'),
        ("CSUSHPINSA", 200, None),
    ]
    return [
        {
            "response_id": response_id,
            "series_id": series_id,
            "fetched_at": START,
            "status_code": status,
            "body": text,
        }
        for response_id, (series_id, status, text) in enumerate(responses)
    ]


def _generate_notices(rng: random.Random, listings: list[dict]) -> list[dict]:
    return [
        rng.choice([*listings, make_listing(street="never listed")])
        | {
            "notice_id": notice_id,
            "reported_at": START + timedelta(days=rng.randrange(3)),
            "status": rng.choice(
                ["sold", "sold", " SOLD ", "sold\t", "pending", "", None]
            ),
            "sale_price": rng.choice(
                [2.0, 249_900.0, 300_000.5, 1e9, 0.0, -1.0, float("nan"), None]
            ),
        }
        for notice_id in range(400)
    ]


def write_edge_case_tables(data_dir: Path) -> None:
    rng = random.Random(1)
    typed_listings = [
        {
            "run_id": "20250227_020000",
            "state": "Arvia",
            "zip_code": 601.0,
            "price": price,
            "bed": bed,
            "bath": 1.5,
        }
        for price in (12_345_678.91, 1e-7, float("nan"), float("-inf"), None)
        for bed in (2.5, 3.5, -0.5, 1e12, float("nan"), None)
    ]
    listings = _generate_listings(rng)
    datasets = [
        listings,
        typed_listings,
        _generate_observations(rng),
        generate_edge_case_messages(),
        _build_csv_lines(),
        _build_api_responses(),
    ]
    datasets.append(_generate_notices(rng, listings))
    for table, records in zip(INPUT_TABLES, datasets, strict=True):
        write_table(data_dir, table, records)


def write_empty_tables(data_dir: Path) -> None:
    for table in INPUT_TABLES:
        write_table(data_dir, table, [])
