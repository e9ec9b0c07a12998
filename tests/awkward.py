"""Small input tables full of odd values and hot keys. Everything in them is made up for the tests.

A third of the raw rows share one name, one publisher, one price and one date, and a third of the
updates belong to one listing.
"""

import csv
import io
import math
from datetime import date, timedelta
from random import Random

from tests.helpers import at

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
ZERO_WIDTH = "\N{ZERO WIDTH SPACE}"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

BLANK_VALUES = [None, "", " \t", NBSP]
EDGE_CASE_VALUES = {
    "game_name": [
        *(
            "NA",
            "null",
            "1717",
            "Name",
            "#1",
            "a,b",
            '"',
            '""',
            'say "hi"',
            "back\\",
            '\\"',
            "\\N",
        ),
        *(
            "Dark\nQuest",
            f"\x1fdark{WIDE_SPACE} QUEST ",
            ZERO_WIDTH,
            f"{BOM}Mark",
            "Élan",
            "élan",
        ),
        *("ДРАКОН", "\N{GRINNING FACE} Run", "\N{FULLWIDTH TILDE} Run", "long " * 200),
    ],
    "release_date": [
        *(
            "Coming soon",
            "Feb 30, 2019",
            "29 FEB, 2020",
            "13/4/2020",
            "3/4/2020",
            "2018",
        ),
        *(
            "2019/2/3",
            "may 2021",
            "Sept 3, 2020",
            "1677-12-31",
            "9999-12-31",
            "0000-00-00",
        ),
        *(
            "2020-01-02T03:04:05",
            "2020-01-02T25:00:00",
            f"March{NBSP} 5,\t2017",
            "2025-06-01",
        ),
    ],
    "estimated_owners": [
        "0 - 0",
        "n/a",
        "10000+",
        "2,000-10,000",
        "9 - 3",
        "007 - 1 0",
    ],
    "price": [
        *(
            "Free",
            "Free to Play",
            "free",
            "$1,299.99",
            "19,99",
            "9.995",
            "9.997",
            "-1",
            "-0",
        ),
        *(
            "NaN",
            "inf",
            "1e999",
            "2f",
            ".5",
            "5.",
            "+3",
            "1e1",
            "30",
            "4.99 USD",
            f"{NBSP}$ 2.675",
        ),
    ],
    "genres": [
        ",",
        "unknown, UNKNOWN",
        "Puzzle,,Puzzle",
        "puzzle",
        f" Tactics{NBSP}, Co  op",
    ],
    "publisher": ["Unknown", "unknown", "Fir, Inc.", " Fir  Works", "Fïr Works"],
    "positive": [
        "12.7",
        "1.2e+03",
        "1,450",
        "n/a",
        "-1",
        "-0.5",
        "12.0",
        "0",
        "3000000000",
    ],
    "negative": ["-3", "0", "2f", " 7 "],
}

HEADERS = [
    "AppID,Name,Release date,Estimated owners,Price,Genres,Publisher,Positive,Negative",
    f'{BOM}id," Name ",release_date ,owners,price,genres,publisher,\tpositive,Negative reviews',
    "AppID,Name,Release date,Owners,Price,Genres,Publishers,Positive,Negative",
    "AppID,Name,Release date,Peak,Price,Genres,Publisher,Positive,AppID",
    "AppID,Name,Release date,Estimated owners,Price,Genres,Publisher,Positive,price",
    "AppID,name,Release date,Estimated owners,Price,Genres,Publisher,Positive,Negative",
    "AppID,Name,Release date,Estimated owners,PriceGenres,Publisher,Positive,Negative",
]
# Deliberately malformed CSV files.
EDGE_CASE_FILES = [
    None,
    None,
    "",
    "",
    BOM,
    "\n \r\n",
    "Name,Price",
    '"Name,Price\nnever closed,1\n',
    '\n\nName,Price\r\n\r\n""\r\n" \n"\r\nShort\r\nLong,1,2\r\n,\r\n'
    '"Two\r\nLines",3\r\n"cut,4\nLost,5',
    'Name,Price\n5" Disk,1\n"Back\\",2\n"A ""B"", C",""""\nCarriage\rReturn,3\n"x"y,4\n',
    'Name\nlabel,label,Wide\nShort\n,,,Long\n"a""\n',
    "AppID,Name,Release date\n" + "Edge,2020,0 - 5\n" * 3 + "Edge,soon,0 - 5\n" * 2,
    "AppID,Name,Release date\n" + "Moved,2020,0 - 5\n" * 4 + "Moved,soon,0 - 5\n",
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    random = Random(seed)
    raw_rows = [
        _make_raw_row(random, row_id) for row_id in random.sample(range(-50, 2000), 700)
    ]
    repriced_rows = [
        {**row, "price": _listing(random)["price"]} for row in raw_rows[400:600]
    ]
    next_rows = [
        *raw_rows[:400],
        *repriced_rows,
        *(_make_raw_row(random, 0) for _ in range(100)),
    ]
    random.shuffle(next_rows)
    return {
        "games_raw": raw_rows,
        "games_next": [
            {**row, "row_id": row_id} for row_id, row in enumerate(next_rows)
        ],
        "export_files": _make_export_files(random),
        "listing_updates": _make_updates(random),
        "saved_requests": _make_requests(random),
        "daily_sales": _make_sales(
            random, [row["app_id"] for row in raw_rows[:30] + next_rows[:15]]
        ),
    }


def _skewed_choice(random: Random, hot_value: object, other_value: object) -> object:
    return hot_value if random.random() < 1 / 3 else other_value


def _listing(random: Random) -> dict:
    genres = ["Puzzle", "Tactics", "Rhythm", "Stealth"]
    listing = {
        "game_name": _skewed_choice(
            random, "Hot Game", f"Quest {random.randrange(3000)}"
        ),
        "release_date": _skewed_choice(
            random, "2020", f"{at(-random.randrange(900)):%b %d, %Y}"
        ),
        "estimated_owners": random.choice(["0 - 2000", "2000 - 10000", "0 - 10000"]),
        "price": _skewed_choice(random, "9.99", f"{random.lognormvariate(2, 1):.2f}"),
        "genres": ",".join(random.sample(genres, random.randint(1, 4))),
        "publisher": _skewed_choice(
            random, "Fir Works", f"Studio {random.randrange(40)}"
        ),
        "positive": str(random.randrange(60)),
        "negative": str(random.randrange(12)),
    }
    for field, values in EDGE_CASE_VALUES.items():
        if random.random() < 0.2:
            listing[field] = random.choice(values + BLANK_VALUES)
    return listing


def _make_raw_row(random: Random, row_id: int) -> dict:
    app_id = random.choice([None, *random.sample(range(600), 9)])
    return {
        "row_id": row_id,
        "app_id": app_id,
        "about": random.choice(BLANK_VALUES),
        **_listing(random),
    }


def _make_export_files(random: Random) -> list[dict]:
    csv_texts = list(EDGE_CASE_FILES)
    for header in HEADERS:
        for is_shifted in (False, True):
            body = io.StringIO()
            writer = csv.writer(body, lineterminator=random.choice(["\n", "\r\n"]))
            for record_no in range(25):
                values = list(_listing(random).values())
                record = [*values, 0] if is_shifted else [record_no, *values]
                field_count = random.choice([9] * 8 + [4, 10]) if record_no else 9
                writer.writerow([*record, "extra"][:field_count])
            csv_texts.append(f"{header}\n{body.getvalue()}")
    csv_texts += [csv_texts[len(EDGE_CASE_FILES)]] * 8
    return [
        {
            "file_id": file_id,
            "file_name": "export.csv",
            "received_at": at(random.randrange(5)),
            "csv_text": csv_text,
        }
        for file_id, csv_text in enumerate(csv_texts)
    ]


def _make_updates(random: Random) -> list[dict]:
    updates = []
    for update_id in random.sample(range(5000), 450):
        day = random.choice(
            [random.randrange(-20, 70), random.randrange(150 * 4, 160 * 4) / 4]
        )
        update = {
            **_listing(random),
            "update_id": update_id,
            "app_id": _skewed_choice(random, 7, random.choice([None, *range(50)])),
            "observed_at": random.choice([None, *[at(day)] * 20]),
            "received_at": at(day + random.choice([0, 0, 0.5, 3, 3 + 1e-9, 20, -1])),
            "delisted": random.choice([True, None, *[False] * 6]),
            "free_flag": random.choice(
                ["True", " YES\t", "1", "1.0", "Y", "false", *BLANK_VALUES]
            ),
        }
        if random.random() < 0.6:
            update["price"] = random.choice(["9.99", "$9.99", "9.990", "4.995", "0"])
        updates.append(update)
    updates += random.choices(updates, k=60) + updates[:1] * 40
    random.shuffle(updates)
    return updates


def _make_requests(random: Random) -> list[dict]:
    routes = [
        "price-vs-ratio",
        "by-genre",
        "by-publisher",
        "avg-price-by-genre",
        "Games",
        None,
    ]
    patterns = [
        None,
        "",
        "QUEST 1",
        "^é",
        "дра",
        "(unclosed",
        "*",
        "[0-3]{2}$",
        "^. run",
    ]
    limits = [None, -5, 0, 7, 150, 1_000_000]
    return [
        {
            "request_id": request_id,
            "route": route,
            "max_price": random.choice(
                [None, None, 0.0, -1.0, 9.99, math.nan, math.inf]
            ),
            "name_contains": patterns[request_id % len(patterns)],
            "row_limit": random.choice(limits),
            "top_n": random.choice(limits),
        }
        for request_id, route in enumerate(["games"] * 36 + routes * 3)
    ]


def _make_sales(random: Random, app_ids: list) -> list[dict]:
    sale_days = [date(2025, 1, 20) + timedelta(offset) for offset in range(45)]
    return [
        {
            "report_id": report_id,
            "app_id": _skewed_choice(
                random, app_ids[0], random.choice([*app_ids, None, -1])
            ),
            "sale_day": random.choice([None, *sale_days]),
            "price_cents": random.choice(
                [None, -1, 0, 1, 499, 499, 999, 999, 999, 10**9]
            ),
            "units": random.choice([None, -1, 0, 0, *range(1, 30), 10**6]),
        }
        for report_id in random.sample(range(5000), 1200)
    ]
