"""Small test extracts with many edge-case values and skewed keys.

All data here is synthetic, including the deliberately malformed lines.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reviewlake.sources import schemas
from reviewlake.sources.extracts import EXTRACTS, extract_path

# By code point "～" sorts before "😍"; by UTF-16 code unit the order is reversed.
BUSINESS_IDS = ["hot", "HOT", "é", "～", "😍", *[f"b{n}" for n in range(160)]]
USER_IDS = ["hub", "Hub", "ü", "～", "😍", *[f"u{n}" for n in range(120)]]

NAMES = [
    *[
        None,
        "",
        " ",
        "!!!",
        " Nan ",
        "A",
        "Ab",
        "abc",
        "Café Noir",
        "CAFE-NOIR",
        "Café Noire 2",
    ],
    *[
        'The "Best", Ltd.',
        "back\\slash\\",
        "two\r\nlines",
        "麺屋",
        "麺屋 一",
        "～",
        "😍",
    ],
]
TEXTS = [
    *[
        None,
        "",
        "  ",
        "\t",
        "123 !!!",
        "GOOD good, not bad",
        "wasn't good4you",
        "Délicieux!",
    ],
    *[
        'say "hi", then\\',
        " padded ",
        "line\nbreak\r\nand\rmore",
        "УЖАСНО 😡",
        'nul\x00 "x"',
    ],
    "good food " * 600 + "bad ending",
]
NUMBERS = [
    None,
    "",
    "NaN",
    "nan ",
    "4",
    "4.0",
    "4.5",
    " 4.5",
    "5",
    "-0",
    "-1",
    "1e1",
    "4.5\n",
    "9",
]
COUNTS = [
    None,
    "",
    "0",
    "9",
    "100",
    "007",
    "1,204",
    "True",
    "-3",
    "9" * 18,
    "9" * 19,
    "٣",
]
CATEGORIES = [
    *[
        None,
        "",
        ",",
        "Restaurants",
        "A,B,Restaurants",
        "A, Restaurants",
        "A,B,C,Restaurants",
    ],
    *[
        "restaurants",
        "Pop-Up Restaurants",
        "\tRestaurants",
        "Shopping,, Shopping ,Restaurants",
    ],
    *[
        "NaN,Restaurants",
        "A,, B,A",
        ", ".join(["Shopping", *[f"C{n}" for n in range(70)]]),
    ],
]
ATTRIBUTES = [
    *[
        None,
        "",
        "{}",
        "{'cut': 'o",
        "{'Parking': {'lot': True, 'kerb': None}, 'Wireless': 'free'}",
    ],
    *[
        '{"Parking":{"lot":false},"Band":2,"Wireless":null}',
        "{'Empty': {}, 'Note': 'None left'}",
    ],
]
HOURS = [
    *[
        None,
        "",
        "{}",
        "{'Monday': '10:00-22:00', 'Friday': '9:0-22:30', 'Sunday': '18:0-2:45'}",
    ],
    '{"Sunday":"0:0-0:0", "Monday": None, "Tuesday": "closed", "Saturday":  "23:59-2:30"}',
    "{'Sunday': '1:0-3:0', 'Sunday': '2:0-23:0', 'Sunday': '2:0-23:0', 'monday': '1:0-23:0'}",
    "{'Monday': '9:0-26:0', 'Friday': '9:60-23:0', 'Saturday': '123:0-23:0', 'Sunday': '22:0-22:1'",
]
INVALID_TIMESTAMPS = [
    *[
        None,
        "",
        "unknown",
        "2018-03-11",
        "2018-3-11 01:00:00",
        "2017-02-30 10:00:00",
        "2019-1",
    ],
    *[
        "0000-00-00 00:00:00",
        "2018-03-11T02:30:00Z",
        "2018-03-11 24:00:00",
        "03/11/2018",
    ],
    *[
        " 2018-03-11 02:30:00",
        "2018-03-11 02:30:00\n",
        "2018-03-11 02:30:00.5",
        "2016-02-29x",
    ],
]

# Timestamps cluster around both 2018 DST transitions, a year boundary and a leap day.
BASE_TIMESTAMPS = [
    "2018-03-11 02:30",
    "2018-11-04 01:30",
    "2018-12-31 23:30",
    "2016-02-29 00:00",
]
OFFSETS = [
    0,
    0,
    1,
    1800,
    1801,
    3600,
    5400,
    86400,
    604800,
    604801,
    30 * 86400,
    340 * 86400,
]

# A town, the antimeridian, the North Pole and the intersection of the equator and prime meridian.
CENTRES = [(48.1, 11.5), (48.1, 11.5), (-17.0, 179.9995), (89.999, 0.0), (0.0, 0.0)]

MALFORMED_LINES = [
    *[
        "",
        " \t",
        "retrying",
        '{"review_id": "cut',
        "[]",
        '[{"review_id": "a"}]',
        "null",
        "5",
    ],
    *[
        '{"review_id": "a"} trailing',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]}',
    ],
    *["{'review_id': 'single'}", '{"a": 01}', '{"text": "raw\ttab"}', '"text"'],
]
EDGE_CASE_OBJECTS = [
    *["{}", ' {"stars": 4} ', '{"stars": "4"}', '{"stars": "NaN"}', '{"stars": true}'],
    *[
        '{"useful": 1.5}',
        '{"useful": ""}',
        '{"cool": 9223372036854775808}',
        '{"Stars": "x"}',
    ],
    *[
        '{"text": 5, "date": [1,"a"], "user_id": {"a":null}}',
        '{"only_null": null, "a:": "5"}',
    ],
    *[
        '{"_seal": 1, "_fault": "x", "flag": false}',
        '{"categories": "[\\"text\\"]", "name": ""}',
    ],
    *[
        '{"categories": [], "longitude": -0.00006}',
        '{"categories": ["A", " B"], "is_open": 1}',
    ],
]


class _TestDataGenerator(random.Random):
    def reference(self, ids: list[str]) -> str | None:
        """Return a random foreign key, skewed so that about a third are the first id."""
        return self.choices(
            [ids[0], self.choice(ids[:45]), None, "unknown"], [33, 61, 3, 3]
        )[0]

    def time(self) -> str | None:
        if self.random() < 0.15:
            return self.choice(INVALID_TIMESTAMPS)
        offset = timedelta(seconds=self.choice(OFFSETS) * self.choice([-1, 1]))
        return str(datetime.fromisoformat(self.choice(BASE_TIMESTAMPS)) + offset)

    def spot(self) -> tuple[str | None, str | None]:
        if self.random() < 0.1:
            return self.choice([None, "NaN", "91", "48.1"]), self.choice(
                ["181", " 11.5", ""]
            )
        latitude, longitude = self.choice(CENTRES)
        if self.random() < 0.7:
            longitude += self.uniform(-1, 1) * (180 if latitude > 89 else 0.005)
            latitude = min(latitude + self.uniform(-0.005, 0.005), 90)
        return f"{latitude:.6f}", f"{(longitude + 180) % 360 - 180:.6f}"

    def business(self, business_id: str) -> dict:
        latitude, longitude = self.spot()
        return {
            "business_id": business_id,
            "name": self.choice(NAMES),
            "address": self.choice(TEXTS),
            "city": self.choice([None, "", "Évora", " ÉVORA ", "Springfield"]),
            "state": self.choice([None, "AA", "aa ", "BB"]),
            "postal_code": self.choice([None, "", "00101", "101", "X7 1"]),
            "latitude": latitude,
            "longitude": longitude,
            "stars": self.choice(NUMBERS),
            "review_count": self.choice(COUNTS),
            "is_open": self.choice(["1"] * 8 + ["0", "0", "True", " 1", None]),
            "attributes": self.choice(ATTRIBUTES),
            "categories": self.choice(CATEGORIES),
            "hours": self.choice(HOURS),
        }

    def user(self, index: int) -> dict:
        """Generate a user whose role in the friend graph depends on ``index``.

        The graph has a hub with mutual edges, a sparse cluster, a directed chain and isolated nodes.
        """
        if index == 0:
            friends = USER_IDS[:45]
        elif index < 60:
            nearby_ids = USER_IDS[max(index - 4, 0) : min(index + 5, 60)]
            friends = [
                self.choice(["hub", "hub", "", "None", "unknown"]),
                *self.choices(nearby_ids, k=7),
            ]
        else:
            friends = (
                [USER_IDS[index + 1]] if index < 110 else [self.choice(["None", ""])]
            )
        counts = {f.name: self.choice([None, -1, 0, 3, 40, 900]) for f in schemas.USER}
        return counts | {
            "user_id": USER_IDS[index],
            "name": self.choice(NAMES),
            "member_since": self.time(),
            "elite": self.choice(
                [None, "", "None", "20", "2018", "2016, 2018,2018 ", "20190"]
            ),
            "friends": self.choice([",", " , "]).join(friends) if index < 120 else None,
            "average_stars": self.choice([None, float("nan"), 0.0, -0.0, 3.25]),
        }

    def writing(self) -> dict:
        return {
            "user_id": self.reference(USER_IDS),
            "business_id": self.reference(BUSINESS_IDS),
            "text": self.choice(TEXTS),
            "date": self.time(),
        }

    def review(self, index: int) -> dict:
        stars = self.choice(
            [1.0, 2.0, 3.0, 3.5, 4.0, 5.0] * 3 + [None, float("nan"), 0.0, 10.0]
        )
        votes = {
            name: self.choice([0, 0, 2, 7, None, -1])
            for name in ("useful", "funny", "cool")
        }
        return {"review_id": f"r{index}", "stars": stars, **votes, **self.writing()}

    def update(self, update_id: int) -> dict:
        received_at = datetime(
            2020, 1, self.randint(1, 3), microsecond=self.randint(0, 1)
        )
        review = self.review(
            self.choice([0, self.randrange(560, 640), self.randrange(560, 640)])
        )
        return {"update_id": update_id, "received_at": received_at, **review}

    def checkin(self) -> dict:
        timestamps = [self.time() or "" for _ in range(self.randint(1, 9))]
        timestamps_csv = self.choice([",", ", "]).join(timestamps)
        visits = self.choices([timestamps_csv, None, ""], [18, 1, 1])[0]
        return {"business_id": self.reference(BUSINESS_IDS), "date": visits}

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10) + [rows[0]] * 40
        return self.sample(rows, len(rows))

    def download(self, tables: dict[str, list[dict]]) -> list[dict]:
        table_by_file = {
            "dump_review_1.json": "raw_review",
            "Dump_review_2.json": "raw_review",
            "business_user_review.json": "raw_review",
            "dump_user.json": "raw_user",
            "dump_business.json": "raw_business",
            "dump_checkin.json": "raw_checkin",
            "dump_tip.json": "raw_tip",
            "dump_Review.json": "raw_tip",
            "user_terms.txt": "raw_tip",
        }
        rows = []
        for file_name, table_name in table_by_file.items():
            json_records = [
                json.dumps(row) for row in self.sample(tables[table_name], 80)
            ]
            lines = [record.replace(": NaN", ": null") for record in json_records]
            lines += MALFORMED_LINES + EDGE_CASE_OBJECTS + lines[:3]
            offset = 0
            for line in self.sample(lines, len(lines)):
                rows.append(
                    {"file_name": file_name, "byte_offset": offset, "line": line}
                )
                offset += len(line.encode()) + 1
        return self.sample(rows, len(rows))


def make_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of every extract, keyed by extract name."""
    generator = _TestDataGenerator(seed)
    businesses = [generator.business(business_id) for business_id in BUSINESS_IDS]
    edits = [
        {},
        {},
        {"name": None},
        {"name": "", "stars": "4"},
        {"categories": "Restaurants"},
    ]
    tips = [
        generator.writing() | {"compliment_count": generator.choice(COUNTS)}
        for _ in range(200)
    ]
    tables = {
        "raw_business": businesses,
        "raw_business_next": [
            generator.business("unknown"),
            businesses[0] | {"name": "Renamed"},
        ]
        + [business | generator.choice(edits) for business in businesses[8:]],
        "raw_user": [generator.user(index) for index in range(len(USER_IDS))],
        "raw_review": generator.with_copies(
            [generator.review(index) for index in range(600)]
        ),
        "review_updates": [
            generator.update(update_id) for update_id in range(-20, 160)
        ],
        "raw_tip": generator.with_copies(tips + [{}]),
        "raw_checkin": generator.with_copies(
            [generator.checkin() for _ in range(150)] + [{}]
        ),
        "sentiment_lexicon": [
            {"word": word, "score": score}
            for word, score in {
                "good": 1,
                "bad": -1,
                "délicieux": 2,
                "ужасно": -2,
            }.items()
        ],
    }
    deliveries = {
        date(2018, 3, 11): businesses,
        date(2018, 11, 4): tables["raw_business_next"],
        date(2019, 1, 1): businesses,
    }
    users_to_erase = ["hub", "hub", "U1", "u3", "u70", "😍", "unknown", None]
    return tables | {
        "download_lines": generator.download(tables),
        "business_deliveries": [
            row | {"delivery_date": day}
            for day, rows in deliveries.items()
            for row in rows
        ],
        "erasure_requests": [
            {"request_id": n, "user_id": user} for n, user in enumerate(users_to_erase)
        ],
    }


def write_extracts(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write all extracts to a folder. Extracts missing from ``tables`` are written empty."""
    for name, schema in EXTRACTS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, extract_path(str(folder), name))
    return str(folder)
