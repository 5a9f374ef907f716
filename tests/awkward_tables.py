"""Small input tables in which nearly every row is an edge case.

All data is synthetic, including the deliberately malformed lines and files. Values are sampled
from short lists so that ties, nulls, blanks and near-duplicates often occur together. Keys are
skewed: one listing, guest, host and market each account for a large share of the rows.
"""

import json
import random
from datetime import datetime, timedelta

from lodgeflow.schema import DIMENSIONS_SCHEMA, FACTS_SCHEMA
from tests.support import wrapped

KEYS = ["7", "007", "a", "A", " 7", "é", "\U0001f3e0", "Ａ", *map(str, range(100, 212))]
TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "\\N",
    'Say "hi", loft',
    "two\nlines",
    "a\r\nb",
    " pad ",
    "海景\\",
]
MARKETS = ["Porto"] * 6 + [
    "porto",
    "Porto ",
    " ",
    "",
    None,
    "Åre",
    "Åre",
    "\U0001f30a",
    "Ａ",
]
PRICES = [
    *[
        "80.00",
        "80",
        "8E+1",
        " 96.00 ",
        "100.005",
        "64.00",
        "10.01",
        "0",
        "-5.005",
        "9999.99",
    ]
    * 2,
    *[
        None,
        "",
        "NaN",
        "Infinity",
        "1,250.00",
        "on request",
        "1e16",
        "80\n",
        "٨٠",
        ".5",
        "5.",
    ],
]
AMENITY_LABELS = [
    "Wifi",
    "WIFI",
    " wifi ",
    "Wi-Fi",
    "Internet",
    "Breakfast",
    "CCTV",
    "TV",
    "",
    " ",
    None,
]
POLICIES = [
    "flexible",
    "Flexible",
    "flexible ",
    "SUPER_LENIENT_60",
    "moderate",
    "strict",
    "",
    None,
]

# Feed timestamps are coarsely spaced around the start of daylight saving time in New York.
START = datetime(2024, 3, 10, 2, 30)

JSON_KEYS = [
    7,
    "7",
    "007",
    -3,
    10**25,
    {"$oid": "ab12"},
    {"$numberLong": "7"},
    {"$numberInt": "8"},
]
INVALID_JSON_KEYS = [
    None,
    "",
    7.5,
    7.0,
    True,
    [7],
    {"site": 1},
    {"$oid": ""},
    {"$oid": {"a": 1}},
]
JSON_INTEGERS = [0, 4, 90, 95, 365, {"$numberInt": "85"}, {"$numberLong": "-2"}] * 2 + [
    *[
        None,
        "12",
        90.0,
        1e22,
        2**31,
        True,
        {"$numberInt": "1.0"},
        {"$numberInt": " 1"},
        [1],
    ]
]
JSON_AMOUNTS = [
    *map(wrapped, PRICES),
    150,
    1.005,
    "12.5",
    True,
    [1],
    {"$numberDouble": "2.675"},
]
JSON_DATES = [
    *[
        {"$date": date}
        for date in (
            "2024-03-10T02:30:00Z",
            "2024-03-10T08:00:00.250+05:30",
            "2024-11-03T01:30-04:00",
            "2024-02-30T00:00:00Z",
            "0000-01-01T00:00:00Z",
            "2024-03-10T02:30:00",
            "2019",
            "unknown",
            1700000000123,
            10**18,
            {"$numberLong": "-1000"},
            None,
        )
    ],
    "2024-03-10T02:30:00Z",
    None,
]
MALFORMED_LINES = [
    "",
    "null",
    "[]",
    '"text"',
    '[{"_id": "1"}]',
    '{"_id": "1"',
    '{"_id": "1"} tail',
    '{"_id": "1"}{"_id": "2"}',
    '{"_id": "1"},{"_id": "2"}',
    '{"_id": "1"}]',
    "{'_id': '1'}",
    '{"_id": "1",}',
    '{"_id": 01}',
    '{"_id": "1", "price": NaN}',
]
MALFORMED_FILES = [
    "",
    "{}",
    '[{"_id": "1"}',
    '[{"_id": "1"}, 5]',
    '[{"_id": "1"}, null]',
    "[] []",
]
CSV_HEADER = "_id,listing_url,name,property_type,room_type,bed_type\n"


def build(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "listing_elemental": [
            _make_elemental_row(rng, key) for key in rng.sample(KEYS, len(KEYS) - 4)
        ],
        "listing_dimensions": [
            _make_dimension_row(rng, key) for key in rng.sample(KEYS, len(KEYS) - 4)
        ],
        "listing_facts": [
            _random_facts(rng, key) for key in rng.sample(KEYS, len(KEYS) - 4)
        ],
        "fact_scrapes": _shuffle_with_duplicates(
            rng, [_random_scrape(rng, i) for i in range(-5, 500)]
        ),
        "review_feed": _shuffle_with_duplicates(
            rng, [_random_review(rng, i) for i in range(-5, 600)]
        ),
        "listing_docs": _random_document_lines(rng),
        "export_files": _random_export_files(rng),
    }


def _random_timestamp(rng) -> datetime | None:
    days = rng.choice([7 * rng.randrange(-12, 12), rng.randrange(-90, 90)])
    return _maybe_null(
        rng, START + timedelta(days=days, microseconds=rng.choice([0, 0, 0, 1, 1999]))
    )


def _maybe_null(rng, value):
    return None if rng.random() < 0.06 else value


def _random_listing_id(rng) -> str:
    return rng.choice(["100", rng.choice([*KEYS, "unknown", ""]), rng.choice(KEYS)])


def _random_reviewer_id(rng) -> str | None:
    return rng.choice(
        [
            "busy",
            rng.choice([None, "", "07", "7", " "]),
            *map(str, _random_int_pair(rng)),
        ]
    )


def _random_int_pair(rng) -> list[int]:
    return [rng.randrange(60), rng.randrange(60)]


def _shuffle_with_duplicates(rng, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, 30) + [rows[50]] * 60
    return rng.sample(rows, len(rows))


def _make_elemental_row(rng, key) -> dict:
    return {
        "_id": key,
        "listing_url": rng.choice(TEXTS),
        "name": rng.choice([*TEXTS, "By the BEACH"]),
        "property_type": rng.choice(["Flat"] * 5 + ["House"] * 3 + ["flat", "", None]),
        "room_type": rng.choice(["Entire"] * 5 + ["Shared", "", None]),
        "bed_type": rng.choice(TEXTS),
    }


def _make_dimension_row(rng, key) -> dict:
    host = {
        "host_id": rng.choice(["agency"] * 4 + ["1", "01", "2", "3", "4", "", None]),
        "host_name": rng.choice(["Ana", "Ana", "ana", "Bo", "", None]),
        "host_is_superhost": rng.choice([True, True, False, None]),
        "host_listings_count": rng.choice([3, 4, 4, 9, None]),
    }
    address = {
        "country": rng.choice(
            ["Portugal"] * 5 + ["España", "España", "a/b=c", "", None]
        ),
        "market": rng.choice(MARKETS),
    }
    descriptions = [*TEXTS, "Fast WIFI", "a TV and BREAKFAST", "x" * 3000 + " cable"]
    return {
        "_id": key,
        **{
            field: rng.choice(descriptions)
            for field in ("summary", "notes", "house_rules")
        },
        "minimum_nights": rng.choice(
            ["1", "3", "003", "4", " 9", "9\n", "9 nights", "", None]
        ),
        "maximum_nights": rng.choice(["3", "30", "2", "9" * 40, "-1", None]),
        "cancellation_policy": rng.choice(POLICIES),
        "amenities": _maybe_null(rng, rng.choices(AMENITY_LABELS, k=rng.randrange(7))),
        "images": _maybe_null(
            rng,
            {"picture_url": rng.choice(["", None, *map(str, _random_int_pair(rng))])},
        ),
        "host": _maybe_null(rng, host),
        "address": _maybe_null(rng, address),
    }


def _make_measures(rng) -> dict:
    available_days = rng.choice([0, 1, 90, 91, 270, 271, 365, 366, -1, None])
    rating = rng.choice([0, 80, 81, 95, 95, 100, 101, -1, None])
    return {
        "last_scraped": _random_timestamp(rng),
        "price": _maybe_null(rng, wrapped(rng.choice(PRICES))),
        "number_of_reviews": rng.choice(
            [0, 1, 2, 2, 50, -1, 2**31 - 1, -(2**31), None]
        ),
        "availability": _maybe_null(rng, {"availability_365": available_days}),
        "review_scores": _maybe_null(rng, {"review_scores_rating": rating}),
    }


def _random_comment(rng) -> str | None:
    return rng.choice(
        [*TEXTS, "Very CLEAN and quiet", "unclean", "Good value, noisy", "123"]
    )


def _random_facts(rng, key) -> dict:
    reviews = [
        _maybe_null(
            rng,
            {
                "reviewer_id": _random_reviewer_id(rng),
                "date": _random_timestamp(rng),
                "comments": _random_comment(rng),
            },
        )
        for _ in range(40 if key == "100" else rng.randrange(4))
    ]
    return {
        "_id": key,
        **_make_measures(rng),
        "first_review": _random_timestamp(rng),
        "last_review": _random_timestamp(rng),
        "accommodates": rng.choice([0, 3, 4, 4, 6, 8, None]),
        "cleaning_fee": _maybe_null(rng, wrapped(rng.choice(PRICES))),
        "extra_people": _maybe_null(rng, wrapped(rng.choice(PRICES))),
        "guests_included": _maybe_null(
            rng, wrapped(rng.choice(["1", "2.5", "4", "6", "-1", "x"]))
        ),
        "reviews": _maybe_null(rng, reviews + reviews[: rng.randrange(2)]),
    }


def _random_received_at(rng, event_time: datetime | None) -> datetime:
    delay = timedelta(
        days=rng.choice([0, 0, -1, 7, 30, 200]), microseconds=rng.randrange(2)
    )
    return (event_time or START) + delay


def _random_scrape(rng, scrape_id: int) -> dict:
    measures = _make_measures(rng)
    return {
        "scrape_id": scrape_id,
        "listing_id": _random_listing_id(rng),
        "delisted": rng.random() < 0.1,
        "received_at": _random_received_at(rng, measures["last_scraped"]),
        **measures,
    }


def _random_review(rng, review_id: int) -> dict:
    review_date = _random_timestamp(rng)
    return {
        "review_id": review_id,
        "listing_id": _random_listing_id(rng),
        "reviewer_id": _random_reviewer_id(rng),
        "review_date": review_date,
        "comments": _random_comment(rng),
        "received_at": _random_received_at(rng, review_date),
    }


def _random_document(rng) -> dict:
    key = rng.choice([rng.choice(JSON_KEYS + INVALID_JSON_KEYS), *rng.sample(KEYS, 3)])
    reviews = [
        {"date": rng.choice(JSON_DATES), "comments": _random_comment(rng), "mood": 1.0},
        None,
        5,
    ]
    document = {
        **_make_elemental_row(rng, key),
        **_make_dimension_row(rng, key),
        "minimum_nights": rng.choice(
            ["2", 2, 2.0, True, [1, "a"], {"a": None}, "a 2.0, b"]
        ),
        "price": rng.choice(JSON_AMOUNTS),
        "bathrooms": rng.choice(JSON_AMOUNTS),
        "number_of_reviews": rng.choice(JSON_INTEGERS),
        "last_scraped": rng.choice(JSON_DATES),
        "availability": {
            "availability_365": rng.choice(JSON_INTEGERS),
            "extra": [[1.5], []],
        },
        "review_scores": {"review_scores_rating": rng.choice(JSON_INTEGERS)},
        "reviews": rng.sample(reviews, rng.randrange(4)),
        "Name": "not the name",
        "images.picture_url": "not the picture",
    }
    if document["host"]:
        document["host"]["host_listings_count"] = rng.choice(JSON_INTEGERS)
        document["host"]["host_is_superhost"] = rng.choice(
            [True, True, False, "true", 1]
        )
    for field in ("host", "address", "amenities", "reviews"):
        if rng.random() < 0.1:
            document[field] = rng.choice(["[]", '{"market": "Porto"}', 5, [], {}])
    return dict(rng.sample(list(document.items()), len(document) - rng.randrange(3)))


def _random_document_lines(rng) -> list[dict]:
    lines = [
        json.dumps(_random_document(rng), ensure_ascii=rng.random() < 0.5)
        for _ in range(250)
    ]
    lines += [*MALFORMED_LINES, "{}", ' {"_id": "bare"} \r', *[lines[0]] * 40]
    rng.shuffle(lines)
    return [
        {"doc_no": 3 * i, "doc": line} for i, line in reversed(list(enumerate(lines)))
    ]


def _random_export_files(rng) -> list[dict]:
    def escape_csv_field(text: str | None) -> str:
        text = text or ""
        return '"' + text.replace('"', '""') + '"' if set(text) & set('",\n') else text

    def to_json_array(documents: list[dict], fields: list[str]) -> str:
        projected = [
            {field: doc[field] for field in fields if field in doc} for doc in documents
        ]
        return json.dumps(projected, indent=rng.choice([2, None]))

    files = [
        (0, dataset, body)
        for dataset in ("dimensions", "facts")
        for body in MALFORMED_FILES
    ]
    files += [(1, "facts", " [ ] "), (1, "dimensions", "[]"), (1, "elemental", "")]
    files += [
        (2, "other", ""),
        (3, "elemental", "id,a,b,c,d,e\n1,2,3,4,5,6\n"),
        (
            3,
            "elemental",
            CSV_HEADER + '#1,"","""",N/A,\\,x\r\n\n,,,,,\n2,,,,,,\n3,,,,,\n4,short',
        ),
        (4, "elemental", CSV_HEADER + "7,,,,,"),
        (4, "dimensions", '[{"_id": 7}, {}]'),
        (4, "facts", '[{"_id": {"$numberLong": "7"}}]'),
    ]
    for batch_id in range(5, 9):
        documents = [_random_document(rng) for _ in range(30)]
        records = [
            _make_elemental_row(rng, doc["_id"])
            for doc in documents
            if type(doc.get("_id")) is str
        ]
        lines = [
            ",".join(map(escape_csv_field, record.values())) + "\n"
            for record in records
        ]
        files += [
            (batch_id, "elemental", CSV_HEADER + "".join(lines)),
            (batch_id, "dimensions", to_json_array(documents, DIMENSIONS_SCHEMA.names)),
            (batch_id, "facts", to_json_array(documents, FACTS_SCHEMA.names)),
        ]
    files += files[-2:]
    rng.shuffle(files)
    columns = ("file_id", "batch_id", "dataset", "body")
    return [
        dict(zip(columns, (file_id, *file)))
        for file_id, file in reversed(list(enumerate(files)))
    ]
