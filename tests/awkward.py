"""A small marketplace dataset covering the edge cases that the source exports allow.

All data is synthetic, including the corrupt CSV records. Every ID column is skewed, with one value
in a third of the rows. The data also has nulls in any column, duplicate rows, timestamps that tie
or fall in a DST gap, negative and very large amounts, non-finite coordinates, and sequence numbers
spanning the full 64-bit range.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from martwright.sources import schemas
from martwright.sources.schemas import SOURCE_SCHEMAS

ROW_COUNTS = {
    schemas.ORDERS: 240,
    schemas.ORDER_ITEMS: 900,
    schemas.ORDER_PAYMENTS: 300,
    schemas.ORDER_REVIEWS: 300,
    schemas.PRODUCTS: 220,
    schemas.SELLERS: 60,
    schemas.CUSTOMERS: 300,
    schemas.GEOLOCATION: 700,
    schemas.TRANSLATION: 14,
}
ID_CARDINALITIES = {
    "order_id": 150,
    "customer_id": 120,
    "customer_unique_id": 25,
    "product_id": 130,
    "seller_id": 35,
    "review_id": 100,
}
CITIES = [
    "sao lu",
    "são lu",
    "sa\u0303o lu",
    "SAO  LU ",
    "sao li",
    "so li",
    "rio\tmar",
    "NA",
    "",
]
COMMENTS = [
    'a "b", c',
    "one\ntwo",
    "one\r\ntwo",
    "back\\",
    "N/A",
    " ",
    "😀",
    '"',
    "x, " * 3_000,
]
TEXT_VALUES = {
    "order_status": [
        "delivered",
        "delivered",
        "Delivered ",
        "canceled",
        "out_of_stock",
        "shipped",
    ],
    "payment_type": ["card_credit", "Card_Credit", "bank_slip", "gift_code"],
    "product_category_name": ["a", "b", "c", "d", "\uffff", "😀", "null"],
    "product_category_name_english": ["b", "c", "toys"],
    "review_comment_title": COMMENTS,
    "review_comment_message": COMMENTS,
}
AMOUNTS = ["0.00", "0.01", "-3.50", "19.99", "19.99", "9999999999999.99"]
TIED_TIMESTAMPS = [
    datetime(2017, 10, 15, 0, 30),
    datetime(2017, 10, 14, 23, 59, 59, 999_999),
    datetime(2017, 11, 14, 0, 30),
    datetime(2018, 2, 17, 23, 30),
    datetime(2018, 8, 10),
]
CORRUPT_FIELDS = [
    *(
        "NA",
        '""',
        '"null"',
        " 1",
        "+1",
        "1,5",
        '"1,5"',
        "1.234",
        "1e400",
        "007",
        "٣",
        "9" * 19,
    ),
    *(
        'a"b',
        '"a"b',
        '"open',
        "a\nb",
        '"a\r\nb"',
        '"1\n"',
        '"say ""hi"""',
        "2017-02-30 00:00:00",
    ),
    *(
        "0000-01-01 00:00:00",
        "0001-01-01 00:00:00",
        "2017-10-15 24:00:00",
        "2017-10-15T00:30:00",
    ),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for all twelve tables, in no particular order."""
    rng = random.Random(seed)
    tables = {
        name: _generate_rows(rng, name, count) for name, count in ROW_COUNTS.items()
    }
    tables[schemas.CSV_RECORDS] = [_generate_csv_record(rng) for _ in range(500)]
    tables = {
        name: _assign_shuffled_sequence(rng, rows, schemas.ROW_SEQ)
        for name, rows in tables.items()
    }
    tables[schemas.ORDER_UPDATES] = _generate_updates(
        rng, _generate_rows(rng, schemas.ORDERS, 90)
    )
    tables[schemas.SELLER_UPDATES] = _generate_updates(
        rng, _generate_rows(rng, schemas.SELLERS, 150)
    )
    return tables


def _generate_rows(rng: random.Random, source: str, count: int) -> list[dict]:
    rows = [
        {f.name: _generate_value(rng, f) for f in SOURCE_SCHEMAS[source]}
        for _ in range(count)
    ]
    return rows + rng.sample(rows, count // 8)


def _generate_value(rng: random.Random, field) -> object:
    name = field.name
    data_type = field.dataType
    use_edge_case = rng.random() < 1 / 3
    if rng.random() < 0.06:
        return None
    if name in ID_CARDINALITIES:
        return (
            f"{name[0]}{0 if use_edge_case else rng.randrange(ID_CARDINALITIES[name])}"
        )
    if name.endswith("_city"):
        return rng.choice(CITIES) if use_edge_case else CITIES[0]
    if name.endswith("_state"):
        return rng.choice(["AA", "AA", "AA", "aa"])
    if name.endswith("_prefix"):
        return rng.choice([1000, 1000, 999, 7, 20_000, 99_999])
    if data_type == schemas.TEXT:
        return rng.choice(TEXT_VALUES[name])
    if data_type == schemas.INTEGER:
        return (
            rng.choice([0, -2, 4_000_000_000])
            if rng.random() < 0.05
            else rng.randint(1, 5)
        )
    if data_type == schemas.MONEY:
        return (
            Decimal(rng.choice(AMOUNTS))
            if use_edge_case
            else Decimal(rng.randrange(9_000)) / 100
        )
    if data_type == schemas.DOUBLE:
        if rng.random() < 0.04:
            return rng.choices(
                [float("nan"), 0.0, -0.0, float("inf")], [10, 10, 10, 1]
            )[0]
        return float(rng.randint(-2, 2)) if use_edge_case else rng.uniform(-0.5, 0.5)
    random_timestamp = datetime(2017, 9, 1) + timedelta(
        seconds=rng.randrange(360 * 86_400)
    )
    return rng.choice(TIED_TIMESTAMPS) if use_edge_case else random_timestamp


def _assign_shuffled_sequence(
    rng: random.Random, rows: list[dict], column: str
) -> list[dict]:
    seq_numbers = {-(2**63), 2**63 - 1, *range(-20, 20)}
    while len(seq_numbers) < len(rows):
        seq_numbers.add(rng.choice([-1, 1]) * rng.getrandbits(rng.randint(10, 63)))
    shuffled = rng.sample(sorted(seq_numbers), len(rows))
    return [{column: seq, **row} for seq, row in zip(shuffled, rows, strict=True)]


def _generate_updates(rng: random.Random, rows: list[dict]) -> list[dict]:
    timestamps = [*TIED_TIMESTAMPS, *(datetime(2018, 1, day) for day in range(1, 20))]
    timestamped_rows = [
        {schemas.UPDATED_AT: rng.choice(timestamps), **row} for row in rows
    ]
    updates = _assign_shuffled_sequence(rng, timestamped_rows, schemas.UPDATE_SEQ)
    return updates + rng.sample(updates, 15)


def _generate_csv_record(rng: random.Random) -> dict:
    source = rng.choice(list(SOURCE_SCHEMAS))
    fields = []
    for value in _generate_rows(rng, source, 1)[0].values():
        text = "" if value is None else str(value)
        if rng.random() < 0.07:
            text = rng.choice(CORRUPT_FIELDS)
        elif rng.random() < 0.1 or set(text) & set('",\r\n'):
            text = '"' + text.replace('"', '""') + '"'
        fields.append(text)
    return {"source_name": source, "record_text": ",".join(fields)}
