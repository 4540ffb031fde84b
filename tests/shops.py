"""Small shop datasets for tests. All people, addresses and corrupted values are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from commerce_lake.schemas import CLIENT_SUMMARY
from commerce_lake.serving.endpoints import ROUTES
from tests.comparison import INPUT_TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1
CLIENT_HEADER = "id_client,nom,email,date_inscription,pays"
PURCHASE_HEADER = "id_achat,id_client,date_achat,montant,produit"

LONG_TEXT = "très longue description " * 60
NAMES = [
    " ann o'brien ",
    "ANN O'BRIEN",
    "Anne O'Brien",
    "Ann O'Brian",
    "\tjean-luc roy\xa0",
    "Zoé",
    "Zoe",
    "Zoe\u0301",
    "иван петров",
    "ユキ",
    'Lee, "Cy"',
    "a",
    "b",
    "ab",
    "😀x",
    "😀y",
    LONG_TEXT,
    LONG_TEXT[1:],
    "a- b+ c",
    "two\nlines",
    " N/A",
    "N/A",
    "\u3000",
    "",
    None,
]
EMAILS = [
    " Ann@Example.TEST ",
    "ann@example.test",
    "office@corp.example",
    "office@corp.example",
    "cy@a.example",
    "dee@b.example",
    "no-at-sign",
    "a@b@c.example",
    "trailing@",
    " ",
    "NULL",
    None,
]
SIGN_UPS = [
    "2023-01-15",
    "2023-01-15",
    "2023-12-31",
    "2024-01-01",
    "2024-02-29",
    "2025-03-01",
    "2025-03-11",
    "1678-01-01",
    "1677-12-31",
    "2023-02-29",
    "2024-1-5",
    "2024-01-05\n",
    "nan",
    None,
]
COUNTRIES = [
    "Valdorie",
    "valdorie",
    " VALDORIE\u2003",
    "Valdorie",
    "Valdorie",
    "Valdorie",
    "RZV",
    "côte d'ylmar",
    "a/b=c%",
    "007",
    " ",
    "#N/A",
    None,
    "x" * 300,
]
AMOUNTS = [
    "10.00",
    "10.00",
    "10",
    "1e1",
    "50.25",
    "100.00",
    "19.995",
    "0.01",
    ".5",
    "5.",
    "+1e2",
    " 7.5 ",
    "12345678.91",
    "1e-9",
    "0",
    "-5",
    "1e14",
    "inf",
    "NaN",
    "12d",
    "12,50",
    "１２",
    "5\n",
    "",
    None,
]
PRODUCTS = [
    "phone",
    " PHONE ",
    "Phone",
    "Phone",
    "laptop",
    "Laptop",
    "k4mini",
    "Écran",
    "écran",
    "Mouse",
    " ",
    "None",
    None,
    LONG_TEXT,
]
TYPOS = ["Phnoe", "Phon", "Ecran", "Laptopxx", "Laptopxxx"]
EDGE_CASE_TIMESTAMPS = [
    "2024-03-31 02:30:00",
    "2024-03-31 03:10:00",
    "2024-10-27 02:30:00",
    "1970-01-01 00:00:00",
    "1969-12-31 23:59:59",
    "1678-01-01 00:00:00",
    "2261-12-31 23:59:59",
    "2262-01-01 00:00:00",
    "2025-03-01 12:00:00",
    "2025-03-01 12:00:01",
    "2025-03-01 00:00:00",
    "2024-02-30 10:00:00",
    "2024-05-05 24:00:00",
    "2024-05-05 10:00:60",
    "2024-05-05",
    "2024-05-05T10:00:00",
    "",
    None,
]
# Offsets in seconds, at and just past the double-charge, basket and 30-day history thresholds.
OFFSETS = [0, 0, 1, 60, 61, 1_800, 1_801, 3_600, 3_601, 86_400, 2_592_000, 2_592_001]
CSV_LINES = [
    "1,a,b,c,d",
    "007, 12 ,N/A,1e3,",
    '"2","x, y","say ""hi""","",z',
    "3,short",
    ",,,,",
    ",,,,,",
    '4,"open,b,c,d',
    '5,"a"b,c,d,e',
    '6,a"b, "c",d",e',
    '""""',
    "REF-12,9,x,inf,p",
    "NA,1.5,x,.5,p",
    "9223372036854775808,-3,x,+2,p",
    "1,a,b,c,d",
    "",
    " \t",
    "\xa0",
    f'8,"{LONG_TEXT}",c,d,e',
]


def write_shop(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables, empty where no rows are given, and return the data directory."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        schema = pa.schema(
            (name, ARROW_TYPES[dtype]) for name, dtype in table.fields.items()
        )
        records = [
            dict(zip(table.columns, row, strict=True))
            for row in tables.get(table.name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{table.name}.parquet"
        )
    return str(data_dir)


def add_line_numbers(rows: list[tuple]) -> list[tuple]:
    """Prepend a 1-based line number to each row."""
    return [(line_no, *row) for line_no, row in enumerate(rows, start=1)]


def write_edge_case_shop(data_dir: Path, seed: int = 7) -> str:
    """Write a shop dataset with nulls, duplicates, ties and boundary values.

    The data is skewed: one client accounts for about a third of the purchases.
    """
    rng = random.Random(seed)
    choice = rng.choice
    known_ids = [*range(1, 70), None, LOWEST_ID, HIGHEST_ID]
    base_time = datetime(2025, 1, 1)

    def make_client(ids: list) -> tuple:
        return (
            choice(ids),
            choice(NAMES),
            choice(EMAILS),
            choice(SIGN_UPS),
            choice(COUNTRIES),
        )

    def make_purchase(ids: range, purchased_at: datetime) -> tuple:
        client_id = choice(
            [1, choice([2, 3, 4, 70, 71, 72, None]), choice([*known_ids, 99])]
        )
        timestamp = (
            choice(EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.15
            else purchased_at.isoformat(" ", "seconds")
        )
        product = choice(TYPOS if rng.random() < 0.02 else PRODUCTS)
        amount = choice(AMOUNTS if rng.random() < 0.5 else AMOUNTS[:6])
        return (
            (None if rng.random() < 0.02 else choice(ids)),
            client_id,
            timestamp,
            amount,
            product,
        )

    def sample_purchase_time() -> datetime:
        day = datetime(2023, 1, 31, 23, 45) + timedelta(
            days=choice([0, 28, 334, 365, 500, 600, 620])
        )
        return day + timedelta(seconds=choice(OFFSETS))

    def make_feed(count: int, make_payload) -> list[tuple]:
        times = [
            base_time + timedelta(hours=12 * rng.randrange(30)) for _ in range(count)
        ]
        rows = [
            (time, feed_id, *make_payload(time)) for feed_id, time in enumerate(times)
        ]
        return rows + rng.sample(rows, count // 10)

    def make_feed_purchase(received_at: datetime) -> tuple:
        delay = choice([*OFFSETS, -1, 43_200, 44_000, 172_800, 172_801])
        return make_purchase(
            range(2_800, 4_000), received_at - timedelta(seconds=delay)
        )

    def make_request(request_id: int) -> tuple:
        return (
            request_id,
            base_time,
            choice([*ROUTES, "/Clients", None, *["/clients"] * 10]),
            choice([1, 2, 99, HIGHEST_ID, None]),
            choice([None, None, 1, 2, 3, 0, 2**31 - 1]),
            choice([None, 1, 7, 7, 100, 101]),
            choice([None, None, "", "Valdorie", "valdorie", "Rzv"]),
            choice([None, "remise", "NOM", *CLIENT_SUMMARY.columns]),
            choice([None, "asc", "desc", "DESC"]),
            choice([None, 0, 1, 20, 21, 50, 51]),
        )

    files = [
        ("clients", 10, ["", " ", CLIENT_HEADER, *CSV_LINES]),
        ("clients", 2, ["\ufeff" + CLIENT_HEADER, CLIENT_HEADER, *CSV_LINES[:3]]),
        ("clients", 3, [PURCHASE_HEADER, *CSV_LINES[:2]]),
        ("achats", -1, [PURCHASE_HEADER, *CSV_LINES]),
        ("achats", 2, [PURCHASE_HEADER.replace(",", ";"), "1;2;3;4;5"]),
        ("achats", 5, [PURCHASE_HEADER]),
        ("achats", 6, [PURCHASE_HEADER, "1"]),
        ("returns", 1, [PURCHASE_HEADER, *CSV_LINES[:2]]),
    ]
    requests = [make_request(request_id) for request_id in range(400)]
    sparse_month_purchase = (5_000, 1, "2021-06-15 09:00:00", "99999999999.99", "Phone")
    tables = {
        "raw_clients": add_line_numbers(
            [make_client([1]), *(make_client(known_ids) for _ in range(220))]
        ),
        "raw_achats": add_line_numbers(
            [make_purchase(range(3_000), sample_purchase_time()) for _ in range(900)]
            + [sparse_month_purchase]
        ),
        "feed_clients": make_feed(
            90, lambda _: make_client([1, 1, 2, 3, 70, 71, 72, 73, None])
        ),
        "feed_achats": make_feed(400, make_feed_purchase),
        "erasure_requests": add_line_numbers(
            [(base_time, n) for n in (1, 1, 70, 99, None, *range(5, 50))]
        ),
        "api_requests": requests + requests[:20],
        "source_lines": add_line_numbers(
            [(name, file_no, line) for name, file_no, lines in files for line in lines]
        ),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_shop(data_dir, **tables)
