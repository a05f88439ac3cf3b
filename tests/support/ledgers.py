"""Builders for test ledgers. All names, addresses, amounts and malformed strings are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lotledger.sources.schemas import SCHEMAS

_TYPE_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal": Decimal,
}
MAX_AMOUNT = "999999999999999.9999"


def write_table(path: Path, table: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file. Dates, timestamps and decimals may be passed as strings."""
    schema = SCHEMAS[table]

    def cast_value(field, value):
        parser = _TYPE_PARSERS.get(field.dataType.typeName())
        return parser(str(value)) if parser and value is not None else value

    records = [
        {
            field.name: cast_value(field, value)
            for field, value in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_ledger(ledger_dir: Path, **tables: list[tuple] | None) -> str:
    """Write a ledger and return its path. Omitted tables are written empty; tables passed as ``None`` are skipped."""
    for table in SCHEMAS:
        if (rows := tables.get(table, [])) is not None:
            write_table(ledger_dir / f"{table}.parquet", table, rows)
    return str(ledger_dir)


def read_tables(ledger_dir: Path) -> dict[str, list[tuple]]:
    return {
        t: [
            tuple(row.values())
            for row in pq.read_table(ledger_dir / f"{t}.parquet").to_pylist()
        ]
        for t in SCHEMAS
    }


def statement(
    number,
    total=100,
    day="1/6/2024",
    vendor=10,
    sale=1,
    left=0,
    notes=None,
    charges=0,
    charges_vat=0,
):
    return number, sale, vendor, day, total, left, notes, charges, charges_vat


def payment(number, amount, day="2024-06-05", kind="bacs", entered=None):
    """Build a payment row. The ``entered`` timestamp defaults to the start of ``day``."""
    return number, day, kind, amount, entered or day


def lot(number, hammer_price, vat=0, fee=0, fee_vat=0, rate=1, sale=1):
    return sale, number, hammer_price, vat, fee, fee_vat, rate


def edit(edit_id, july_day, statement_row, is_deleted=False):
    return edit_id, f"2024-07-{july_day:02d}", is_deleted, *statement_row


def make_small_tables() -> dict[str, list[tuple]]:
    """Build a ledger of twelve statements, each exercising one report rule as of 2024-06-30."""
    payments = [
        (100, "2024-06-05", "bacs", 1000),
        (100, "2024-06-05", "faster", "234.125"),
        (101, "2024-06-06", "bacs", 450),
        (101, "2024-06-07", "bacs", -50),
        (102, "2024-06-12", "bacs", 90),
        (103, "2024-01-04", "bacs", 50),
        (104, "2024-06-21", "bacs", 70),
        *(
            (number, "2024-06-21", "bacs", 10)
            for number in (105, 106, 107, 108, 110, 111)
        ),
        *(
            (109, "2024-06-21", pay_type, 1)
            for pay_type in ("Cheque ", "contra", "xko", None)
        ),
        (110, "2024-06-21", "bacs", -10),
    ]
    return {
        "auctions": [
            (1, "CV030624", "2024-06-03"),
            (2, "CV100624", "2024-06-10"),
            (3, "VT020124", "2024-01-02"),
            (4, "CV010724", "2024-07-01"),
            (5, "TO010100", "2100-01-01"),
        ],
        "client_accounts": [
            (10, " Acme Ltd ", None, None, None, "ACME"),
            (11, "  ", "Dr", "Sam", "Reed", "S REED"),
            (12, None, None, "Jo", "Park", "J PARK"),
        ],
        "vendor_statements": [
            (100, 1, 10, "04/06/2024", "1234.125", 0, 'paid\r\nin "full", ok', 10, 2),
            (101, 1, 11, "5/6/2024", 500, 100, None, 0, 0),
            (102, 2, 12, "11/06/2024", 90, 0, "", 0, 0),
            (103, 3, 99, "03/01/2024", 50, 0, None, 0, 0),
            (104, 5, 10, "20/06/2024", 70, 0, None, 0, 0),
            (105, 4, 10, "20/06/2024", 10, 0, None, 0, 0),
            (106, 1, 10, "02/01/2024", 10, 0, None, 0, 0),
            (107, 1, 10, None, 10, 0, None, 0, 0),
            (108, 1, 10, "04/06/2024", 0, 0, None, 0, 0),
            (109, 1, 10, "04/06/2024", 10, 0, None, 0, 0),
            (110, 1, 10, "04/06/2024", 10, 0, None, 0, 0),
            (111, 9, 10, "04/06/2024", 10, 0, None, 0, 0),
        ],
        "statement_payments": [
            (*payment, f"{payment[1]}T09:00") for payment in payments
        ],
        "statement_lines": [
            (100, 1, 1000),
            (100, 2, 200),
            (100, 3, "0.005"),
            (101, 4, 500),
            (102, 1, 100),
            (103, 1, 50),
            (104, 1, 0),
        ],
        "auction_lots": [
            (1, 1, 1000, 200, 100, 20, 1),
            (1, 2, 200, 0, 20, 4, 2),
            (1, 3, 999, 0, 0, 0, 1),
            (1, 4, 500, 0, 50, 10, 1),
            (2, 1, 100, 0, 10, 2, 2),
            (3, 1, 50, 0, 5, 1, 9),
            (5, 1, 70, 0, 0, 0, 1),
        ],
        "vat_rates": [(1, 1), (2, 0)],
        "report_routes": [
            *((key, [f"{key.lower()}@example.com"]) for key in ("CV", "VT", "TO")),
            ("master", ["master@example.com", "audit@example.com"]),
        ],
    }


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate a random ledger with nulls, duplicates, ties, boundary values and skewed keys (a third of a table)."""
    rng = random.Random(seed)

    def pick(*values):
        return rng.choice(values)

    def with_noise(value, *edge_cases):
        return value if rng.random() < 0.85 else pick(None, *edge_cases)

    def skewed_key(cardinality):
        return 1 if rng.random() < 1 / 3 else rng.randrange(-2, cardinality + 2)

    def random_amount():
        return with_noise(
            pick(10, 25, 100, "100.005", "99.995", "100.0051", "1234.125"),
            0,
            "0.005",
            "-0.004",
            -25,
            -100,
        )

    def random_date():
        base_date = pick(
            date(2024, 1, 2),
            date(2023, 12, 3),
            date(2024, 5, 31),
            date(2024, 6, 27),
            date(2024, 6, 30),
        )
        return with_noise(
            base_date + timedelta(rng.randrange(-2, 3)), date(2022, 11, 5)
        )

    def random_date_string():
        formats = [
            "{0.day}/{0.month}/{0.year}",
            " {0:%d/%m/%Y} 9:05 ",
            "{0:%d-%m-%Y}",
            "{0:%d %b %Y}",
            "{0:%d %B %Y}",
        ]
        date_format = with_noise(
            pick(*formats, "{0.day}.{0.month}.{0.year}", "{0}"),
            "",
            "31/02/2024",
            "{0:%d/%m/%y}",
            "{0} tbc",
        )
        return date_format and date_format.format(random_date() or date(2024, 6, 1))

    def random_text():
        return pick(
            None,
            "",
            " ",
            "NULL",
            'a, "b"',
            "x\r\ny",
            "x\ny\r",
            "back\\",
            "#1",
            " on hold ",
            "é 👍",
        )

    def random_name():
        return with_noise(
            "".join(
                pick("a", "B", "é", "Ж", "👍", " ", "\t")
                for _ in range(rng.randrange(1, 6))
            ),
            "",
            " ",
        )

    def random_statement_values():
        charges = with_noise(pick(0, "1.255")), with_noise(0)
        return (
            with_noise(skewed_key(30)),
            with_noise(skewed_key(40)),
            random_date_string(),
            random_amount(),
            random_amount(),
            random_text(),
            *charges,
        )

    def random_payment():
        entered = datetime.combine(
            random_date() or date(2024, 7, 9), datetime.min.time()
        )
        entered += timedelta(hours=pick(0, 0, 9, 24), microseconds=pick(0, 0, 1, -1))
        pay_type = with_noise(
            pick("bacs", "bacs", "FASTER", "", " cheque"),
            "Cheque ",
            "contra",
            "XKO",
            "cheque\t",
        )
        amount = with_noise(
            pick(10, 10, 25, 100, -10, -25, "0.004"), 0, "-0.004", 70_000, 260_000
        )
        return with_noise(skewed_key(150)), random_date(), pay_type, amount, entered

    def add_duplicates_and_shuffle(rows):
        rows += rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    edge_case_sale_numbers = [
        "cv1",
        "VT1",
        "VT1",
        "Z",
        "",
        None,
        'Ж,"1',
        "/%1",
        "to010100 ",
        "PM281299",
    ]
    auctions = [
        (sale_id, number, random_date())
        for sale_id, number in enumerate(
            ["CV1", "CV1", "CV2"] * 6 + edge_case_sale_numbers, 2
        )
    ]
    statement_numbers = [*range(-1, 70), *range(73, 150), 65_535, 65_536, 65_538, 2**62]
    statements = {number: random_statement_values() for number in statement_numbers}
    edits = []
    for edit_id in rng.sample(range(1000), 90):
        number = skewed_key(160)
        original = statements.get(number, random_statement_values())
        values = pick(
            original,
            random_statement_values(),
            (*original[:4], random_amount(), *original[5:]),
            (*original[:5], random_text(), *original[6:]),
        )
        edits.append(
            (
                edit_id,
                datetime(2024, 7, pick(1, 2, 3)),
                rng.random() < 0.2,
                number,
                *values,
            )
        )
    lots = [
        (
            skewed_key(30),
            skewed_key(6),
            random_amount(),
            pick(0, random_amount()),
            random_amount(),
            random_amount(),
            with_noise(skewed_key(4)),
        )
        for _ in range(300)
    ]
    return {
        "auctions": [(1, "TO010100", "2100-01-01"), *auctions],
        "client_accounts": [
            (
                ref,
                random_name(),
                with_noise("Dr"),
                random_name(),
                random_name(),
                pick(random_name(), random_text()),
            )
            for ref in range(-1, 120)
        ],
        "vendor_statements": [
            (number, *values) for number, values in statements.items()
        ],
        "statement_payments": add_duplicates_and_shuffle(
            [random_payment() for _ in range(900)]
        ),
        "statement_lines": add_duplicates_and_shuffle(
            [(skewed_key(150), skewed_key(6), random_amount()) for _ in range(500)]
        ),
        "auction_lots": add_duplicates_and_shuffle(
            [*lots, (1, 2, MAX_AMOUNT, f"-{MAX_AMOUNT}", "99999999999.9999", 1, 1)]
        ),
        "vat_rates": [(1, 1), (2, 0), (3, -1), (4, None)],
        "statement_edits": add_duplicates_and_shuffle(edits),
        "report_routes": [
            ("CV", ["cv@example.com", None, "cv2@example.com"]),
            ("VT", []),
            ("TO", [None]),
            ("", ["blank@example.com"]),
            ("master", ["master@example.com"]),
        ],
        "report_runs": [
            (7, "2022-01-01"),
            (9, "2024-05-31"),
            (3, "2024-06-26"),
            (2, "2024-06-27"),
            (1, "2024-06-27"),
            (4, "2024-06-29"),
            (5, "2024-07-02"),
        ],
    }
