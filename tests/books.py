"""Builders for small test loan books. All customers, loans, amounts and data quality issues are synthetic."""

import random
from datetime import datetime, timedelta
from functools import cache
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from duebook.layouts import CUSTOMERS, LOANS, SPENDING, Layout
from duebook.sources.book import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
_ids = count(1)

INVALID_DATES = [
    None,
    "",
    "31-02-2023",
    "1-13-2024",
    "2024-01-22",
    "22/01/2024",
    "22-01-24",
    " 22-01-2024",
    "22-01-2024\n",
]
EDGE_CASE_DATES = ["1-1-0001", "05-10-1582", "29-2-2000", "30-06-2024", "31-12-9998"]
EDGE_CASE_AMOUNTS = [None, 0, -5, -105, 1, 2**31 - 1, -(2**31)]
EDGE_CASE_NAMES = [
    None,
    "",
    "\tAda ",
    "ADA",
    "Stone, Jr.",
    'Al "Ace"',
    "Zoë",
    "李",
    "two\nlines",
    "#1",
    "back\\slash",
]


def write_table(path: Path, table: str, records) -> None:
    columns = (column.split() for column in SCHEMAS[table].split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(records), schema), path)


def write_book(book_dir: Path, **tables) -> str:
    """Write all loan book tables as Parquet, leaving unspecified tables empty."""
    for table in SCHEMAS:
        write_table(book_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(book_dir)


def installment(
    customer="C1", month=1, paid=100, day=10, year=2021, **overrides
) -> dict:
    """Build an installment record with 100 USD due on the 22nd."""
    return {
        "record_id": next(_ids),
        "customer_id": customer,
        "first_name": " Ada",
        "last_name": " Stone",
        "loan_id": f"loan-{customer}",
        "loan_category": "Auto",
        "nr_of_months": 6,
        "due_amount_in_usd": 100,
        "due_date": f"22-{month:02}-{year}",
        "payment_date": f"{day}-{month:02}-{year}",
        "payment_amount_in_usd": paid,
        "received_at": datetime(year, month, 28),
    } | overrides


def statement(customer="C1", month=1, balance=1000, year=2021, **overrides) -> dict:
    return {
        "statement_id": next(_ids),
        "customer_id": customer,
        "first_name": " Ada",
        "last_name": " Stone",
        "spend_rate": "Low",
        "available_money_rate": "Medium",
        "spend_money_in_usd": 200,
        "available_money_in_usd": balance,
        "month": f"01-{month:02}-{year}",
        "received_at": datetime(year, month, 28),
    } | overrides


def contract(customer="C1", start_month="01-01-2021", term=6) -> dict:
    """Build a loan contract record with installments of 100 USD."""
    terms = {
        "start_month": start_month,
        "nr_of_months": term,
        "due_amount_in_usd": 100,
        "due_day": 22,
    }
    return {
        "loan_id": f"loan-{customer}",
        "customer_id": customer,
        "loan_category": "Auto",
    } | terms


def valid_id(number: int) -> str:
    digits = f"{number:09}"
    return (
        digits
        + "0123456789X"[
            sum(weight * int(digit) for weight, digit in enumerate(digits, 1)) % 11
        ]
    )


def csv_line(record: dict, layout: Layout) -> str:
    def format_field(value) -> str:
        text = "" if value is None else str(value).replace("\n", " ")
        return (
            '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text
        )

    return ",".join(format_field(record[name]) for name in layout.names)


@cache
def awkward_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate a loan book with dirty data, extreme values and key skew (one customer holds a third of the loans)."""
    rng = random.Random(seed)

    def perturb(default, alternatives, probability=0.04):
        return rng.choice(alternatives) if rng.random() < probability else default

    def random_names() -> dict:
        return {
            "first_name": perturb(" Ada", EDGE_CASE_NAMES),
            "last_name": perturb(" Stone", EDGE_CASE_NAMES),
        }

    def random_received_at(year: int, month: int) -> datetime:
        delay = timedelta(
            days=perturb(0, [-40, 90, 91, 400, 1100], 0.2),
            microseconds=perturb(0, [1], 0.3),
        )
        return datetime(year, month, 28) + delay

    def format_noisy_date(day: int, year: int, month: int) -> str | None:
        return perturb(
            rng.choice(["{}-{}-{}", "{:02}-{:02}-{}"]).format(day, month, year),
            INVALID_DATES + EDGE_CASE_DATES,
            0.06,
        )

    def to_year_month(month_index: int) -> tuple[int, int]:
        return 2022 + month_index // 12, month_index % 12 + 1

    def add_duplicates(records: list[dict]) -> list[dict]:
        records = records + rng.choices(records, k=len(records) // 8)
        return rng.sample(records, len(records))

    valid_ids = [
        valid_id(number)
        for number in (1, 2, 6, 11, 20, 100000006, 123456789, 987654321)
    ]
    malformed_ids = [
        valid_ids[0][1:],
        valid_ids[2].lower(),
        valid_ids[3] + " ",
        "0000000018",
        "00000001é9",
        "",
        "#7",
    ]
    customer_ids = valid_ids + malformed_ids

    contracts, installments = [], []
    for loan_index in range(75):
        borrower_id = perturb(rng.choice(customer_ids), valid_ids[:1], 0.33)
        start = rng.randrange(36)
        term = rng.randint(5, 16)
        due = rng.choice([100, 205, 300, 401])
        loan_fields = {
            "loan_id": f"loan-{loan_index}",
            "loan_category": rng.choice(["Personal", "Auto", "Student"]),
        }
        contracts.append(
            loan_fields
            | random_names()
            | {
                "customer_id": borrower_id,
                "start_month": format_noisy_date(
                    rng.choice([1, 28]), *to_year_month(start)
                ),
                "nr_of_months": perturb(
                    term, [None, 0, -1, term - 1, 2**31 - 1, -(2**31)], 0.2
                ),
                "due_amount_in_usd": perturb(due, EDGE_CASE_AMOUNTS, 0.1),
                "due_day": perturb(22, [None, 0, 1, 30, 31, 32], 0.3),
            }
        )
        for month_index in range(start, start + term):
            year, month = to_year_month(month_index)
            borrower_id = perturb(borrower_id, customer_ids, 0.006)
            for _ in range(perturb(1, [0, 2, 3], 0.15)):
                overrides = {
                    "loan_category": perturb(
                        loan_fields["loan_category"], [None, "auto", "Student "]
                    ),
                    "nr_of_months": perturb(term, [None, 51], 0.01),
                    "due_amount_in_usd": perturb(due, EDGE_CASE_AMOUNTS),
                    "due_date": format_noisy_date(
                        perturb(22, [1, 26, 30]), year, month
                    ),
                    "payment_date": format_noisy_date(
                        rng.choice([3, 22, 23, 26, 30]),
                        *to_year_month(perturb(month_index, [9])),
                    ),
                    "payment_amount_in_usd": perturb(
                        rng.choice([0, due // 2, due - 10, due, due + 30]),
                        EDGE_CASE_AMOUNTS,
                    ),
                    "received_at": random_received_at(year, month),
                }
                installments.append(
                    installment(borrower_id) | loan_fields | random_names() | overrides
                )
    installments += [
        record | {"record_id": next(_ids)} for record in rng.sample(installments, 20)
    ]

    statements = []
    for customer_id in customer_ids[:-3] + ["no loans"]:
        for month_index in range(44):
            year, month = to_year_month(month_index)
            for _ in range(perturb(1, [0, 0, 2, 3], 0.2)):
                overrides = {
                    "spend_rate": perturb("Low", [None, "Medium", "High", "low"], 0.4),
                    "available_money_rate": perturb(
                        "Medium", [None, "Low", "n/a"], 0.3
                    ),
                    "spend_money_in_usd": perturb(
                        rng.choice([9, 10, 100, 300, 500, 501, 2001]), EDGE_CASE_AMOUNTS
                    ),
                    "available_money_in_usd": perturb(
                        rng.choice([50, 90, 100, 205, 2000, 10001]),
                        EDGE_CASE_AMOUNTS,
                        0.2,
                    ),
                    "month": format_noisy_date(perturb(1, [15]), year, month),
                    "received_at": random_received_at(year, month),
                }
                statements.append(statement(customer_id) | random_names() | overrides)

    corrections = [
        rng.choice(installments)
        | {
            "correction_id": correction_id,
            "record_id": perturb(
                rng.choice(installments[:80])["record_id"], [-1, -2, -3, -4], 0.15
            ),
            "change_type": rng.choice(
                ["upsert", "upsert", "upsert", "delete", "DELETE", None]
            ),
        }
        for correction_id in range(120)
    ]
    borrowers = [
        {"customer_id": customer_id} | random_names()
        for customer_id in valid_ids[:-1] * 4 + malformed_ids[-1:]
    ]
    calendar = [
        f"01-{month:02}-{year}"
        for year, month in map(to_year_month, range(3, 44))
        if month != 8
    ]

    def to_raw_lines(records: list[dict], layout: Layout) -> list[dict]:
        corruptions = [
            lambda line: "",
            lambda line: " \t\r",
            lambda line: layout.header,
            lambda line: line + ",",
            lambda line: line + "\r",
            lambda line: line + ".5",
            lambda line: line.rpartition(",")[0],
            lambda line: line.replace(",", ',"', 1),
            lambda line: line.replace(",", " \t, "),
            lambda line: line.replace("Ada", '"' + "a," * 10_000 + '"'),
        ]
        files = {
            name: [layout.header] for name in ("a.csv", "b c+%é.csv", "_late.csv.gz")
        }
        for record in records:
            files[rng.choice(list(files))].append(
                perturb(str, corruptions, 0.15)(csv_line(record, layout))
            )
        files["header only.csv"] = [layout.header]
        return [
            {
                "line_id": next(_ids),
                "file_name": name,
                "line_no": line_no,
                "raw_line": line,
            }
            for name, lines in files.items()
            for line_no, line in enumerate(lines, 1)
        ]

    return {
        "installments": add_duplicates(installments),
        "account_months": add_duplicates(statements),
        "installment_corrections": add_duplicates(corrections),
        "loan_contracts": contracts[3:],
        "borrowers": borrowers,
        "calendar_months": [
            {"month": month} for month in [*calendar, "15-06-2023", "soon"]
        ],
        "loan_csv_lines": to_raw_lines(add_duplicates(installments), LOANS),
        "spend_csv_lines": to_raw_lines(add_duplicates(statements), SPENDING),
        "customer_txt_lines": to_raw_lines(borrowers * 3, CUSTOMERS),
        "calendar_txt_lines": [
            {
                "line_id": line_no,
                "file_name": "dates.txt",
                "line_no": line_no,
                "raw_line": line,
            }
            for line_no, line in enumerate(
                [
                    "",
                    *calendar,
                    *EDGE_CASE_DATES,
                    " 15-6-2023\t, note",
                    "\x1a",
                    "31-02-2023",
                ],
                1,
            )
        ],
    }
