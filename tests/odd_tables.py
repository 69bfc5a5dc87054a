"""Generators for small test tables with a high proportion of edge cases.

All values are synthetic, and many are deliberately corrupt. Every transaction table is skewed: duplicates of
one record make up a large share of the rows, and about a third of the rest have a hot sender key, likewise a
hot receiver key. Timestamps have low cardinality, so ties and exact 24-hour gaps are frequent.
"""

import json
from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tallylake.schemas import (
    KNOWN_TYPES,
    MONEY_COLUMNS,
    MONEY_FIELDS,
    RECORD_FIELDS,
    TABLE_SCHEMAS,
)
from tallylake.sources.csv_files import BYTE_ORDER_MARK
from tests.support import (
    RowDict,
    create_arrow_table,
    at,
    make_fact_row,
    make_raw_file,
    make_record,
    make_silver_row,
)

FILES_PER_TABLE = 3

ACCOUNT_CODES = [f"C{number:010d}" for number in range(1, 25)] + [
    f"M{number:010d}" for number in range(1, 14)
]
EDGE_CASE_ACCOUNT_CODES = [
    " C0000000001",
    "c0000000001",
    " M1",
    "m1",
    "Cñ😀",
    "C￮",
    "C😀",
    " ",
    "UNKNOWN",
    "C" + "9" * 3000,
]
TYPES = [*KNOWN_TYPES, "TRANSFER", "TRANSFER", "CASH_OUT", "CASH_OUT"]
EDGE_CASE_TYPES = [
    "CASH-OUT",
    "transfer",
    " Transfer ",
    "tranſfer",
    "TRANSFER\t",
    "cash in",
    " ",
    "INTERNATIONAL_WIRE",
]
# Hour 1610.5 falls in the daylight saving time gap of the test session's time zone.
HOURS = [
    1,
    2,
    24,
    25,
    26,
    48,
    49,
    220,
    240,
    244,
    380,
    384,
    420,
    430,
    576,
    577,
    600,
    601,
    743,
]
EDGE_CASE_HOURS = [0, -30, 1.5, 25 + 1 / 3.6e9, 744, 800, 1610.5]
EDGE_CASE_STEPS = [
    "0",
    "-30",
    "1.5",
    "+2",
    " 25 ",
    "2.4e1",
    "745",
    "1610.5",
    "999999",
    "1e6",
    "73d",
    "0x10",
    " ",
    "NaN",
]
AMOUNTS = [
    0.0,
    0.0,
    5.0,
    5.0,
    99.99,
    1000.0,
    12345.67,
    200000.0,
    200000.01,
    999999.99,
    1e6,
    20000000.75,
]
EDGE_CASE_AMOUNTS = [
    0.125,
    1.005,
    -0.004,
    -0.5,
    -1.0,
    -75.0,
    200000.004,
    200000.005,
    9.1e15,
    1e16,
    1e300,
    None,
]
NON_FINITE_VALUES = [float("nan"), float("inf"), float("-inf")]
EDGE_CASE_MONEY_STRINGS = [
    "5",
    "5.00",
    "5.",
    ".5",
    " 7.25 ",
    "+3",
    "-75",
    "0.125",
    "1.005",
    "1.25E7",
    "1e-400",
    "9.1e15",
]
MALFORMED_MONEY = [
    "1e16",
    "1e400",
    "NaN",
    "Infinity",
    "12,480.50",
    "5f",
    "0x1p3",
    "5\n",
    "\t5",
    "٣",
    "1.2.3",
    ".",
    " ",
]
EDGE_CASE_FLAGS = ["true", " Yes ", "T", "N", "false", "2", "1.0", "\t1", " ", "yeſ"]
MISSING_STRINGS = [None, ""]

TYPE_DIMENSION_VALUES = [
    "TRANSFER",
    "CASH_OUT",
    "CASH_IN",
    "PAYMENT",
    "DEBIT",
    "cash-out",
    "REFUND",
    "INTERNATIONAL_WIRE",
]


class _RandomDataGenerator(Random):
    def mostly(
        self, common_values: list, edge_cases: list, edge_case_rate: float = 0.1
    ):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else common_values
        )

    def code(self, hot_code: str) -> str:
        return (
            hot_code
            if self.random() < 1 / 3
            else self.mostly(ACCOUNT_CODES, EDGE_CASE_ACCOUNT_CODES)
        )

    def label(self) -> bool | None:
        return self.choice([False, False, False, False, True, True, None])

    def with_repeats(self, rows: list, storm: int) -> list:
        rows_with_duplicates = (
            rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * storm
        )
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates


def write_edge_case_tables(output_dir: Path) -> None:
    rng = _RandomDataGenerator(2025)
    silver_rows = _generate_silver(rng)
    accounts = _generate_accounts()
    tables = {
        "bronze_txns": _generate_bronze(rng),
        "landing_lines": _generate_landing_lines(rng),
        "txn_feed": _generate_feed(rng),
        "silver_txns": silver_rows,
        "dwh_types": [
            {"type_id": type_id, "transaction_type": type_name}
            for type_id, type_name in enumerate(TYPE_DIMENSION_VALUES, 1)
        ],
        "dwh_accounts": accounts,
        "dwh_txns": _generate_facts(rng, accounts),
    }
    write_tables(output_dir, tables)


def write_tables(output_dir: Path, tables: dict[str, list[RowDict]]) -> None:
    """Write each table as multiple Parquet part files. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(FILES_PER_TABLE):
            rows = tables.get(name, [])[part::FILES_PER_TABLE]
            pq.write_table(
                create_arrow_table(rows, schema),
                output_dir / f"{name}.parquet" / f"part-{part}.parquet",
            )


def _generate_records(rng: _RandomDataGenerator, count: int) -> list[RowDict]:
    def generate_record() -> RowDict:
        money_edge_cases = (
            EDGE_CASE_MONEY_STRINGS * 2 + MALFORMED_MONEY + MISSING_STRINGS * 4
        )
        return make_record(
            step=rng.mostly(
                [str(hour) for hour in HOURS], EDGE_CASE_STEPS + MISSING_STRINGS, 0.2
            ),
            type=rng.mostly(TYPES, EDGE_CASE_TYPES + MISSING_STRINGS, 0.2),
            nameOrig=rng.mostly([rng.code(ACCOUNT_CODES[0])], MISSING_STRINGS, 0.03),
            nameDest=rng.mostly([rng.code(ACCOUNT_CODES[-1])], MISSING_STRINGS, 0.03),
            isFraud=rng.mostly(["0", "0", "1"], EDGE_CASE_FLAGS + MISSING_STRINGS),
            isFlaggedFraud=rng.mostly(
                ["0", "0", "1"], EDGE_CASE_FLAGS + MISSING_STRINGS * 4
            ),
            **{
                field: rng.mostly(
                    [str(amount) for amount in AMOUNTS], money_edge_cases, 0.15
                )
                for field in MONEY_FIELDS
            },
        )

    near_duplicates = [
        make_record(),
        make_record(amount="10.00"),
        make_record(oldbalanceDest=None),
        make_record(oldbalanceDest=""),
        make_record(oldbalanceDest=None, newbalanceDest="5.0"),
        make_record(oldbalanceDest="5.0", newbalanceDest=None),
        make_record(step="2", isFraud="1", isFlaggedFraud=None),
        make_record(step="2", isFraud="yes"),
    ]
    return rng.with_repeats(
        near_duplicates + [generate_record() for _ in range(count)], storm=count // 2
    )


def _generate_bronze(rng: _RandomDataGenerator) -> list[RowDict]:
    arrival_hours = [1, 2, 25, 26, 49, 50, 240, 359.9, 360, 400, 601, 601, 760]
    records = _generate_records(rng, 500)
    files = [
        make_raw_file(f"file-{index}.csv", hours, *records[index :: len(arrival_hours)])
        for index, hours in enumerate(arrival_hours)
    ]
    reused_file_name_rows = [
        row | {"line_no": 9000}
        for row in make_raw_file("file-0.csv", 700, make_record(nameOrig="C77"))
    ]
    return [row for file_rows in files for row in file_rows] + reused_file_name_rows


def _generate_landing_lines(rng: _RandomDataGenerator) -> list[RowDict]:
    def generate_csv_lines(field_order: tuple[str, ...], quote: str = "") -> list[str]:
        rows = [dict(zip(field_order, field_order)), *_generate_records(rng, 40)]
        return [
            ",".join(
                quote + (row[name] or "").strip("\n") + quote for name in field_order
            )
            for row in rows
        ]

    header = ",".join(RECORD_FIELDS)
    valid_line = ",".join(make_record().values())
    malformed_lines = [
        "",
        "\r",
        valid_line[:20],
        valid_line + ",extra",
        '"' + valid_line,
        valid_line.replace("C1", 'C"1'),
        valid_line.replace("C1", '"C""1"'),
    ]
    files = {
        "plain.csv": generate_csv_lines(RECORD_FIELDS)
        + malformed_lines
        + [header, "," * 10, valid_line + "\r\r", BYTE_ORDER_MARK + valid_line],
        "marked.csv": [
            bom + line + "\r"
            for bom, line in zip(
                [BYTE_ORDER_MARK] + [""] * 99, generate_csv_lines(RECORD_FIELDS)
            )
        ],
        "quoted.csv": generate_csv_lines(RECORD_FIELDS[::-1], '"'),
        "wrong-header.csv": [header.replace("amount", "Amount"), valid_line],
        "field-twice.csv": [header.replace("amount", "step"), valid_line],
        "only-header.csv": [header],
    }
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    rows += [("first-line-lost.csv", 2, header), ("first-line-lost.csv", 3, valid_line)]
    return [dict(zip(("source_file", "line_no", "line_text"), row)) for row in rows]


def _generate_feed(rng: _RandomDataGenerator) -> list[RowDict]:
    def to_json_payload(record: RowDict) -> str:
        fields = {
            name: value
            for name, value in record.items()
            if value is not None or rng.random() < 0.5
        }
        extra_fields = rng.mostly(
            [{}],
            [{"device": {"amount": "7", "tags": [1, {"step": "9"}]}}, {"Amount": "7"}],
        )
        return json.dumps(fields | extra_fields, ensure_ascii=rng.random() < 0.5)

    valid_json = json.dumps(make_record(amount="300000"))
    edge_cases = [
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "{}",
        f"[{valid_json}]",
        f" {valid_json}\n",
        valid_json[:-1],
        valid_json[:30],
    ]
    edge_cases += [
        valid_json + valid_json,
        f"{valid_json},{valid_json}",
        valid_json + "]",
        valid_json + " x",
        valid_json.replace('"', "'"),
        '{"step": NaN}',
    ]
    edge_cases += [
        json.dumps(make_record(amount=300000)),
        json.dumps(make_record(amount="300000", step=1)),
    ]
    messages = [
        {
            "message_id": 1000 + 7 * index,
            "shard": rng.randrange(3),
            "received_at": at(rng.mostly(HOURS, EDGE_CASE_HOURS))
            + timedelta(seconds=rng.choice([0, 0.25, 3600, 3601])),
            "payload": payload,
        }
        for index, payload in enumerate(
            [
                valid_json,
                *edge_cases,
                *map(to_json_payload, _generate_records(rng, 250)),
            ]
        )
    ]
    return rng.with_repeats(messages, storm=200)


def _generate_silver(rng: _RandomDataGenerator) -> list[RowDict]:
    def generate_row() -> RowDict:
        row = make_silver_row(
            rng.mostly(HOURS, [*EDGE_CASE_HOURS, None, None]),
            type=rng.mostly(TYPES, [*EDGE_CASE_TYPES, ""], 0.2),
            name_orig=rng.code(ACCOUNT_CODES[0]),
            name_dest=rng.mostly(
                [rng.code(rng.choice([ACCOUNT_CODES[0], ACCOUNT_CODES[-1]]))],
                [""],
                0.01,
            ),
            is_fraud=rng.label(),
            is_flagged_fraud=rng.label(),
            **{
                name: rng.mostly(AMOUNTS, EDGE_CASE_AMOUNTS + NON_FINITE_VALUES, 0.15)
                for name in MONEY_COLUMNS
            },
        )
        return row | rng.mostly([{}], [{"datetime": None}], 0.02)

    rows_also_in_bronze = [
        make_silver_row(),
        make_silver_row(2),
        make_silver_row(2, is_fraud=True),
        make_silver_row(2, datetime=None),
    ]
    return rng.with_repeats(
        rows_also_in_bronze + [generate_row() for _ in range(700)], storm=300
    )


def _generate_accounts() -> list[RowDict]:
    codes = [
        "C1",
        "C2",
        *ACCOUNT_CODES[:-3],
        ACCOUNT_CODES[-1],
        *EDGE_CASE_ACCOUNT_CODES[::2],
        EDGE_CASE_ACCOUNT_CODES[-1],
        ACCOUNT_CODES[1],
        "C1",
    ]
    return [
        {"account_id": 1 + 1000 * index, "account_code": code}
        for index, code in enumerate(codes)
    ]


def _generate_facts(
    rng: _RandomDataGenerator, accounts: list[RowDict]
) -> list[RowDict]:
    account_ids = [account["account_id"] for account in accounts]
    id_by_code = {
        account["account_code"]: account["account_id"] for account in accounts
    }

    def pick_account_id(*hot_codes: str) -> int:
        return (
            id_by_code[rng.choice(hot_codes)]
            if rng.random() < 1 / 3
            else rng.mostly(account_ids, [-5, account_ids[-1] + 1], 0.05)
        )

    def pick_amount() -> Decimal | None:
        edge_cases = [
            None,
            None,
            Decimal("-0.01"),
            Decimal("0.99"),
            Decimal("-75"),
            Decimal("4000000000000000.01"),
        ]
        return rng.mostly([Decimal(str(amount)) for amount in AMOUNTS], edge_cases)

    def generate_fact(transaction_id: int) -> RowDict:
        return make_fact_row(
            transaction_id,
            pick_account_id(ACCOUNT_CODES[0]),
            pick_account_id(ACCOUNT_CODES[0], ACCOUNT_CODES[-1]),
            rng.mostly(HOURS, [*EDGE_CASE_HOURS, None, None]),
            type_id=rng.choice([1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 8, 9]),
            is_fraud=rng.mostly([False], [True, None], 0.15),
            is_flagged_fraud=rng.label(),
            **{name: pick_amount() for name in MONEY_COLUMNS},
        )

    rows_also_in_silver = [
        make_fact_row(1, account_ids[0], account_ids[1]),
        make_fact_row(2, account_ids[-1], account_ids[1], 2, is_fraud=None),
    ]
    return rows_also_in_silver + [
        generate_fact(transaction_id)
        for transaction_id in rng.sample(range(3, 10**12), 700)
    ]
