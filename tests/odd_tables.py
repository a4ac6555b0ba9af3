"""Builders for a small dataset of edge cases.

All data is synthetic, and the malformed numbers, dates and lines are deliberate.
"""

from datetime import date, datetime, time, timedelta, timezone
from decimal import Decimal
from itertools import cycle, product
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from daybook.channels import DROPS
from daybook.monitoring.attempts import SCHEDULED_TASKS
from daybook.sources.tables import INPUT_TABLES
from tests.rows import DROP_HEADER, NOON, make_attempt, day, drop, make_order, make_sale

LONG_TEXT = "pasted description " * 100
PRODUCTS = [
    *(
        "Kettle",
        "kettle",
        "Ketle",
        "Kettles",
        "Mettle",
        " Kettle ",
        "Tea  pot",
        "tea\tpot",
        "\\N",
        "A",
        "B",
    ),
    *("Pan, large", '12" plate', "two\nlines", "cr\r\nlf", "Café", "Café", "Ｋｅttle"),
    *("\U0001f375 cup", "～ cup", "İrem", "ΟΔΟΣ"),
    *(
        LONG_TEXT,
        LONG_TEXT[1:],
        LONG_TEXT + "s",
        LONG_TEXT[:128] + "x" + LONG_TEXT[128:],
        "x" + LONG_TEXT[1:-1] + "x",
    ),
]
REGIONS = [
    "Coast",
    "Coast",
    "Hills",
    "Hills",
    "coast",
    "Plain ",
    "  ",
    "\tNULL",
    "nullable",
]
MISSING_REGIONS = [None, "", "\\N", "\\n", "NULL", " Null "]
CUSTOMERS = [*range(1, 40), *[9] * 15, -1, -65, 0, 2**63 - 1, -(2**63)]
QUANTITIES = [1, 1, 2, 3, 5, 8, -4, 0, None, 2**31 - 1, -(2**31)]
PRICES = [
    None,
    *map(Decimal, "9.99 9.99 10.00 12.50 3.33 30.00 0.00 -5.00 99999999.99".split()),
]
DATE_TEXTS = [
    *(
        "2025-03-04",
        "04/03/2025",
        "03-04-2025",
        "04-Mar-2025",
        "04-mAR-2025",
        "29/02/2024",
        "0001-01-01",
    ),
    *(
        "9999-12-31",
        "1582-10-10",
        "0000-01-01",
        "29/02/2025",
        "13-13-2025",
        "04-March-2025",
        "4/3/2025",
    ),
    *(
        " 2025-03-04",
        "2025-03-4 ",
        "2025-03-04 10:00",
        "2025-03-04\n",
        "2025/03/04",
        "04-a,b-2025",
    ),
    *(
        "\u0662025-03-04",
        "03/17/2025",
        "18-03-2025",
        "04/02/2025",
        "02-04-2025",
        "junk",
        "",
        None,
    ),
]
NUMBER_TEXTS = [
    *(
        "1",
        "2",
        "3",
        "-4",
        "+5",
        " 6 ",
        "007",
        "0" * 40 + "8",
        "-0",
        "2147483647",
        "-2147483648",
    ),
    *(
        "2147483648",
        "9223372036854775808",
        "3.0",
        "1e2",
        "\t7",
        "7\n",
        "\u0663",
        "--1",
        "+",
        "two",
        "\\N",
    ),
]
PRICE_TEXTS = [
    *(
        "9.99",
        "9.99",
        "10",
        " 12.5 ",
        "+0.005",
        "-0.005",
        "1.004" + "9" * 40,
        "99999999.994",
        "99999999.995",
    ),
    *("9" * 45, ".5", "5.", "1,50", "$3", "1e1", "NaN", "Infinity", "", None),
]
ORDER_LINES = [
    "1,2,Pan,Coast,-3,4.5,04/03/2025,2025-03-17 10:00:00.123456",
    "1,2,Pan,Coast,-3,4.5,04/03/2025,2025-03-17 10:00:00.123456",
    '-2,007, "Pan" ,  ,-2147483648,-99999999.99,junk,0001-01-01 00:00:00',
    "\\N,\\N,\\N,\\N,\\N,\\N,\\N,\\N",
    ",,,,,,,",
    "",
    " ",
    "3,2,Pan, large,Coast,1,4.50,2025-03-17,2025-03-17 10:00:00",
    "4,2,Pan,Coast,1",
    "+5,2,Pan,Coast,1,4.50,2025-03-17,2025-03-17 10:00:00",
    "6,\\n,Pan,Coast,1,4.50,2025-03-17,2025-03-17 10:00:00",
    "7,2,Pan,Coast,2147483648,4.50,2025-03-17,2025-03-17 10:00:00",
    "8,2,Pan,Coast,1,4.505,2025-03-17,2025-03-17 10:00:00",
    "9,2,Pan,Coast,1,4.50,2025-03-17,2025-02-30 10:00:00",
    "10,2,Pan,Coast,1,4.50,2025-03-17,2025-03-17 24:00:00",
    "11,2,Pan,Coast,1,4.50,2025-03-17,2025-03-17 10:00:60",
    "12,2,Pan,Coast,1,4.50,2025-03-17,2025-03-17 10:00:00.1234567",
    "2025-03-17 10:00:00,2,2025-03-17,13,Pan,1,Coast,4.50",
    "x," * 20_000,
]
DROP_LINES = [
    'a,1,"Pan, large",Coast,1,4.50,2025-03-17',
    '"b","1","12"" plate","  ","","\\N",""""',
    ",,,,,,",
    "",
    'c,1,12" plate,Coast,1,4.50,2025-03-17',
    'd,1,"Pan" ,Coast,1,4.50,2025-03-17',
    'e,1,"Pan,Coast,1,4.50,2025-03-17',
    "f,1,Pan,Coast,1,4.50",
    "g,1,Pan,Coast,1,4.50,2025-03-17,",
    'h,1,"' + 'very ""long"", ' * 5_000 + '",Coast,1,4.50,2025-03-17',
    DROP_HEADER,
]
HEADERS = [
    DROP_HEADER,
    "\ufeff" + DROP_HEADER,
    "\ufeff\ufeff" + DROP_HEADER,
    '"' + DROP_HEADER.replace(",", '","') + '"',
    DROP_HEADER.replace(",", ";"),
    DROP_HEADER.replace("qty,price", "price,qty"),
    DROP_HEADER.replace("item", "Item"),
    DROP_HEADER + ",qty,note,note",
    "",
    DROP_LINES[0],
]
ORDER_UPDATES = [{}, {}, {"quantity": None}, {"region": "Moved"}, {"txn_date": None}]
STATES = ["success", "failed", "up_for_retry", "running", "FAILED", None]
# Run dates for the two channels. Each has one date the other lacks, and one date is missing from both.
ORDER_DAYS = [day(0), day(1), day(2), day(5), day(6)]
DROP_DAYS = [day(0), day(1), day(3), day(5), day(6)]
BAD_DAY = day(1)
HISTORY_DAYS = [
    date(2024, 2, 29),
    date(2024, 3, 1),
    *(day(-1 - 7 * weeks) for weeks in range(11)),
    day(-2),
]


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_TABLES.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_edge_case_tables(folder: Path) -> str:
    rng = Random(1)
    return write_tables(
        folder,
        raw_sales=_make_orders(rng),
        csv_drop=_make_drops(rng),
        import_lines=_make_import_lines(),
        drop_lines=_make_drop_lines(),
        txn_history=_make_history(rng),
        task_attempts=_make_attempts(rng),
    )


def _make_orders(rng: Random) -> list[dict]:
    choice = rng.choice
    date_strings = cycle(DATE_TEXTS)

    def make_random_order(order_id, run_date, **overrides):
        midnight = datetime.combine(run_date, time(), timezone.utc)
        age = timedelta(
            days=choice([0, 0, -1, 2, 3]), microseconds=choice([0, 1, -3_599_999_999])
        )
        return (
            make_order(
                order_id,
                customer_id=choice(CUSTOMERS),
                product_name=choice(PRODUCTS),
                region=choice(REGIONS),
                quantity=choice(QUANTITIES),
                unit_price=choice(PRICES),
                order_date=next(date_strings),
                created_at=choice([None, *[midnight - age] * 9]),
                run_date=run_date,
            )
            | overrides
        )

    rows = []
    for day_index, run_date in enumerate(ORDER_DAYS):
        base_rows = [
            make_random_order(2**40 + 150 * day_index + i, run_date) for i in range(200)
        ]
        unchanged = [
            row | {"run_date": run_date} for row in rows[10:20] if day_index % 2 == 0
        ]
        retries = [base_rows[0]] * 80 + [
            base_rows[1] | {"quantity": None},
            base_rows[1] | {"created_at": None},
        ]
        placeholders = [make_random_order(0, run_date) for _ in range(25)]
        missing_fields = [
            {"order_id": None},
            {"customer_id": None},
            {"product_name": ""},
            {"product_name": None},
        ]
        missing_fields += [{"region": region} for region in MISSING_REGIONS]
        incomplete = [choice(base_rows) | override for override in missing_fields] * (
            8 if run_date == BAD_DAY else 1
        )
        cross_channel_duplicates = [
            make_order(order_id, run_date=run_date) for order_id in (5, 6)
        ]
        rows += (
            base_rows
            + unchanged
            + retries
            + placeholders
            + incomplete
            + cross_channel_duplicates
        )
    second_of_april = NOON.replace(month=4, day=2)
    return rows + [make_order(7, order_date="04/02/2025", created_at=second_of_april)]


def _make_drops(rng: Random) -> list[dict]:
    choice = rng.choice

    def make_random_drop(txn_id, run_date):
        return drop(
            txn_id,
            cust_id=choice(NUMBER_TEXTS),
            item=choice(PRODUCTS),
            region=choice([*REGIONS, "NULL", "\\N"]),
            qty=choice([*NUMBER_TEXTS, "", None]),
            price=choice(PRICE_TEXTS),
            txn_date=choice(DATE_TEXTS),
            run_date=run_date,
        )

    rows = []
    for run_date in DROP_DAYS:
        sequence_numbers = [
            *rng.sample(range(90), 70),
            "0095",
            65_535,
            65_536,
            65_538,
            2**39,
            "9" * 18,
            "9" * 19,
        ]
        ids = [f"CSV-{run_date}-{number}" for number in sequence_numbers]
        ids += [
            f"CSV-{day(0)}-{100 + run_date.day}",
            ids[0].lower(),
            ids[1] + " ",
            ids[2] + "\n",
            "5",
        ]
        base_rows = [make_random_drop(txn_id, run_date) for txn_id in ids]
        duplicates = [base_rows[0], base_rows[0], make_random_drop(ids[1], run_date)]
        incomplete = [
            choice(base_rows) | {name: choice([None, ""])} for name in DROPS.required
        ]
        rows += (
            base_rows
            + duplicates
            + incomplete
            + [drop("twice", qty="-2", price="10", run_date=run_date)]
        )
    return rows


def _number_lines(lines: list[str], start: int = 1, **file_metadata) -> list[dict]:
    return [
        {"line_no": line_no, "line": line, **file_metadata}
        for line_no, line in enumerate(lines, start)
    ]


def _make_import_lines() -> list[dict]:
    valid_lines = [
        f"{100 + n},{n % 9},Pan,Hills,{n % 4},2.50,2025-03-17,2025-03-17 10:00:00"
        for n in range(600)
    ]
    return [
        *_number_lines(valid_lines + ORDER_LINES, file_name="part-0", run_date=day(0)),
        *_number_lines(ORDER_LINES, file_name="part-0", run_date=day(1)),
        *_number_lines(ORDER_LINES[-2:], file_name="part-1", run_date=day(1)),
        *_number_lines([""], file_name="part-2", run_date=day(1)),
    ]


def _make_drop_lines() -> list[dict]:
    def make_delivery(name, run_date, hours_late, lines, start=1):
        received_at = NOON + timedelta(hours=hours_late)
        return _number_lines(
            lines, start, file_name=name, run_date=run_date, received_at=received_at
        )

    rows = [
        *make_delivery("north.csv", day(0), 0, [DROP_HEADER, *DROP_LINES, *DROP_LINES]),
        *make_delivery("north.csv", day(0), 1, [DROP_HEADER, *DROP_LINES]),
        *make_delivery(
            "North.csv", day(0), 0, [DROP_HEADER, "i,1,Pan,Coast,1,4.50,2025-03-17"]
        ),
        *make_delivery("North.csv", day(0), 50, [DROP_HEADER]),
        *make_delivery("no first line.csv", day(1), 0, DROP_LINES, start=2),
        *make_delivery("north.csv", day(2), 0, [DROP_HEADER]),
    ]
    for number, header in enumerate(HEADERS):
        rows += make_delivery(
            f"outlet {number}.csv", day(1), 0, [header, *DROP_LINES[:5]]
        )
    return rows


def _make_history(rng: Random) -> list[dict]:
    choice = rng.choice
    rows = {}
    for run_date in sorted(HISTORY_DAYS):
        previous_rows = list(rows.values())
        channels = choice(
            [["mysql"], *[["mysql", "csv"]] * 4, ["mysql", "csv", "phone"]]
        )
        for _ in range(choice([20, 60, 60, 60, 150])):
            quantity = choice(
                [quantity for quantity in QUANTITIES if quantity != -(2**31)]
            )
            row = make_sale(
                rng.randrange(1500),
                customer_id=choice([*CUSTOMERS, None, None]),
                product_name=choice([*PRODUCTS, "", *["Kettle"] * 8]),
                region=choice(REGIONS),
                quantity=quantity and abs(quantity),
                unit_price=choice(PRICES),
                txn_date=choice(
                    [
                        *[run_date] * 12,
                        None,
                        day(-2),
                        day(30),
                        date(1, 1, 1),
                        date(9999, 12, 31),
                    ]
                ),
                was_negative_qty=None if quantity is None else quantity < 0,
                source_channel=choice(channels),
            )
            if previous_rows and rng.random() < 0.2:
                row = choice(previous_rows) | choice(ORDER_UPDATES)
            rows[row["txn_id"], row["source_channel"], run_date] = row | {
                "run_date": run_date
            }
    null_revenue_sale = make_sale(
        "x", product_name="Sample", region="Nowhere", quantity=None, unit_price=None
    )
    return [*rows.values(), null_revenue_sale | {"run_date": day(-1)}]


def _make_attempts(rng: Random) -> list[dict]:
    choice = rng.choice
    rows = []
    for dag_id, run, task in product(
        ["chain", "Chain", "100% %s"], range(12), [*SCHEDULED_TASKS, "cleanup"]
    ):
        keys = {"dag_id": dag_id, "run_id": f"run {run}", "run_date": day(run // 2)}
        succeeds_first_try = run % 3 == 0 or rng.random() < 0.5
        attempt_states = (
            ["success"]
            if succeeds_first_try
            else rng.choices(STATES, k=rng.randrange(4))
        )
        for try_number, state in enumerate(attempt_states, 1):
            start = NOON + timedelta(minutes=try_number + run)
            end = start + timedelta(seconds=choice([-1, 0.25, 90, 700]))
            timestamps = {
                "start_date": choice([start, start, start, None]),
                "end_date": choice([end, end, end, None]),
            }
            rows.append(
                make_attempt(task, state, try_number=try_number, **keys, **timestamps)
            )
    return rows + [make_attempt("cleanup", "success", run_id="other tasks only")]
