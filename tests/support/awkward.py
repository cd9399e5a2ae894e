"""Schema-valid rows that exercise edge cases in the queries.

All names, addresses and malformed CSV lines are synthetic.
"""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.build import (
    SCHEMAS,
    make_arrow_table,
    day,
    make_landing_rows,
    order_line,
    order,
)
from tillbook.sources.tables import ITEMS, ORDERS, PRODUCTS

LARGE_INT = 2**62
SPELLINGS = ["Café", "Cafe\u0301", "CAFÉ "]
TEXTS = ["", " ", None, *SPELLINGS, 'a,"b"', "x\\", "two\r\nlines", "🧺", "\uff21"]


def write_edge_case_tables(sample_dir: str, output_dir: Path) -> None:
    orders, lines = _make_sales()
    edge_case_rows = {
        "stores": [(200 + n, text, text) for n, text in enumerate(TEXTS)],
        "products": [
            (500 + n, text, text, [10.01, None, 0.0][n % 3])
            for n, text in enumerate(TEXTS)
        ],
        "customers": [
            (
                900 + n,
                text and f"{text}@shop.example ",
                text,
                [day(-20), day(40), None][n % 3],
            )
            for n, text in enumerate([*TEXTS, " café", "CAFÉ"])
        ],
        "store_orders": orders,
        "order_items": lines,
        **_make_deliveries(),
    }
    for name, rows in edge_case_rows.items():
        sample = pq.read_table(f"{sample_dir}/{name}.parquet")
        edge_cases = make_arrow_table(SCHEMAS[name], rows)
        combined = pa.concat_tables([sample.cast(edge_cases.schema), edge_cases])
        pq.write_table(combined, output_dir / f"{name}.parquet")


def _make_sales() -> tuple[list[tuple], list[tuple]]:
    """Generate low-cardinality sales data with many ties, long histories and overlapping baskets."""
    rng = random.Random(7)

    def random_arrival_time(base_date: date) -> datetime:
        delay = timedelta(hours=rng.choice([0, 0, 0, 0, 1, 168, 169, 900]))
        return datetime.combine(base_date, time(2, 30)) + delay

    def inject_nulls(row: tuple) -> tuple:
        return (
            *(None if rng.random() < 0.04 else value for value in row[:-1]),
            row[-1],
        )

    orders, lines = [], []
    for order_id in rng.sample(range(65_000, 66_200), 900):
        order_date = day(rng.choice([rng.randint(75, 125), rng.randint(320, 372)]))
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2])):
            store = rng.choice([1, 203, 205, 201, 777])
            customer = rng.choice([1, 1, 900, 904, 905])
            payment = rng.choice(["debit", "Debit", ""])
            orders.append(
                inject_nulls(
                    order(
                        order_id,
                        order_date,
                        store,
                        customer,
                        payment,
                        random_arrival_time(order_date),
                    )
                )
            )
        for _ in range(rng.randint(0, 6)):
            values = (
                rng.randint(500, 514),
                rng.choice([5.0, 5.0, 5.01, 6.5, 10.01, 0.0]),
                rng.choice([1, 1, 1, 2, -1, 0, 6]),
                rng.choice([0.0, -0.0, 0.1, 0.2, 0.35, 0.5]),
            )
            lines.append(
                inject_nulls(
                    order_line(
                        order_id,
                        *values,
                        random_arrival_time(order_date),
                        rng.randint(1, 5000),
                    )
                )
            )
    orders += rng.choices(orders, k=60)
    lines += [
        (*row[:-1], random_arrival_time(row[-1].date()))
        for row in rng.choices(lines, k=200)
    ]

    boundary_cases = {
        -LARGE_INT // 2: (date(1500, 2, 28), datetime(1969, 7, 20)),
        0: (date(1970, 1, 1), datetime(1970, 1, 1)),
        LARGE_INT: (date(2042, 3, 14), datetime(2024, 12, 1)),
        LARGE_INT + 1: (date(9999, 12, 31), datetime(2024, 10, 27, 2, 59, 59, 999_999)),
    }
    for boundary_id, (order_date, loaded_at) in boundary_cases.items():
        orders.append(
            order(boundary_id, order_date, boundary_id, boundary_id, at=loaded_at)
        )
        lines.append(
            order_line(
                boundary_id,
                boundary_id,
                9999.99,
                2**31 - 1,
                at=loaded_at,
                line_id=boundary_id,
            )
        )
        lines.append(order_line(boundary_id - 5, at=loaded_at, line_id=boundary_id - 5))
    for bulk_order_id in range(70_000, 70_004):
        orders.append(order(bulk_order_id, day(100)))
        lines += [
            order_line(bulk_order_id, product)
            for product in rng.sample(range(1, 131), 90)
        ]
    return orders, lines


def _make_deliveries() -> dict[str, list[tuple]]:
    edge_case_lines = {
        PRODUCTS: [
            '500,"""quoted"", name", Café ,+.5',
            '501,"",x\\,5.',
            '502,"""",#,12f',
            "503,Café,Café,10.01",
            "9223372036854775808,too large,Café,1",
            "-7, ,\t,-1.005,",
        ],
        ORDERS: [
            "1,1,1,2025-02-29,wire",
            '"+2","","007","2024-02-29"," wire "',
            "3,1,1,31-01-2025,wire",
            "3,1,7,1500-01-01,wire",
            "70000,1,1,2024-04-09,debit",
            "70001,,1,2024-04-09,debit",
            "٣,1.0,1,0000-00-00",
        ],
        ITEMS: [
            "1,1,500,1,1.005,0",
            "2,2,500,-1,1.005,0.1",
            "3,3,501,3,0.3349,.5",
            '4,3,502,2147483648,"1,5",€1',
            "5,3,-7,2147483647,9999.99,0,0",
        ],
    }
    deliveries = {}
    for layout, lines in edge_case_lines.items():
        header = ",".join(layout.columns)
        lines = [
            *lines,
            "",
            "   ",
            "\t",
            "," * (len(layout.columns) - 1),
            '""',
            "# note",
            header,
        ]
        files = {
            "quoted.csv": [
                "\ufeff" + ",".join(f'"{name}"' for name in layout.columns),
                *lines,
            ],
            "padded.csv": [f"{header} ", lines[0]],
            "blank-header.csv": ["", lines[0]],
            "header-only.csv": [header.upper()],
        }
        rows = [(10**9, "no-first-line.csv", 2, datetime(2025, 4, 9), lines[0])]
        for name, file_lines in files.items():
            rows += make_landing_rows(
                name, file_lines, 10**9 + len(rows), datetime(2025, 4, 9)
            )
        deliveries[layout.landing_table] = rows
    return deliveries
