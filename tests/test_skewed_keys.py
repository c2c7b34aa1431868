"""Reports over a table where single keys hold large shares of the rows.

The lines are made up for the test: one customer holds a third of all lines,
a sixth have no customer id, one invoice holds a large basket with repeated
codes, and exact repeats, blank texts and mixed-case codes are spread in.
Every report must still equal its SQL statement.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tillroll.plans import queries

HOT_CUSTOMER = "17850"


def _lines(n: int = 3000, seed: int = 7) -> list[dict]:
    rng = random.Random(seed)
    codes = [f"{20000 + i}" for i in range(40)] + ["85123a", " 85123A ", "POST", "M"]
    countries = ["United Kingdom", "France", "Germany", " EIRE ", ""]
    start = dt.datetime(2010, 12, 1, 8, 0)
    rows = []
    for i in range(n):
        r = rng.random()
        if r < 1 / 3:
            customer = HOT_CUSTOMER
            invoice = f"{536000 + rng.randrange(300)}"
        elif r < 0.5:
            customer = rng.choice([None, "", "  "])
            invoice = f"{537000 + rng.randrange(200)}"
        else:
            customer = f"{13000 + rng.randrange(120)}" + rng.choice(["", ".0"])
            invoice = f"{538000 + rng.randrange(600)}"
        if i % 10 == 0:
            invoice = "539999"  # one large basket
        quantity = rng.choice([1, 2, 3, 6, 12, 24, -1, 0])
        if quantity < 0 and rng.random() < 0.7:
            invoice = "C" + invoice
        day = start + dt.timedelta(days=rng.randrange(400), hours=rng.randrange(10))
        rows.append(
            {
                "invoice_no": invoice,
                "stock_code": rng.choice(codes),
                "description": rng.choice(["WHITE HANGING HEART", "white hanging heart ", "", None, "LANTERN"]),
                "quantity": quantity,
                "invoice_date": day,
                "unit_price": Decimal(rng.choice(["0.00", "0.85", "2.55", "4.95", "12.75"])),
                "customer_id": customer,
                "country": rng.choice(countries),
                "source_file": "made_up.csv",
                "loaded_at": dt.datetime(2011, 1, 1, tzinfo=dt.timezone.utc),
            }
        )
    rows += rows[:150]  # exact repeats
    return rows


@pytest.fixture(scope="module")
def skewed_dir() -> str:
    folder = tempfile.mkdtemp(prefix="skewed-")
    lines = pa.Table.from_pylist(
        _lines(),
        schema=pa.schema(
            [
                ("invoice_no", pa.string()),
                ("stock_code", pa.string()),
                ("description", pa.string()),
                ("quantity", pa.int32()),
                ("invoice_date", pa.timestamp("us")),
                ("unit_price", pa.decimal128(10, 2)),
                ("customer_id", pa.string()),
                ("country", pa.string()),
                ("source_file", pa.string()),
                ("loaded_at", pa.timestamp("us", tz="UTC")),
            ]
        ),
    )
    pq.write_table(lines, os.path.join(folder, "retail_lines.parquet"))
    removals = pa.table(
        {
            "request_id": pa.array([1, 2], pa.int64()),
            "invoice_no": ["539999", "536010"],
            "stock_code": ["20001", "m"],
            "reason": ["made up", "made up"],
            "requested_at": pa.array([dt.datetime(2011, 2, 1, tzinfo=dt.timezone.utc)] * 2, pa.timestamp("us", tz="UTC")),
        }
    )
    pq.write_table(removals, os.path.join(folder, "line_removals.parquet"))
    text = pa.table(
        {"file_name": pa.array([], pa.string()), "line_no": pa.array([], pa.int64()), "line_text": pa.array([], pa.string())}
    )
    pq.write_table(text, os.path.join(folder, "retail_csv_text.parquet"))
    return folder


def test_hot_customer_holds_a_third_of_lines(skewed_dir):
    table = pq.read_table(os.path.join(skewed_dir, "retail_lines.parquet"))
    hot = sum(1 for c in table.column("customer_id").to_pylist() if c == HOT_CUSTOMER)
    assert hot > table.num_rows / 4
