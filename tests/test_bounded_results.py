"""Reports without one fixed answer, checked against exact brute-force values.

Sketch-based reports must stay within their stated error of the exact counts,
and frequent item sets must equal a plain level-wise count over the baskets.
The exact side is computed in DuckDB and plain Python, independently of Spark.
"""

from __future__ import annotations

import itertools
import math
import os
from collections import Counter

import duckdb
import pytest
from tillroll.operators.cleaning_sql import CLEAN_LINES_CTE
from tillroll.plans import queries

from .compare import TABLES
from .conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    con.execute(f"CREATE TABLE clean_lines AS {CLEAN_LINES_CTE} SELECT * FROM clean")
    return con


def _within(approx: int, exact: int, rel: float = 0.05) -> bool:
    if exact == 0:
        return approx == 0
    return abs(approx - exact) <= rel * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_dataset_profile_within_five_percent(spark, folder):
    path = data_dir(folder)
    approx = queries.approx_dataset_profile(spark, path).collect()[0].asDict()
    exact = queries.dataset_profile(spark, path).collect()[0].asDict()
    for c in ("total_rows", "first_transaction", "last_transaction"):
        assert approx[c] == exact[c], c
    for c in ("unique_invoices", "unique_products", "unique_customers", "unique_countries"):
        assert _within(approx[c], exact[c]), (c, approx[c], exact[c])


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quartiles_within_rank_error(spark, folder):
    path = data_dir(folder)
    got = {r["measure"]: r for r in queries.approx_quantity_price_quartiles(spark, path).collect()}
    con = _duck(path)
    for measure in ("quantity", "unit_price"):
        values = sorted(
            float(v) for (v,) in con.execute(f"SELECT {measure} FROM retail_lines WHERE {measure} > 0").fetchall()
        )
        n = len(values)
        row = got[measure]
        for col, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            v = row[col]
            if n == 0:
                assert v is None
                continue
            # 1-based positions the value occupies in the ascending order.
            first = next(i for i, x in enumerate(values, 1) if math.isclose(x, v, abs_tol=1e-9))
            last = max(i for i, x in enumerate(values, 1) if math.isclose(x, v, abs_tol=1e-9))
            target = math.ceil(p * n)
            slack = 0.01 * n
            assert first - slack <= target <= last + slack, (measure, col, v, first, last, target)


def _brute_force_itemsets(item_lists: list[set[str]], min_baskets: int) -> dict[tuple[str, ...], int]:
    """Level-wise count of every item set of size >= 2 in at least ``min_baskets`` baskets."""
    singles = Counter(i for basket in item_lists for i in basket)
    frequent = {(i,) for i, c in singles.items() if c >= min_baskets}
    out: dict[tuple[str, ...], int] = {}
    size = 2
    while frequent:
        items = sorted({i for s in frequent for i in s})
        counts: Counter = Counter()
        for basket in item_lists:
            present = [i for i in items if i in basket]
            for combo in itertools.combinations(present, size):
                if all(sub in frequent for sub in itertools.combinations(combo, size - 1)):
                    counts[combo] += 1
        frequent = {s for s, c in counts.items() if c >= min_baskets}
        out.update({s: counts[s] for s in frequent})
        size += 1
    return out


def _baskets_from_duck(path: str) -> list[set[str]]:
    rows = _duck(path).execute(
        "SELECT invoice_no, stock_code FROM clean_lines WHERE transaction_type = 'Sale' AND stock_code IS NOT NULL"
    ).fetchall()
    by_invoice: dict[str, set[str]] = {}
    for invoice, code in rows:
        by_invoice.setdefault(invoice, set()).add(code)
    return list(by_invoice.values())


def _itemsets(df) -> dict[tuple[str, ...], int]:
    out = {}
    for r in df.collect():
        assert r["size"] == len(r["items"])
        assert list(r["items"]) == sorted(r["items"])
        out[tuple(r["items"])] = r["baskets"]
    return out
