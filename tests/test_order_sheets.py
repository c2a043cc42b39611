"""Text order-sheet landing: reference SQL, completeness and idempotent re-runs."""

from __future__ import annotations

import tempfile

import pytest

from salescope.plans import sales, sales_sql
from salescope.sources.order_sheets import land_order_sheets
from salescope.sources.tables import read_order_text
from tests.conftest import check_against_sql


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_ingest_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    check_against_sql(sales.ingest_order_sheets(spark, folder), sales_sql.INGEST_ORDER_SHEETS_SQL, folder)
    check_against_sql(sales.order_sheet_rejects(spark, folder), sales_sql.ORDER_SHEET_REJECTS_SQL, folder)


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_landing_twice_adds_nothing(spark, odd_dir, scheme):
    scratch = scheme + tempfile.mkdtemp(prefix="landing-")
    text = read_order_text(spark, odd_dir)
    first = land_order_sheets(text, f"{scratch}/lines", f"{scratch}/quarantine")
    second = land_order_sheets(text, f"{scratch}/lines", f"{scratch}/quarantine")
    assert first[0] > 0 and first[1] > 0
    assert second == (0, 0)
    distinct = text.dropDuplicates().count()
    headers = text.where("order_id_number = 'order_id_number'").dropDuplicates().count()
    assert first[0] + first[1] == distinct - headers


def test_cell_rules_hand_cases(spark):
    from salescope.sources.order_sheets import parse_order_sheet

    # made-up sheet rows covering each accepted and rejected cell form
    rows = [
        ("f", 2, "5.0", " 7 ", "9", "2023-02-28 00:00:00", "-1.50", "3.0"),
        ("f", 3, "5", "7", "9", "2023-02-30", "1", "1"),
        ("f", 4, "5", "7", "9", "44115", "1", "1"),
        ("f", 5, "5", "7", "9", "2023-01-01", "", ""),
        ("f", 6, "5", "7", "9", "2023-01-01", "n/a", "1"),
        ("f", 7, "5", "7", "9", "2023-01-01", "1", "two"),
        ("f", 8, "", "7", "9", "2023-01-01", "1", "1"),
        ("f", 9, "5", "#REF!", "9", "2023-01-01", "1", "1"),
        ("f", 10, "order_id_number", "customer_id", "product_id", "order_date", "sales", "quantity"),
    ]
    schema = (
        "file_name string, row_num long, order_id_number string, customer_id string, "
        "product_id string, order_date string, sales string, quantity string"
    )
    got = {r["row_num"]: r for r in parse_order_sheet(spark.createDataFrame(rows, schema)).collect()}
    assert 10 not in got
    assert got[2]["reason"] is None and got[2]["customer_id"] == 7 and got[2]["sales"] == -1.5
    assert got[2]["quantity"] == 3
    assert got[3]["reason"] == "order_date" and got[4]["reason"] == "order_date"
    assert got[5]["reason"] is None and got[5]["sales"] is None and got[5]["quantity"] is None
    assert (got[6]["reason"], got[6]["raw_value"]) == ("sales", "n/a")
    assert got[7]["reason"] == "quantity"
    assert got[8]["reason"] == "order_id_number" and got[8]["raw_value"] == ""
    assert got[9]["reason"] == "customer_id"
