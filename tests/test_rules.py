"""Row verdicts on single rows changed from one valid order line."""

import pytest
from pyspark.sql import functions as F

from conftest import tables
from tablegate.contract import load_contract
from tablegate.operators.conform import conform
from tablegate.operators.judge import rule_checks, verdict_column, with_zone

# A made-up valid order line in raw text form, in contract column order.
VALID = {
    "row_id": "1", "order_id": "US-2020-000001", "order_date": "1/5/2020", "ship_date": "1/8/2020",
    "ship_mode": "Second Class", "customer_id": "AB-00001", "customer_name": "Ana Example", "segment": "Consumer",
    "country": "United States", "city": "Springfield", "state": "Lomar", "postal_code": "02150",
    "region": "West", "product_id": "OFF-PA-10000001", "category": "Office Supplies", "sub_category": "Paper",
    "product_name": 'Copy Paper, 8.5" x 11"', "sales": "12.5", "quantity": "3", "discount": "0.2",
    "profit": "-4.25",
}

CASES = [
    ({}, True),
    ({"sales": "0", "quantity": "1", "discount": "0", "profit": "-2000"}, True),
    ({"sales": "5000", "quantity": "20", "discount": "0.9", "profit": "2000"}, True),
    ({"sales": "5000.01"}, False),
    ({"sales": "NaN"}, False),
    ({"sales": "abc"}, None),
    ({"sales": "1,234.5"}, None),
    ({"region": None}, None),
    ({"region": None, "city": None}, False),
    ({"quantity": "7.9"}, True),
    ({"quantity": "3000000000"}, None),
    ({"order_date": "01/05/2020"}, True),
    ({"order_date": "2/30/2020"}, False),
    ({"order_date": "1/5/20"}, False),
    ({"order_date": "1/5/2020", "ship_date": "1/1/2020"}, True),
    ({"order_id": "us-2020-000001"}, False),
    ({"order_id": "US-2020-000001\n"}, True),
    ({"customer_id": "ab-00001"}, True),
    ({"region": "West "}, False),
    ({"city": " "}, True),
    ({"city": ""}, False),
    ({"row_id": "x", "segment": None, "product_name": None}, True),
    ({"profit": "-2000.01"}, False),
    ({"discount": "0.95"}, False),
    ({"quantity": "21"}, False),
    ({"quantity": "0"}, False),
    ({"sales": "Infinity"}, False),
]


@pytest.fixture(scope="module")
def contract(spark):
    return load_contract(spark, tables("sf0.001"))


def judge(spark, contract, change):
    row = dict(VALID, **change)
    df = spark.createDataFrame([tuple(row[n] for n in contract.names)],
                               ", ".join(f"{n} string" for n in contract.names))
    return conform(df, contract).select(verdict_column(contract).alias("v")).first()["v"]


@pytest.mark.parametrize("change,expected", CASES)
def test_verdict(spark, contract, change, expected):
    assert judge(spark, contract, change) is expected


def test_contract_has_the_order_line_rules(contract):
    assert len(contract.fields) == 21
    assert [r.rule_id for r in contract.enforced] == [f"R{i}" for i in range(1, 19)]
    assert {r.rule_id for r in contract.noted} == {"U1", "U2"}


def test_required_is_false_on_null_and_others_unknown(spark, contract):
    df = spark.createDataFrame([tuple(None for _ in contract.names)],
                               ", ".join(f"{n} string" for n in contract.names))
    checks = conform(df, contract).select(*[c.alias(r.rule_id) for r, c in rule_checks(contract)]).first()
    for r in contract.enforced:
        assert checks[r.rule_id] is (False if r.kind == "required" else None)


def test_zone_parity_drops_unknown(spark, contract):
    rows = [dict(VALID), dict(VALID, sales="abc"), dict(VALID, region="North")]
    df = spark.createDataFrame([tuple(r[n] for n in contract.names) for r in rows],
                               ", ".join(f"{n} string" for n in contract.names))
    c = conform(df, contract)
    assert sorted(r.zone for r in with_zone(c, contract, "reject").collect()) == ["accepted", "rejected", "rejected"]
    assert sorted(r.zone for r in with_zone(c, contract, "drop").collect()) == ["accepted", "rejected"]
    assert with_zone(c, contract, "drop").where(F.col("sales").isNull()).count() == 0
