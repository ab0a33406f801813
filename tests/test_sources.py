"""File readers and the catalogue append, on small files written by the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from tillroll.sources.catalogue import append_missing_products
from tillroll.functions.columns import parse_day, parse_sale_time
from tillroll.sources.json_documents import read_json_columns, read_json_records


def test_json_array_document(spark, scratch):
    path = os.path.join(scratch, "catalogue.json")
    with open(path, "w") as f:
        f.write('[{"product_id": "P1", "product_name": "A", "category": null, "cost_price": "1.5", '
                '"retail_price": 2.5},\n {"product_id": "P1", "product_name": "A", "category": null, '
                '"cost_price": "1.5", "retail_price": 2.5}]')
    rows = read_json_records(spark, path).collect()
    assert len(rows) == 2 and rows[0].category is None and rows[0].retail_price == "2.5"


def test_invalid_json_fails(spark, scratch):
    path = os.path.join(scratch, "broken.json")
    with open(path, "w") as f:
        f.write('[{"product_id": "P1", ')
    with pytest.raises(Exception):
        read_json_records(spark, path).collect()


def test_append_missing_products_keeps_existing_rows(spark, scratch):
    table = os.path.join(scratch, "products")
    cat = spark.createDataFrame([("P1", "A", "c", "1", "2"), ("P1", "A", "c", "1", "2")],
                                "product_id string, product_name string, category string, cost_price string, "
                                "retail_price string")
    cat.write.parquet(table)
    inv = spark.createDataFrame([("P1",), ("P2",), ("P2",), ("p1 ",)], "product_id string")
    append_missing_products(spark, table, inv)
    rows = spark.read.parquet(table).collect()
    assert len(rows) == 4
    assert sorted(r.product_id for r in rows if r.product_name is None) == ["P2", "p1 "]


def test_json_documents_are_read_strictly(spark, scratch):
    def put(name, text):
        with open(f"{scratch}/{name}", "w") as f:
            f.write(text)
        return f"{scratch}/{name}"
    good = put("a.json", '[{"product_id": "p1", "cost_price": 1.50}, {"product_id": "p1"}]')
    assert [(r.product_id, r.cost_price) for r in read_json_records(spark, good).collect()] == [("p1", "1.50"), ("p1", None)]
    with pytest.raises(Exception, match="Extra data"):
        read_json_records(spark, put("b.json", '[{"product_id": "p1"}] xx{')).collect()
    columns = put("c.json", '{"product_id": {"0": "p1", "1": "p2"}, "cost_price": {"1": 2}}')
    assert [(r.product_id, r.cost_price) for r in read_json_columns(spark, columns).collect()] == [("p1", None), ("p2", "2")]


#: Made-up names that look like the marks between elements.
ODD_NAMES = ['a, "b"', "}, {", '\\', '\\",', "[{", "", None, "é,\n]", '{"0": "x"},']


def test_large_json_documents_are_read_in_splits(spark, scratch):
    rows = [{"product_id": f"p{i}", "product_name": ODD_NAMES[i % 9], "cost_price": str(i)} for i in range(1500)]
    columns = {n: {str(i): r[n] for i, r in enumerate(rows) if r[n] is not None or i % 2} for n in rows[0]}
    for name, document in ("records", rows), ("columns", {"empty": {}, **columns}):
        with open(f"{scratch}/{name}.json", "w") as f:
            json.dump(document, f, indent=1, ensure_ascii=False)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "30k")
    try:
        assert spark.read.text(f"{scratch}/records.json", lineSep=",").rdd.getNumPartitions() > 2
        found = [read(spark, f"{scratch}/{name}.json").collect()
                 for read, name in ((read_json_records, "records"), (read_json_columns, "columns"))]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = sorted((r["product_id"], r["product_name"] or "", r["product_name"] is None, r["cost_price"]) for r in rows)
    for result in found:
        assert sorted((r.product_id, r.product_name or "", r.product_name is None, r.cost_price) for r in result) == expected


@pytest.mark.parametrize("text", [
    " ", "[", "[{}", "[{}],", "[{},]", "[,{}]", "[{},,{}]", "[{}],[{}]", "[{}]]", '[{"a": "b}]', '[{"a": "\\,"}]', "[1]", "{}",
    '[{"a": 1,}]'])
def test_invalid_record_documents_fail(spark, scratch, text):
    with open(f"{scratch}/bad.json", "w") as f:
        f.write(text)
    with pytest.raises(Exception, match="JSON|Expecting|Extra|Invalid|Unterminated|Illegal"):
        read_json_records(spark, f"{scratch}/bad.json").collect()


@pytest.mark.parametrize("text", [
    '{"a": {"0": 1}', '{"a": {"0": 1},}', '{"a": {"0": 1,}}', '{"a": {,"0": 1}}', '{,"a": {}}', '{"a": {"0": 1}},', '{"a": 1}',
    '{"a": {"0": 1}}, {}', '{"a": {"0": 1, "b": {"0": 1}}', "[]"])
def test_invalid_column_documents_fail(spark, scratch, text):
    with open(f"{scratch}/bad.json", "w") as f:
        f.write(text)
    with pytest.raises(Exception, match="JSON|Expecting|Extra|Invalid|Unterminated|Illegal"):
        read_json_columns(spark, f"{scratch}/bad.json").collect()


def test_documents_without_rows(spark, scratch):
    for text, read in ("", read_json_records), ("[ ]", read_json_records), ("{}", read_json_columns), ('{"a": {}}', read_json_columns):
        with open(f"{scratch}/none.json", "w") as f:
            f.write(text)
        assert read(spark, f"{scratch}/none.json").collect() == []


def test_a_date_followed_by_a_newline_is_no_date(spark):
    row = spark.sql("SELECT '2025-01-02\\n' d, '2025-01-02 03:04:05\\n' t")
    assert row.select(parse_day("d"), parse_sale_time("t")).first() == (None, None)
