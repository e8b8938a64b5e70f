"""The transaction file load: every record lands in one of two tables. All records are made up."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fxflow.operators import load
from fxflow.operators.load import load_rejects, load_transactions, loaded_transactions

HEADER = "amount,transaction_id,currency,transaction_date,extra,customer_id,transaction_type\n"
DAY = dt.date(2023, 1, 2)


def _load(spark, folder, *files):
    (folder / "in").mkdir()
    for i, text in enumerate(files):
        (folder / "in" / f"{i}.csv").write_text(text, newline="")
    for _ in range(2):  # a load that is run again replaces its own result
        load_transactions(spark, str(folder / "in"), str(folder / "out"))
    return (sorted(map(tuple, loaded_transactions(spark, str(folder / "out")).collect())),
            sorted(map(tuple, load_rejects(spark, str(folder / "out")).collect())))


def test_values_come_back_unchanged(spark, tmp_path):
    rows, rejects = _load(spark, tmp_path, HEADER + (
        '1.5,t1, EUR,2023-01-02,x,"C,""1""","two\nlines\r\nand \\ a"\n'
        ',t2,,,,"",Türkiye \n'
        '-3,t3,"",2023-01-02,,c,in\n'), HEADER + '-3.00,t3,"",2023-01-02,other,c,in\n')
    assert rows == [("t1", 'C,"1"', "two\nlines\r\nand \\ a", Decimal("1.50"), " EUR", DAY),
                    ("t2", "", "Türkiye ", None, None, None), ("t3", "c", "in", Decimal("-3.00"), "", DAY)]
    assert rejects == []


def test_each_bad_record_has_its_first_reason(spark, tmp_path):
    rows, rejects = _load(spark, tmp_path, HEADER + (
        "1,t1,EUR,2023-01-02,,c,in\n1,t1,EUR,2023-01-02,,c,out\n1,t1,EUR,2023-01-02,,c,out\n"
        "1e3,t2,EUR,2023-02-30,,c,in\n1,t3,EUR,2023-02-30,,c,in\n1,t4,EUR\n1,t5,EUR,2023-01-02,,c,in,more\n"
        "1,,EUR,2023-01-02,,c,in\nx,t6,EUR,2023-01-02,,c,in\n1,t6,EUR,2023-01-02,,c,in\n"))
    assert [r[0] for r in rows] == ["t6"]  # its bad record plays no further part
    assert rejects == sorted([
        ("t1,c,in,1,EUR,2023-01-02", "conflicting_id"), *[("t1,c,out,1,EUR,2023-01-02", "conflicting_id")] * 2,
        ("t2,c,in,1e3,EUR,2023-02-30", "bad_number"), ("t3,c,in,1,EUR,2023-02-30", "bad_date"), ("1,t4,EUR", "field_count"),
        ("1,t5,EUR,2023-01-02,,c,in,more", "field_count"), (",c,in,1,EUR,2023-01-02", "missing_id"), ("t6,c,in,x,EUR,2023-01-02", "bad_number")])


def test_headers_decide(spark, tmp_path):
    with pytest.raises(ValueError, match="customer_id"):
        _load(spark, tmp_path, "transaction_id,amount\nt1,1\n")


def test_records_are_grouped_once(spark, tmp_path, monkeypatch):
    (tmp_path / "in.csv").write_text(HEADER + "1,t1,EUR,2023-01-02,,c,in\n1,t1,EUR,2023-01-02,,c,out\n1,t2,EUR,2023-01-02,,c,in\n")
    grouped, by_id = spark.sparkContext.accumulator(0), load.by_id

    @F.udf("boolean")
    def seen(_):
        grouped.add(1)
        return True

    monkeypatch.setattr(load, "by_id", lambda rows: by_id(rows.where(seen("transaction_id"))))
    load_transactions(spark, str(tmp_path / "in.csv"), str(tmp_path / "out"))
    assert grouped.value == 3
    assert [r.transaction_id for r in loaded_transactions(spark, str(tmp_path / "out")).collect()] == ["t2"]
    assert load_rejects(spark, str(tmp_path / "out")).count() == 2
