"""The star schema as loaded, and what its checks report when rows are damaged on purpose."""

import pytest
from pyspark.sql import functions as F

from fxflow.operators import star_schema
from fxflow.plans import batch, warehouse


@pytest.fixture(scope="module")
def loaded(spark, data_root, tmp_path_factory):
    data, target = f"{data_root}/sf0.001", str(tmp_path_factory.mktemp("star"))
    warehouse.star_schema_load(spark, data, target)
    tables = {n: spark.read.parquet(f"{target}/{n}").cache() for n in (*star_schema.DIMENSIONS, "fact_transaction")}
    return data, target, tables


def test_a_correct_load_passes(spark, loaded):
    data, target, tables = loaded
    rows = warehouse.star_schema_facts_check(spark, data, target).collect()
    total = batch.backfill_facts(spark, data).count()
    assert all(r.passed for r in rows)
    assert {d: sum(r.expected_rows for r in rows if r.dimension == d) for d in ("customer", "currency", "date")} == dict.fromkeys(
        ("customer", "currency", "date"), total)


def test_orphans_and_missing_facts_are_reported(spark, loaded):
    data, _, tables = loaded
    expected = batch.backfill_facts(spark, data, extra=["currency"])
    customer = expected.first().customer_id
    lost = tables["dim_customer"].where(F.col("customer_id") != customer)  # its facts are orphans now
    facts = tables["fact_transaction"]
    day = facts.first().date_key
    broken = tables | {"dim_customer": lost, "fact_transaction": facts.where(F.col("date_key") != day)}
    failed = {(r.dimension, r.member): r for r in star_schema.member_counts(expected, broken).where("not passed").collect()}
    assert failed["customer", customer].fact_rows == 0 < failed["customer", customer].expected_rows
    assert [m.replace("-", "") for d, m in failed if d == "date"] == [str(day)]
    with pytest.raises(star_schema.BrokenSchema, match="dim_date"):
        star_schema.require_unique_keys(tables | {"dim_date": tables["dim_date"].union(tables["dim_date"].limit(1))})
