"""Declared schemas: a missing or retyped source column fails before anything is written."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from leadscope.plans.jobs import ingest_leads_table, ingest_paths
from leadscope.sources.schemas import SchemaError, check_schema, to_canonical
from leadscope.sources.tables import read_source


def test_missing_column_fails(spark, sf001):
    df = read_source(spark, sf001, "themes").drop("Cost")
    with pytest.raises(SchemaError, match="missing column Cost"):
        check_schema(df, "themes")


def test_wrong_type_fails(spark, sf001):
    df = read_source(spark, sf001, "leads").withColumn("ID", F.col("ID").cast("string"))
    with pytest.raises(SchemaError, match="ID is string"):
        to_canonical(df, "leads")


def test_ingest_fails_before_writing(spark, scratch_dir):
    bad = os.path.join(scratch_dir, "bad")
    read_source(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "leads").drop("Email").write.parquet(
        f"{bad}/leads.parquet"
    )
    out = os.path.join(scratch_dir, "out")
    with pytest.raises(SchemaError):
        ingest_leads_table(spark, bad, out)
    assert not os.path.exists(out)


def test_ingest_quarantines_rows_without_a_month(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "leads")
    table = ingest_leads_table(spark, sf001, out)
    quarantine = spark.read.parquet(ingest_paths(out)[1])
    distinct = read_source(spark, sf001, "leads").distinct().count()
    assert table.count() + quarantine.count() == distinct
    assert table.where(F.col("ym").isNull()).count() == 0
    assert quarantine.where(F.col("reason").isNull()).count() == 0


def test_missing_table_is_reported_by_spark(spark, scratch_dir):
    from pyspark.errors import AnalysisException

    with pytest.raises(AnalysisException):
        read_source(spark, scratch_dir, "leads")
