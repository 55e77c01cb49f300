"""Incident alerts: the same whatever the order of arrival, and each raised once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ticketflow.plans import streams
from ticketflow.sources.tables import read_table

from compare import spark_rows


@pytest.mark.parametrize("backwards", [False, True])
def test_order_and_restarts_change_nothing(spark, odd, tmp_path, backwards):
    commands = read_table(spark, odd, "commands").where(F.col("op") == "create")
    cuts = [r[0] for r in commands.selectExpr("explode(array(approx_percentile(seq, 0.3), approx_percentile(seq, 0.7)))").collect()]
    parts = [F.col("seq") <= cuts[0], F.col("seq").between(cuts[0] + 1, cuts[1]), F.col("seq") > cuts[1] - 40]
    source, out = str(tmp_path / "log"), str(tmp_path / "out")
    for part in reversed(parts) if backwards else parts:
        commands.where(part).coalesce(1).write.mode("append").parquet(source)
        got = streams.stream_incident_alerts(spark, odd, out, source)
    assert spark_rows(got) == spark_rows(streams.stream_incident_alerts(spark, odd))
    written = spark.read.parquet(f"{out}/alerts")
    raised = written.where("is_alert").groupBy("location_code", "hour").count()
    assert raised.count() == got.count() and raised.where("count > 1").isEmpty()
    before = written.count()
    streams.stream_incident_alerts(spark, odd, out, source)
    assert spark.read.parquet(f"{out}/alerts").count() == before
