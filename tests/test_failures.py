"""Jobs stop at a failed check and publish nothing after it."""

import os
import tempfile

import pytest
from builders import lots, requests
from pyspark.sql import functions as F

from civic_analytics.operators import quality as Q
from civic_analytics.plans import silver
from civic_analytics.sources import sinks


def test_gate_raises_when_the_join_repeats_or_loses_requests(spark):
    one = spark.createDataFrame([("1",), ("2",)], "request_id string")
    for enriched in (one.union(one), one.limit(1), one.limit(1).union(one.limit(1))):
        with pytest.raises(RuntimeError, match="gate"):
            Q.assert_gate(Q.silver_gate(one, enriched))
    assert Q.assert_gate(Q.silver_gate(one, one))["joined_rows"] == 2


def test_a_failed_gate_publishes_nothing(spark, monkeypatch):
    out = tempfile.mkdtemp(prefix="gate-")
    join = Q.enrich_requests
    monkeypatch.setattr(Q, "enrich_requests", lambda *a, **b: join(*a, **b).withColumn("copy", F.explode(F.array(F.lit(1), F.lit(2)))))
    with pytest.raises(RuntimeError, match="gate"):
        silver.run_silver(spark, requests(spark, [{}]), lots(spark, [{}]), out)
    with pytest.raises(FileNotFoundError):
        sinks.published(spark, out)
    (version,) = os.listdir(os.path.join(out, "versions"))
    assert os.listdir(os.path.join(out, "versions", version)) == ["_staging"]


def test_reconciliation_raises_when_rows_are_lost(spark):
    f = silver.frames_from(requests(spark, [{}, {"unique_key": "x"}]), lots(spark, [{}]))
    counts = Q.reconcile_counts(f.id_tagged, f.lifecycle_tagged, f.lots_tagged)
    checks = Q.reconcile_checks(f.id_tagged, f.lifecycle_tagged, f.lots_tagged)
    Q.check_reconciliation(counts, checks, 2, 1)
    with pytest.raises(RuntimeError, match="raw request"):
        Q.check_reconciliation(counts, checks, 3, 1)
