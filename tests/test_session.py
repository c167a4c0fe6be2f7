"""Jobs write under the session's shared checkpoint folder, one fresh folder per run."""

from __future__ import annotations

from quotesight.session import job_dir, shared_dir


def test_job_folders_are_fresh_and_shared(spark):
    base = shared_dir(spark)
    configured = spark.conf.get("spark.checkpoint.dir")
    assert base == configured.rstrip("/")
    a, b = job_dir(spark, "decorate_rfqs"), job_dir(spark, "decorate_rfqs")
    assert a != b
    assert a.startswith(base + "/quotesight/decorate_rfqs-") and b.startswith(base + "/quotesight/decorate_rfqs-")
