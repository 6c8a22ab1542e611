"""The shared work folder and the recommended settings."""

from __future__ import annotations

from diecast.session import recommended_conf, shared_dir, work_dir


def test_work_dirs_are_new_folders_under_the_checkpoint_folder(spark):
    base = shared_dir(spark)
    a, b = work_dir(spark, "reports"), work_dir(spark, "reports")
    assert a != b
    assert a.startswith(base.rstrip("/") + "/reports-")


def test_recommended_settings_keep_adaptive_execution_on():
    conf = recommended_conf()
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    conf["spark.sql.adaptive.enabled"] = "false"
    assert recommended_conf()["spark.sql.adaptive.enabled"] == "true"
