"""Run folders live under the session's shared checkpoint folder."""

from __future__ import annotations

from procura.session import RECOMMENDED_CONF, checkpoint_root, run_folder


def test_run_folders_are_unique_and_shared(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first != second
    assert first.startswith(f"{root}/procura/job-") and second.startswith(f"{root}/procura/job-")


def test_recommended_settings_keep_the_ui_off():
    assert RECOMMENDED_CONF["spark.ui.enabled"] == "false"
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
