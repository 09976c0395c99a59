"""Run folders live under the session's checkpoint folder and never repeat."""

from larder.sources.workspace import run_dir, shared_dir


def test_run_folders_are_fresh_and_under_the_checkpoint_folder(spark):
    base = shared_dir(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert base == configured.rstrip("/")
    first, second = run_dir(spark, "report"), run_dir(spark, "report")
    assert first != second
    assert first.startswith(base + "/report-") and second.startswith(base + "/report-")
