"""Output folders: under the session's checkpoint folder, new for every run."""

from petroframe.sources import storage


def test_run_folders_are_unique_and_shared(spark):
    root = storage.shared_dir(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = storage.run_dir(spark, "job"), storage.run_dir(spark, "job")
    assert a != b
    assert a.startswith(root + "/runs/job-") and b.startswith(root + "/runs/job-")
