"""Where jobs write: the shared folder from spark.checkpoint.dir, a fresh path per table."""

from __future__ import annotations

from cyclekit.session import new_output_path, shared_dir


def test_shared_dir_is_the_configured_checkpoint_folder(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert shared_dir(spark) == configured.rstrip("/")
    else:
        assert shared_dir(spark) == spark.sparkContext.getCheckpointDir().rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_output_paths_are_fresh_and_inside_the_shared_folder(spark):
    paths = {new_output_path(spark, "some_table") for _ in range(50)}
    assert len(paths) == 50
    assert all(p.startswith(shared_dir(spark) + "/cyclekit/some_table/") for p in paths)
