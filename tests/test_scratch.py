"""Tests for cleanup of staged intermediate results."""

from roadpanel.runtime import StagingScope, shared_dir, stage, stage_all
from roadpanel.sources.files import exists, glob_names_descending
from roadpanel.streaming.intake import stream_load_uploads


def test_staging_scope_deletes_only_its_own_files_across_threads(spark):
    dfs = {"before": stage(spark.range(1))}
    with StagingScope(spark) as outer_scope:
        with StagingScope(spark):
            dfs["nested"] = stage(spark.range(2))
        dfs["own"] = stage(dfs["before"])
        dfs |= stage_all({"threaded": spark.range(3)})
    dfs["after"] = stage(dfs["own"])
    files = {name: df.inputFiles()[0] for name, df in dfs.items()}

    outer_scope.free()
    outer_scope.free()
    remaining = {name for name, file in files.items() if exists(spark, file)}
    assert remaining == {"before", "nested", "after"}
    assert dfs["after"].count() == 1


def test_stream_cleans_up_staged_batches(spark, tiny_dir):
    staging_glob = f"{shared_dir(spark)}/stage-*"
    before = set(glob_names_descending(spark, staging_glob))
    assert not stream_load_uploads(spark, tiny_dir).isEmpty()
    assert set(glob_names_descending(spark, staging_glob)) == before
