"""Tests for physical plans, cluster execution and non-default session configurations."""

import re
import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from roadpanel import runtime
from roadpanel.jobs import all_jobs
from roadpanel.layout import MONTHLY_SOURCES
from roadpanel.models.moments import Moments
from roadpanel.operators import correlation
from roadpanel.plans import (
    cleaning,
    extracts,
    profiling,
    rates,
    revisions_sql,
    scores,
    trends,
)
from roadpanel.plans.revisions import refresh_district_rates
from tests.compare import assert_matches_sql
from tests.physical_plans import (
    count_scans,
    count_shuffles,
    collect_executed_plan_nodes,
    explain_plan,
)


@pytest.fixture
def at_scale(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("read_source_cells", 0),
        ("infer_source_schemas", 0),
        ("split_rows", 0),
        ("load_typed_sources", 0),
        ("align_predictions", 1),
        ("model_error_metrics", 1),
        ("seasonal_profile", 1),
    ],
)
def test_job_has_expected_shuffle_count(at_scale, tiny_dir, tmp_path, name, shuffles):
    nodes = collect_executed_plan_nodes(
        at_scale, lambda: all_jobs()[name](at_scale, tiny_dir), tmp_path
    )
    assert sum(node["nodeName"] == "Exchange" for node in nodes) == shuffles


@pytest.mark.parametrize(
    "name, row_key", [("iqr_filter", "row_id"), ("residuals", "score_id")]
)
def test_only_aggregates_are_shuffled(at_scale, tiny_dir, tmp_path, name, row_key):
    nodes = collect_executed_plan_nodes(
        at_scale, lambda: all_jobs()[name](at_scale, tiny_dir), tmp_path
    )
    shuffles = [node for node in nodes if node["nodeName"] == "Exchange"]
    assert shuffles and not any(row_key in str(shuffle) for shuffle in shuffles)


def test_panel_scans_each_source_once(spark, tiny_dir, tmp_path):
    nodes = collect_executed_plan_nodes(
        spark, lambda: all_jobs()["rate_panel"](spark, tiny_dir), tmp_path
    )
    assert [count_scans(nodes, table) for table in MONTHLY_SOURCES] == [1, 1, 1, 1]


def test_merge_shuffles_each_source_and_keys_once(at_scale, tiny_dir):
    assert count_shuffles(rates.bounded_accident_rate(at_scale, tiny_dir)) == 2 + 1
    assert count_shuffles(cleaning.outer_merge_sources(at_scale, tiny_dir)) == 3 + 1


def test_scans_use_column_pruning_and_predicate_pushdown(spark, tiny_dir):
    plan = explain_plan(trends.yearly_trend(spark, tiny_dir), "formatted")
    (read_schema,) = re.findall("ReadSchema: (.*)", plan)
    assert (
        read_schema
        == "struct<authority_id:bigint,date_str:string,accident_rate:double>"
    )
    assert "EqualTo(segment,holdout)" in explain_plan(
        scores.residuals(spark, tiny_dir), "formatted"
    )


@pytest.mark.parametrize(
    "job", [extracts.first_rows_by_district, profiling.top_correlates_by_authority]
)
def test_window_group_limit_is_applied_before_shuffle(spark, tiny_dir, job):
    assert re.search("WindowGroupLimit.*Partial", explain_plan(job(spark, tiny_dir)))


def test_python_tasks_do_not_require_package_on_executors(tmp_path):
    payload = cloudpickle.dumps((Moments, correlation._make_pair_moments_reducer(3)))
    script = "import pickle, sys; sys.modules['roadpanel'] = None; pickle.load(sys.stdin.buffer)"
    command = [sys.executable, "-c", script]
    subprocess.run(command, input=payload, cwd=tmp_path, check=True, timeout=60)


def test_results_do_not_depend_on_session_settings(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    session.conf.set("spark.sql.ansi.enabled", False)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    refreshed = refresh_district_rates(session, awkward_dir)
    assert_matches_sql(refreshed, awkward_dir, revisions_sql.REFRESH_DISTRICT_RATES)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_actions_preserve_order_and_propagate_errors(spark):
    assert runtime.run_concurrently(
        spark, spark.range(3).count, spark.range(1).count
    ) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
