"""Helpers for inspecting a DataFrame's physical plan and all the plans executed by a job."""

import json
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"\bExchange ", explain_plan(df)))


def assert_scalable_plan(df: DataFrame) -> None:
    """Fail on cross joins, row-at-a-time Python UDFs, or single-partition shuffles (except of partial aggregates)."""
    plan = explain_plan(df)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan), plan
    for exchange_child in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert "partial_" in exchange_child, plan


def collect_executed_plan_nodes(
    spark: SparkSession, job: Callable[[], DataFrame], log_dir: Path
) -> list[dict]:
    """Run a job and return all plan nodes from its event log, including those of eager actions."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        job().write.format("noop").mode("append").save()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()

    events = map(json.loads, (log_dir / "events").read_text().split("\n")[:-1])
    nodes = [
        e["sparkPlanInfo"] for e in events if e["Event"].endswith("SQLExecutionStart")
    ]
    for node in nodes:
        nodes += node["children"]
    return nodes


def count_scans(nodes: list[dict], table: str) -> int:
    return sum(
        f"/{table}.parquet" in node["metadata"].get("Location", "") for node in nodes
    )
