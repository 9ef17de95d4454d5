"""Synthetic league data and helpers to collect shuffle and I/O metrics from the Spark event log."""

import json
import random
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from tests.support import Source, make_team_rows, make_tournament_row

N_EVENTS, FIELD_SIZE = 100, 40
N_TEAMS = N_EVENTS * FIELD_SIZE


def generate_league(name_length: int = 8) -> list[tuple]:
    """Generate synthetic six-member teams as (event_id, placement, player, members) tuples."""
    rng = random.Random(1)
    member_names = [rng.randbytes(name_length // 2).hex() for _ in range(40)]
    return [
        (
            event_id,
            placement,
            f"Player {event_id % 4 * 50 + player}",
            rng.sample(member_names, 6),
        )
        for event_id in range(N_EVENTS)
        for placement, player in enumerate(rng.sample(range(60), FIELD_SIZE), 1)
    ]


def add_league(source: Source, teams: list[tuple]) -> str:
    """Write the teams to `source` and return its path. Every other tournament is dated 2024."""
    return source.add(
        tournaments=[
            make_tournament_row(n, date=f"01 Mar {23 + n % 2}") for n in range(N_EVENTS)
        ],
        appearances=[row for team in teams for row in make_team_rows(*team)],
    ).path


@dataclass
class QueryCost:
    rows_read: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0
    most_rows_shuffled: int = 0
    most_rows_written: int = 0
    final_plans: dict[int, set[str]] = field(default_factory=dict)


@contextmanager
def measured(spark, folder: Path):
    """Yield a `QueryCost` that is populated from the Spark event log when the block exits."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    cost = QueryCost()
    log_dir = folder / "events"
    log_dir.mkdir()
    spark_conf = sc.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        spark_conf.set(key, "false")
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    hadoop_conf = sc.hadoopConfiguration()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks", jvm.scala.Option.empty(), log_uri, spark_conf, hadoop_conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield cost
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (log_dir / "tasks").read_text().splitlines():
        event = json.loads(line)
        if plan := event.get("sparkPlanInfo"):
            cost.final_plans[event["executionId"]] = _collect_plan_operators(plan)
        if task_metrics := event.get("Task Metrics"):
            cost.rows_read += task_metrics["Input Metrics"]["Records Read"]
            shuffle_metrics = task_metrics["Shuffle Write Metrics"]
            output_metrics = task_metrics["Output Metrics"]
            cost.rows_shuffled += shuffle_metrics["Shuffle Records Written"]
            cost.bytes_shuffled += shuffle_metrics["Shuffle Bytes Written"]
            task_rows_shuffled = shuffle_metrics["Shuffle Records Written"]
            cost.most_rows_shuffled = max(cost.most_rows_shuffled, task_rows_shuffled)
            cost.most_rows_written = max(
                cost.most_rows_written, output_metrics["Records Written"]
            )
    assert cost.rows_shuffled, "the event log holds no shuffle"


def _collect_plan_operators(plan: dict) -> set[str]:
    return {plan["nodeName"]}.union(*map(_collect_plan_operators, plan["children"]))
