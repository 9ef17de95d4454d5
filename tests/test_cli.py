import json

import pytest

from tests.awkward_data import RULESET_ERAS, SPECIES_ROWS
from tests.support import make_tournament_snapshot, make_team_rows
from topcut.cli import build_parser, main
from topcut.plans.registry import JOBS
from topcut.sources.warehouse import Warehouse
from topcut.tables import RANKING, Table


def test_help_lists_every_job():
    assert all(name in build_parser().format_help() for name in JOBS)


def test_loads_config_from_environment_and_file(spark, source, target, monkeypatch):
    source.add(species=SPECIES_ROWS, appearances=make_team_rows(1, 1, "Ana", ["Aster"]))
    monkeypatch.setenv("TOPCUT_SOURCE", source.path)
    monkeypatch.setenv("TOPCUT_TARGET", target)
    scoring_path = source.folder / "scoring.json"
    scoring_path.write_text(json.dumps({"points": {"winner": 100}}))
    assert main(["greatness_ranking", "--scoring", str(scoring_path)]) == 0
    assert Warehouse(spark, target).read(RANKING).first().greatness_metric == 100


def test_report_is_printed_and_saved_under_job_name(spark, source, target, capsys):
    source.add(appearances=make_team_rows(1, 1, "Ana", ["Aster"]))
    assert (
        main(["reconcile_tournaments", "--source", source.path, "--target", target])
        == 0
    )
    assert "orphan" in capsys.readouterr().out
    report_df = Warehouse(spark, target).read(
        Table("reconcile_tournaments", {"status": "string"})
    )
    assert report_df.first().status == "orphan"


def test_strict_mode_reports_failure_on_stderr(spark, source, target, capsys):
    source.add(
        ruleset_eras=RULESET_ERAS,
        scraped_tournaments=[make_tournament_snapshot(1, 0, ruleset="Odd")],
    )
    assert (
        main(
            [
                "load_tournaments",
                "--source",
                source.path,
                "--target",
                target,
                "--strict",
            ]
        )
        == 1
    )
    assert "unknown_ruleset: 'Odd'" in capsys.readouterr().err


def test_status_distinguishes_current_and_superseded_paths(spark, target, capsys):
    table = Table("numbers", {"id": "bigint"})
    warehouse = Warehouse(spark, target)
    superseded, pending, current = (
        warehouse.draft(table, spark.range(1)) for _ in range(3)
    )
    warehouse.publish(superseded)
    warehouse.publish(current, unfinished=pending.paths)
    assert main(["status", "--target", target]) == 0
    status = json.loads(capsys.readouterr().out)
    assert status["tables"] == {"numbers": current.paths}
    assert status["superseded"] == [f"{target}/{superseded.paths[0]}"]


def test_rejects_input_with_missing_columns(spark, source, target, capsys):
    species_bytes = (source.folder / "species.parquet" / "0.parquet").read_bytes()
    (source.folder / "appearances.parquet" / "0.parquet").write_bytes(species_bytes)
    assert main(["greatness_ranking", "--source", source.path, "--target", target]) == 1
    assert "lacks the columns event_id" in capsys.readouterr().err
    assert not Warehouse(spark, target).holds(RANKING)
