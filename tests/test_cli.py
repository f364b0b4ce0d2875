"""Tests that the CLI runs each job and reports errors."""

from pathlib import Path

import pytest

from tablewright.cli import main
from tablewright.plans.awards.sql import NOMINATION_COUNTS
from tablewright.sources.raw import raw_path
from tests.odd_rows import AWARD_LINES
from tests.support import assert_matches_sql


def run_commands(*commands: str) -> None:
    for command in commands:
        assert main(command.split()) == 0, command


def test_college_and_maintenance_commands(new_dataset, odd_dir, tmp_path):
    raw = new_dataset()
    college = new_dataset()
    backups = new_dataset()
    common_args = f"--raw {raw.name} --dataset {college.name} --output {tmp_path}"
    run_commands(
        f"--attach {raw.name} {odd_dir} college-stage {common_args} --no-reset",
        f"--no-dumps college-clean --dataset {college.name} --output {tmp_path} --table teacher",
        f"--no-dumps college-refresh {common_args} --resume",
        f"--no-dumps college-publish --raw {raw.name} --name college --folder {tmp_path} --output {tmp_path}"
        " --max-shrinkage 0.1",
        f"college-account --raw {raw.name} --dataset {college.name}",
        f"college-check --dataset {college.name}",
        f"class-count --dataset {raw.name}",
        f"dept-count-log --dataset {raw.name} --dept Math",
        f"backup --source {college.name} --to {backups.name} --tables student takes",
        f"restore --dataset {college.name} --table takes --from-backup {backups.name}",
    )
    assert len(college.tables()) == 8 and backups.tables() == ["student", "takes"]
    run_commands(f"college-rosters --dataset {college.name} --output {tmp_path}")
    assert college.has("roster")
    assert raw.read("dept_count_log").collect() == [(3,)]
    assert not list(tmp_path.glob("output/*/*/input"))


def test_award_and_restaurant_commands(raw, new_dataset, tmp_path):
    awards = new_dataset()
    award_file = tmp_path / "awards.tsv"
    award_file.write_text("\n".join(AWARD_LINES), encoding="utf-8")
    run_commands(
        f"award-text --write counts --input-path {award_file} --output {tmp_path}",
        f"award-load --input-path {award_file} --dataset {awards.name}",
        f"role-counts --input-path {award_file} --dataset {awards.name} --output {tmp_path} --merge-case",
        f"nomination-count --dataset {awards.name} --output {tmp_path}",
        f"leaderboard --dataset {awards.name}",
        f"restaurant-foods --dataset {raw.name}",
        f"average-salary --dataset {raw.name}",
    )
    assert ("Ann Lee", 3) in awards.read("nomination_count").collect()
    assert ("Ann Lee", 1) in awards.read("actress_nominations").collect()
    assert raw.has("restaurant_food") and raw.has("average_salary")


def test_query_and_stream_commands(spark, raw, odd_dir, tmp_path):
    students_path = raw_path(odd_dir, "current_student")
    classes_path = raw_path(odd_dir, "raw_class")
    run_commands(
        f"query --name class_count --data-dir {odd_dir} --save-to {tmp_path}/count",
        f"stream --job average-salary --inbox {raw_path(odd_dir, 'employee')} --folder {tmp_path}/jobs",
        f"stream-takes --inbox {students_path} --folder {tmp_path}/jobs --class-table {raw.name}.raw_class",
        f"stream-orphans --inbox {students_path} --folder {tmp_path}/jobs --class-inbox {classes_path}",
    )
    assert spark.read.parquet(f"{tmp_path}/count").collect() == [(14,)]
    assert {path.name for path in Path(tmp_path, "jobs").iterdir()} == {
        "progress",
        "means",
        "takes",
        "orphans",
    }


def test_merge_commands_are_idempotent_per_batch(spark, raw, odd_dir, tmp_path):
    source_by_target = {
        "nomination-counts": "academy_award",
        "students": "new_student",
        "student-history": "student_updates",
        "enrollments": "enrollment_updates",
    }
    merge_commands = [
        f"merge --into {target} --folder {tmp_path}/{target} --batch {raw_path(odd_dir, table)}"
        for target, table in source_by_target.items()
    ]
    run_commands(
        f"load-enrollments --raw {raw.name} --folder {tmp_path}/enrollments",
        *merge_commands,
    )
    run_commands(f"{merge_commands[0]}/ --save-to {tmp_path}/counts")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/counts"), odd_dir, NOMINATION_COUNTS
    )
    run_commands(
        f"{merge_commands[0]} --batch-id second-delivery --save-to {tmp_path}/doubled"
    )
    doubled_counts_sql = f"SELECT name, 2 * count AS count FROM ({NOMINATION_COUNTS})"
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/doubled"), odd_dir, doubled_counts_sql
    )


def test_validation_failure_returns_exit_code_1_and_prints_error(
    raw, dataset, tmp_path, capsys
):
    assert (
        main(
            f"college-refresh --raw {raw.name} --dataset {dataset.name} --output {tmp_path} --strict".split()
        )
        == 1
    )
    assert "credits are not an integer" in capsys.readouterr().err
    assert (
        main(
            f"college-refresh --raw {raw.name} --dataset {raw.name} --output {tmp_path}".split()
        )
        == 1
    )
    assert "cannot be its output" in capsys.readouterr().err


def test_unknown_query_exits_with_usage_error():
    with pytest.raises(SystemExit, match="2"):
        main(["query", "--name", "nothing", "--data-dir", "."])
