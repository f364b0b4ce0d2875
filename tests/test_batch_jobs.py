"""Tests for batch job outputs, reruns and failure handling. All test data is synthetic."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tablewright.errors import (
    BadRowsError,
    ProtectedDatasetError,
    PublicationError,
    TableExistsError,
    TableMissingError,
)
from tablewright.plans.awards import nominations
from tablewright.plans.awards.reports import create_leaderboard
from tablewright.plans.college import accounting, cleaning, quality, sql, staging
from tablewright.plans.college.exports import export_enrollments
from tablewright.plans.college.publishing import PublishedCollege
from tablewright.plans.college.records import RAW_TABLES
from tablewright.plans.college.refresh import (
    STAGING_TABLES,
    rebuild_staging,
    refresh,
    resume_refresh,
)
from tablewright.plans.college.rosters import store_rosters
from tablewright.plans.upkeep import backup, tables
from tablewright.sources.raw import attach_raw, read_raw
from tablewright.sources.run_folder import RunFolder
from tests.odd_rows import AWARD_LINES, RAW_CLASS
from tests.support import (
    assert_matches_sql,
    to_multiset,
    get_data_file_mtimes,
    read_json_records,
)

MALFORMED_LINES = [
    "",
    "\tACTOR\tTrue\tAnn",
    "   ",
    "1990\tACTOR\tTrue\t",
    "1990,ACTOR,True,Ann",
]


def break_down(*_):
    raise RuntimeError("made-up failure")


class TestAwards:
    @pytest.fixture
    def award_file(self, tmp_path):
        path = tmp_path / "awards.tsv"
        path.write_text("\n".join(AWARD_LINES), encoding="utf-8")
        return str(path)

    @pytest.mark.parametrize(
        "job",
        [
            nominations.extract_acting,
            nominations.group_acting,
            nominations.count_from_file,
            nominations.split_by_role,
        ],
    )
    def test_malformed_lines_are_quarantined_unchanged(
        self, spark, award_file, run, job
    ):
        job(spark, award_file, run)
        (rejected_dir,) = Path(run.path).rglob("*rejected")
        assert (
            sorted(record["line"] for record in read_json_records(str(rejected_dir)))
            == MALFORMED_LINES
        )

    def test_role_counts_are_idempotent_and_keep_dumps_per_run(
        self, award_file, dataset, tmp_path
    ):
        runs = [RunFolder.start(str(tmp_path)) for _ in range(2)]
        first, second = (
            to_multiset(nominations.count_by_role(award_file, dataset, run))
            for run in runs
        )
        assert first == second
        assert dataset.tables() == ["actor_nominations", "actress_nominations"]
        for run in runs:
            assert {"name": "Ann Lee", "nominations": 3} in read_json_records(
                f"{run.path}/actor_counts"
            )
            assert [
                {"tag": "actor", "name": "Ann Lee", "tally": 1}
            ] * 3 in read_json_records(run.dump_path("grouped"))
            assert [
                pair["tag"]
                for pair in read_json_records(f"{run.path}/stages/extracted")
            ].count("actress") == 2

    @pytest.mark.parametrize(
        ("dump_stages", "stages"),
        [(True, {"input", "extracted", "grouped"}), (False, set())],
    )
    def test_stage_dumps_can_be_disabled(
        self, raw, dataset, tmp_path, dump_stages, stages
    ):
        run = RunFolder.start(str(tmp_path), dump_stages=dump_stages)
        nominations.count_from_table(raw.read("academy_award"), dataset, run)
        assert {path.parent.name for path in get_data_file_mtimes(run.path)} == {
            "counts",
            *stages,
        }

    def test_grouped_dump_includes_all_nominations_for_hot_key(
        self, frame, dataset, run
    ):
        awards_df = frame(
            "academy_award",
            [(1990, "ACTOR", True, name) for name in ["Busy"] * 60_000 + ["Idle"]],
        )
        nominations.count_from_table(awards_df, dataset, run)
        groups = sorted(read_json_records(run.dump_path("grouped")), key=len)
        assert groups == [
            [{"name": "Idle", "tally": 1}],
            [{"name": "Busy", "tally": 1}] * 60_000,
        ]

    def test_leaderboard_is_sorted_and_reflects_source_inserts(self, dataset, frame):
        dataset.create_table(
            "academy_award", frame("academy_award", [(1990, "ACTRESS", True, "A")])
        )
        assert create_leaderboard(dataset).collect() == [("A", 1)]
        dataset.insert(
            "academy_award", frame("academy_award", [(1991, "ACTRESS", True, "B")] * 2)
        )
        assert dataset.read("nomination_leaderboard").collect() == [("B", 2), ("A", 1)]


class TestStagingAndCleaning:
    def test_staged_files_are_sorted_by_key(
        self, new_dataset, dataset, sample_dir, like_a_cluster
    ):
        staging.stage_takes(
            attach_raw(new_dataset(), sample_dir, "current_student"), dataset
        )
        paths = sorted(get_data_file_mtimes(f"{dataset.location()}/takes_temp"))
        sids = [sid for path in paths for sid in pq.read_table(path)["sid"].to_pylist()]
        assert len(paths) > 1 and sids == sorted(sids)

    def test_export_is_sorted_within_and_across_files(
        self, spark, sample_dir, tmp_path
    ):
        export_enrollments(
            read_raw(spark, sample_dir, "current_student"), f"{tmp_path}/export"
        )
        line_numbers = [
            record["line_number"] for record in read_json_records(f"{tmp_path}/export")
        ]
        assert len(
            get_data_file_mtimes(f"{tmp_path}/export")
        ) > 1 and line_numbers == list(range(1, len(line_numbers) + 1))

    def test_grouped_dump_includes_all_records_for_hot_key(self, frame, dataset, run):
        records = [
            ("S1", "Ann", "Lee", "1/2/2000"),
            *((None, str(n), None, None) for n in range(60_000)),
        ]
        dataset.create_table(
            "student_temp",
            frame("sid string, fname string, lname string, dob string", records),
        )
        cleaning.clean_students(dataset, run)
        small_group, large_group = sorted(
            read_json_records((run / "student").dump_path("grouped")), key=len
        )
        assert small_group == [
            {"sid": "S1", "fname": "Ann", "lname": "Lee", "dob": "2000-01-02"}
        ]
        assert to_multiset(large_group) == to_multiset(records[1:])

    def test_strict_modes_fail_before_writing(self, raw, dataset, run):
        with pytest.raises(BadRowsError, match="credits"):
            staging.stage_classes(raw, dataset, run, strict=True)
        assert dataset.tables() == []
        with pytest.raises(BadRowsError, match="birth dates"):
            quality.check_birth_dates(raw.read("current_student"), strict=True)
        quality.check_birth_dates(
            raw.read("current_student").where("sid = 'S1' OR dob IS NULL"), strict=True
        )

    def test_cleaner_failure_does_not_stop_other_cleaners_or_modify_staging(
        self, spark, raw, dataset, run
    ):
        rebuild_staging(raw, dataset, run)
        spark.sql(f"DROP TABLE {dataset.qualified('student_temp')}")
        staging_mtimes = get_data_file_mtimes(dataset.location())
        with pytest.raises(AnalysisException, match="student_temp"):
            cleaning.run_cleaners(dataset, run)
        assert {"teacher", "takes"} <= set(dataset.tables())
        assert staging_mtimes.items() < get_data_file_mtimes(dataset.location()).items()

    def test_staging_without_reset_fails_on_existing_tables_and_keeps_unrelated_tables(
        self, raw, dataset, run
    ):
        dataset.create_table("unrelated", raw.read("dept_alias"))
        rebuild_staging(raw, dataset, run / "first", reset=False)
        assert set(dataset.tables()) == {"unrelated", *STAGING_TABLES}
        with pytest.raises(TableExistsError):
            rebuild_staging(raw, dataset, run / "second", reset=False)


class TestRefresh:
    def test_refresh_reports_data_quality_issues(self, raw, new_dataset, run):
        refresh(raw, new_dataset(), run)

        def read_report_values(report, column):
            return {
                record[column] for record in read_json_records(f"{run.path}/{report}")
            }

        assert read_report_values("class/unreadable_credits", "credits") == {
            "3.5",
            "TBA",
            "",
            "9" * 20,
            "3\n",
        }
        assert read_report_values("teacher/incomplete_names", "instructor") == {
            "cher",
            "",
            "kim\xa0McCoy",
        }
        assert read_report_values("student/unreadable_dates", "sid") == {
            "s4",
            "S7",
            "S9",
            "",
        }
        unmatched_cnos = {"C1-A", "C1-A-B", "C2-H-A", "X9", "X9-A", "-A", "C1–A", "n7"}
        assert read_report_values("takes/unmatched_classes", "cno") == unmatched_cnos

    def test_rosters_and_reconciliation_preserve_tables_and_detect_mismatches(
        self, raw, dataset, run
    ):
        refresh(raw, dataset, replace(run, dump_stages=False))
        mtimes_before = get_data_file_mtimes(dataset.location())
        store_rosters(dataset, run)
        unlisted_cnos = {
            record["cno"]
            for record in read_json_records(f"{run.path}/unlisted_enrollments")
        }
        assert unlisted_cnos == {"C2", "X9", "C1–A", "n7"}
        summary_df = accounting.summarize_reconciliation(
            accounting.reconcile_row_counts(raw, dataset), dataset
        )
        assert ("teacher", 7, 14, 7, 1, 4, 2) in summary_df.collect()
        assert mtimes_before.items() < get_data_file_mtimes(dataset.location()).items()

        dataset.insert("takes", dataset.read("takes_temp").limit(1))
        with pytest.raises(BadRowsError, match="takes"):
            accounting.reconcile_row_counts(raw, dataset)

    def test_no_tables_are_dropped_when_preconditions_fail(
        self, raw, dataset, new_dataset, run
    ):
        dataset.create_table("student", raw.read("new_student"))
        with pytest.raises(ProtectedDatasetError):
            refresh(raw, raw, run)
        with pytest.raises(TableMissingError):
            refresh(new_dataset().create(), dataset, run)
        assert dataset.has("student") and raw.has("raw_class")

    def test_resume_reruns_only_incomplete_steps(
        self, raw, dataset, run, odd_dir, monkeypatch
    ):
        def fail_after_partial_write(college, _):
            college.create_table("takes", college.read("takes_temp").limit(1))
            break_down()

        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            patch.setitem(cleaning.CLEANERS, "takes", fail_after_partial_write)
            refresh(raw, dataset, run / "first")
        mtimes_before = get_data_file_mtimes(dataset.location())

        assert resume_refresh(raw, dataset, run / "second") == {
            *STAGING_TABLES,
            "student",
            "teacher",
        }
        assert {
            path.parent.name
            for path, _ in mtimes_before.items()
            ^ get_data_file_mtimes(dataset.location()).items()
        } == {"takes"}
        assert_matches_sql(dataset.read("takes"), odd_dir, sql.CLEAN_TAKES)

    def test_cleaning_depends_on_staging_and_reruns_after_restaging(
        self, spark, raw, dataset, run, monkeypatch
    ):
        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            patch.setattr(staging, "stage_teaches", lambda *_, **__: break_down())
            refresh(raw, dataset, run / "first")
        completed_tables = set(STAGING_TABLES) - {"teaches"}
        assert set(dataset.tables()) == completed_tables
        assert resume_refresh(raw, dataset, run / "second") == completed_tables
        spark.sql(f"DROP TABLE {dataset.qualified('teaches')}")
        assert resume_refresh(raw, dataset, run / "third") == completed_tables

    def test_publish_is_atomic_for_readers(
        self, spark, raw, new_dataset, run, tmp_path, odd_dir, sample_dir, monkeypatch
    ):
        college = PublishedCollege(spark, "college", str(tmp_path / "published"))
        larger_raw = attach_raw(new_dataset(), sample_dir, *RAW_TABLES)
        with pytest.raises(PublicationError):
            college.current()
        first_version = college.publish(raw, run / "first")
        first_takes_df = college.current().read("takes")

        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            patch.setitem(cleaning.CLEANERS, "teacher", break_down)
            college.publish(larger_raw, run / "failed")
        assert college.current() == first_version

        second_version = college.publish(larger_raw, run / "second")
        assert_matches_sql(college.current().read("takes"), sample_dir, sql.CLEAN_TAKES)
        assert_matches_sql(first_takes_df, odd_dir, sql.CLEAN_TAKES)

        with pytest.raises(PublicationError, match="held back"):
            college.publish(raw, run / "guarded", max_shrinkage=0.5)
        assert college.current() == second_version
        assert college.publish(raw, run / "shrunk") == college.current()
        college.roll_back_to(1)
        assert college.current() == first_version


class TestUpkeep:
    def test_working_copy_is_independent_of_source(self, raw, dataset):
        dataset.create_table("raw_class", raw.read("raw_class"))
        tables.copy_and_count_classes(dataset)
        dataset.insert("raw_class", raw.read("raw_class"))
        assert to_multiset(dataset.read("class2")) == to_multiset(RAW_CLASS)
        with pytest.raises(TableExistsError):
            tables.copy_and_count_classes(dataset)
        assert tables.copy_and_count_classes(dataset, overwrite=True).collect() == [
            (2 * len(RAW_CLASS),)
        ]

    def test_backup_fails_before_writing_if_target_table_exists(self, raw, new_dataset):
        backups = new_dataset()
        backup.back_up(raw, backups, ["new_student"])
        with pytest.raises(TableExistsError):
            backup.back_up(raw, backups, RAW_TABLES)
        assert backups.tables() == ["new_student"]
        assert backup.back_up(raw, backups, RAW_TABLES, overwrite=True).count() == 3
        with pytest.raises(ProtectedDatasetError):
            backup.back_up(raw, raw, RAW_TABLES, overwrite=True)

    def test_corrupt_source_does_not_overwrite_backup(
        self, frame, dataset, new_dataset, tmp_path
    ):
        backups = new_dataset()
        source_path = tmp_path / "raw_class.parquet"
        frame("raw_class", RAW_CLASS).write.parquet(str(source_path))
        backup.back_up(
            attach_raw(dataset, str(tmp_path), "raw_class"), backups, ["raw_class"]
        )
        (source_path / "part-damaged.parquet").write_text(
            "made-up bytes that are not Parquet"
        )
        with pytest.raises(Exception, match="part-damaged"):
            backup.back_up(
                attach_raw(new_dataset(), str(tmp_path), "raw_class"),
                backups,
                ["raw_class"],
                overwrite=True,
            )
        assert to_multiset(backups.read("raw_class")) == to_multiset(RAW_CLASS)

    def test_restore_recovers_missing_or_corrupt_table(self, raw, new_dataset):
        backups, live = new_dataset(), new_dataset()
        backup.back_up(raw, backups, ["raw_class"])
        backup_mtimes = get_data_file_mtimes(backups.location())
        assert backup.restore(live, backups, "raw_class").count() == len(set(RAW_CLASS))
        live.insert("raw_class", raw.read("raw_class").where("tid = 'T3'"))
        with pytest.raises(BadRowsError, match="cher"):
            backup.verify(live, backups, "raw_class")
        assert backup.restore(live, backups, "raw_class").collect() == [
            ("T3", "cher", "Geo", "M3", None, "TBA", 1, 2)
        ]
        assert to_multiset(live.read("raw_class")) == to_multiset(RAW_CLASS)
        assert get_data_file_mtimes(backups.location()) == backup_mtimes
