"""Tests for text I/O, datasets, merged tables and scratch storage."""

from dataclasses import replace
from datetime import datetime
from functools import partial
from pathlib import Path
from shutil import copytree
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tablewright.errors import (
    BadRowsError,
    ProtectedDatasetError,
    SchemaMismatchError,
    TableExistsError,
    TablewrightError,
)
from tablewright.operators.grouping import sum_by
from tablewright.schemas import as_struct
from tablewright.scratch import materialize, get_shared_folder
from tablewright.session import run_concurrently
from tablewright.sources.dataset import Dataset
from tablewright.sources.grouped_text import (
    read_members,
    write_counted_groups,
    write_groups,
)
from tablewright.sources.journal import Journal
from tablewright.sources.merged_table import MergedTable
from tablewright.sources.raw import attach_raw
from tablewright.sources.replay import split_into_batches
from tablewright.sources.text import (
    as_record,
    parse_delimited,
    read_lines,
    read_records,
    write_outputs,
    write_records,
)
from tests.support import (
    to_multiset,
    get_data_file_mtimes,
    inject_task_failure,
    count_scanned_rows,
    read_json_records,
)


class TestText:
    def test_parse_delimited_rejects_lines_with_too_few_fields(self, spark, tmp_path):
        (tmp_path / "input.tsv").write_bytes(
            b' a\t\t"c" \r\na\tb\tc\td\n\tb\tc\n\na\tb\t'
        )
        valid_df, rejected_df = parse_delimited(
            read_lines(spark, str(tmp_path)), "\t", ["x", "y", "z"]
        )
        assert to_multiset(valid_df) == to_multiset([("a", "", '"c"'), ("a", "b", "c")])
        assert to_multiset(rejected_df) == to_multiset(zip(["\tb\tc", "", "a\tb\t"]))

    def test_records_round_trip_with_one_line_per_record(self, spark, frame, tmp_path):
        records = [
            ('a\nb\r\t\\"\0', datetime(2019, 4, 1, 0, 0, 0, 1)),
            ("", None),
            ("null", None),
            (None, None),
        ]
        df = frame("text string, time timestamp_ntz", records)
        output_dir = str(tmp_path / "dump")
        write_records(df, output_dir)
        assert to_multiset(read_records(spark, output_dir, df.schema)) == to_multiset(
            records
        )
        assert len(read_json_records(output_dir)) == len(records)

    def test_groups_round_trip_with_one_line_per_group(
        self, spark, frame, tmp_path, like_a_cluster
    ):
        records = [
            (key, text)
            for key in (None, "", "a\n]", *"bcdef")
            for text in (None, "],\t[\r", "],\t[\r")
        ]
        df = frame("key string, text string", records)
        output_dir = str(tmp_path / "groups")
        write_groups(df, ["key"], output_dir)
        assert to_multiset(read_members(spark, output_dir, df.schema)) == to_multiset(
            records
        )
        keys_per_line = [
            [record["key"] for record in line] for line in read_json_records(output_dir)
        ]
        assert to_multiset(keys_per_line) == to_multiset(
            [key] * 3 for key in dict(records)
        )

    def test_write_counted_groups_repeats_records_by_count(self, frame, tmp_path):
        counts = {"a": 1, None: 1000, "": 1001, "z": 2000}
        write_counted_groups(
            frame("key string, n bigint", counts.items()).coalesce(1),
            "n",
            f"{tmp_path}/groups",
        )
        assert read_json_records(f"{tmp_path}/groups") == [
            [{"key": key}] * count for key, count in counts.items()
        ]

    def test_write_records_fails_if_path_exists(self, frame, tmp_path):
        with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
            write_records(frame("n int", [[1]]), str(tmp_path))

    def test_write_outputs_creates_empty_partition_for_tag_without_rows(
        self, frame, tmp_path
    ):
        tagged_df = frame("tag string, n int", [("a", 1)]).select("tag", as_record("n"))
        write_outputs(tagged_df, f"{tmp_path}/out", ["a", "b"])
        assert read_json_records(f"{tmp_path}/out/tag=a") == [{"n": 1}]
        assert get_data_file_mtimes(f"{tmp_path}/out/tag=b") and not read_json_records(
            f"{tmp_path}/out/tag=b"
        )


class TestDataset:
    @pytest.fixture
    def numbers(self, frame):
        return lambda *values: frame("n bigint", zip(values))

    def test_create_table_requires_overwrite_if_table_exists(
        self, dataset, numbers, frame
    ):
        dataset.create_table("t", numbers(1))
        with pytest.raises(TableExistsError):
            dataset.create_table("t", numbers(2))
        assert dataset.create_table("t", numbers(3), overwrite=True).collect() == [(3,)]
        assert dataset.create_table(
            "t", frame("s string", [["x"]]), overwrite=True
        ).dtypes == [("s", "string")]

    def test_failed_create_leaves_no_table(self, dataset, numbers):
        with pytest.raises(Exception, match="made-up failure"):
            dataset.create_table("t", inject_task_failure(numbers(1)))
        assert dataset.create_table("t", numbers(2)).collect() == [(2,)]

    @pytest.mark.parametrize("schema", ["n bigint", "n string"])
    def test_failed_overwrite_preserves_existing_rows(self, dataset, numbers, schema):
        dataset.create_table("t", numbers(1))
        with pytest.raises(Exception, match="made-up failure"):
            dataset.overwrite_table(
                "t", inject_task_failure(numbers(2).to(as_struct(schema))), schema
            )
        assert dataset.read("t").collect() == [(1,)]
        assert dataset.overwrite_table("t", numbers(3, 4), schema).count() == 2

    def test_overwrite_preserves_reader_snapshots_and_can_read_from_target(
        self, dataset, numbers
    ):
        first_df = dataset.create_table("t", numbers(1))
        second_df = dataset.create_table(
            "t", first_df.selectExpr("n + 1 AS n"), overwrite=True
        )
        dataset.create_table("t", numbers(), overwrite=True)
        third_df = dataset.insert("t", numbers(3))
        assert [df.collect() for df in (first_df, second_df, third_df)] == [
            [(1,)],
            [(2,)],
            [(3,)],
        ]
        assert len(dataset.folders_in_use()) == 1

    def test_open_loads_latest_committed_version(
        self, spark, dataset, numbers, tmp_path
    ):
        for value in (1, 2, 3):
            dataset.create_table("t", numbers(value), overwrite=True)
        spark.sql(f"DROP TABLE {dataset.qualified('t')}")
        dataset.create_table("t", numbers(4))
        with pytest.raises(Exception, match="made-up failure"):
            dataset.create_table("t", inject_task_failure(numbers(5)), overwrite=True)
        copytree(tmp_path / f"{dataset.name}.db", tmp_path / f"{dataset.name}_left.db")
        assert Dataset.open(spark, f"{dataset.name}_left", str(tmp_path)).read(
            "t"
        ).collect() == [(4,)]

    def test_overwrite_with_invalid_data_leaves_table_unchanged(self, dataset, frame):
        dataset.overwrite_table("t", frame("n string", [["1"]]), "n bigint")
        with pytest.raises(SchemaMismatchError):
            dataset.overwrite_table("t", frame("m string", [["2"]]), "n bigint")
        with pytest.raises(BadRowsError, match="TBA"):
            dataset.overwrite_table(
                "t", frame("n string", [["2"], ["TBA"]]), "n bigint"
            )
        assert dataset.read("t").collect() == [(1,)]

    def test_overwrite_can_quarantine_invalid_rows(self, dataset, frame, tmp_path):
        df = frame("n string", zip(["2", "TBA", None]))
        assert to_multiset(
            dataset.overwrite_table("t", df, "n bigint", quarantine=f"{tmp_path}/q")
        ) == to_multiset(zip([2, None]))
        assert read_json_records(f"{tmp_path}/q") == [{"n": "TBA"}]

    def test_insert_matches_columns_by_name_without_rewriting_files(
        self, dataset, frame
    ):
        dataset.create_table("t", frame("a int, b int, c int", [(1, 2, 3)]))
        mtimes_before = get_data_file_mtimes(dataset.location())
        assert to_multiset(
            dataset.insert("t", frame("c int, a int", [(6, 4)]))
        ) == to_multiset([(1, 2, 3), (4, None, 6)])
        assert mtimes_before.items() < get_data_file_mtimes(dataset.location()).items()
        with pytest.raises(SchemaMismatchError):
            dataset.insert("t", frame("d int", [[1]]))

    def test_create_or_append_adds_rows_on_every_run_and_propagates_errors(
        self, dataset, numbers
    ):
        dataset.create_or_append("log", numbers(0))
        with pytest.raises(Exception, match="made-up failure"):
            dataset.create_or_append("log", inject_task_failure(numbers(1)))
        assert dataset.create_or_append("log", numbers(0)).collect() == [(0,), (0,)]

    def test_attached_tables_are_read_only(self, raw, odd_dir):
        mtimes_before = get_data_file_mtimes(odd_dir)
        df = materialize(raw.read("dept_alias"))
        for write in (raw.insert, partial(raw.create_table, overwrite=True)):
            with pytest.raises(ProtectedDatasetError):
                write("dept_alias", df)
        attach_raw(raw, odd_dir, "dept_alias")
        with pytest.raises(TableExistsError):
            attach_raw(raw, f"{odd_dir}/elsewhere", "dept_alias")
        assert get_data_file_mtimes(odd_dir) == mtimes_before

    def test_open_discovers_tables_written_by_another_process(
        self, spark, dataset, raw, numbers, frame, tmp_path
    ):
        dataset.create_table("t", numbers(1))
        name = f"{dataset.name}_left"
        dataset_dir = copytree(
            tmp_path / f"{dataset.name}.db", tmp_path / "with space" / f"{name}.db"
        )
        (dataset_dir / "killed" / "_temporary").mkdir(parents=True)

        reopened = Dataset.open(spark, name, str(dataset_dir.parent))
        assert reopened.create_or_append("t", numbers(1)).collect() == [(1,), (1,)]
        assert reopened.create_table(
            "t", frame("s string", [["x"]]), overwrite=True
        ).collect() == [("x",)]
        assert reopened.create_table(
            "killed", numbers(2), overwrite=True
        ).collect() == [(2,)]
        reopened.reset(protect=raw)
        assert list(dataset_dir.iterdir()) == []

    def test_reset_empties_the_dataset_in_place(self, dataset, raw, numbers):
        dataset.create_table("t", numbers(1))
        location = dataset.location()
        replace(dataset, parent_folder=None).reset(protect=raw)
        assert (
            dataset.tables(),
            dataset.location(),
            get_data_file_mtimes(location),
        ) == ([], location, {})

    def test_reset_fails_if_it_would_delete_protected_data(
        self, dataset, new_dataset, numbers
    ):
        dataset.create_table("t", numbers(1))
        dependent_dataset = new_dataset().create()
        dependent_dataset.attach("borrowed", f"{dataset.location()}/t", "n bigint")
        for protected in (
            replace(dataset, name=dataset.name.upper()),
            dependent_dataset,
        ):
            with pytest.raises(ProtectedDatasetError):
                dataset.reset(protect=protected)
        assert dataset.read("t").collect() == [(1,)]


class TestMergedTable:
    @pytest.fixture
    def totals(self, spark, tmp_path):
        sum_by_key = partial(sum_by, keys=["key"], values=["n"])
        return MergedTable(
            spark, str(tmp_path / "totals"), "key string, n bigint", ["key"], sum_by_key
        )

    @pytest.mark.parametrize(
        ("rewrite_share", "max_changes", "folders"), [(0, 9, 1), (99, 9, 5), (99, 3, 2)]
    )
    def test_result_is_independent_of_compaction_settings(
        self, totals, frame, rewrite_share, max_changes, folders
    ):
        totals = replace(totals, rewrite_share=rewrite_share, max_changes=max_changes)
        assert totals.read().isEmpty()
        for batch_id, keys in enumerate(
            [["a", "b", None], [None], [], ["a", "c"], ["c"]]
        ):
            assert totals.merge(
                f"day/{batch_id}", frame(totals.schema, [(key, 1) for key in keys])
            )
        assert to_multiset(totals.read()) == to_multiset(
            [("a", 2), ("b", 1), ("c", 2), (None, 2)]
        )
        assert to_multiset(
            totals.read_keys(frame("key string", zip([None, None, "x"])))
        ) == to_multiset([(None, 2)])
        assert len(totals.folders_in_use()) == folders

    @pytest.mark.parametrize(
        ("bucket_by", "wanted"), [(None, 2), ("int(key) div 100", 100)]
    )
    def test_selective_key_lookup_skips_most_files(
        self, spark, totals, configure, bucket_by, wanted
    ):
        configure(
            {
                "spark.sql.shuffle.partitions": "20",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
            }
        )
        totals = replace(totals, bucket_by=bucket_by)
        df = spark.range(800_000).selectExpr("string(id) key", "id n")
        totals.merge("all", df)
        configure({"spark.sql.adaptive.enabled": "false"})
        matched_df = totals.read_keys(df.where(F.col("n") < wanted))
        assert len(get_data_file_mtimes(totals.folder)) == 20
        assert count_scanned_rows(matched_df) < 100_000
        assert to_multiset(matched_df) == to_multiset(
            (str(n), n) for n in range(wanted)
        )

    def test_merge_is_idempotent_per_batch_id(self, totals, frame):
        batch_df = frame(totals.schema, [("a", 1)])
        assert [
            replace(totals).merge(batch_id, batch_df) for batch_id in "xxyzxyz"
        ] == [1, 0, 1, 1, 0, 0, 0]
        assert totals.read().collect() == [("a", 3)]

    def test_failed_merge_leaves_table_unchanged_and_can_be_retried(
        self, totals, frame
    ):
        batch_df = frame(totals.schema, [("a", 1)])
        totals.merge("first", batch_df)
        snapshot_df = totals.read()
        with pytest.raises(Exception, match="made-up failure"):
            totals.merge("second", inject_task_failure(batch_df))
        assert totals.read().collect() == [("a", 1)]
        assert totals.merge("second", batch_df)
        assert (snapshot_df.collect(), totals.read().collect()) == (
            [("a", 1)],
            [("a", 2)],
        )


def test_append_only_table_compacts_only_when_max_changes_is_exceeded(spark, tmp_path):
    table = replace(
        MergedTable.appended(spark, str(tmp_path), "id bigint", ["id"]), max_changes=3
    )
    folder_counts = []
    for batch_id in range(5):
        table.merge(str(batch_id), spark.range(10 * batch_id, 10 * batch_id + 10))
        folder_counts.append(len(table.folders_in_use()))
    assert folder_counts == [1, 2, 3, 4, 1]
    assert to_multiset(table.read()) == to_multiset(spark.range(50))


def test_journal_finds_latest_entry_and_rejects_duplicate_sequence_number(
    spark, tmp_path
):
    journal = Journal(spark, str(tmp_path / "journal"))
    for sequence_number in range(10):
        assert journal.last_number() == sequence_number
        journal.write(sequence_number + 1, {"text": f"é{sequence_number}"})
    with pytest.raises(FileExistsError):
        journal.write(10, {})
    assert journal.read(10) == {"text": "é9"}


def test_split_into_batches_keeps_equal_times_together_and_nulls_last(frame):
    batches = split_into_batches(
        frame("year int", zip([1, 1, 2, 3, 3, 4, 5, 6, 6, None])), F.col("year")
    )
    assert [
        {year for (year,) in batch_df.collect()} for batch_df in batches.values()
    ] == [{1, 2}, {3, 4}, {5, 6, None}]


def test_materialize_writes_to_checkpoint_dir(spark, frame):
    (path,) = materialize(frame("n int", [[1]])).inputFiles()
    assert Path(path.removeprefix("file://")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(TablewrightError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_run_concurrently_finishes_all_steps_and_reports_all_failures(spark):
    finished = []
    with pytest.raises(ZeroDivisionError) as exc_info:
        run_concurrently(
            spark, lambda: 1 / 0, lambda: {}["key"], lambda: finished.append(True)
        )
    assert finished and "KeyError" in exc_info.value.__notes__[0]
