"""Tests for the store's crash recovery, idempotency, and isolation between flows and jobs."""

from collections import Counter
from itertools import count

import pytest

from scoreloom import files
from scoreloom.jobs import housekeeping
from scoreloom.jobs.housekeeping import resume_stopped_run, save_step_records
from scoreloom.jobs.tables import Tables
from scoreloom.store.archive import archive_flow
from scoreloom.store.entries import ARCHIVE, LIVE
from scoreloom.store.reader import TableStore
from scoreloom.store.record_store import RecordStore
from scoreloom.store.step_table import StepTable
from tests.helpers import collect_key_values, get_physical_plan, make_records


def ids(store, tier):
    return sorted(
        row.record_id for row in store.table(tier).select("record_id").collect()
    )


def test_interrupted_archive_leaves_store_unchanged_and_can_be_retried(
    spark, small_tables, tmp_path, monkeypatch
):
    store = RecordStore.copy_of(
        Tables(spark, small_tables).store(with_archive=True), str(tmp_path)
    )
    live_ids = ids(store, LIVE)
    archived_ids = ids(store, ARCHIVE)

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "write_text", raise_interrupt)
        archive_flow(store, "ward_risk")
    store = RecordStore(spark, str(tmp_path))
    assert (ids(store, LIVE), ids(store, ARCHIVE)) == (live_ids, archived_ids)

    assert archive_flow(store, "ward_risk")
    assert not archive_flow(store, "ward_risk")
    assert sorted(ids(store, LIVE) + ids(store, ARCHIVE)) == sorted(
        {*live_ids, *archived_ids}
    )


def test_rejects_concurrent_writer(spark, tmp_path):
    first_writer = RecordStore(spark, str(tmp_path))
    second_writer = RecordStore(spark, str(tmp_path))
    first_writer.create_job({"a": []})
    with pytest.raises(FileExistsError):
        second_writer.create_job({"b": []})


def test_scoped_store_loads_only_requested_flow_or_job(spark, small_tables, tmp_path):
    full_store = RecordStore.copy_of(
        Tables(spark, small_tables).store(with_archive=True), str(tmp_path)
    )
    flow_store = RecordStore(spark, str(tmp_path), ["ward_risk"])
    assert list(flow_store.flow_names()) == ["ward_risk"] and len(
        flow_store.runs
    ) < len(full_store.runs)
    assert flow_store.find_runs() == full_store.find_runs("ward_risk")
    job_id = full_store.find_runs("lab_review")[0].job_id
    job_store = RecordStore(spark, str(tmp_path), job_id=job_id)
    assert sorted(job_store.runs) == [
        run.step_run_id for run in full_store.find_runs(job_id=job_id)
    ]
    assert job_store.steps_of("lab_review") == full_store.steps_of(
        "lab_review"
    ) and len(job_store.steps) < len(full_store.steps)

    other_record_count = full_store.table(LIVE).count() - flow_store.table(LIVE).count()
    archive_flow(flow_store, "ward_risk")
    assert flow_store.create_job({"ward_risk": []}).job_id > max(
        run.job_id for run in full_store.runs.values()
    )
    assert (
        RecordStore(spark, str(tmp_path)).table(LIVE).count()
        == other_record_count + flow_store.table(LIVE).count()
    )


def test_new_step_run_excludes_orphaned_imported_records(spark, small_tables, tmp_path):
    tables = Tables(spark, small_tables)
    store_without_runs = TableStore(
        tables.read("flow_steps"),
        tables.read("step_runs").limit(0),
        tables.read("step_records"),
    )
    store = RecordStore.copy_of(store_without_runs, str(tmp_path))
    run = store.finish_step(
        store.start_step(1, store.steps_of("ward_risk")[0]),
        make_records(spark, [("new", 1)]),
    )
    assert collect_key_values(store.records([run])) == [("new", 1)]
    assert len(set(ids(store, LIVE))) == tables.read("step_records").count() + 1


def test_keys_match_tables_and_use_single_scan_across_schemas(
    spark, small_tables, tmp_path
):
    store = RecordStore.copy_of(
        Tables(spark, small_tables).store(with_archive=True), str(tmp_path)
    )
    archive_flow(store, "ward_risk")
    runs = [
        store.finish_step(
            store.start_step(1000, step),
            make_records(spark, [("k", {"a": 1}), (None, {})], schema),
        )
        for step, schema in zip(
            store.steps_of("ward_risk"), (None, "a int", "a long, b string")
        )
    ]
    for read_args in ((LIVE, None), (ARCHIVE, None), (LIVE, runs), (ARCHIVE, runs)):
        expected_df = store.table(*read_args).select("step_run_id", "common_id")
        assert Counter(store.keys(*read_args).collect()) == Counter(
            expected_df.collect()
        )
    assert get_physical_plan(store.keys(LIVE, runs)).count("ReadSchema") == 1


def test_step_table_overwrites_single_job_and_reads_latest_by_default(
    spark, small_tables, tmp_path
):
    save_step_records(spark, small_tables, str(tmp_path))
    table = StepTable(spark, str(tmp_path / "steps"))
    total_count = table.read().count()
    latest_rows = table.read_step("ward_risk", 1).collect()
    assert {row.job_id for row in latest_rows} == {
        max(
            run.job_id
            for run in Tables(spark, small_tables).store().find_runs("ward_risk")
        )
    }

    retried_job_filter = f"flow_name = 'ward_risk' AND job_id = {latest_rows[0].job_id}"
    first_attempt_count = table.read().filter(retried_job_filter).count()
    table.save(spark.createDataFrame(latest_rows[:1], table.read().schema))
    assert first_attempt_count > len(latest_rows)
    assert table.read().filter(retried_job_filter).collect() == latest_rows[:1]
    assert table.read().count() == total_count - first_attempt_count + 1


@pytest.mark.parametrize(
    "name", ["archive_finished_steps", "archive_selected_steps", "resume_stopped_run"]
)
def test_housekeeping_jobs_are_restartable_and_idempotent(
    spark, small_tables, tmp_path, monkeypatch, name
):
    def run_job(output_dir):
        return sorted(
            map(
                str,
                getattr(housekeeping, name)(
                    spark, small_tables, str(tmp_path / output_dir)
                ).collect(),
            )
        )

    def flaky_commit(store, *entries, original_commit=RecordStore.commit, **kwargs):
        if next(commit_counter) in (0, 2):
            raise RuntimeError("the job stops here")
        original_commit(store, *entries, **kwargs)

    expected = run_job("once")
    commit_counter = count()
    monkeypatch.setattr(RecordStore, "commit", flaky_commit)
    for _ in range(2):
        with pytest.raises(RuntimeError, match="stops here"):
            run_job("again")
    assert run_job("again") == run_job("again") == expected


def test_archive_does_not_rewrite_live_files(spark, small_tables, tmp_path):
    store = RecordStore.copy_of(Tables(spark, small_tables).store(), str(tmp_path))
    paths_before = set((tmp_path / LIVE).rglob("*"))
    archived_runs = archive_flow(store, "ward_risk")
    assert set((tmp_path / LIVE).rglob("*")) == paths_before
    assert store.table(LIVE, archived_runs).count() == 0
    obsolete_run_ids = {
        int(path.rpartition("=")[2]) for path in store.obsolete_folders()
    }
    assert obsolete_run_ids and obsolete_run_ids <= {
        run.step_run_id for run in archived_runs
    }
