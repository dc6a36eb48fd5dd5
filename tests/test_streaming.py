"""Tests for exactly-once streaming output, including a crash between a batch write and its checkpoint commit."""

import os
from datetime import date, datetime
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from scoreloom.frames import create_local_df
from scoreloom.jobs.tables import SCHEMAS
from scoreloom.models.regression import RegressionModel
from scoreloom.sinks.keyed_table import KeyedTable
from scoreloom.sources.dictionaries import CodeDictionary
from scoreloom.streaming import loading
from scoreloom.streaming.feeds import StreamWorkspace, read_feed
from scoreloom.streaming.loading import (
    assemble_documents,
    load_without_resends,
    track_code_coverage,
)
from scoreloom.streaming.scoring import (
    track_condition_scores,
    track_current_risk,
    emit_risk_alerts,
)
from tests.helpers import get_physical_plan, settings

EARLY = datetime(2022, 1, 1, 8)
LATE = datetime(2023, 6, 1, 8)
MODEL = RegressionModel({"intercept": 1, "up": 10, "more": 100, "down": -1000})

# Two input batches of (line_id, eid, seq_id, poa, code, recorded_at) rows.
DIAGNOSES = (
    [
        (2, 1, 1, "1", "U", LATE),
        (1, 1, 1, "1", "U", LATE),
        (3, 2, None, None, None, None),
        (4, 3, 1, "1", "B", LATE),
    ],
    [
        (5, 2, None, None, None, None),
        (6, 1, 1, "1", "U", LATE),
        (7, 1, 2, "0", "M", EARLY),
        (8, 1, 3, "0", "D", EARLY),
        (9, None, 1, "1", "B", EARLY),
        (10, 3, 2, "1", "?", EARLY),
    ],
)


@pytest.fixture
def dictionary(spark):
    return CodeDictionary.from_mapping(
        spark, {"U": "up", "M": "more", "B": ["up", "more"], "D": "down"}
    )


@pytest.fixture
def run_with_a_crash(spark, tmp_path, monkeypatch):
    """Return a runner that processes two batches per feed, crashes after writing the second, and restarts."""
    original_upsert = KeyedTable.upsert
    attempt_counter = count()

    def crash_after_writing(table, changes, batch_no=None):
        written = original_upsert(table, changes, batch_no)
        if batch_no == 1 and next(attempt_counter) == 0:
            raise RuntimeError("the job stops here")
        return written

    def run(start_job, **feeds):
        workspace = StreamWorkspace(spark, str(tmp_path / "home"))

        def write_input_batch(index):
            for name, batches in feeds.items():
                create_local_df(spark, batches[index], SCHEMAS[name]).write.mode(
                    "append"
                ).parquet(str(tmp_path / name))

        def process_available():
            return start_job(
                *(
                    read_feed(spark, str(tmp_path / name), SCHEMAS[name])
                    for name in feeds
                ),
                workspace,
            ).wait()

        write_input_batch(0)
        process_available()
        write_input_batch(1)
        with pytest.raises(StreamingQueryException, match="the job stops here"):
            process_available()
        return sorted(map(tuple, process_available().collect()), key=str)

    monkeypatch.setattr(KeyedTable, "upsert", crash_after_writing)
    return run


def test_load_deduplicates_resent_rows(spark, run_with_a_crash, tmp_path):
    rows = run_with_a_crash(load_without_resends, diagnoses=DIAGNOSES)
    assert sorted(row[0] for row in rows) == [1, 3, 4, 7, 8, 10]
    assert [
        row.line_id
        for row in spark.read.parquet(str(tmp_path / "home" / "quarantine")).collect()
    ] == [9]


def test_condition_scores_accumulate(run_with_a_crash, dictionary):
    rows = run_with_a_crash(
        lambda feed, workspace: track_condition_scores(
            feed, dictionary, MODEL, workspace
        ),
        diagnoses=DIAGNOSES,
    )
    assert rows == [
        (1, 5, ["down", "more", "up"], -889),
        (2, 2, [], 1),
        (3, 2, ["more", "up"], 111),
    ]


def test_alert_is_emitted_once_and_never_retracted(run_with_a_crash, dictionary):
    rows = run_with_a_crash(
        lambda feed, workspace: emit_risk_alerts(
            feed, dictionary, MODEL, 111, workspace
        ),
        diagnoses=DIAGNOSES,
    )
    assert rows == [(1, 7, "M", 111), (3, 4, "B", 111)]


def test_late_rows_are_aggregated_by_event_date(run_with_a_crash, dictionary):
    rows = run_with_a_crash(
        lambda feed, workspace: track_code_coverage(feed, dictionary, workspace),
        diagnoses=DIAGNOSES,
    )
    assert rows == [
        (None, 2, 0, 2, 0, 0),
        (date(2022, 1, 1), 4, 1, 0, 3, 0.75),
        (date(2023, 6, 1), 4, 0, 0, 4, 1),
    ]


def test_child_rows_are_buffered_until_parent_arrives(run_with_a_crash):
    encounters = ([(1, 1, "old"), (2, 4, "alone")], [(3, 1, "new"), (4, 3, "late")])
    assert run_with_a_crash(
        assemble_documents, encounters=encounters, diagnoses=DIAGNOSES
    ) == [
        (1, "new", None, ["U", "U", "U", "M", "D"]),
        (3, "late", None, ["B", "?"]),
        (4, "alone", None, None),
    ]


def test_hot_key_list_stays_paginated_when_hot_keys_change_on_restart(
    spark, run_with_a_crash, strained, monkeypatch
):
    monkeypatch.setattr(loading, "_LINES_PER_PAGE", 10)
    eids = [7, 7, 8, 7, 9]
    rows = [
        (
            line_id,
            eids[line_id % 5],
            1,
            "1",
            f"C{line_id}" if line_id % 7 else None,
            LATE,
        )
        for line_id in range(60)
    ]
    hot_eids_per_run = iter([(7, 8), (9,), ()])
    jobs = []

    def start_job(encounters, diagnoses, workspace):
        backlog_df = create_local_df(
            spark, [(eid,) for eid in next(hot_eids_per_run)] * 50, "eid bigint"
        )
        jobs.append(assemble_documents(encounters, diagnoses, workspace, backlog_df))
        return jobs[-1]

    encounters = ([(1, 9, "early")], [(2, 7, "late"), (3, 4, "alone")])
    assert run_with_a_crash(
        start_job, encounters=encounters, diagnoses=(rows[:45], rows[45:])
    ) == [
        (4, "alone", None, None),
        (7, "late", None, [row[4] for row in rows if row[1] == 7]),
        (9, "early", None, [row[4] for row in rows if row[1] == 9]),
    ]
    pages = (
        jobs[-1]
        .table.read_with_batch_no()
        .filter("eid = 7 AND page IS NOT NULL")
        .orderBy("page")
        .collect()
    )
    assert [(len(page.codes), page.batch_no) for page in pages] == [(6, 0)] * 4 + [
        (6, 1)
    ] * 2


def test_late_assessment_does_not_overwrite_newer_one(
    spark, run_with_a_crash, tmp_path
):
    assessments = (
        [(1, 1, '{"up":1}', LATE), (2, 2, "{}", None), (3, None, "{}", LATE)],
        [
            (4, 1, '{"up":2}', EARLY),
            (5, 2, '{"up":3}', EARLY),
            (6, 2, '{"up":"x"}', LATE),
        ],
    )
    rows = run_with_a_crash(
        lambda feed, workspace: track_current_risk(feed, MODEL, workspace),
        feature_records=assessments,
    )
    assert rows == [(1, 1, LATE, 11, 2), (2, 5, EARLY, 31, 2)]
    assert sorted(
        row.feature_id
        for row in spark.read.parquet(str(tmp_path / "home" / "quarantine")).collect()
    ) == [3, 6]


@pytest.mark.parametrize("job", ["load", "alert"])
def test_micro_batches_do_not_read_previous_output(
    spark, dictionary, tmp_path, monkeypatch, job
):
    rows = [
        (line_id, line_id // 4, 1, "1", "UUMM"[line_id % 4], LATE)
        for line_id in range(20)
    ]
    arrow_table = create_local_df(spark, rows, SCHEMAS["diagnoses"]).toArrow()
    (tmp_path / "feed").mkdir()
    for i in range(len(rows)):
        pq.write_table(
            arrow_table.slice(i, 1), path := tmp_path / "feed" / f"{i}.parquet"
        )
        os.utime(path, (i + 1, i + 1))
    feed = read_feed(
        spark, str(tmp_path / "feed"), SCHEMAS["diagnoses"], files_per_batch=1
    )
    workspace = StreamWorkspace(spark, str(tmp_path / "home"))

    with monkeypatch.context() as patch, settings(
        spark, {"spark.sql.shuffle.partitions": "1"}
    ):
        patch.delattr(KeyedTable, "_merge")
        if job == "load":
            running_job, expected = load_without_resends(feed, workspace), range(
                0, 20, 2
            )
        else:
            running_job, expected = emit_risk_alerts(
                feed, dictionary, MODEL, 111, workspace
            ), range(2, 20, 4)
        running_job.queries[0].awaitTermination()
    assert [
        progress.numInputRows for progress in running_job.queries[0].recentProgress
    ] == [1] * 20
    assert sorted(row.line_id for row in running_job.wait().collect()) == list(expected)


def test_lookup_pushes_down_key_range_predicates(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.upsert(spark.range(10_000))
    matched_df = table.read(
        only=create_local_df(spark, [(7,), (9000,), (9002,), (None,)], "id bigint")
    )
    assert sorted(row.id for row in matched_df.collect()) == [7, 9000, 9002]
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert (
            "And(GreaterThanOrEqual(id,9000),LessThanOrEqual(id,9002))"
            in get_physical_plan(matched_df.select("*"))
        )
