"""Streaming jobs produce correct results after a mid-batch failure and a restart with new input."""

from dataclasses import dataclass

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelkin.plans import streams
from reelkin.plans.inputs import Inputs
from reelkin.sources.keyed_table import KeyedTable
from reelkin.streaming.baskets import RecentBaskets, SessionBaskets
from reelkin.streaming.follow_ups import FollowUps, union_events
from reelkin.streaming.ingest import LogIngestion
from reelkin.streaming.model import MatrixUpkeep, ModelRefresh
from reelkin.streaming.replay import read_stream, replay_table
from reelkin.streaming.serving import BasketScoring, RequestAnswering
from reelkin.streaming.trending import TrendingChart
from tests.datasets import MALFORMED_LINES
from tests.helpers import (
    assert_same_table,
    collect_sorted_rows,
    run_cases_concurrently,
    run_sql,
    get_selected_cases,
)

FILE_COUNT = 4


@dataclass(frozen=True)
class RestartCase:
    job: type
    tables: tuple[str, ...]
    sql: str
    batch_method: str = "merge"


CASES = [
    RestartCase(MatrixUpkeep, ("watches",), streams.STREAM_WATCHED_MATRIX_SQL),
    RestartCase(ModelRefresh, ("watches",), streams.STREAM_MODEL_REFRESH_SQL),
    RestartCase(TrendingChart, ("watches",), streams.STREAM_TRENDING_MOVIES_SQL),
    RestartCase(SessionBaskets, ("watches",), streams.STREAM_SESSION_BASKETS_SQL),
    RestartCase(RecentBaskets, ("watches",), streams.STREAM_RECENT_BASKETS_SQL),
    RestartCase(
        FollowUps, ("rec_requests", "watches"), streams.STREAM_REQUEST_FOLLOW_UPS_SQL
    ),
    RestartCase(
        RequestAnswering, ("rec_requests",), streams.STREAM_ANSWER_REQUESTS_SQL
    ),
    RestartCase(
        BasketScoring, ("new_baskets",), streams.STREAM_RECOMMEND_BASKETS_SQL, "append"
    ),
]


def write_input_files(data_dir: str, table: str, folder, file_indices: range) -> str:
    """Split a table round-robin into FILE_COUNT files and write the selected ones to its landing directory."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    (folder / table).mkdir(exist_ok=True)
    for file_index in file_indices:
        pq.write_table(
            rows[file_index::FILE_COUNT], folder / table / f"{file_index}.parquet"
        )
    return str(folder / table)


def fail_after_batch(process_batch, failing_batch_id: int):
    def run_then_fail(batch, batch_id):
        process_batch(batch, batch_id)
        if batch_id == failing_batch_id:
            raise RuntimeError("made-up failure")

    return run_then_fail


@pytest.fixture(scope="class")
def results(request, spark, data_dirs, tmp_path_factory):
    data_dir = data_dirs["awkward"]
    root = tmp_path_factory.mktemp("restarts")
    model_dir = Inputs(spark, data_dir).model_folder()

    def run_case(case):
        case_dir = root / case.job.__name__
        case_dir.mkdir()

        def create_job():
            model_args = (
                [model_dir] if case.job in (BasketScoring, RequestAnswering) else []
            )
            return case.job(spark, str(case_dir / "job"), *model_args)

        def write_and_stream_files(file_indices):
            inputs = [
                read_stream(
                    spark,
                    write_input_files(data_dir, table, case_dir, file_indices),
                    table,
                    1,
                )
                for table in case.tables
            ]
            return union_events(*inputs) if case.job is FollowUps else inputs[0]

        job = create_job()
        setattr(
            job, case.batch_method, fail_after_batch(getattr(job, case.batch_method), 1)
        )
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            job.catch_up(write_and_stream_files(range(3)), state_partitions=2)
        return (
            create_job()
            .catch_up(write_and_stream_files(range(3, FILE_COUNT)))
            .toArrow()
        )

    return run_cases_concurrently(run_case, get_selected_cases(request, "case"))


class TestRestart:
    @pytest.mark.parametrize("case", CASES, ids=lambda case: case.job.__name__)
    def test_no_rows_are_lost_or_duplicated(self, results, data_dirs, case):
        assert_same_table(
            results[case,].result(), run_sql(case.sql, data_dirs["awkward"])
        )


@pytest.mark.parametrize("case", CASES[:-1], ids=lambda case: case.job.__name__)
def test_single_row_batch_reads_and_writes_few_files(
    spark, data_dirs, tmp_path, monkeypatch, case
):
    data_dir = data_dirs["sf0.01"]
    job_dir = tmp_path / "job"
    scanned_files = set()
    model_args = (
        [Inputs(spark, data_dir).model_folder()] if case.job is RequestAnswering else []
    )
    inputs = [
        read_stream(spark, write_input_files(data_dir, name, tmp_path, [0]), name)
        for name in case.tables
    ]

    def run_job_and_list_files():
        stream = union_events(*inputs) if case.job is FollowUps else inputs[0]
        case.job(spark, str(job_dir), *model_args).catch_up(stream)
        return set(job_dir.rglob("*.parquet"))

    def scan_spy(*args, original_scan=KeyedTable._scan):
        df = original_scan(*args)
        scanned_files.update(df.inputFiles())
        return df

    existing_files = run_job_and_list_files()
    landing_dir = tmp_path / case.tables[-1]
    pq.write_table(
        pq.read_table(landing_dir / "0.parquet").drop_null()[:1],
        landing_dir / "1.parquet",
    )
    monkeypatch.setattr(KeyedTable, "_scan", scan_spy)
    monkeypatch.setattr(case.job, "result", lambda job: None)
    written_files = run_job_and_list_files() - existing_files
    assert max(len(scanned_files), len(written_files)) <= len(existing_files) / 4


def test_ingestion_resumes_and_quarantines_each_malformed_line_once(
    spark, data_dirs, tmp_path
):
    data_dir = data_dirs["awkward"]
    for file_indices in (range(2), range(2, FILE_COUNT), range(0)):
        job = LogIngestion(spark, str(tmp_path / "job"))
        landing_dir = write_input_files(data_dir, "watch_lines", tmp_path, file_indices)
        pairs = job.catch_up(read_stream(spark, landing_dir, "watch_lines", 1))
    assert_same_table(
        pairs.toArrow(), run_sql(streams.STREAM_INGEST_WATCH_LOG_SQL, data_dir)
    )
    assert collect_sorted_rows(job.quarantine().select("line", "reason")) == sorted(
        2 * list(MALFORMED_LINES.items())
    )


def test_replay_runs_multiple_batches_and_preserves_session_config(
    spark, data_dirs, tmp_path
):
    original_conf = spark.conf.getAll
    job = MatrixUpkeep(spark, str(tmp_path))
    job.catch_up(
        replay_table(spark, data_dirs["awkward"], "watches"), state_partitions=1
    )
    assert job.table.next_version() == 3
    assert spark.conf.getAll == original_conf
