"""Each streaming job must match the batch result after failing between writes on the second of three input batches."""

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from shopstrata.queries.features_sql import UPDATED_FEATURES
from shopstrata.queries.sales_sql import MONTHLY_SALES
from shopstrata.queries.tables import Tables
from shopstrata.schema import history_schema, sales_schema, updates_schema
from shopstrata.sources import files
from shopstrata.sources.exports import Export, scan_files
from shopstrata.streaming.features import EligibilityLog, FeatureRefresh
from shopstrata.streaming.jobs import landing_stream_reader, read_landing
from shopstrata.streaming.sales import ExportIngest, MonthlySales
from shopstrata.streaming.segments import LiveSegmentSizes
from tests.comparing import assert_matches_sql, assert_same_table, sorted_rows
from tests.odd_tables import (
    EXPORT_LINES,
    HEADER,
    history_rows,
    sales_rows,
    update_rows,
    write_rows,
)


@pytest.fixture
def run_with_a_stop(monkeypatch):
    def run(make_job, make_stream, write_batch):
        original_create_marker = files.create_marker
        commit_counter = count()

        def fail_after_first_commit(*args):
            if next(commit_counter) == 0:
                original_create_marker(*args)
            raise ConnectionError("stopped for the test")

        write_batch(0)
        make_job().catch_up(make_stream())
        write_batch(1)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            patch.setattr(files, "create_marker", fail_after_first_commit)
            make_job().catch_up(make_stream())
        write_batch(2)
        job = make_job()
        job.catch_up(make_stream())
        return job

    return run


@pytest.fixture
def feed(spark, tmp_path, run_with_a_stop):
    def run(make_job, rows, schema):
        return run_with_a_stop(
            lambda: make_job(spark, str(tmp_path / "job")),
            lambda: read_landing(spark, str(tmp_path / "landing"), schema),
            lambda batch_index: write_rows(
                tmp_path / "landing" / f"{batch_index}.parquet",
                rows[batch_index::3],
                schema,
            ),
        )

    return run


def seeded_job_factory(sales_df, job_class):
    def make_job(spark, job_dir):
        job = job_class(spark, job_dir)
        job.begin_with(sales_df)
        return job

    return make_job


def test_exports_are_ingested_exactly_once(spark, tmp_path, run_with_a_stop):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_batch(batch_index):
        for prefix in "ab":
            (landing_dir / f"{prefix}{batch_index}.csv").write_bytes(
                "\n".join(
                    [HEADER, *(text for text, _ in EXPORT_LINES[batch_index::3])]
                ).encode()
            )

    job = run_with_a_stop(
        lambda: ExportIngest(spark, str(tmp_path / "job")),
        lambda: scan_files(landing_stream_reader(spark), str(landing_dir)),
        write_batch,
    )
    batch_export = Export.read(spark, str(landing_dir))
    assert sorted_rows(job.sales.read()) == sorted_rows(batch_export.sales())
    assert sorted_rows(job.quarantine.read()) == sorted_rows(batch_export.quarantine())
    assert_same_table(job.ledger.read(), batch_export.ledger())


def test_monthly_sales(odd_data, feed):
    assert_matches_sql(
        feed(MonthlySales, sales_rows(), sales_schema()).monthly(),
        MONTHLY_SALES,
        odd_data,
    )


def test_feature_refresh(spark, odd_data, feed):
    job = feed(
        seeded_job_factory(Tables(spark, odd_data).sales(), FeatureRefresh),
        update_rows(),
        updates_schema(),
    )
    assert_matches_sql(job.features.table.read(), UPDATED_FEATURES, odd_data)


def test_eligibility_log_matches_replay_in_received_order(spark, odd_data, feed):
    def compute_eligibility(periods):
        num_years = len({year for year, _ in periods})
        return len(periods) >= max(12, 6 * num_years), len(periods), num_years

    updates = [row for row in update_rows() if None not in row[2:6]]
    expected = []
    for shop_id in sorted({row[2] for row in updates}):
        periods, change_counter = {
            row[2:4]
            for row in sales_rows()
            if row[0] == shop_id and None not in row[2:4]
        }, count(1)
        for received_at in sorted({row[1] for row in updates}):
            previous_state = compute_eligibility(periods)
            periods |= {
                row[4:6] for row in updates if row[1:3] == (received_at, shop_id)
            }
            if compute_eligibility(periods)[0] != previous_state[0]:
                expected.append(
                    (
                        shop_id,
                        next(change_counter),
                        received_at,
                        *compute_eligibility(periods),
                    )
                )
    job = feed(
        seeded_job_factory(Tables(spark, odd_data).sales(), EligibilityLog),
        update_rows(),
        updates_schema(),
    )
    assert (
        sorted_rows(job.changes.read()) == expected
        and max(row[1] for row in expected) > 1
    )


def test_live_segment_sizes(feed):
    strengths_by_segment = {}
    for _, _, version, label, strength, *_ in {
        row[0]: row for row in sorted(history_rows())
    }.values():
        strengths_by_segment.setdefault((version, label), []).append(strength)
    expected = [
        (*segment, len(strengths), sum(strengths) / len(strengths))
        for segment, strengths in sorted(strengths_by_segment.items())
    ]
    assert sorted_rows(
        feed(LiveSegmentSizes, history_rows(), history_schema()).sizes()
    ) == list(map(pytest.approx, expected))
