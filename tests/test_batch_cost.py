"""Test that rows written per micro-batch do not grow with the stream's history."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from carbontally.registry import JOBS
from tests.builders import USAGE_HEADER, bill, export_file_row, usage_row, write_tables
from tests.side_by_side import run_cases_concurrently
from tests.test_streaming import BILLS, FILES, STREAMS, USAGE

STREAM_INPUT_TABLES = {job: tables for job, tables, _ in STREAMS}
BATCHES = range(5)


def make_new_project_usage(batch_id: int, **load_metadata) -> list[tuple]:
    return [
        usage_row(f"p{batch_id}-{n}", f"sku{batch_id}-{n}", 1.0, **load_metadata)
        for n in range(40)
    ]


def make_batch_inputs(batch_id: int) -> dict[str, list[tuple]]:
    usage = make_new_project_usage(batch_id)
    lines = [USAGE_HEADER, *(",".join(map(str, row[:5])) for row in usage)]
    files = [export_file_row(batch_id, "\n".join(lines), "project_usage")]
    return {USAGE: usage * 2, BILLS: [bill(row[1], 1.0) for row in usage], FILES: files}


def count_total_rows_written(output_dir: Path) -> int:
    """Count all rows ever written, including those in superseded files, which remain on disk."""
    return sum(
        pq.read_metadata(file).num_rows for file in output_dir.rglob("part-*.parquet")
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def check_write_volume(job):
        data_dir = root / job / "data"
        output_dir = root / job / "output"
        cumulative_rows = []
        prior_year_usage = [
            row
            for n in BATCHES
            for row in make_new_project_usage(n, month=date(2024, 1, 1))
        ]
        write_tables(data_dir, raw_project_usage=prior_year_usage, dim_regions=[])
        if BILLS not in STREAM_INPUT_TABLES[job]:
            write_tables(
                data_dir,
                raw_sku_bills=[
                    row for n in BATCHES for row in make_batch_inputs(n)[BILLS]
                ],
            )
        for batch_id in BATCHES:
            write_tables(
                data_dir,
                **{
                    name: make_batch_inputs(batch_id)[name]
                    for name in STREAM_INPUT_TABLES[job]
                },
            )
            JOBS[job](spark, str(data_dir), str(output_dir))
            cumulative_rows.append(count_total_rows_written(output_dir))
        assert (
            0
            < cumulative_rows[4] - cumulative_rows[3]
            <= cumulative_rows[1] - cumulative_rows[0]
        )

    yield from run_cases_concurrently(request, check_write_volume)


@pytest.mark.parametrize("job", STREAM_INPUT_TABLES)
def test_rows_written_per_batch_do_not_grow_with_history(request, outcomes, job):
    outcomes[request.node.name].result()
