"""Tests for loading CSV exports, the region seed and regions API records.

The corrupted files and payloads in this module are synthetic test data.
"""

import csv
import io
import json
import os
import random
from datetime import UTC, date, datetime

import pytest

from carbontally.sources import exports, jobs, regions
from carbontally.sources.exports import BILL_EXPORT
from carbontally.sources.schemas import RAW_SKU_BILLS, MissingColumnsError
from tests.builders import BILL_HEADER, export_file_row, make_df, region
from tests.comparison import assert_same_rows

FIELDS = list(RAW_SKU_BILLS.headers)


def load(spark, warehouse, files):
    exports.load_exports(make_df(spark, "export_files", files), warehouse, BILL_EXPORT)
    return warehouse.table("raw_sku_bills").read()


def test_csv_round_trips_with_any_column_order_quoting_and_line_ending(
    spark, warehouse
):
    rng = random.Random(9)

    def make_text():
        return "".join(
            rng.choices(
                ' a,"\\\té監\N{SEEDLING}\N{LINE SEPARATOR}', k=rng.randint(0, 6)
            )
        )

    files, expected = [], []
    for file_id in range(20):
        records = [
            (
                make_text(),
                make_text(),
                make_text(),
                make_text() * 900,
                rng.gauss(0, 1e-4),
            )
            for _ in range(8)
        ]
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer,
            rng.sample([*BILL_HEADER.split(","), "extra"], 6),
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            lineterminator=rng.choice(["\n", "\r\n"]),
        )
        writer.writeheader()
        writer.writerows(
            dict(zip(BILL_HEADER.split(","), record)) for record in records
        )
        files.append(
            export_file_row(
                file_id, rng.choice(["", "\N{BYTE ORDER MARK}"]) + buffer.getvalue()
            )
        )
        expected += [
            (file_id, n, *(v or None for v in r)) for n, r in enumerate(records, 2)
        ]
    assert_same_rows(
        load(spark, warehouse, files).select("file_id", "line_no", *FIELDS), expected
    )


def test_malformed_lines_are_quarantined_with_reason_and_reload_is_idempotent(
    spark, warehouse
):
    reason_by_line = {
        "AWS,vm,Compute,grid,1e2": None,
        "": None,
        'AWS,2.5" disk,Storage,grid,1': "broken_quoting",
        'AWS,vm,Compute,grid,1,"': "broken_quoting",
        "AWS,vm,Compute,1": "wrong_field_count",
        "AWS,vm,Compute,grid,NaN": "bad_number",
        BILL_HEADER: "bad_number",
        ',"",,,': None,
    }
    files = [
        export_file_row(1, f"{BILL_HEADER}\nAWS,superseded,,,1", name="a.csv"),
        export_file_row(2, "\n".join([BILL_HEADER, *reason_by_line]), name="a.csv"),
        export_file_row(3, "vendor\nAWS"),
    ]
    load(spark, warehouse, files)
    assert_same_rows(
        load(spark, warehouse, files).select("line_no", *FIELDS),
        [(2, "AWS", "vm", "Compute", "grid", 100.0), (9, None, None, None, None, None)],
    )
    numbered_lines = enumerate(reason_by_line.items(), 2)
    rejected = [
        (2, "a.csv", n, reason, line) for n, (line, reason) in numbered_lines if reason
    ]
    assert_same_rows(
        warehouse.table(BILL_EXPORT.quarantine_table).read(),
        [*rejected, (3, "file-3.csv", 2, "bad_header", "AWS")],
    )


def test_loads_latest_export_from_csv_directory(spark, tmp_path):
    for mtime, (batch, kg) in enumerate({"first": 1, "again": 2}.items(), 1):
        file = tmp_path / "exports" / batch / "sku_bills_2026-01_a.csv"
        file.parent.mkdir(parents=True)
        file.write_text(
            f"{BILL_HEADER}\nAWS,dépôt,Storage,grid,{kg}\n", encoding="utf-8"
        )
        os.utime(file, (mtime, mtime))
    loaded = jobs.load_sku_bill_exports(spark, str(tmp_path)).drop("file_id")
    assert_same_rows(
        loaded, [(2, date(2026, 1, 1), "AWS", "dépôt", "Storage", "grid", 2.0)]
    )


@pytest.mark.parametrize(
    ("encoding", "line_end"), [("utf-8", "\n"), ("utf-8-sig", "\r\n")]
)
def test_seed_columns_are_read_by_name_as_strings(
    warehouse, tmp_path, encoding, line_end
):
    rows = [
        ("007", " AWS ", 'Île, "Nord"', "a\\b\nc"),
        ("#1", "null", "1.50", None),
    ] * 2
    rows.append((None, None, None, None))
    with open(tmp_path / "seed.csv", "w", encoding=encoding, newline="") as file:
        header = ("region_id", "provider", "geographic_zone", "timezone")
        csv.writer(file, lineterminator=line_end).writerows(
            row[::-1] for row in [header, *rows]
        )
    for _ in range(2):
        assert_same_rows(regions.load_region_seed(warehouse, file.name), rows)


def test_seed_with_missing_column_raises(warehouse, tmp_path):
    (tmp_path / "seed.csv").write_text(
        "region_id,provider,geographic_zone\neu,AWS,Europe\n"
    )
    with pytest.raises(MissingColumnsError, match="timezone"):
        regions.load_region_seed(warehouse, str(tmp_path / "seed.csv"))


def day(day_of_month):
    return datetime(2025, 1, day_of_month, tzinfo=UTC)


def region_update_row(update_id, day_of_month, zone, status="active"):
    record = {"region_id": "eu", "geographic_zone": zone, "status": status}
    return update_id, day(day_of_month), json.dumps(record)


UPDATES = [
    region_update_row(1, 1, "West"),
    region_update_row(2, 9, "Wrong"),
    region_update_row(3, 9, "North", "retired"),
    region_update_row(4, 5, "West"),
    region_update_row(5, 20, "Ignored", "paused"),
    (6, day(21), region_update_row(6, 21, "Trailing")[2] + ",{}"),
    (7, day(22), '{"error": "try again"}'),
]


def test_dimension_refresh_handles_out_of_order_and_replayed_updates(spark, warehouse):
    seed = make_df(spark, "dim_regions", [region("eu"), region("eu"), region(None)])
    for batch in (UPDATES[2:], UPDATES[:2], UPDATES[3:]):
        dimension = regions.refresh_dimension(
            warehouse, seed, make_df(spark, "region_updates", batch)
        )
    assert_same_rows(
        dimension,
        [
            ("eu", None, "North", None, "retired", day(9)),
            (*region(None), "active", None),
        ],
    )
    assert_same_rows(
        warehouse.table(regions.QUARANTINE_TABLE).read().select("update_id", "reason"),
        [(5, "bad_status"), (6, "not_a_json_object"), (7, "no_region_id")],
    )


def test_history_has_one_version_per_change(spark):
    history = regions.region_history(make_df(spark, "region_updates", UPDATES))
    assert_same_rows(
        history.select("geographic_zone", "valid_from", "valid_to"),
        [("West", day(1), day(9)), ("North", day(9), None)],
    )
