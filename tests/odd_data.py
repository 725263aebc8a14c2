"""A small edge-case dataset with nulls, ties, rounding midpoints, duplicates and unusual strings.

All data is synthetic, including the deliberately malformed CSV and JSON. Amounts are
binary fractions, so that their sums are exact in any order and can cancel to exactly zero.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta

from tests.builders import (
    BILL_HEADER,
    USAGE_HEADER,
    bill,
    export_file_row,
    quantity_row,
    region,
    usage_row,
)

SKUS = [
    *(f"vm {size}" for size in ("small", "large", "huge")),
    "VM  Small",
    "vm\N{NO-BREAK SPACE}large",
    'disk 2.5", fast',
    "dépôt 監視 \N{SEEDLING}",
    "dépôt 監視 \N{FULLWIDTH TILDE}",
    "",
    None,
]
PROVIDERS = ["AWS"] * 8 + ["GCP"] * 3 + ["aws", None]
PROJECTS = [*(f"p{number:02}" for number in range(36)), "P01", " p01", "", None]
HOSTS = [
    *[f"{name}.paas.example" for name in ("eu", "eu", "eu-2", "eu-3", "us", "us-2")]
    * 2,
    "eu.paas.example.paas.example",
    "unlisted.paas.example",
    "admin.paas.example",
    "lab.vpn.internal.paas.example",
    "lab.vpn.internal",
    "admin",
    "",
    None,
]
MONTHS = [
    date(2023, 12, 1),
    *(date(y, m, 1) for y in (2024, 2025) for m in (5, 6, 7, 10, 11, 12)),
]

REGIONS = [
    region("eu"),
    region("eu-2", timezone=None),
    region("eu-3"),
    region("eu-3"),
    region("us", "America", "America/Chicago"),
    region("us", "Europe"),
    region("us-2", "America", "America/Denver"),
    region("unused", None),
    region(None),
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    return {
        "raw_sku_bills": _make_bills(rng),
        "raw_project_usage": _make_usage(rng),
        "dim_regions": REGIONS,
        "export_files": _make_export_files(rng),
        "region_updates": _make_region_updates(rng),
        "usage_quantities": _make_quantities(rng),
        "sku_pair_reviews": [
            (
                n,
                rng.choice(PROVIDERS),
                *rng.choices(SKUS, k=2),
                rng.choice([True, False, None]),
            )
            for n in range(30)
        ],
    }


def _make_load_metadata(rng: random.Random) -> dict:
    """Pick a month and a load timestamp well before, just before, at or after its close cutoff."""
    month = rng.choice(MONTHS)
    cutoff = datetime(
        month.year + month.month // 12, month.month % 12 + 1, 16, tzinfo=UTC
    )
    offsets = [
        timedelta(days=-10),
        timedelta(microseconds=-1),
        timedelta(0),
        timedelta(days=30),
    ]
    return {
        "month": None if rng.random() < 0.04 else month,
        "loaded": cutoff + rng.choice(offsets),
    }


def _make_bills(rng: random.Random) -> list[tuple]:
    categories = ["Compute", "Storage", "Data Transfer", "Other", "Network", None]
    variants = ["grid"] * 3 + ["dedicated"] * 2 + ["Uncategorized", None]
    rows = []
    for _ in range(220):
        sku_index = rng.randrange(len(SKUS))
        category = categories[(sku_index + (rng.random() < 0.1)) % len(categories)]
        kg = rng.choice([0.5, 2.0, 12.25, 64.0, 0.0, -0.5, None])
        variant = rng.choice(variants)
        provider = rng.choice(PROVIDERS)
        rows.append(
            bill(
                SKUS[sku_index],
                kg,
                category,
                variant,
                provider,
                **_make_load_metadata(rng),
            )
        )
    edge_cases = [
        bill("never priced", None),
        bill("cancelled", 8.0),
        bill("cancelled", -8.0),
        bill("credit", -4.0, variant=None),
        bill("unused", 3.0),
        bill("billed late", 5.0, loaded=datetime(2026, 1, 20, tzinfo=UTC)),
    ]
    return rows + rows[:10] + edge_cases


def _make_usage(rng: random.Random) -> list[tuple]:
    skus = [*SKUS, *["vm small"] * 6, "Vm huge"]
    skus += ["never priced", "cancelled", "credit", "billed late"]
    shares = [0.0625, 0.125, 0.125, 0.25, 0.5, 8.0, 2**-16, 0.0, -0.125, None]
    default_hosts = {project: rng.choice(HOSTS) for project in PROJECTS}
    rows = []
    for _ in range(1100):
        project = "p00" if rng.random() < 0.3 else rng.choice(PROJECTS)
        host = rng.choice(HOSTS) if rng.random() < 0.3 else default_hosts[project]
        sku = rng.choice(skus)
        share = rng.choice(shares)
        provider = rng.choice(PROVIDERS)
        rows.append(
            usage_row(project, sku, share, host, provider, **_make_load_metadata(rng))
        )
    tied_rows = [
        usage_row(f"idle{number}", "vm huge", 0.25, "us-2.paas.example")
        for number in range(25)
    ]
    flat_series = [
        usage_row("flat", "vm huge", 0.25 if n == 4 else 0.5, month=m)
        for n, m in enumerate(MONTHS)
    ]
    return (
        rows
        + rows[:40]
        + tied_rows
        + flat_series
        + [usage_row("lost", "no such sku", 1.0)] * 2
    )


def _make_quantities(rng: random.Random) -> list[tuple]:
    rows = [
        quantity_row(
            rng.choice(PROJECTS),
            rng.choice([*SKUS, "never priced", "cancelled", "credit"]),
            rng.choice([0.5, 4.0, 32.0, 0.0, -1.0, None]),
            rng.choice(["hour", "hour", "Hour", "", None]),
            rng.choice([10.0, 25.0, 140.0, -1.0, None]),
            rng.choice(PROVIDERS),
            _make_load_metadata(rng)["month"],
        )
        for _ in range(700)
    ]
    return (
        rows
        + rows[:20]
        + [quantity_row("p01", sku, 2.0) for sku in ("cancelled", "credit")] * 30
    )


def _make_export_files(rng: random.Random) -> list[tuple]:
    amounts = ["1.5", "0.25", "-2", "+.5", "1.", "25e-2", "", '""', '"4"'] * 2
    amounts += ["n/a", "NaN", "Infinity", "1e999", '"1,5"', "0.3%", " 1", "1d", "0x10"]
    skus = ["vm small"] * 4 + [
        '"disk 2.5"", fast"',
        "dépôt",
        '""',
        '2.5" disk',
        '"open',
        '"a"b',
    ]
    fields_by_kind = {
        "sku_bills": [
            "Compute,grid",
            "Storage,Uncategorized",
            ",",
            "Compute",
            "Compute,grid,x",
        ],
        "project_usage": [
            "p01,eu.paas.example",
            "p02,us.paas.example",
            "p03,",
            ",eu",
            "p01",
        ],
    }
    files = []
    for file_id in range(48):
        kind, header = rng.choice(
            [("sku_bills", BILL_HEADER), ("project_usage", USAGE_HEADER)]
        )
        lines = [
            f"AWS,{rng.choice(skus)},{rng.choice(fields_by_kind[kind])},{rng.choice(amounts)}"
            for _ in range(10)
        ]
        lines[rng.randrange(10)] = rng.choice(["", header, " "])
        first_line = rng.choice(
            [header] * 5
            + ["\N{BYTE ORDER MARK}" + header, header.replace("provider", '"provider"')]
            + [
                header.replace("provider", "vendor"),
                header + ",provider",
                header + ',"x',
                "",
            ]
        )
        line_ending = rng.choice(["\n", "\r\n"])
        text = line_ending.join([first_line, *lines]) + rng.choice(["", line_ending])
        files.append(
            export_file_row(
                file_id,
                rng.choice([text] * 12 + [None, "", first_line]),
                rng.choice([kind] * 12 + [None, "invoices"]),
                name=f"export-{rng.randrange(24)}.csv",
                month=rng.choice([date(2025, 12, 1), date(2026, 1, 1), None]),
                delivered=datetime(2026, 2, rng.randint(1, 2), tzinfo=UTC),
            )
        )
    return files


def _make_region_updates(rng: random.Random) -> list[tuple]:
    updates = []
    for update_id in range(70):
        record = {
            "region_id": rng.choice(["eu", "eu-2", "us", "new", "EU", None]),
            "provider": "AWS",
            "geographic_zone": rng.choice(["Europe", "Nordics", None]),
            "timezone": rng.choice(["Europe/Oslo", "Europe/Oslo", ""]),
            "status": rng.choice(["active"] * 5 + ["retired", "Active", None]),
            "limits": {"private": [1, 2]},
        }
        record.pop(rng.choice(["provider", "limits", "timezone"]))
        text = json.dumps(record, indent=rng.choice([None, 1]))
        invalid_payloads = [
            None,
            "",
            text[:-1],
            f"{text} x",
            f"[{text}]",
            text.replace('"', "'"),
            "null",
        ]
        fetched_at = datetime.combine(rng.choice(MONTHS), datetime.min.time(), UTC)
        fetched_at += timedelta(microseconds=rng.choice([0, 0, 1]))
        updates.append(
            (update_id, fetched_at, rng.choice([text] * 20 + invalid_payloads))
        )
    return updates
