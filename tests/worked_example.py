"""Synthetic test data small enough to calculate the expected results by hand."""

from tests.builders import bill, region, usage_row

BILLS = [
    bill("vm", 600.0),
    bill("vm", 300.0, variant="dedicated"),
    bill("vm", 100.0, variant="Uncategorized"),
    bill("disk", 200.0, "Storage"),
    bill("disk", None, "Storage", "Uncategorized"),
    bill("net", 40.0, "Data Transfer"),
    bill("net", 10.0, "Other"),
    bill("gpu", 500.0, provider="GCP"),
]
USAGE = [
    usage_row("p1", "vm", 30.0),
    usage_row("p1", "disk", 10.0),
    usage_row("p2", "net", 20.0),
    usage_row("p3", "disk", 5.0, "north.paas.example"),
    usage_row("p4", "vm", 1.0, "unlisted.paas.example"),
    usage_row("p5", "vm", 5.0, "us.paas.example"),
    usage_row("adm", "vm", 10.0, "admin.paas.example"),
    usage_row("p6", "gpu", 8.0, "us.paas.example"),
    usage_row("p7", "ghost", 6.0, "us.paas.example"),
    usage_row(None, "vm", 5.0),
    usage_row("p8", "vm", None),
]
REGIONS = [
    region("eu"),
    region("north", timezone="Europe/Oslo"),
    region("us", "America", "America/Chicago"),
]
TABLES = {"raw_sku_bills": BILLS, "raw_project_usage": USAGE, "dim_regions": REGIONS}
