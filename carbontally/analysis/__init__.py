"""Analyses on top of the allocation: hotspots, trends, scenarios, migrations and SKU spellings."""
