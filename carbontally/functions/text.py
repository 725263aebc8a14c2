"""String helpers for host names, labels and SKU descriptions."""

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    replace,
    translate,
)

from carbontally.settings import UNKNOWN, Hosts

_SPACES = " \N{NO-BREAK SPACE}"


def normalize_region(hosts: Hosts, host: str = "region_host") -> Column:
    """Derive a host's region by removing every literal suffix match, leaving the rest unchanged."""
    return replace(host, lit(hosts.suffix), lit(""))


def is_admin_host(hosts: Hosts, host: str = "region_host") -> Column:
    """Check if the raw host name exactly matches a platform admin host. Never returns null."""
    return null_safe_isin(host, hosts.admin)


def null_safe_isin(column: str, values: Iterable) -> Column:
    """Like ``isin``, but never returns null. A null matches only if ``values`` has ``None``."""
    values = list(values)
    in_values = col(column).isin([value for value in values if value is not None])
    return (
        isnull(column) | in_values if None in values else isnotnull(column) & in_values
    )


def coalesce_unknown(label: str) -> Column:
    """Replace null labels with ``Unknown``."""
    return coalesce(label, lit(UNKNOWN))


def normalize_spelling(text: str = "sku_description") -> Column:
    """Lowercase A-Z and remove regular and no-break spaces, to ignore manual entry differences."""
    return translate(text, string.ascii_uppercase + _SPACES, string.ascii_lowercase)


def extract_distinct_words(text: str = "sku_description") -> Column:
    """Tokenize text into distinct lowercase alphanumeric words."""
    return array_distinct(regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0))


def to_column_label(category: str) -> str:
    """A category as it appears in column names: ``Data Transfer`` gives ``data_transfer``."""
    return category.lower().replace(" ", "_")
