"""Domain constants and settings specific to the hosting platform."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

# Accepted values in billing data.
PROVIDERS = ("AWS", "GCP", "Azure")
USAGE_CATEGORIES = ("Compute", "Storage", "Data Transfer", "Other")
UNCATEGORIZED = "Uncategorized"

# Placeholder for a zone or timezone missing from the region dimension.
UNKNOWN = "Unknown"

# A SKU is a provider's billing item. These columns are the join key between usage and bills.
SKU = ("provider", "sku_description")


@dataclass(frozen=True)
class Hosts:
    """The platform's naming conventions for hosts in usage exports.

    A host is a region id followed by ``suffix``. Projects on the ``admin`` hosts belong to the
    platform itself. ``internal_regions`` are not offered to customers, so they are not ranked.
    """

    suffix: str = ".paas.example"
    admin: tuple[str, ...] = ("admin.paas.example", "lab.vpn.internal.paas.example")
    internal_regions: tuple[str, ...] = ("lab.vpn.internal",)

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Hosts":
        """Read the ``spark.carbontally.hosts.*`` settings; lists are comma-separated."""

        def get_list_setting(name: str, default: tuple[str, ...]) -> tuple[str, ...]:
            raw_value = spark.conf.get(
                f"spark.carbontally.hosts.{name}", ",".join(default)
            )
            return tuple(item.strip() for item in raw_value.split(",") if item.strip())

        return cls(
            suffix=spark.conf.get("spark.carbontally.hosts.suffix", cls.suffix),
            admin=get_list_setting("admin", cls.admin),
            internal_regions=get_list_setting("internalRegions", cls.internal_regions),
        )


@dataclass(frozen=True)
class Scenario:
    """Forecast assumptions: growth in project count and the efficiency gain of new projects."""

    growth_pct: float = 20
    efficiency_gain_pct: float = 30
