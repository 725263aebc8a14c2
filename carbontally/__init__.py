"""Cloud carbon accounting on Apache Spark: from provider bills to per-project footprints."""

from carbontally.models.ledger import Ledger
from carbontally.settings import Hosts, Scenario
from carbontally.sources.warehouse import Warehouse

__all__ = ["Hosts", "Ledger", "Scenario", "Warehouse"]
