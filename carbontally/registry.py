"""Job registry. Each job takes a SparkSession and a data directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

import carbontally.analysis.jobs
import carbontally.learning.jobs
import carbontally.models.jobs
import carbontally.plans.jobs
import carbontally.quality.jobs
import carbontally.sources.jobs
import carbontally.streaming.jobs
import carbontally.tracing.jobs

_MODULES = (
    carbontally.sources.jobs,
    carbontally.models.jobs,
    carbontally.plans.jobs,
    carbontally.quality.jobs,
    carbontally.analysis.jobs,
    carbontally.learning.jobs,
    carbontally.streaming.jobs,
    carbontally.tracing.jobs,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
