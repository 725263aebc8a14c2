"""Write-audit-publish: each mart is published only after passing its data quality checks."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from carbontally.models.build import ModelBuild
from carbontally.models.catalog import MARTS
from carbontally.operators.concurrency import run_concurrently
from carbontally.operators.joins import union_all
from carbontally.quality.checks import run_checks
from carbontally.quality.suite import CHECKS
from carbontally.sources.warehouse import Warehouse


def release_marts(data_dir: str, published: Warehouse) -> DataFrame:
    """Build candidate marts, publish those that pass, and return one summary row per mart.

    Candidates, and the ``<mart>_failing_rows`` tables of rejected marts, are stored in the
    warehouse's ``_candidates`` directory. A rejected mart's previous version remains published.
    """
    candidates = Warehouse(published.spark, f"{published.root}/_candidates")
    ModelBuild(candidates, ModelBuild.from_folder(published, data_dir).origins).run()
    release_tasks = [
        partial(_release_mart, mart, candidates, published) for mart in MARTS
    ]
    return union_all(run_concurrently(published.spark, *release_tasks))


def _release_mart(mart: str, candidates: Warehouse, published: Warehouse) -> DataFrame:
    candidate_df = candidates.table(mart).read()
    models = {mart: candidate_df}
    checks = {
        (check.name, check.column): check for check in CHECKS if check.model == mart
    }
    errors = run_checks(models, checks.values()).filter("status = 'error'").collect()
    failed_checks = [checks[error.check_name, error.column_name] for error in errors]
    failing_dfs = [
        check.failing_rows(models).withColumns(
            {"check_name": lit(check.name), "column_name": lit(check.column)}
        )
        for check in failed_checks
    ]
    quarantine_table = candidates.table(f"{mart}_failing_rows")
    if failing_dfs:
        quarantine_table.replace(union_all(failing_dfs))
    elif quarantine_table.exists():
        quarantine_table.replace(quarantine_table.read().limit(0))
    published_count = 0 if errors else published.publish(mart, candidate_df).count()
    return candidate_df.selectExpr(
        f"'{mart}' AS model",
        "count(*) AS candidate_rows",
        f"{len(checks)}L AS checks_run",
        f"{len(errors)}L AS failed_checks",
        f"{sum(error.failures for error in errors)}L AS failures",
        f"{not errors} AS published",
        f"{published_count}L AS published_rows",
    )
