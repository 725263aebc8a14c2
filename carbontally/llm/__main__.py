"""``python -m carbontally.llm JOB --data DATA --output OUT`` runs a job and writes its result."""

import argparse
import inspect
from collections.abc import Sequence

from carbontally.llm import jobs
from carbontally.session import get_session
from carbontally.sources.warehouse import Warehouse

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__
    and "data_dir" in inspect.signature(job).parameters
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="carbontally.llm", description="Prepare training text."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument("--output", required=True, help="folder for the stored results")
    args = parser.parse_args(argv)
    spark, job = get_session(), JOBS[args.job]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result = (
        job(spark, args.data, args.output)
        if accepts_output_dir
        else job(spark, args.data)
    )
    Warehouse(spark, args.output).publish(args.job, result).show(truncate=60)


if __name__ == "__main__":
    main()
