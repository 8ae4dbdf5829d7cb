"""Job entry points. Each takes a session and a directory of input tables, and returns a DataFrame.

Jobs that write output accept `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`. Pass the
same directory again to update its tables or resume a stream.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from griya.jobs import (
    audits,
    cleaning,
    history,
    imputation,
    ingest,
    market,
    modelling,
    monitoring,
    streams,
)

JOB_MODULES = (
    ingest,
    cleaning,
    imputation,
    audits,
    history,
    market,
    monitoring,
    modelling,
    streams,
)


def get_job_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in pipeline order."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
