"""Job entry points. Each takes a SparkSession and a directory of tables, and returns a DataFrame.

Jobs that write also take a ``target`` directory. If it is omitted, they do a trial run that writes
to a new scratch directory; see ``sources.warehouse.Warehouse``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetmart.plans import (
    audits,
    estimates,
    loads,
    models,
    repairs,
    reports,
    steps,
    streams,
)

AREAS = (loads, steps, repairs, audits, reports, estimates, models, streams)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in ``AREAS`` order."""
    return {
        name: job
        for module in AREAS
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
