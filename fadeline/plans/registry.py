"""Registry for looking up jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fadeline.plans import (
    ageing,
    archive,
    conversion,
    cycles,
    modelling,
    raw_audit,
    streams,
)

JOB_MODULES = (conversion, raw_audit, archive, cycles, ageing, modelling, streams)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job modules, keyed by name in definition order."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
