"""Catalog of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tracemend.plans import (
    diagnosis,
    errors,
    messages,
    model_tier,
    predictions,
    rule_upkeep,
    service,
    streams,
)

_JOB_MODULES = (
    diagnosis,
    messages,
    streams,
    service,
    model_tier,
    rule_upkeep,
    errors,
    predictions,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
