"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from threadtiers.queries import (
    centres,
    changes,
    dumps,
    fits,
    languages,
    learning,
    quality,
    samples,
    streams,
    threads,
    whole_job,
)

_MODULES = (
    whole_job,
    dumps,
    threads,
    quality,
    languages,
    samples,
    centres,
    fits,
    learning,
    changes,
    streams,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
