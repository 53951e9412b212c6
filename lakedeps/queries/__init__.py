"""Every job and report as a function of a session and a snapshot folder.

A query that saves tables or files takes a ``database`` or a ``folder`` as well. Without one it saves
to a new place in the cluster's shared folder.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lakedeps.queries import (
    build,
    changes,
    columns,
    estimates,
    graph,
    incidents,
    overview,
    quality,
    steps,
    usage,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """The queries by name."""
    return {
        name: function
        for module in (
            build,
            steps,
            quality,
            overview,
            usage,
            columns,
            changes,
            graph,
            incidents,
            estimates,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
