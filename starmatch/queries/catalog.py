"""Registry for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from starmatch.queries import (
    collaborative,
    evaluation,
    ingestion,
    latent,
    model,
    ratings,
    recommendations,
    similarity,
    streams,
    updates,
)

MODULES = (
    ingestion,
    ratings,
    similarity,
    collaborative,
    model,
    latent,
    recommendations,
    evaluation,
    updates,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
