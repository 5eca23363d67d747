"""Plan discovery for the command line."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "loads",
    "steps",
    "extraction",
    "facts",
    "appends",
    "control",
    "requests",
    "scheduling",
    "audit",
    "lateness",
    "quality",
    "columns",
    "streams",
)


def get_all_plans() -> dict[str, Plan]:
    """Return the public functions defined in the topic modules, keyed by name."""
    modules = (importlib.import_module(f"{__package__}.{topic}") for topic in TOPICS)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
