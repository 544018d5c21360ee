"""Built-in report discovery: finds every ``(spark, data_dir)`` function in the listed modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Report = Callable[..., DataFrame]

_MODULES = {
    "sources": ["downloads"],
    "lake": ["previews", "tip_ids", "attributes"],
    "plans": [
        "staging",
        "from_extracts",
        "ingest",
        "partitions",
        "subsets",
        "upserts",
        "history",
        "erasure",
        "warehouse",
    ],
    "quality": ["profiles", "consistency", "validation", "duplicates", "drift"],
    "analytics": [
        "frequencies",
        "leaders",
        "categories",
        "visits",
        "texts",
        "trends",
        "summaries",
        "users",
        "places",
        "audiences",
    ],
    "social": ["network", "circles", "influence", "suggestions"],
    "learning": [
        "sentiment",
        "ratings",
        "recommendations",
        "closures",
        "segments",
        "topics",
    ],
    "streaming": ["reviews", "activity"],
}


def discover_reports() -> dict[str, Report]:
    """Return report functions keyed by name. Any parameters after the first two have defaults."""
    modules = [
        import_module(f"reviewlake.{package}.{name}")
        for package, names in _MODULES.items()
        for name in names
    ]
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__
        and _required_parameters(func) == ["spark", "data_dir"]
    }


def get_report_options(report: Report) -> dict[str, object]:
    """Return a report's optional parameters and their defaults."""
    parameters = inspect.signature(report).parameters.values()
    return {p.name: p.default for p in parameters if p.default is not p.empty}


def _required_parameters(func: Callable) -> list[str]:
    parameters = inspect.signature(func).parameters.values()
    return [p.name for p in parameters if p.default is p.empty]
