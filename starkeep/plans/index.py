"""Plan discovery."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starkeep import plans

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return all plans, keyed and sorted by name.

    A plan is a public function defined in a subpackage of `starkeep.plans` whose first two
    parameters are `spark` and `data_dir`.
    """
    plans_by_name = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        if module.name.rpartition(".")[0] == plans.__name__:
            continue
        functions = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, func in functions:
            is_candidate = func.__module__ == module.name and not name.startswith("_")
            if is_candidate and list(inspect.signature(func).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                plans_by_name[name] = func
    return dict(sorted(plans_by_name.items()))
