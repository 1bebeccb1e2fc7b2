"""Load and query dimensional warehouses with plain Spark and Parquet."""

from starkeep.errors import (
    BatchOutOfOrder,
    BatchRefused,
    BrokenConstraint,
    BrokenForeignKey,
    ConcurrentLoad,
    LoadError,
)
from starkeep.jobs.dimensions import (
    LoadReport,
    load_backlog,
    load_dimension,
    load_snapshot,
)
from starkeep.jobs.facts import load_fact_backlog, load_facts
from starkeep.jobs.star import refresh_star, set_up_star
from starkeep.session import build_session
from starkeep.sources.warehouse import Warehouse
from starkeep.spec import (
    Attribute,
    Compare,
    EndDate,
    Fact,
    Feed,
    OnFault,
    Summary,
    Type1Dimension,
    Type2Dimension,
    money,
    text,
)

__all__ = [
    "Attribute",
    "BatchOutOfOrder",
    "BatchRefused",
    "BrokenConstraint",
    "BrokenForeignKey",
    "Compare",
    "ConcurrentLoad",
    "EndDate",
    "Fact",
    "Feed",
    "LoadError",
    "LoadReport",
    "OnFault",
    "Summary",
    "Type1Dimension",
    "Type2Dimension",
    "Warehouse",
    "build_session",
    "load_backlog",
    "load_dimension",
    "load_fact_backlog",
    "load_facts",
    "load_snapshot",
    "money",
    "refresh_star",
    "set_up_star",
    "text",
]
