"""Reference SQL (DuckDB dialect) stating the results of some queries.

Each ``NAME.sql`` file computes the result of the query ``NAME`` over views
named after the tables; ``{{OTHER}}`` in it stands for the SQL of ``OTHER``.
Tests run both and compare.
"""

from __future__ import annotations

import re
from importlib import resources


def load(name: str) -> str:
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda other: f"({load(other[1])})", text)


def load_all() -> dict:
    names = (entry.name for entry in resources.files(__name__).iterdir())
    return {name[:-4]: load(name[:-4]) for name in names if name.endswith(".sql")}
