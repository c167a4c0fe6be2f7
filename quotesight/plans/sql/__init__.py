"""DuckDB reference SQL for the queries whose result plain SQL can state.

Each ``NAME.sql`` states what the query of that name returns, over the data
folder's tables registered as views under their own names. The statements are
written as plain joins and aggregates so that they share no logic with the
Spark plans they check. A line ``-- include: PART`` is replaced by the common
table expressions of ``PART.sql``; files whose name starts with ``part_`` hold
only such shared pieces.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"^-- include: (\w+)\s*$", re.MULTILINE)


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    """Query names that have reference SQL."""
    files = [p.name for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted(f[:-4] for f in files if not f.startswith("part_"))


def reference_sql(name: str, **params: str) -> str:
    """The complete statement for ``name``, shared parts included and
    ``{PARAM}`` placeholders filled from ``params``."""
    text = _read(name)
    while _INCLUDE.search(text):
        text = _INCLUDE.sub(lambda m: _read(m.group(1)).strip(), text)
    for key, value in params.items():
        text = text.replace("{" + key + "}", value)
    return text
