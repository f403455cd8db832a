"""Reference SQL for the jobs whose result plain SQL can state.

Each ``<job>.sql`` file computes what the job of that name returns, written
independently of the DataFrame code, over views named after the stored
tables. Tests run it in DuckDB and compare. ``@other_job@`` inside a file
stands for the whole text of ``other_job.sql`` (used as a subquery).
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"@([a-z_]+)@")


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)).strip().rstrip(";"), text)
