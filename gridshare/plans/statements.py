"""The SQL that states what the league jobs return, for checks in another engine.

A name in braces stands for the statement of that name, so that the share
tables are written once and the statements built on them refer to them.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


def statement(name: str) -> str:
    """The statement ``name`` with all others that it refers to filled in."""
    return re.sub(r"\{(\w+)\}", lambda found: statement(found[1]), (SQL_DIR / f"{name}.sql").read_text())
