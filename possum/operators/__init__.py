"""DataFrame-to-DataFrame operators: the report, loader steps, audits and analytics."""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what the query ``name`` returns, for tests.

    A statement may stand on another one's result: ``{{other}}`` is replaced
    by the other statement as a parenthesised subquery.
    """
    text = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda m: f"(\n{reference_sql(m.group(1))}\n)", text)


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
