"""Reference SQL for DuckDB that states what several jobs return.

Each ``sql/<name>.sql`` computes the result of the job of the same name over
the stored tables registered as views under their own names.  ``{other}``
placeholders are replaced by the SQL of the job ``other``, so the files stay
small and read like the jobs they check.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")
_PLACEHOLDER = re.compile(r"\{([a-z_0-9]+)\}")


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def _raw(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        lines = [ln for ln in fh.read().splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def reference_sql(name: str) -> str:
    """The complete SQL of ``name`` with every placeholder expanded."""
    text = _raw(name)
    available = set(names())

    def expand(m: re.Match) -> str:
        inner = m.group(1)
        return reference_sql(inner) if inner in available else m.group(0)

    return _PLACEHOLDER.sub(expand, text)


def all_reference_sql() -> dict[str, str]:
    return {n: reference_sql(n) for n in names()}
