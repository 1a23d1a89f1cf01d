"""Independent DuckDB SQL stating the result of jobs, used to test the Spark plans.

Each ``<job>.sql`` file in this folder computes the result of the job of the same name over the
raw extracts registered as views under their table names. ``$(job)`` in a file stands for the result of
another job's SQL.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Job name to SQL text, for every ``.sql`` file in this folder."""
    texts = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

    def whole(text: str) -> str:
        return re.sub(r"\$\((\w+)\)", lambda m: f"(\n{whole(texts[m[1]])}\n)", text)

    return {name: whole(text) for name, text in texts.items()}
