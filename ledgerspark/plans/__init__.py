"""Domain jobs built from the library's sources, operators and functions.

Next to some modules lie `<query>.sql` files: DuckDB SQL stating the same result over the
landing tables (each registered as a view under its own name). The tests compare the
Spark jobs with them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text, from the `.sql` files of this package."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}
