"""Reference implementations of each query in plain DuckDB SQL.

The statements live in the `sql` folder next to the code they describe. They favour clear correctness over
performance, and the tests validate the Spark jobs against them. `${name}` references another statement.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def load_sql_definition(name: str, *extra_roots: Path) -> str:
    """Load `<name>.sql` and recursively inline its references. The SQL expects views named after the source tables."""
    [path] = [
        path
        for root in (_PACKAGE, *extra_roots)
        for path in root.glob(f"*/sql/{name}.sql")
    ]
    template = path.read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{load_sql_definition(match[1], *extra_roots)})",
        template,
    )
