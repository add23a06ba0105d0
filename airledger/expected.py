"""Reference DuckDB SQL that defines each query's expected result for tests.

A query's reference SQL is in ``expected/<query name>.sql`` in its package. The statements are written for
clarity, not for scale. A ``{{name}}`` placeholder includes a shared fragment from ``sources/expected``.
"""

import re
from collections.abc import Callable
from importlib.resources import files

_SQL_FRAGMENT_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def expected_sql(query: Callable) -> str:
    """Return the reference SQL for a query function. It reads from views named after the tables."""
    return _render_sql(query.__module__.rpartition(".")[0], query.__name__)


def _render_sql(package: str, name: str) -> str:
    template = (files(package) / "expected" / f"{name}.sql").read_text(encoding="utf-8")
    return _SQL_FRAGMENT_PATTERN.sub(
        lambda match: f"(\n{_render_sql('airledger.sources', match.group(1))})",
        template,
    )
