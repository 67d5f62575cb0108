"""End-to-end jobs over a data folder, and the reference SQL that states
what several of them return (``<name>.sql`` beside the job modules of this
package and of ``siteledger.streaming``, written for DuckDB over the same
tables)."""

from __future__ import annotations

from importlib import resources

_SQL_PACKAGES = ("siteledger.plans", "siteledger.streaming")


def _sql_files():
    for package in _SQL_PACKAGES:
        for path in resources.files(package).iterdir():
            if path.name.endswith(".sql"):
                yield path.name[:-4], path


def reference_sql(name: str) -> str:
    """The reference SQL text for query ``name``."""
    for found, path in _sql_files():
        if found == name:
            return path.read_text(encoding="utf-8")
    raise KeyError(name)


def reference_sql_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(name for name, _ in _sql_files())
