"""Query operators: functions from DataFrames and parameters to lazy DataFrames.

Some queries ship a DuckDB statement of the same result beside their code
(``<name>.sql`` in the package holding the query), over views named after
the tables; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGES = ("cartwheel.operators", "cartwheel.plans", "cartwheel.sources", "cartwheel.streaming")


def reference_sql(name: str) -> str:
    """The DuckDB statement stating what query ``name`` returns."""
    for pkg in SQL_PACKAGES:
        path = resources.files(pkg).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text()
    raise KeyError(name)


def reference_sql_names() -> list[str]:
    names = []
    for pkg in SQL_PACKAGES:
        names += [p.name[:-4] for p in resources.files(pkg).iterdir() if p.name.endswith(".sql")]
    return sorted(names)
