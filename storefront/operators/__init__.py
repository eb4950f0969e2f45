"""Report operators: pure functions from storefront DataFrames to result DataFrames."""

from importlib import resources

_SQL_PACKAGES = ("storefront.operators", "storefront.plans", "storefront.streaming")


def reference_sql(name: str) -> str:
    """The independent DuckDB query stating what query ``name`` returns.

    The query reads the exports as views named after their tables. It is
    written in plain join form and serves as a test oracle for the Spark plan.
    """
    for package in _SQL_PACKAGES:
        f = resources.files(package).joinpath(f"{name}.sql")
        if f.is_file():
            return f.read_text()
    raise KeyError(name)


def reference_sql_names() -> list[str]:
    return sorted(
        p.name[:-4]
        for package in _SQL_PACKAGES
        for p in resources.files(package).iterdir()
        if p.name.endswith(".sql")
    )
