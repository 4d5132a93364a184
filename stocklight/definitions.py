"""Reference SQL definitions of the query results.

Each package stores them in its ``sql`` folder. They use the DuckDB dialect and are not optimized for scale. They
document the results, and the tests compare the Spark jobs against them. Header lines like ``-- uses: a, b AS c``
include other definitions as CTEs; an alias such as ``c`` shadows that input table in all subsequent definitions.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_DIRECTIVE = "-- uses:"


def resolve_sql_definition(name: str, *extra_packages: Path) -> str:
    """Build a self-contained SQL statement for ``name`` from the definitions in this library and ``extra_packages``."""
    sql_files = {
        path.stem: path
        for package in (_PACKAGE_DIR, *extra_packages)
        for path in package.glob("*/sql/*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str, alias: str | None = None) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        while sql.startswith(_USES_DIRECTIVE):
            header, sql = sql.split("\n", 1)
            for dependency in header.removeprefix(_USES_DIRECTIVE).split(","):
                add_cte(*dependency.strip().split(" AS "))
        ctes.setdefault(cte_name, sql)
        if alias:
            ctes[alias] = f"SELECT * FROM {cte_name}\n"

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
