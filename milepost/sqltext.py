"""Reference SQL implementations of the queries.

Each package keeps them in its `sql` directory. They target DuckDB and favour clarity over speed. The tests
compare the Spark jobs against them, and they are excluded from the installed package.
"""

import re
from importlib.resources import files

_INCLUDE = re.compile(r"\$\{([a-z_]+/[a-z_]+)\}")


def load_sql(name: str) -> str:
    """Load the SQL named "package/statement", expanding each `${package/statement}` include as a subquery."""
    package, statement = name.split("/")
    sql = (files("milepost") / package / "sql" / f"{statement}.sql").read_text(
        encoding="utf-8"
    )
    return _INCLUDE.sub(lambda match: f"(\n{load_sql(match.group(1))})", sql)
