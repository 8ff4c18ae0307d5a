"""Reference implementations of the queries in plain DuckDB SQL.

The statements live in each package's ``sql`` folder and favor readability over performance. Tests compare the Spark
results against them, and they can also validate exported tables without a cluster.
"""

import re
from pathlib import Path


def load_sql_definition(name: str) -> str:
    """Load ``<name>.sql``, recursively inlining the statement named by each ``{other}`` placeholder as a subquery."""
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda match: f"(\n{load_sql_definition(match[1])})",
        path.read_text("utf-8"),
    )
