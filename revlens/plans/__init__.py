"""Jobs: each reads the feeds of one tables folder and runs operators.

Every job has the signature ``job(spark, tables_dir, **parameters)`` and
returns a DataFrame.  Jobs that publish a table write it under a fresh run
folder of the session's table store and return what they read back.  Where a
result can also be stated as plain SQL, a ``<job>.sql`` file beside the job
module holds it; the tests run that SQL in DuckDB over the same feeds and
compare.
"""

from __future__ import annotations

import importlib.resources

AS_OF = "2024-07-01"


def reference_sql(name: str) -> str:
    """Text of the reference SQL ``<name>.sql`` shipped beside the jobs."""
    return importlib.resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(
        p.name[:-4] for p in importlib.resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
