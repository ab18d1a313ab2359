"""DuckDB SQL stating what each exactly-defined job returns, one file per job.

The SQL runs over the input tables registered as views under their own names. It
is written independently of the Spark plans (different formulations where one
exists: EXCEPT for orphans, a theta join for league ranks, a global row number for
samples, two passes for variances) and serves as a cross-check in tests.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def query_sql(name: str) -> str:
    """The SQL text for job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
