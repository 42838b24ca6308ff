"""End-to-end jobs, one module per data family.

Each job is a function ``(spark, folder) -> DataFrame`` that reads the
family's Parquet tables from ``folder``.  Where a job's result can be stated
in SQL, a ``<job>.sql`` file beside the module holds that statement (DuckDB
dialect, tables registered as views under their own names) so tests can
compare the Spark result with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(job: str) -> str:
    """The reference SQL statement of ``job``."""
    return (_HERE / "sql" / f"{job}.sql").read_text()


def jobs_with_sql() -> list[str]:
    return sorted(p.stem for p in (_HERE / "sql").glob("*.sql"))


#: Modules that hold jobs, by data family.
FAMILIES = ["generation", "process", "machine",
             "traffic", "sound", "pixels", "air_quality"]


def find_job(name: str):
    """The job function called ``name`` in one of the family modules."""
    import importlib
    for family in FAMILIES:
        try:
            module = importlib.import_module(f"fleetframe.plans.{family}")
        except ModuleNotFoundError:
            continue
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
