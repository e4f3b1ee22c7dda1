"""SQL statements of what the jobs return, written independently of the DataFrame code.

Each ``<name>.sql`` file states one job's result over the project's tables,
registered as views under their table names. The tests run them in DuckDB and
compare with the Spark jobs; they use self-joins where the jobs use windows,
so the two are independent formulations.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """Every SQL statement of this folder, keyed by file name without ``.sql``."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
