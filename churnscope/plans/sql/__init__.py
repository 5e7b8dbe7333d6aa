"""DuckDB SQL stating the expected result of deterministic jobs, one file per job.

Each ``NAME.sql`` reads the input tables as DuckDB views named after them
(``subscriber_extract``, ``audience_rules``, ``campaigns``, ``model_scores``)
and returns the columns of the job ``NAME``.  The cleaned and featured tables
are spelled out once in ``_featured.sql`` and prepended where a job needs them.
"""

from __future__ import annotations

from importlib import resources

PRELUDE_MARK = "-- uses: featured"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def expected_result_sql() -> dict[str, str]:
    """Job name -> complete DuckDB SQL."""
    prelude = _read("_featured.sql")
    out = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        if not entry.name.endswith(".sql") or entry.name.startswith("_"):
            continue
        body = entry.read_text(encoding="utf-8")
        sql = prelude + "\n" + body if body.lstrip().startswith(PRELUDE_MARK) else body
        out[entry.name[:-4]] = sql
    return out
