"""DuckDB statements of what the vacancy queries return, used to test them.

``vacancy_model_base.sql`` stages the registers and derives vacancies the plain way
(day by day, with window functions over whole properties); each
``<query>.sql`` continues it with the query's own result.  Queries over the
one-row-per-vacancy fact continue ``vacancy_fact_ctes.sql`` as well.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def oracle_statements() -> dict[str, str]:
    prelude = _read("vacancy_model_base.sql").rstrip().rstrip(";")
    out = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        name = entry.name
        if name.endswith(".sql") and name not in ("vacancy_model_base.sql", "vacancy_fact_ctes.sql"):
            body = entry.read_text()
            if body.startswith("-- standalone"):
                out[name[:-4]] = body
            elif body.startswith("-- extends: vacancy_fact_ctes"):
                out[name[:-4]] = prelude + "\n" + _read("vacancy_fact_ctes.sql") + body
            else:
                out[name[:-4]] = prelude + "\n" + body
    return out
