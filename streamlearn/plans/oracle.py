"""Reference SQL for queries whose result plain SQL can state, used as tests.

Each ``.sql`` file in ``sql/`` beside this module is named for the query it
computes and reads the tables as views under their own names. Report SQL
starts from the long metrics table, written once in ``read_metric_log.sql``
and substituted for ``{metrics}``.
"""

from __future__ import annotations

import os

SQL_FOLDER = os.path.join(os.path.dirname(__file__), "sql")


def _read(name: str) -> str:
    with open(os.path.join(SQL_FOLDER, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def sql_for(name: str) -> str:
    """The SQL for ``name``; report SQL gets the metric-log reader in place of ``{metrics}``."""
    text = _read(name)
    if "{metrics}" in text:
        reader = "\n".join(line for line in _read("read_metric_log").splitlines() if not line.startswith("--"))
        text = text.replace("{metrics}", reader)
    return text


def all_sql() -> dict[str, str]:
    out = {}
    if os.path.isdir(SQL_FOLDER):
        for file in sorted(os.listdir(SQL_FOLDER)):
            if file.endswith(".sql"):
                out[file[:-4]] = sql_for(file[:-4])
    return out
