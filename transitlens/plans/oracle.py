"""DuckDB SQL stating what the named queries return, one ``.sql`` file per query.

The files sit beside this module in ``sql/`` and read the feed tables as views
under their own names. They are a check of the Spark plans, not part of them.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL text."""
    folder = resources.files("transitlens.plans").joinpath("sql")
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return out
