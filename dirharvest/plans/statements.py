"""Reference statements in DuckDB SQL. For a job whose result can be stated directly over the raw tables,
the file ``<job>.sql`` beside this module computes the same rows; tests run both and compare them.

A statement may build on the results of others: its first line then names them, as in ``-- over: regions, circuits``.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))
_OVER = "-- over:"


def _complete(name: str, texts: dict[str, str]) -> str:
    first, _, rest = texts[name].partition("\n")
    if not first.startswith(_OVER):
        return texts[name]
    views = [view.strip() for view in first[len(_OVER):].split(",")]
    return "WITH " + ",\n".join(f"{view} AS (\n{_complete(view, texts)})" for view in views) + "\n" + rest


def reference_statements() -> dict[str, str]:
    """Job name -> DuckDB statement, for every ``.sql`` file in this folder."""
    texts = {}
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(_HERE, name), encoding="utf-8") as f:
                texts[name[:-4]] = f.read()
    return {name: _complete(name, texts) for name in texts}
