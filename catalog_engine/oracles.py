"""Reference SQL for DuckDB that states what some queries return.

Each ``<query>.sql`` file sits beside the code of its query (in
``operators/``, ``plans/`` or ``streaming/``).  It reads the landed tables, registered as
DuckDB views under their names, and parses the landed JSON with DuckDB's
own functions, so it shares no parsing logic with the Spark code.

Shared steps are common table expressions kept in ``_<name>.sql`` files; a
query file names the ones it needs on its first line (``-- uses: a, b``)
and they are placed, in that order, in front of its final SELECT.  Tests
run each query and compare it with the Spark query of the same name.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent
_FOLDERS = ("operators", "plans", "streaming")


def _fragments() -> dict[str, str]:
    out = {}
    for folder in _FOLDERS:
        for p in (_ROOT / folder).glob("_*.sql"):
            out[p.stem[1:]] = p.read_text().strip()
    return out


def compose(text: str, fragments: dict[str, str]) -> str:
    first, _, rest = text.partition("\n")
    if not first.startswith("-- uses:"):
        return text
    names = [n.strip() for n in first[len("-- uses:"):].split(",") if n.strip()]
    return "WITH\n" + ",\n".join(fragments[n] for n in names) + "\n" + rest


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL."""
    frags = _fragments()
    out: dict[str, str] = {}
    for folder in _FOLDERS:
        for p in sorted((_ROOT / folder).glob("*.sql")):
            if not p.stem.startswith("_"):
                out[p.stem] = compose(p.read_text(), frags)
    return out
