"""Reference SQL of the named queries, for checking them against DuckDB.

Each ``sql/<query>.sql`` file holds the final SELECT of one query. Its first line,
``-- uses: ...``, names the shared blocks of common table expressions it needs,
which live in the ``sql/_<block>.sql`` files. The statements run over views named
after the input tables (``member_snapshot``, ``pos_transactions``, ...).
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Block name -> CTE sources, in dependency order.
_BLOCKS = {
    "snapshot": ["_members.sql"],
    "members_snapshot": ["_members.sql", "members AS (SELECT * FROM snapshot_members)"],
    "tx": ["_clean_transactions.sql"],
    "built": ["_clean_transactions.sql", "_built_members.sql"],
    "members_built": ["_clean_transactions.sql", "_built_members.sql",
                      "members AS (SELECT * FROM built_members)"],
    "rfm": ["_rfm.sql"],
    "scorecard": ["_scorecard.sql"],
    "holdout": ["_holdout.sql"],
}


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


@lru_cache(maxsize=None)
def reference_sql(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    body = (SQL_DIR / f"{name}.sql").read_text()
    first = body.splitlines()[0] if body else ""
    parts: list[str] = []
    if first.startswith("-- uses:"):
        for block in first[len("-- uses:"):].split():
            for src in _BLOCKS[block]:
                text = (_strip_comments((SQL_DIR / src).read_text()) if src.endswith(".sql")
                        else src)
                if text not in parts:
                    parts.append(text)
    query = _strip_comments(body).strip()
    if not parts:
        return query
    if query[:4].upper() == "WITH":
        return "WITH " + ",\n".join(p.strip() for p in parts) + ",\n" + query[4:].lstrip()
    return "WITH " + ",\n".join(p.strip() for p in parts) + "\n" + query


def reference_queries() -> dict[str, str]:
    """Every query that has reference SQL, by name."""
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))
            if not p.stem.startswith("_")}
