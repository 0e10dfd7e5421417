"""DuckDB statements that restate what each query returns, kept beside the library as a
cross-check: tests run them over the same input tables and compare with the Spark result.

`plans/sql/published_waits.sql` holds common table expressions that restate the published
waits table W. Each `<name>.sql` file holds one query's final part; files starting with an
underscore are shared fragments it pulls in with `{fragment}` (or `{box:k1, k2}` for the box
plot fragment with its group keys).
"""

from __future__ import annotations

import re
from importlib import resources

_SQL = resources.files("waitlens.plans") / "sql"
BASE = "published_waits"
_FRAGMENTS = {"selection": "_selection", "top": "_top", "groups": "_groups", "bins": "_bins",
              "dated": "_dated", "legacy": "_legacy_parts", "requests": "_requests"}


def names() -> list[str]:
    """Names of the queries that have a DuckDB statement."""
    return sorted(p.name[:-4] for p in _SQL.iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_")
                  and p.name[:-4] != BASE)


def _read(name: str) -> str:
    return (_SQL / f"{name}.sql").read_text()


def statement(name: str) -> str:
    """The full DuckDB statement of query `name`: the W expressions, then its own part."""
    body = _read(name)
    if name == BASE:
        return body + "\nSELECT * FROM published_waits\n"
    for key, fragment in _FRAGMENTS.items():
        body = body.replace("{" + key + "}", _read(fragment))

    def box(match: re.Match) -> str:
        keys = match.group(1).strip()
        return _read("_box").replace("{keys}", keys).replace("{fkeys}", keys)

    body = re.sub(r"\{box:([^}]*)\}", box, body)
    return _read(BASE) + "\n" + body
