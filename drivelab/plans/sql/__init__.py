"""Plain-SQL statements of what several jobs compute, over the raw feed tables.

They are written independently of the DataFrame code and serve as its test:
run on DuckDB or any SQL engine with the feed tables registered under their
names, each must return the same rows as its job.
"""

from __future__ import annotations

from importlib import resources

import re

# Derived tables other statements read, in dependency order.  Names starting
# with "_" are helpers, not jobs of their own.
_DERIVED = ("_study_plays", "_study_plays_2019", "_flagged_plays", "_flagged_plays_by_game",
            "_flagged_plays_2019", "_drive_facts", "drive_table", "drive_table_game_scope", "_drives_with_facts",
            "pro_turnover_drive_table", "college_turnover_drive_table", "deduplicate_play_feed", "resolve_unmatched_plays")


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _body(name: str) -> str:
    lines = [ln for ln in _text(name).splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _overrides(name: str) -> list[tuple[str, str]]:
    """``-- over: table = statement`` lines: read ``table`` as the result of another statement."""
    found = []
    for line in _text(name).splitlines():
        m = re.match(r"\s*--\s*over:\s*(\w+)\s*=\s*(\w+)\s*$", line)
        if m:
            found.append((m.group(1), m.group(2)))
    return found


def _same_as(name: str) -> str | None:
    """A ``-- same: other`` line: the job returns exactly what ``other`` returns."""
    for line in _text(name).splitlines():
        m = re.match(r"\s*--\s*same:\s*(\w+)\s*$", line)
        if m:
            return m.group(1)
    return None


def statement(name: str) -> str:
    """The complete statement for ``name`` over the raw tables, derived tables inlined."""
    other = _same_as(name)
    if other:
        return statement(other)
    body = _body(name)
    deps = [d for d in _dependencies(name) if d not in dict(_overrides(name))]
    over = [f"{table} AS (\n{statement(source)}\n)" for table, source in _overrides(name)]
    if not deps and not over:
        return body
    ctes = ",\n".join(over + [f"{d} AS (\n{_body(d)}\n)" for d in deps])
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def _uses(body: str, table: str) -> bool:
    return re.search(rf"(?<![A-Za-z_]){re.escape(table)}(?![A-Za-z_])", body) is not None


def _dependencies(name: str) -> list[str]:
    """Derived tables ``name`` needs, directly or through other derived tables, in build order."""
    needed: set[str] = set()
    todo = [name]
    while todo:
        body = _body(todo.pop())
        for d in _DERIVED:
            if d != name and d not in needed and _uses(body, d):
                needed.add(d)
                todo.append(d)
    return [d for d in _DERIVED if d in needed]


def names() -> list[str]:
    """Jobs that have a statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))
