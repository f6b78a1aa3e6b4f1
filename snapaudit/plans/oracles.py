"""SQL statements of what some jobs return, for checking them with another engine.

Each ``<job>.sql`` beside this module states, in DuckDB's dialect, the
result of the job of the same name over the stored tables registered as
views under their names. Placeholders ``{old_date}``, ``{new_date}`` and
``{label}`` stand for the compared snapshot dates and the run label;
``{archive_gate}`` and ``{pair_changes}`` stand for the common steps in
the ``.sqlpart`` files of the same names (the catalog, arrival gate and
published dates; the tuples, sides and changes of a pair).
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def statement(name: str, old_date: str, new_date: str, label: str | None = None) -> str:
    params = {"old_date": old_date, "new_date": new_date, "label": label or new_date}
    parts = {p.stem: p.read_text().rstrip().format(**params) for p in HERE.glob("*.sqlpart")}
    return (HERE / f"{name}.sql").read_text().format(**params, **parts)
