"""DuckDB statements that state what each warehouse report returns.

They are written independently of the DataFrame code, over the raw tables
registered as views under their own names, and serve as its test: the same
rows must come out of both. ``statement(name)`` returns the full query with
the clean-warehouse definitions in front.
"""

from __future__ import annotations

from importlib.resources import files

_PREFIX_FILE = "warehouse.sql"


def _read(file: str) -> str:
    return files(__package__).joinpath(file).read_text(encoding="utf-8")


def names() -> list[str]:
    """Names of the reports that have a statement."""
    return sorted(
        p.name[:-4] for p in files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != _PREFIX_FILE
    )


def statement(name: str) -> str:
    prefix = "\n".join(
        line for line in _read(_PREFIX_FILE).splitlines() if not line.startswith("--")
    ).strip()
    body = _read(f"{name}.sql").strip()
    if body[:4].upper() == "WITH":
        return f"WITH {prefix},\n{body[4:].lstrip()}"
    return f"WITH {prefix}\n{body}"
