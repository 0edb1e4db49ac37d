"""Reference SQL (DuckDB dialect) stating what several queries return, used to test them.

Each file reads the input tables as views named after them (``award_bronze``, ``award_updates`` ...).
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the reference SQL files, without the ``.sql`` suffix."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """Text of the reference SQL ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
