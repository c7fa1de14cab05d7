"""What the plans compute, stated as plain DuckDB SQL over the dataset's tables. The tests compare the two."""

import re
from importlib.resources import files


def names() -> list[str]:
    """The names of all statements, including the parts that only other statements use."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )


def render_statement(name: str) -> str:
    """The named statement, with each ``${other}`` in it replaced by that statement as a subquery."""
    text = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda part: f"(\n{render_statement(part[1])})", text)
