"""Plain SQL that states what a job returns.

A job `opsmart.<package>.<module>.<name>` has its statement in `opsmart/<package>/sql/<name>.sql`. The
statements are in DuckDB's dialect, over views named like the lake's tables. They are written for
clarity and not for scale, which makes them an independent test of the Spark plans. A statement that builds
on another of its package names that one in braces, on a line of its own.
"""

import re
from collections.abc import Callable
from importlib.resources import files


def get_sql_statement(job: Callable) -> str | None:
    """The statement for a job with its default parameters; None if SQL cannot state its result."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    folder = files(package) / "sql"

    def read(name: str) -> str:
        text = (folder / f"{name}.sql").read_text(encoding="utf-8")
        return re.sub(r"(?m)^ *\{(\w+)\}$", lambda other: read(other[1]), text)

    return read(job.__name__) if (folder / f"{job.__name__}.sql").is_file() else None
