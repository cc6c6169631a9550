"""DuckDB statements of the queries whose result SQL can state. The tests compare the two.

Each ``<name>.sql`` file is one SELECT. It reads the input tables as views, and may read the result of
another file under that file's name. SQL cannot parse Python, so the statements ``*_of_imports`` start
from one more view, ``parsed_imports (project_id, module_name)``, of each project's third-party imports.
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def names() -> set[str]:
    return {
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    }


def build_statement(name: str) -> str:
    """The file's SELECT, preceded by all the files that it reads."""
    known, texts, reads, pending = names(), {}, {}, [name]
    for current in pending:
        texts[current] = (
            files(__name__).joinpath(f"{current}.sql").read_text(encoding="utf-8")
        )
        reads[current] = sorted(
            known.intersection(_TABLE_NAME_PATTERN.findall(texts[current]))
        )
        pending += [other for other in reads[current] if other not in pending]
    parts = ",\n".join(
        f"{part} AS MATERIALIZED (\n{texts[part]})"
        for part in TopologicalSorter(reads).static_order()
    )
    return f"WITH {parts}\nSELECT * FROM {name}"
