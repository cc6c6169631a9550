"""A package graph and registry small enough to verify by hand. The dependency links are synthetic."""

import json

from tests.odd_rows import utc_day

# (system, name, provides, needs)
_PACKAGES = [
    ("pip", "flask", ["flask"], ["jinja2", "werkzeug"]),
    ("pip", "jinja2", ["jinja2"], ["markupsafe"]),
    ("pip", "werkzeug", ["werkzeug"], ["markupsafe"]),
    ("pip", "markupsafe", ["markupsafe"], []),
    ("pip", "pyyaml", ["yaml"], ["ghost"]),
    ("pip", "ghost", ["ghost"], ["six"]),
    ("pip", "six", ["six"], []),
    ("pip", "cyc-a", ["cyc_a"], ["cyc_b"]),
    ("pip", "cyc-b", ["cyc_b"], ["cyc_a"]),
    ("pip", "psycopg2", ["psycopg2"], []),
    ("apt", "libpq-dev", [], []),
]
_RELEASED_PACKAGES = [
    "Flask",
    "Jinja2",
    "Werkzeug",
    "MarkupSafe",
    "PyYAML",
    "six",
    "cyc-a",
    "cyc-b",
    "psycopg2",
    "requests",
]


def registry_log_row(lookup_id, name):
    return (
        lookup_id,
        name,
        utc_day(0),
        200,
        json.dumps({"info": {"name": name}, "releases": {"1.0": [{}]}}),
    )


ROWS = {
    "stdlib_modules": [("os",), ("json",)],
    "packages": [(n, *package[:2]) for n, package in enumerate(_PACKAGES)],
    "package_versions": [(n, n, "1.0") for n in range(len(_PACKAGES))],
    "resource_links": [
        (n, link_type, name)
        for n, package in enumerate(_PACKAGES)
        for link_type, names in zip(("provides", "needs"), package[2:])
        for name in names
    ],
    "associations": [(1, 9, 10, 0.9, 12.0)],
    "registry_log": [
        registry_log_row(n, name) for n, name in enumerate(_RELEASED_PACKAGES)
    ],
}


def with_projects(sources, only_rules=None):
    """Return ``ROWS`` plus one single-file project per source string, with project IDs starting at 0."""
    return ROWS | {
        "projects": [
            (n, "app.py", None, None, None, only_rules, utc_day(0))
            for n in range(len(sources))
        ],
        "source_files": [(n, "app.py", text) for n, text in enumerate(sources)],
    }
