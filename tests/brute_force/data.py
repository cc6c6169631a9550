"""Load the input Parquet tables as lists of named tuples."""

from collections import defaultdict, namedtuple

import pyarrow.parquet as pq


class InputTables:
    def __init__(self, folder):
        self.folder = str(folder)

    def __getattr__(self, name):
        if name.startswith("_"):
            raise AttributeError(name)
        table = pq.read_table(f"{self.folder}/{name}.parquet")
        row_type = namedtuple(name, table.column_names)
        setattr(self, name, [row_type(**record) for record in table.to_pylist()])
        return getattr(self, name)


def group_by_key(pairs):
    """Group ``(key, value)`` pairs into a list of values per key."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def pip_key(name):
    return name.lower().replace("_", "-")


def package(system, name):
    return system, pip_key(name) if system == "pip" else name


def label(package):
    return ":".join(package)
