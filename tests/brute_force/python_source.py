"""Extract the imports and calls of a Python file in a single recursive AST pass that tracks name bindings."""

import ast
import re
import warnings
from collections import Counter
from dataclasses import dataclass, field


@dataclass
class SourceAnalysis:
    status: str
    modules: set = field(default_factory=set)
    third_party: set = field(default_factory=set)
    sites: Counter = field(default_factory=Counter)
    calls: set = field(default_factory=set)


def _walk_preorder(node):
    yield node
    for child in ast.iter_child_nodes(node):
        yield from _walk_preorder(child)


def _path(node):
    match node:
        case ast.Call(func=inner):
            return _path(inner)
        case ast.Attribute(value=inner, attr=name):
            return [*_path(inner), name]
    return [getattr(node, "id", type(node).__name__.lower())]


def recover_imports(text):
    """Return the modules imported by a file with syntax errors, using the statements that parse in isolation."""
    code = re.sub(
        r"(?s)('{3}|\"{3}).*?(\1|\Z)", "''", text.removeprefix("\N{BYTE ORDER MARK}")
    )
    statements = re.findall(
        r"from [\w.]+ import \([^)]*\)|\S[^\r\n]*", re.sub(r"\\\r?\n", " ", code)
    )
    return {
        module
        for statement in statements
        for module in analyse_source(statement, ()).modules
    }


def analyse_source(text, stdlib):
    if text is None:
        return SourceAnalysis("unreadable")
    try:
        with warnings.catch_warnings(action="ignore"):
            tree = ast.parse(text.removeprefix("\N{BYTE ORDER MARK}"))
    except SyntaxError:
        return SourceAnalysis("syntax_error")

    analysis = SourceAnalysis("ok")
    imported_names = set()
    aliases = {}
    module_by_name = {}
    for node in _walk_preorder(tree):
        match node:
            case ast.Import(names=names) | ast.ImportFrom(names=names, level=0):
                from_module = getattr(node, "module", None)
                analysis.modules |= {from_module or entry.name for entry in names}
                imported_names |= {entry.asname or entry.name for entry in names}
                aliases |= {entry.asname: entry.name for entry in names if entry.asname}
                if from_module and from_module.split(".")[0] not in stdlib:
                    module_by_name |= {entry.name: [from_module] for entry in names}
            case ast.Assign(targets=targets, value=ast.Name(id=name)) if (
                name in imported_names
            ):
                bases = (
                    target.value if isinstance(target, ast.Attribute) else target
                    for target in targets
                )
                aliases |= {
                    base.id: name for base in bases if isinstance(base, ast.Name)
                }
            case ast.Call():
                root, *attributes = _path(node)
                analysis.sites[root, "".join(f".{name}" for name in attributes)] += 1
                root = aliases.get(root, root)
                analysis.calls.add(
                    ".".join([*module_by_name.get(root, []), root, *attributes])
                )
    analysis.third_party = {
        module for module in analysis.modules if module.split(".")[0] not in stdlib
    }
    return analysis
