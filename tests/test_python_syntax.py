import ast

import pytest

from stackmine.functions import python_syntax

ALL_BLOCK_TYPES_SOURCE = """
try: import a
except E: import b
else: import c
finally: import d
match x:
    case 1 if (lambda: 0)(): import e
class C:
    async def f(self):
        async with x if y else z: import f
while x: import g
else: import h
"""


@pytest.mark.parametrize("with_calls", [False, True])
def test_finds_imports_in_all_block_types_in_source_order(with_calls):
    events = python_syntax._iter_events(ast.parse(ALL_BLOCK_TYPES_SOURCE), with_calls)
    assert [module for kind, module, *_ in events if kind == "import"] == list(
        "abcdefgh"
    )


def test_import_scan_does_not_visit_expressions():
    class FailOnReadStmt(ast.stmt):
        _fields = ("value",)
        value = property(
            lambda self: pytest.fail("an expression was read"), lambda self, value: None
        )

    assert not list(
        python_syntax._iter_events(ast.Module([FailOnReadStmt(None)]), with_calls=False)
    )
