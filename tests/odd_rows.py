"""Edge-case rows for every input table. All data, including the corrupted text, is synthetic."""

from datetime import UTC, datetime, timedelta

BOM = "\N{BYTE ORDER MARK}"
# These two characters sort differently by code point and by UTF-16 code unit.
SNAKE = "\N{SNAKE}"
WIDE_Z = "\N{FULLWIDTH LATIN SMALL LETTER Z}"
# Unicode classifies these as a line break and a space, but this project treats them as ordinary characters.
LINE_SEPARATOR = "\N{LINE SEPARATOR}"
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
REPO_BASE_URL = "https://raw.example/odd/repo/main"
FIRST_ID = 9_000_000_000
NAN, INFINITY = float("nan"), float("inf")


def utc_day(days, **offset):
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=days, **offset)


def _with_ids(rows):
    return [(FIRST_ID + index, *row) for index, row in enumerate(rows)]


_MANIFEST_PATHS = [
    "a\nb",
    "a\r\nb\r",
    "c\\",
    '\\"',
    '""',
    " padded\t",
    "#hash",
    f"{BOM}x",
    "nul\0",
    "null",
    SNAKE,
    "\n",
]
_BOUNDARY_TIMESTAMPS = [
    utc_day(day, microseconds=offset) for day in (4, 5) for offset in (-1, 0, 1)
]
MANIFEST_ROWS = _with_ids(
    [
        *(("Dockerfile", path, "main", path, utc_day(3)) for path in _MANIFEST_PATHS),
        ("Dockerfile", None, None, None, utc_day(3)),
        ("Dockerfile", "", "", "", utc_day(3)),
        ("Dockerfile", "odd/repo", " \t", "Dockerfile", utc_day(3)),
        ("Dockerfile", "odd/repo", "refs/heads/", "Dockerfile/", utc_day(3)),
        ("", "odd/repo", "main", "left.txt", utc_day(3)),
        ("some/other=type", "odd/repo", "main", "left.txt", utc_day(3)),
        *(
            ("Requirements", "odd/repo", "main", f"{name}.txt", utc_day(3))
            for name in ("empty", "latin", "tie", "r0")
        ),
        *(
            ("Requirements", "odd/repo", "main", "left.txt", timestamp)
            for timestamp in _BOUNDARY_TIMESTAMPS
        ),
    ]
)

FETCH_LOG = _with_ids(
    [
        (
            f"{REPO_BASE_URL}/left.txt",
            utc_day(5),
            200,
            b"left1\n-r sub/shared.txt\nleft2\n-r right.txt\nleft3",
        ),
        (
            f"{REPO_BASE_URL}/right.txt",
            utc_day(5),
            200,
            b"right1\n-r ./sub//shared.txt\n-rleft.txt\nright2",
        ),
        (
            f"{REPO_BASE_URL}/sub/shared.txt",
            utc_day(5),
            200,
            b"\xef\xbb\xbfshared\r-r /leaf.txt\r-r ../r0.txt\r-r shared.txt",
        ),
        (
            f"{REPO_BASE_URL}/sub/leaf.txt",
            utc_day(5),
            None,
            b"leaf\nreq_lookalike\n-r gone.txt",
        ),
        (f"{REPO_BASE_URL}/r0.txt", utc_day(50), 200, b"newer-text\n-r tie.txt"),
        (f"{REPO_BASE_URL}/empty.txt", utc_day(5), 200, b""),
        (f"{REPO_BASE_URL}/latin.txt", utc_day(4), 200, b"older"),
        (f"{REPO_BASE_URL}/latin.txt", utc_day(5), 200, b"caf\xe9"),
        (f"{REPO_BASE_URL}/surrogate.txt", utc_day(5), 200, b"\xed\xa0\x80"),
        (f"{REPO_BASE_URL}/tie.txt", utc_day(5), 200, b"loser"),
        (f"{REPO_BASE_URL}/tie.txt", utc_day(5), 503, b"winner"),
        (f"{REPO_BASE_URL}/tie.txt", utc_day(6), None, None),
        ("https://raw.example/top.txt", utc_day(5), 200, b"top"),
        *(
            (
                f"{REPO_BASE_URL}/link{n}",
                utc_day(5),
                200,
                f"before{n}\n-r link{n + 1}\nafter{n}".encode(),
            )
            for n in range(10)
        ),
    ]
)

_DOCKERFILES = [
    f"{BOM}run apt-get install a \\ \t\r\n# comment\r\n\r\n  b\\\rc\r"
    "RUN\nENV\n\\\nRUNS pip install no\n\tRuN\tpip install d \\",
    "ENV P six\nRUN pip install -i $NO ${P} py$P '$P' ${P:-x} $P_\nENV P=''\nRUN $P pip install a$P $P \"\" b\nRUN $P",
    'ENV A="gcc make" B=git A=\'x  y\' =v bare C=a\\ b D="q\\"\\n"\nENV E "one" "two"\n'
    'ENV F="open\nRUN apt-get install $A $B $C $D $E $F',
    "ENV A $B\nENV B b\nENV Q '\nENV G=1 \\\n H=2\nRUN pip install $A c==$A $G$H $Q",
    "RUN pip install a>=1 b 2>&1 c &>log d >>out e<in '2'>x f;pip install g#h #i\nRUN pip install j||pip install k&",
    'RUN pip install $(echo $(echo $(echo \')\' "(") (x))) a `b; c` d==$(cat v) "$(echo "e f")" g # don\'t $(',
    "RUN pip install $(open\nRUN pip install `open\nRUN pip install 'open\nRUN pip install closed",
    "RUN pip install -r -i a -i -r b -rU c -rUx -e .",
    "RUN pip install -e git+ssh://h/r HTTPS://h/x.zip Git+x gitfoo install install==1 -r",
    "RUN pip install a!b c~d e!=1 f~=2 'g h' 'i;j' =k ./l /m --index=n o -Ur left.txt",
    "RUN apt-get -o X::Y install -t s ::z 'p q=1' 'r=$V s' check=1",
    f"RUN pip install a{LINE_SEPARATOR}b c{NO_BREAK_SPACE}d e\x0cf '{SNAKE}' \\{SNAKE} [extra] req_x\x85",
    "RUN A=1 sudo B='x y' python3.9 -m pip install a; sudo -H pip install b",
    "RUN pip3.1 install c; apt install d; python -m pip3 install e",
    "RUN if pip install a; then do else pip install b; fi; f() { apt-get install c; }; X=$(pip install d)",
    "",
]
_REQUIREMENTS = [
    "own1\n-r left.txt\nown2\n-r right.txt\n-r left.txt\nown3",
    "-r right.txt\n-r latin.txt\n-r surrogate.txt\n-r empty.txt\n-r ../../../../../top.txt\n-r link0\n-r .",
    "-r gone.txt",
    f"{BOM} a = 1\r\n\t404: Not Found\r12b\n --index-url x\nc d --hash=e -r f\n-r\ng\n-e ./h\nI_J[k] ;l\n$m\nn!o~p\n=q",
]
BUILD_FILES = _with_ids(
    [
        *(
            (
                "Dockerfile",
                "odd",
                REPO_BASE_URL,
                f"d{n}",
                text,
                utc_day(31, microseconds=-n),
            )
            for n, text in enumerate(_DOCKERFILES)
        ),
        *(
            ("Requirements", "", REPO_BASE_URL, f"r{n}.txt", text, utc_day(40))
            for n, text in enumerate(_REQUIREMENTS)
        ),
        ("Requirements", "odd/repo", REPO_BASE_URL, "left.txt", None, utc_day(1)),
        (
            "Pipfile",
            "odd/repo",
            REPO_BASE_URL,
            "Pipfile",
            "RUN pip install no",
            utc_day(1),
        ),
    ]
)

_EDGE_CASE_TOKENS = [f"pip_{SNAKE}", f"pip_{WIDE_Z}", "", None, "pip_", 'a,"b"\\']
_TOKEN_SPELLING_VARIANTS = [
    "pip_Odd_A[x]",
    "pip_odd_a",
    "pip_Odd-A",
    "apt_odd-lib",
    "pip_req_x",
]
INSTALL_BASKETS = [
    *[(-5, _EDGE_CASE_TOKENS, utc_day(-1))] * 6,
    *(
        (-10 - n, _TOKEN_SPELLING_VARIANTS, utc_day(60, microseconds=n - 6))
        for n in range(7)
    ),
    *((-20 - n, ["pip_odd_a", "pip_[x]"], utc_day(7)) for n in range(3)),
    *(
        (-30 - n, [f"a{space}b", "pip_x"], utc_day(7))
        for n, space in enumerate(f" \t\n\r{LINE_SEPARATOR}")
    ),
    (-40, [None], utc_day(7)),
    (-41, [""], utc_day(7)),
    (-42, [], utc_day(400)),
    (-43, None, utc_day(400)),
]

_ALIASED_IMPORTS_SOURCE = """
import odd_a as first, os.path
from odd_b.sub import thing as other, second
from json import second
from . import first as relative
from odd_c import *
early = late
import late
alias = holder.attr = first
(x, y) = first
typed: int = first
@first.decorate(other())
def f(a=second()):
    import odd_d as first
    return f"{alias.x()}" + "".join([]).strip() + (a or a)() + a[0].b().c()
try:
    holder.y(), early.z(), relative(), typed()
except Error:
    import odd_cycle_0.deep.er
match a:
    case 1:
        import ODD_ONLY_LISTED
"""
_INVALID_SYNTAX_SOURCE = "import odd_b.sub as not.a_name, os\nprint 'import no'"
_LONG_NAME = "odd_" + "long" * 20
_PROJECTS = [
    (
        ("odd/app//", None, [None], "metadata", None),
        {
            "odd/app/a.py": _ALIASED_IMPORTS_SOURCE,
            "odd/app/.py": "",
            "odd/app/B.PY": "import no",
            "odd/app/sub/c.py": "import no",
            "odd/app/requirements.txt": "Odd_A[x]\n[y]\nunused\n-r more.txt",
        },
    ),
    (
        (f'odd/"{SNAKE}"\t', "", ["a\n\\", None, ""], "metadata", "deps"),
        {f'odd/"{SNAKE}"\t': f"{BOM}import odd_a, odd_b\r\n'{SNAKE}'"},
    ),
    (
        ("/", "python", [], "", "assoc"),
        {
            "/a.py": "import odd_a",
            "/b.py": _INVALID_SYNTAX_SOURCE,
            "/c.py": None,
            "/d.py": "\0",
            "/requirements.txt": "",
        },
    ),
    (
        ("chain.py", None, None, "install-commands", ""),
        {
            "chain.py": f"import odd_cycle_3, odd_unreleased, {_LONG_NAME}.x, {_LONG_NAME[:-1]}"
        },
    ),
    (("foreign.py", None, None, "metadata", None), {"foreign.py": "import odd_d"}),
    (("bad", "Python", None, "Dockerfile", "both"), {"bad": "import odd_a"}),
    (("bad", "ruby", None, None, " deps"), {}),
    (("bad", "ruby", None, None, None), {}),
    (("no-files", None, None, "metadata", None), {}),
]
PROJECTS = _with_ids((*options, utc_day(9)) for options, _ in _PROJECTS)
SOURCE_FILES = [
    (FIRST_ID + n, *file)
    for n, (_, files) in enumerate(_PROJECTS)
    for file in files.items()
]
SOURCE_FILES.append((-1, "orphan.py", "import odd_a"))

_CYCLE_LENGTH = 9
# (system, name, provides, needs). Node and version IDs are both FIRST_ID plus the list index.
_NODES = [
    ("pip", "odd_a", ["odd_a"], ["odd_b", "odd_ghost", "odd_a"]),
    ("pip", "ODD-A", ["odd_a", ""], ["odd_c", None]),
    ("pip", "odd-b", ["odd_b"], ["odd_c", "odd_c", "odd_nowhere"]),
    ("pip", "odd-c", ["odd_c"], []),
    ("apt", "odd-c", ["odd_c"], []),
    ("pip", "odd-ghost", ["odd_ghost"], ["odd_cycle_0"]),
    ("pip", "odd-d", ["odd_d"], ["odd_foreign"]),
    ("pip3", "Odd_D", ["odd_foreign"], ["odd_d"]),
    ("apt", "odd-lib", [], []),
    ("pip", "ÖDD_İ", [_LONG_NAME], []),
    *(
        (
            "pip",
            f"odd_cycle_{n}",
            [f"odd_cycle_{n}"],
            [f"odd_cycle_{(n + 1) % _CYCLE_LENGTH}"],
        )
        for n in range(_CYCLE_LENGTH)
    ),
]
PACKAGES = _with_ids(node[:2] for node in _NODES)
PACKAGE_VERSIONS = _with_ids(
    [
        *((FIRST_ID + n, f"1.{n}") for n in range(len(_NODES))),
        (FIRST_ID, ""),
        (FIRST_ID, None),
        (-1, "0"),
    ]
)
RESOURCE_LINKS = [
    *(
        (FIRST_ID + n, "provides", name)
        for n, node in enumerate(_NODES)
        for name in node[2]
    ),
    *(
        (FIRST_ID + n, "needs", name)
        for n, node in enumerate(_NODES)
        for name in node[3]
    ),
    (FIRST_ID, "Needs", "odd_d"),
    (PACKAGE_VERSIONS[-1][0], "provides", "odd_nowhere"),
    *[(-1, "provides", None)] * 2,
]
ASSOCIATIONS = _with_ids(
    (FIRST_ID + src, FIRST_ID + dst, confidence, lift)
    for src, dst, confidence, lift in [
        (0, 8, 0.8, 2.0),
        (1, 8, None, None),
        (0, 1, 0.9, 2.0),
        (2, 8, NAN, 1.0),
        (3, 8, 1.5, NAN),
        (3, 4, 0.9, -INFINITY),
        (8, 8, 0.9, -1.0),
        (8, 999, 0.9, -1.0),
        *[(4, 8, 0.9, 1e12 + 0.1)] * 3,
    ]
)


def _registry_response(name, releases='{"1":[{}]}'):
    return f'{{"info":{{"name":"{name}"}},"releases":{releases}}}'


_RESPONSE_BODIES = [
    _registry_response("x") + " trailing",
    _registry_response("x") + "}",
    _registry_response("x") + ',"more":1',
    _registry_response("x")[:-1],
    f"[{_registry_response('x')}]",
    f" \n{_registry_response('x')}\n",
    "{'info':{'name':'x'}}",
    '{"info":{"name":5}}',
    '{"info":"x"}',
    '{"Info":{"name":"x"}}',
    '{"releases":[[1]],"info":{"name":""}}',
    _registry_response("x", '{"1":[1,null,[]],"2":"[1]","3":null,"4":{"a":[1]}}'),
    "",
    None,
]
REGISTRY_LOG = _with_ids(
    [
        *(
            (f"odd-body-{n}", utc_day(5), 200, body)
            for n, body in enumerate(_RESPONSE_BODIES)
        ),
        *(
            (name, utc_day(5), 200, _registry_response(name))
            for name in ("Odd_A", "odd_b", "odd_d", "odd-only-listed", "ÖDD-İ")
        ),
        *(
            (f"odd-cycle-{n}", utc_day(5), 200, _registry_response(f"Cycle{n}"))
            for n in range(_CYCLE_LENGTH)
        ),
        ("odd-c", utc_day(50), 404, None),
        ("ODD_C", utc_day(50), 200, _registry_response('odd \\"c\\"')),
        ("odd-c", utc_day(51), 503, "busy"),
        ("odd-ghost", utc_day(5), 200, _registry_response("ghost")),
        ("odd-ghost", utc_day(45), 404, _registry_response("ghost")),
        (
            "odd-unreleased",
            utc_day(5),
            200,
            _registry_response("unreleased", '{"1":[]}'),
        ),
    ]
)

EDGE_CASE_ROWS = {
    "manifest_rows": MANIFEST_ROWS,
    "fetch_log": FETCH_LOG + FETCH_LOG[:2],
    "build_files": BUILD_FILES,
    "install_baskets": INSTALL_BASKETS,
    "projects": PROJECTS,
    "source_files": SOURCE_FILES,
    "stdlib_modules": [],
    "packages": PACKAGES,
    "package_versions": PACKAGE_VERSIONS,
    "resource_links": RESOURCE_LINKS,
    "associations": ASSOCIATIONS,
    "registry_log": REGISTRY_LOG + REGISTRY_LOG[-2:],
}
