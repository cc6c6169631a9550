import re
from collections import namedtuple
from functools import cache

from tests.brute_force import crawl, graph, shell
from tests.brute_force.data import group_by_key, package

APT_SUBCOMMANDS = "autoclean autoremove build build-dep check clean dist-upgrade install remove source update upgrade"
PIP_VALUE_OPTIONS = """-b -c -f -i -t --abi --build --cache-dir --constraint --extra-index-url --find-links
    --global-option --implementation --index --index-url --install-option --no-binary --only-binary --platform
    --prefix --progress-bar --python-version --root --src --target --timeout --upgrade-strategy"""
BLANKS = " \t"

_Saved = namedtuple("_Saved", ["ftype", "remote_path", "fname", "file_text"])


def split_on_blanks(text):
    return re.findall(r"[^ \t]+", text)


def split_lines(text):
    return (
        []
        if text is None
        else re.split(r"\r\n|\r|\n", text.removeprefix("\N{BYTE ORDER MARK}"))
    )


def first_word(text):
    word, *rest = re.split(r"[ \t]", text.strip(BLANKS), maxsplit=1)
    return word, "".join(rest).strip(BLANKS)


def parse_instructions(text):
    logical_lines = [""]
    for line in split_lines(text):
        if line.strip(BLANKS)[:1] in ("", "#"):
            continue
        if line.rstrip(BLANKS).endswith("\\"):
            logical_lines[-1] += line.rstrip(BLANKS)[:-1]
        else:
            logical_lines[-1] += line
            logical_lines.append("")
    instructions = enumerate(
        (first_word(line) for line in logical_lines if line.strip(BLANKS)), 1
    )
    return [
        (pos, op.upper(), arg)
        for pos, (op, arg) in instructions
        if op.upper() in ("ENV", "RUN")
    ]


def bindings(arg):
    name, value = first_word(arg)
    if "=" in name:
        return dict(
            word.split("=", 1) for word in shell.split_words(arg) if word.find("=") > 0
        )
    if not value:
        return {}
    return {
        name: (
            value[1:-1]
            if len(value) > 1 and value[0] == value[-1] and value[0] in "'\""
            else value
        )
    }


def substitute_variables(word, variables):
    pattern = re.compile(r"\$([A-Za-z_][A-Za-z0-9_]*)|\$\{([A-Za-z_][A-Za-z0-9_]*)\}")
    if not any((match[1] or match[2]) in variables for match in pattern.finditer(word)):
        return [word]
    return split_on_blanks(
        pattern.sub(lambda match: variables.get(match[1] or match[2], match[0]), word)
    )


def commands(text):
    variables = {}
    for pos, op, arg in parse_instructions(text):
        if op == "ENV":
            variables |= bindings(arg)
            continue
        for cmd_pos, words in enumerate(shell.split_commands(arg), 1):
            yield pos, cmd_pos, [
                expanded
                for word in words
                for expanded in substitute_variables(word, variables)
            ]


def install_arguments(words, program):
    return (
        words[words.index("install") + 1 :]
        if words[:1] == [program] and "install" in words
        else []
    )


def parse_apt_names(words):
    for argument in install_arguments(words, "apt-get"):
        for word in [argument] if "$" in argument else split_on_blanks(argument):
            name = re.split(r"[= \t]", word)[0]
            if (
                word not in APT_SUBCOMMANDS.split()
                and not re.match("-|[A-Za-z]*::", word)
                and name
                and "$" not in name
            ):
                yield name


def parse_pip_operands(arguments):
    words = iter(arguments)
    for word in words:
        marker = "plain"
        if word in PIP_VALUE_OPTIONS.split():
            next(words, None)
            continue
        if word in ("-r", "--requirement", "-Ur", "-rU"):
            marker, word = "include", next(words, "")
        elif word in ("-e", "--editable"):
            marker, word = "editable", next(words, "")
        elif word.startswith("-r"):
            marker, word = "include", word[2:]
        elif word.startswith("-") or word == "install":
            continue
        mention = re.split(r"!=|~=|[ \t=<>;#]", word)[0]
        if mention and "$" not in mention:
            yield marker, mention


def classify_operands(operands):
    for marker, mention in operands:
        is_url = mention.lower().startswith(
            ("http://", "https://", "ftp://", "ftps://")
        )
        if marker == "include":
            yield "pip", "req", mention
        elif is_url or mention.startswith(("git+", "hg+", "svn+", "bzr+")):
            yield "pip", "vcs", mention
        elif marker == "plain" and mention[0] not in "./":
            yield "pip", "pkg", mention


def standardized(words):
    while words and (
        words[0] == "sudo" or re.match("[A-Za-z_][A-Za-z0-9_]*=", words[0])
    ):
        words = words[1:]
    if words[1:3] == ["-m", "pip"] and re.fullmatch("python[0-9.]*", words[0]):
        words = words[2:]
    if words and re.fullmatch("pip[0-9.]*", words[0]):
        return ["pip", *words[1:]]
    return ["apt-get", *words[1:]] if words[:1] == ["apt"] else words


def dockerfile_mentions(text, rewrite=list):
    for _, _, original_words in commands(text):
        words = rewrite(original_words)
        yield from (("apt", "pkg", name) for name in parse_apt_names(words))
        yield from classify_operands(
            parse_pip_operands(install_arguments(words, "pip"))
        )


def parse_requirement_lines(text):
    for line_no, line in enumerate(split_lines(text), 1):
        requirement = re.split("#|;|==|<|>|!=|~=", line)[0].strip(BLANKS)
        if requirement and not re.match("--|[0-9]{3}", line.strip(BLANKS)):
            yield line_no, requirement


def requirement_operands(text):
    return [
        (line_no, *operand)
        for line_no, line in parse_requirement_lines(text)
        for operand in parse_pip_operands(split_on_blanks(line))
    ]


def requirement_mentions(text):
    return list(
        classify_operands(operand for _, *operand in requirement_operands(text))
    )


def extract_direct_mentions(file):
    parsers = {"Dockerfile": dockerfile_mentions, "Requirements": requirement_mentions}
    return list(parsers[file.ftype](file.file_text)) if file.ftype in parsers else []


def token(classified_mention):
    system, kind, mention = classified_mention
    return f"{system}_{mention}" if kind == "pkg" else f"pip_{kind}_{mention}"


def tokens(mentions):
    return [token(mention) for mention in mentions]


def resolve_include_url(base_url, path):
    segments = base_url.split("/")
    for segment in path.split("/"):
        if segment == "..":
            segments = segments[: max(3, len(segments) - 1)]
        elif segment not in ("", "."):
            segments.append(segment)
    return "/".join(segments)


@cache
def expansion(data, file):
    """Recursively expand the file's includes.

    Return the expanded ``(mention, url, depth)`` rows and the ``(url, depth)`` of each visited include.
    """
    rows = []
    depth_by_url = {crawl.saved_file_url(file): 0}

    def expand_mentions(mentions, url, base_url, depth):
        for mention in mentions:
            if mention[1] != "req":
                rows.append((mention, url, depth))
            elif (
                include_url := resolve_include_url(base_url, mention[2])
            ) not in depth_by_url:
                depth_by_url[include_url] = depth + 1
                _, text, _ = crawl.get_fetch_result(data, include_url, "fetched")
                expand_mentions(
                    requirement_mentions(text),
                    include_url,
                    include_url.rsplit("/", 1)[0],
                    depth + 1,
                )

    expand_mentions(
        extract_direct_mentions(file), crawl.saved_file_url(file), file.remote_path, 0
    )
    return rows, list(depth_by_url.items())[1:]


def _get_file_texts(data, ftype):
    return [
        (file.file_id, file.file_text)
        for file in data.build_files
        if file.ftype == ftype
    ]


def _parse_and_enumerate(data, ftype, parse):
    return [
        (file_id, seq, *row)
        for file_id, text in _get_file_texts(data, ftype)
        for seq, row in enumerate(parse(text), 1)
    ]


def docker_instructions(data):
    return [
        (file_id, *row)
        for file_id, text in _get_file_texts(data, "Dockerfile")
        for row in parse_instructions(text)
    ]


def env_bindings(data):
    rows = docker_instructions(data)
    return [
        (file_id, pos, *binding)
        for file_id, pos, op, arg in rows
        if op == "ENV"
        for binding in bindings(arg).items()
    ]


def shell_commands(data):
    run_instructions = [
        (file_id, pos, arg)
        for file_id, pos, op, arg in docker_instructions(data)
        if op == "RUN"
    ]
    return [
        (*instruction_key, *command)
        for *instruction_key, arg in run_instructions
        for command in enumerate(shell.split_commands(arg), 1)
    ]


def expand_variables(data):
    return [
        (file_id, pos, cmd_pos, words, sum("$" in word for word in words))
        for file_id, text in _get_file_texts(data, "Dockerfile")
        for pos, cmd_pos, words in commands(text)
    ]


def apt_packages(data):
    def parse_packages(text):
        return [
            (*position, name)
            for *position, words in commands(text)
            for name in parse_apt_names(words)
        ]

    return _parse_and_enumerate(data, "Dockerfile", parse_packages)


def pip_packages(data):
    def parse_packages(text):
        for *position, words in commands(text):
            yield from (
                (*position, *operand)
                for operand in parse_pip_operands(install_arguments(words, "pip"))
            )

    return _parse_and_enumerate(data, "Dockerfile", parse_packages)


def requirement_lines(data):
    return [
        (file_id, *line)
        for file_id, text in _get_file_texts(data, "Requirements")
        for line in parse_requirement_lines(text)
    ]


def requirement_packages(data):
    return _parse_and_enumerate(data, "Requirements", requirement_operands)


def classify_mentions(data):
    return [
        (f.file_id, seq, *m, token(m))
        for f in data.build_files
        for seq, m in enumerate(extract_direct_mentions(f), 1)
    ]


def merge_baskets(data):
    return [
        (file.file_id, file.ftype, basket)
        for file in data.build_files
        if (basket := tokens(extract_direct_mentions(file)))
    ]


def build_baskets(data):
    return [(file_id, basket) for file_id, _, basket in merge_baskets(data)]


def dockerfile_baskets(data):
    return [
        (file_id, basket)
        for file_id, ftype, basket in merge_baskets(data)
        if ftype == "Dockerfile"
    ]


def requirements_baskets(data):
    return [
        (file_id, basket)
        for file_id, ftype, basket in merge_baskets(data)
        if ftype == "Requirements"
    ]


def lenient_baskets(data):
    return [
        (file_id, basket, len(basket) - len(tokens(dockerfile_mentions(text))))
        for file_id, text in _get_file_texts(data, "Dockerfile")
        if (basket := tokens(dockerfile_mentions(text, standardized)))
    ]


def resolve_includes(data):
    for file in data.build_files:
        for seq, (_, kind, mention) in enumerate(extract_direct_mentions(file), 1):
            if kind == "req":
                url = resolve_include_url(file.remote_path, mention)
                status, text, outcome = crawl.get_fetch_result(data, url, "fetched")
                yield file.file_id, seq, url, outcome, status, tokens(
                    requirement_mentions(text)
                )


def expand_includes(data):
    return [
        (file.file_id, seq, token(mention), url, depth)
        for file in data.build_files
        for seq, (mention, url, depth) in enumerate(expansion(data, file)[0], 1)
    ]


def broken_includes(data):
    for file in data.build_files:
        for url, depth in expansion(data, file)[1]:
            status, text, outcome = crawl.get_fetch_result(data, url, "error_page")
            if text is None or status not in (200, None):
                yield file.file_id, url, depth, outcome, status


def extract_baskets(data):
    file_baskets = (
        (file, tokens(mention for mention, _, _ in expansion(data, file)[0]))
        for file in data.build_files
    )
    return [
        (file.file_id, file.ftype, basket) for file, basket in file_baskets if basket
    ]


def append_baskets(data):
    texts = [
        (file_id, text)
        for file_id, text in _get_file_texts(data, "Dockerfile")
        if text is not None
    ]
    appended = [
        (file_id, tokens(dockerfile_mentions(text)), "appended")
        for file_id, text in texts
    ]
    return [
        (row.basket_id, row.tokens, "existing") for row in data.install_baskets
    ] + appended


def corpus_package_usage(data):
    usages_by_package = group_by_key(
        (
            package(system, mention.split("[")[0] if system == "pip" else mention),
            (file.file_id, file.repo, mention),
        )
        for file in data.build_files
        for (system, kind, mention), _, _ in expansion(data, file)[0]
        if kind == "pkg"
    )
    graph_nodes = set(graph.nodes(data).values())
    registry = graph.registry(data)
    return [
        (
            *node,
            *(len(set(values)) for values in zip(*rows)),
            node in graph_nodes,
            graph.is_valid(registry, node),
        )
        for node, rows in usages_by_package.items()
        if node[1]
    ]


def dockerfile_apt_audit(data):
    for file in data.build_files:
        package_mentions = [
            (system, name)
            for (system, kind, name), _, _ in expansion(data, file)[0]
            if kind == "pkg"
        ]
        pip_nodes = {
            package(system, name.split("[")[0])
            for system, name in package_mentions
            if system == "pip"
        } - {("pip", "")}
        if file.ftype == "Dockerfile" and pip_nodes:
            installed = {name for system, name in package_mentions if system == "apt"}
            expected = {
                key
                for system, key in graph.distances(graph.all_edges(data), pip_nodes)
                if system == "apt"
            }
            audit_columns = map(
                sorted,
                (expected & installed, expected - installed, installed - expected),
            )
            yield file.file_id, len(pip_nodes), len(
                pip_nodes.difference(graph.nodes(data).values())
            ), *audit_columns


def recrawl_to_graph(data):
    def mine_edges(text_by_file):
        files = (
            _Saved(ftype, *url.rsplit("/", 1), text)
            for (ftype, url), text in text_by_file.items()
        )
        baskets = [
            basket
            for file in files
            if (
                basket := {token(mention) for mention, _, _ in expansion(data, file)[0]}
            )
        ]
        return {rule[:4]: rule[4:] for rule in graph.mine_package_rules(baskets)}

    oldest_first = sorted(
        data.build_files, key=lambda file: (file.saved_at, file.file_id)
    )
    old_edges = mine_edges(
        {
            (file.ftype, crawl.saved_file_url(file)): file.file_text
            for file in oldest_first
        }
    )
    new_edges = mine_edges(
        {row[:2]: row[2] for row in crawl.corpus_refresh_upsert(data)}
    )
    for edge in old_edges | new_edges:
        change = (
            "added"
            if edge not in old_edges
            else "kept" if edge in new_edges else "dropped"
        )
        yield *edge, change, *old_edges.get(edge, (None, None)), *new_edges.get(
            edge, (None, None)
        )
