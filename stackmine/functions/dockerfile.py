"""Parse Dockerfile ENV and RUN instructions. Each file stays in a single row, so no shuffle is needed."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    btrim,
    coalesce,
    exists,
    floor,
    get,
    instr,
    lit,
    log2,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)

from stackmine.functions import installs, shell
from stackmine.functions.arrays import filter_map, flat_map, let
from stackmine.functions.text import find_all, split_blanks, trim_blanks, strip_bom

_CODE_LINE = r"(?<![^\r\n])[ \t]*+[^\r\n#][^\r\n]*+"
_CONTINUATION = r"\\[ \t]*+(?:\n|\z)"
_FIRST_WORD = r"\A[^ \t]*+"
_VARIABLE_OR_TEXT = r"\$[A-Za-z_]\w*+|\$\{[A-Za-z_]\w*+\}|[^$]++|\$"
# An install command contains `install`, possibly split by quotes and escapes, or a variable that may expand to it.
_INSTALL_HINT_PATTERN = r"""['"\\]*+""".join("install") + r"|\$"


def _drop_first_word(text: Column) -> Column:
    return trim_blanks(regexp_replace(text, _FIRST_WORD, ""))


def parse_instructions(text: Column) -> Column:
    """Parse ENV and RUN instructions into ``array<struct<pos, op, arg>>``; ``pos`` is the position among all instructions."""

    def parse_line(line: Column, index: Column) -> Column:
        op = when(line.rlike(r"(?i)\Aenv"), "ENV").otherwise("RUN")
        instruction = struct(
            (index + 1).alias("pos"),
            op.alias("op"),
            _drop_first_word(line).alias("arg"),
        )
        return when(line.rlike(r"(?i)\A(?:env|run)(?![^ \t])"), instruction)

    code = array_join(find_all(strip_bom(text), _CODE_LINE), "\n")
    lines = find_all(regexp_replace(code, _CONTINUATION, ""), r"[^ \t\n][^\n]*+")
    return array_compact(transform(lines, parse_line))


def env_pairs(arg: Column) -> Column:
    """Return the assignments of one ENV instruction, in order, as ``array<struct<var_name, var_value>>`` or null."""

    def make_pair(name: Column, value: Column) -> Column:
        return struct(name.alias("var_name"), value.alias("var_value"))

    def parse_assignment(word: Column) -> Column:
        equals_pos = instr(word, "=")
        return when(
            equals_pos > 1,
            make_pair(substring_index(word, "=", 1), substr(word, equals_pos + 1)),
        )

    name = regexp_extract(arg, _FIRST_WORD, 0)
    rest = _drop_first_word(arg)
    unquoted = regexp_replace(rest, r"""(?s)\A(['"])(.*)\1\z""", "$2")
    assignments = filter_map(shell.split_words(arg), parse_assignment)
    return when(name.contains("="), assignments).when(
        rest != "", array(make_pair(name, unquoted))
    )


def filter_run_instructions(instructions: Column) -> Column:
    return F.filter(instructions, lambda instruction: instruction["op"] == "RUN")


def bindings(instructions: Column) -> Column:
    """Return the ENV variable bindings in a file's ``instructions``, sorted by name and then by source order."""

    def extract_bindings(instruction: Column) -> Column:
        def make_binding(pair: Column, index: Column) -> Column:
            key = struct(
                pair["var_name"].alias("name"), instruction["pos"].alias("pos")
            )
            return struct(
                key.alias("key"), index.alias("index"), pair["var_value"].alias("value")
            )

        return when(
            instruction["op"] == "ENV",
            transform(env_pairs(instruction["arg"]), make_binding),
        )

    return sort_array(flat_map(instructions, extract_bindings))


def _lookup_variable(env_bindings: Column, name: Column, pos: Column) -> Column:
    """Binary search ``env_bindings`` for the last value assigned to ``name`` before instruction ``pos``."""

    def advance(offset: Column, exponent: Column) -> Column:
        next_offset = offset + F.pow(2, exponent).cast("int")
        is_before = get(env_bindings, next_offset - 1)["key"] < struct(
            name.alias("name"), pos.alias("pos")
        )
        return when(is_before, next_offset).otherwise(offset)

    def get_last_value(offset: Column) -> Column:
        last_binding = get(env_bindings, offset - 1)
        return when(last_binding["key"]["name"] == name, last_binding["value"])

    return aggregate(
        sequence(floor(log2(size(env_bindings) + 1)), lit(0)),
        lit(0),
        advance,
        get_last_value,
    )


def expand_variables(words: Column, env_bindings: Column, pos: Column) -> Column:
    """Expand ``$NAME`` and ``${NAME}`` using the bindings before ``pos``, and split expanded words on spaces and tabs."""

    def resolve_segment(segment: Column) -> Column:
        return when(
            segment.startswith("$"),
            _lookup_variable(env_bindings, btrim(segment, lit("${}")), pos),
        )

    def substitute(segments: Column) -> Column:
        def apply_values(values: Column) -> Column:
            text = array_join(
                zip_with(
                    values, segments, lambda value, segment: coalesce(value, segment)
                ),
                "",
            )
            return when(
                exists(values, lambda value: value.isNotNull()), split_blanks(text)
            )

        return let(transform(segments, resolve_segment), apply_values)

    def expand_word(word: Column) -> Column:
        expanded = when(
            word.contains("$"), let(find_all(word, _VARIABLE_OR_TEXT), substitute)
        )
        return coalesce(expanded, array(word))

    return when(
        exists(words, lambda word: word.contains("$")), flat_map(words, expand_word)
    ).otherwise(words)


def commands(text: Column, pattern: str | None = None) -> Column:
    """Return all shell commands with variables expanded, as ``array<struct<pos, cmd_pos, words>>``.

    If ``pattern`` is given, only RUN instructions that match it are parsed.
    """

    def parse_run(run: Column, env_bindings: Column) -> Column:
        def make_command(words: Column, index: Column) -> Column:
            expanded = expand_variables(words, env_bindings, run["pos"])
            return struct(
                run["pos"].alias("pos"),
                (index + 1).alias("cmd_pos"),
                expanded.alias("words"),
            )

        return transform(shell.split_commands(run["arg"]), make_command)

    def extract_commands(instructions: Column) -> Column:
        def parse_runs(runs: Column) -> Column:
            bindings_if_needed = when(
                exists(runs, lambda run: run["arg"].contains("$")),
                bindings(instructions),
            )
            return let(
                bindings_if_needed,
                lambda env_bindings: flat_map(
                    runs, lambda run: parse_run(run, env_bindings)
                ),
            )

        return let(
            (
                F.filter(
                    filter_run_instructions(instructions),
                    lambda run: run["arg"].rlike(pattern),
                )
                if pattern
                else filter_run_instructions(instructions)
            ),
            parse_runs,
        )

    return let(parse_instructions(text), extract_commands)


def mentions(text: Column, lenient: bool = False) -> Column:
    """Return a Dockerfile's install targets, in order, as ``array<struct<pkg_system, kind, mention>>``.

    Only commands that start with exactly ``apt-get`` or ``pip`` are recognized. With ``lenient``,
    their common variants are also accepted.
    """

    def extract_mentions(command: Column) -> Column:
        parse_command = (
            installs.lenient_command_mentions if lenient else installs.command_mentions
        )
        return parse_command(command["words"])

    return flat_map(commands(text, _INSTALL_HINT_PATTERN), extract_mentions)
