"""Split one-line shell scripts into commands and words, with built-in expressions only.

Quotes, escapes, lists and redirections are regular, so patterns handle them. Every repetition is
possessive, which keeps matching linear and off the stack however long a script is. Command
substitutions can nest, so the few scripts that hold one first go through a fold that tracks the
open quotes and parentheses.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_position,
    array_remove,
    coalesce,
    concat,
    element_at,
    from_json,
    get,
    json_array_length,
    length,
    lit,
    lpad,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    struct,
    substr,
    substring,
    transform,
    when,
)

from stackmine.functions.arrays import drop_first, filter_map, flat_map, let
from stackmine.functions.text import find_all, split_blanks

_QUOTED = r"""'[^']*+'|"(?:[^"\\]++|\\.)*+"|\\.?+"""
_WORD = rf"""(?!#)(?:[^ \t;&|()<>'"\\]++|{_QUOTED})++"""
_FILE_DESCRIPTOR = r"""(?:[0-9]++|'[0-9]++'|"[0-9]++")++"""
_REDIRECTION = rf"(?:{_FILE_DESCRIPTOR}|&)?[<>]++&?+[ \t]*+(?:{_WORD})?+"
_COMMAND = rf"(?:[ \t]++|{_REDIRECTION}|{_WORD})++"
_SEPARATOR = r"[;&|()]"
# Everything up to a comment, an unclosed quote or the end.
_CODE = rf"(?s)\A(?:{_COMMAND}|{_SEPARATOR})*+"
# A word in a place where only blanks separate words, as in an ENV instruction.
_PLAIN_WORD = rf"""(?:[^ \t'"\\]++|{_QUOTED})++"""
_NESTING_LEXEME = r"""(?s)\\.|\$\(|[^\\$'"`()]++|."""

# Reserved words that open the body of a conditional or a loop.
_BODY_KEYWORDS = ("then", "do", "else")
# Reserved words that may stand in front of a command in a compound statement.
_NESTING_KEYWORDS = (
    *_BODY_KEYWORDS,
    "if",
    "elif",
    "while",
    "until",
    "time",
    "!",
    "{",
    "function",
)
_SHELL_EXECUTABLE = r"(?:\A|/)(?:a|ba|da|k|z)?sh\z"


def _unquote(word: Column) -> Column:
    def resolve(piece: Column) -> Column:
        inner = substring(piece, 2, length(piece) - 2)
        return (
            when(piece.startswith("'"), inner)
            .when(piece.startswith('"'), regexp_replace(inner, r'\\([$`"\\])', "$1"))
            .otherwise(regexp_replace(piece, r"(?s)\\(.)", "$1"))
        )

    pieces = find_all(word, rf"""(?s)[^'"\\]++|{_QUOTED}""")
    return when(
        word.rlike(r"""['"\\]"""), array_join(transform(pieces, resolve), "")
    ).otherwise(word)


def split_words(text: Column) -> Column:
    """The unquoted words between blanks, or null if a quote is left open."""
    is_closed = text.rlike(rf"(?s)\A(?:[ \t]++|{_PLAIN_WORD})*+\z")
    return when(is_closed, transform(find_all(text, f"(?s){_PLAIN_WORD}"), _unquote))


def _drop_leading_keywords(words: Column, keywords: tuple[str, ...]) -> Column:
    """The words from the first one that is not a keyword."""
    are_keywords = array_append(
        transform(words, lambda word: word.isin(*keywords)), False
    )
    n_leading = array_position(are_keywords, False) - 1
    return when(get(words, 0).isin(*keywords), drop_first(words, n_leading)).otherwise(
        words
    )


def extract_simple_command(words: Column) -> Column:
    """The words without all the reserved words and function headers in front of the command."""

    def is_prefix(word: Column, index: Column) -> Column:
        return word.isin(*_NESTING_KEYWORDS) | get(words, index - 1).eqNullSafe(
            "function"
        )

    return drop_first(
        words,
        array_position(array_append(transform(words, is_prefix), False), False) - 1,
    )


def extract_inline_script(words: Column) -> Column:
    """The script that a command gives to a shell with ``-c``, or to ``eval``; null for any other command."""
    flag = array_position(
        transform(words, lambda word: word.rlike(r"\A-[a-z]*c[a-z]*\z")), True
    )
    operands = F.filter(
        drop_first(words, when(flag > 0, flag)),
        lambda word: ~word.rlike(r"\A[-+]|\Apipefail\z"),
    )
    program = get(words, 0)
    arguments = array_join(drop_first(words, lit(1)), " ")
    return when(program.rlike(_SHELL_EXECUTABLE), get(operands, 0)).when(
        program == "eval", arguments
    )


def parse_exec_form(text: Column) -> Column:
    """A command that is written as a JSON list of words, as a script; null for any other text."""

    def quoted(word: Column) -> Column:
        return concat(lit("'"), replace(word, lit("'"), lit(r"'\''")), lit("'"))

    words = from_json(text, "array<string>", {"allowSingleQuotes": "false"})
    is_one_list = json_array_length(concat(lit("["), text, lit("]"))) == 1
    return when(
        text.startswith("[") & is_one_list, array_join(transform(words, quoted), " ")
    )


def _update_nesting_stack(opened: Column, lexeme: Column) -> Column:
    """What is open after a lexeme, innermost first: quotes, ``$`` for ``$(``, and parentheses inside one."""
    innermost = substring(opened, 1, 1)
    closed = substr(opened, lit(2))
    pushed = concat(substring(lexeme, 1, 1), opened)
    return (
        when(innermost == "'", when(lexeme.endswith("'"), closed).otherwise(opened))
        .when(innermost == "`", when(lexeme == "`", closed).otherwise(opened))
        .when(lexeme.isin("$(", "`"), pushed)
        .when(innermost == '"', when(lexeme == '"', closed).otherwise(opened))
        .when(lexeme.isin("'", '"') | ((lexeme == "(") & (opened != "")), pushed)
        .when(lexeme == ")", closed)
        .otherwise(opened)
    )


def _may_have_substitution(script: Column) -> Column:
    return script.contains("$(") | script.contains("`")


def _split_at_substitutions(script: Column) -> Column:
    """Cut a script where command substitutions open and close.

    A piece is ``struct<start, depth, in_quotes, text>``: its offset in bytes, the number of substitutions
    around it, and whether the outermost of them stands in double quotes.
    """

    def cut(start: Column, opened: Column) -> Column:
        depth = regexp_count(opened, lit("[$`]"))
        return struct(
            start.alias("start"),
            depth.alias("depth"),
            opened.endswith('"').alias("in_quotes"),
        )

    def state(opened: Column, offset: Column, cuts: Column) -> Column:
        return struct(
            opened.alias("opened"), offset.alias("offset"), cuts.alias("cuts")
        )

    def step(before: Column, lexeme: Column) -> Column:
        cuts = before["cuts"]
        start = before["offset"]
        end = before["offset"] + octet_length(lexeme)

        def advance(opened: Column) -> Column:
            growth = length(opened) - length(before["opened"])
            enters = (growth > 0) & substring(opened, 1, 1).isin("$", "`")
            leaves = (growth < 0) & substring(before["opened"], 1, 1).isin("$", "`")
            added = array_append(
                cuts, cut(when(growth > 0, start).otherwise(end), opened)
            )
            return state(opened, end, when(enters | leaves, added).otherwise(cuts))

        return let(_update_nesting_stack(before["opened"], lexeme), advance)

    def with_texts(cuts: Column, data: Column) -> Column:
        def piece(this: Column, index: Column) -> Column:
            end = coalesce(get(cuts, index + 1)["start"], length(data))
            return this.withField(
                "text",
                substr(data, this["start"] + 1, end - this["start"]).cast("string"),
            )

        return transform(cuts, piece)

    first = state(lit(""), lit(0), array(cut(lit(0), lit(""))))
    found = aggregate(find_all(script, _NESTING_LEXEME), first, step)["cuts"]
    return let(
        found,
        lambda cuts: let(script.cast("binary"), lambda data: with_texts(cuts, data)),
    )


def _unclosed_marker(pieces: Column) -> Column:
    """An unclosed substitution turns into an unclosed quote, which only a comment can excuse."""
    return when(element_at(pieces, -1)["depth"] > 0, "'").otherwise("")


def _quote_substitutions(pieces: Column) -> Column:
    """The script with its substitutions in single quotes, so that each stays whole in its word."""

    def written(piece: Column) -> Column:
        pause = when(piece["in_quotes"], '"').otherwise("")
        escaped = replace(piece["text"], lit("'"), lit(r"'\''"))
        quoted = concat(pause, lit("'"), escaped, lit("'"), pause)
        return when(piece["depth"] > 0, quoted).otherwise(piece["text"])

    return concat(array_join(transform(pieces, written), ""), _unclosed_marker(pieces))


def _is_well_formed(script: Column) -> Column:
    return script.rlike(rf"{_CODE}(?:#|\z)")


def split_flat_commands(script: Column) -> Column:
    """``split_commands`` for a script that holds no command substitution."""

    def words(command: Column) -> Column:
        written = array_remove(
            find_all(command, f"(?s){_REDIRECTION}|({_WORD})", 1), ""
        )
        is_plain = command.rlike(r"""\A[^'"\\<>]*+\z""")
        unquoted = when(is_plain, split_blanks(command)).otherwise(
            transform(written, _unquote)
        )
        return let(
            unquoted, lambda found: _drop_leading_keywords(found, _BODY_KEYWORDS)
        )

    # A script without quotes, escapes, redirections and comments is well formed, and every separator ends a command.
    is_simple = script.rlike(r"""\A[^'"\\<>#]*+\z""")
    matched = when(
        _is_well_formed(script),
        find_all(script, rf"(?s)\G{_SEPARATOR}*?({_COMMAND})", 1),
    )
    commands = transform(
        when(is_simple, find_all(script, r"[^;&|()]++")).otherwise(matched), words
    )
    return F.filter(commands, lambda command: F.size(command) > 0)


def split_commands(script: Column) -> Column:
    """The simple commands of a script as ``array<array<string>>``, or null if it is malformed.

    Quotes and escapes are resolved; comments, redirections and a leading ``then``, ``do`` or ``else``
    are dropped; command substitutions stay verbatim inside their word. Malformed means that a
    quote or a substitution is never closed.
    """
    flat = when(
        _may_have_substitution(script),
        let(_split_at_substitutions(script), _quote_substitutions),
    ).otherwise(script)
    return let(flat, split_flat_commands)


def unnest_substitutions(script: Column) -> Column:
    """A script without substitutions for each depth of nesting, the deepest first and depth 0 last.

    Gives ``array<struct<depth, text, is_flat>>``, or null if the script is malformed. Substitutions
    inside a comment are left out. Backquotes that may hide further substitutions give a script of their
    own, which is unescaped but not flat, and has to be unnested in turn.
    """

    def level(depth: Column, text: Column, is_flat: bool = True) -> Column:
        return struct(
            depth.alias("depth"), text.alias("text"), lit(is_flat).alias("is_flat")
        )

    def hides_more(piece: Column) -> Column:
        return piece["text"].rlike(r"(?s)\A`.*?(?:\\|\$\()")

    def unescaped(piece: Column) -> Column:
        return level(
            piece["depth"],
            regexp_replace(piece["text"], r"\\([\\`$])|`", "$1"),
            is_flat=False,
        )

    def text_at(depth: Column, pieces: Column) -> Column:
        def written(piece: Column) -> Column:
            # The stand-in for an unknown output keeps the offsets, and its `$` keeps it from naming a package.
            return (
                when(
                    piece["depth"] > depth,
                    lpad(lit("@"), octet_length(piece["text"]), "$"),
                )
                .when((piece["depth"] < depth) | hides_more(piece), ";")
                .otherwise(regexp_replace(piece["text"], r"\A`|(?<!\\)`\z", ";"))
            )

        return array_join(transform(pieces, written), "")

    def levels(pieces: Column) -> Column:
        def at(depth: Column) -> Column:
            own = filter_map(
                pieces,
                lambda one: when(
                    (one["depth"] == depth) & hides_more(one), unescaped(one)
                ),
            )
            return concat(own, array(level(depth, text_at(depth, pieces))))

        return flat_map(sequence(array_max(pieces["depth"]), lit(0)), at)

    def unnest(pieces: Column) -> Column:
        outermost = concat(text_at(lit(0), pieces), _unclosed_marker(pieces))
        code_size = octet_length(regexp_extract(outermost, _CODE, 0))
        in_code = let(
            code_size,
            lambda size: F.filter(pieces, lambda piece: piece["start"] <= size),
        )
        return when(_is_well_formed(outermost), let(in_code, levels))

    return when(
        _may_have_substitution(script), let(_split_at_substitutions(script), unnest)
    ).otherwise(array(level(lit(0), script)))
