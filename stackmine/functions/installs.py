"""Extract package mentions from tokenized ``apt-get install`` and ``pip install`` commands.

Words come from single lines, so they never contain a newline. A command can therefore be joined with
one word per line and matched by a regex that pairs options with their values in one linear pass.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_position,
    coalesce,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from stackmine.functions.arrays import drop_first, filter_map, flat_map, let
from stackmine.functions.text import find_all, split_blanks

# apt-get subcommands, which are never treated as package names.
APT_SUBCOMMANDS = (
    "autoclean",
    "autoremove",
    "build",
    "build-dep",
    "check",
    "clean",
    "dist-upgrade",
    "install",
    "remove",
    "source",
    "update",
    "upgrade",
)

# pip options whose value is not an install target.
PIP_VALUE_OPTIONS = (
    "-b",
    "-c",
    "-f",
    "-i",
    "-t",
    "--abi",
    "--build",
    "--cache-dir",
    "--constraint",
    "--extra-index-url",
    "--find-links",
    "--global-option",
    "--implementation",
    "--index",
    "--index-url",
    "--install-option",
    "--no-binary",
    "--only-binary",
    "--platform",
    "--prefix",
    "--progress-bar",
    "--python-version",
    "--root",
    "--src",
    "--target",
    "--timeout",
    "--upgrade-strategy",
)
# pip options whose value is a requirements file, and those whose value is an editable install.
PIP_INCLUDE_OPTIONS = ("-r", "-rU", "-Ur", "--requirement")
PIP_EDITABLE_OPTIONS = ("-e", "--editable")
# Prefilter: text with no match for this pattern cannot include a requirements file.
INCLUDE_OPTION = rf"(?=-)(?<!\w)(?:{'|'.join(PIP_INCLUDE_OPTIONS)})"

_PIP_OPTIONS = "|".join(PIP_VALUE_OPTIONS + PIP_INCLUDE_OPTIONS + PIP_EDITABLE_OPTIONS)
# The prefix that classifies a word: a preceding option, an attached `-r`, a flag's dash, or `install`.
_ARGUMENT_MARKER = rf"(?=-)(?:(?:{_PIP_OPTIONS})\n|-r?+)|install(?=\n)|"
_UP_TO_VERSION = r"(?:[^\n \t=<>;#!~]++|[!~](?!=))*+"
_PIP_ARGUMENT = rf"(?!\n)({_ARGUMENT_MARKER})({_UP_TO_VERSION})[^\n]*+\n"
_REMOTE_SOURCE = r"\A(?:(?i:https?|ftps?)://|(?:git|hg|svn|bzr)\+)"


def _install_arguments(words: Column, program: str) -> Column:
    """Return the words after the first ``install`` if the command starts with ``program``, else null."""
    is_install = (get(words, 0) == program) & array_contains(words, "install")
    return when(is_install, drop_first(words, array_position(words, "install")))


def _is_resolved(mention: Column) -> Column:
    """Check that a name is non-empty and has no `$` expansion, whose value is only known at build time."""
    return (mention != "") & ~mention.contains("$")


def apt_installs(words: Column) -> Column:
    """Return the package names of an ``apt-get install`` command, without versions; null for other commands."""
    arguments = flat_map(
        _install_arguments(words, "apt-get"),
        lambda word: when(word.contains("$"), array(word)).otherwise(
            split_blanks(word)
        ),
    )
    operands = F.filter(
        arguments,
        lambda word: ~word.isin(*APT_SUBCOMMANDS)
        & ~word.rlike(r"\A(?:-|[A-Za-z]*+::)"),
    )
    return F.filter(
        transform(operands, lambda word: regexp_extract(word, r"\A[^= \t]*+", 0)),
        _is_resolved,
    )


def parse_pip_operands(arguments: Column) -> Column:
    """Parse newline-separated pip arguments into ``array<struct<marker, mention>>``, dropping options and versions.

    The marker is ``include`` after ``-r``, ``editable`` after ``-e``, and otherwise ``plain``.
    """

    def build_operand(prefix: Column, mention: Column) -> Column:
        def with_marker(marker: str) -> Column:
            return struct(lit(marker).alias("marker"), mention.alias("mention"))

        option = rtrim(prefix, lit("\n"))
        return (
            when(~_is_resolved(mention), None)
            .when(prefix == "", with_marker("plain"))
            .when(option.isin(*PIP_INCLUDE_OPTIONS), with_marker("include"))
            .when(option.isin(*PIP_EDITABLE_OPTIONS), with_marker("editable"))
        )

    def extract_operands(lines: Column) -> Column:
        return zip_with(
            find_all(lines, _PIP_ARGUMENT, 1),
            find_all(lines, _PIP_ARGUMENT, 2),
            build_operand,
        )

    # Append an empty word so that a trailing option still has a value to consume.
    return array_compact(let(concat(arguments, lit("\n\n")), extract_operands))


def pip_installs(words: Column) -> Column:
    """Apply ``parse_pip_operands`` to a ``pip install`` command; return null for other commands."""
    return parse_pip_operands(array_join(_install_arguments(words, "pip"), "\n"))


def _mention_struct(system: str, kind: Column, mention: Column) -> Column:
    return struct(
        lit(system).alias("pkg_system"), kind.alias("kind"), mention.alias("mention")
    )


def classify_pip(operands: Column) -> Column:
    """Label pip operands as ``pkg``, ``req`` (an include) or ``vcs`` (a URL), and drop local paths."""

    def classify(operand: Column) -> Column:
        marker = operand["marker"]
        mention = operand["mention"]
        is_local = (
            (marker == "editable") | mention.startswith(".") | mention.startswith("/")
        )
        return (
            when(marker == "include", _mention_struct("pip", lit("req"), mention))
            .when(
                mention.rlike(_REMOTE_SOURCE),
                _mention_struct("pip", lit("vcs"), mention),
            )
            .when(~is_local, _mention_struct("pip", lit("pkg"), mention))
        )

    return filter_map(operands, classify)


def command_mentions(words: Column) -> Column:
    """Return install targets as ``array<struct<pkg_system, kind, mention>>``; null for non-install commands."""
    apt_mentions = transform(
        apt_installs(words), lambda name: _mention_struct("apt", lit("pkg"), name)
    )
    return coalesce(apt_mentions, classify_pip(pip_installs(words)))


def lenient_command_mentions(words: Column) -> Column:
    """Like ``command_mentions``, but also accept ``sudo``, ``VAR=x``, ``python -m pip``, ``pip3`` and ``apt``."""
    prefix_pattern = r"\A(?:(?:sudo|[A-Za-z_]\w*+=[^\n]*+)\n)*+"
    lines = array_join(words, "\n")
    for program, alias_pattern in {
        "pip": r"pip[0-9.]*|python[0-9.]*\n-m\npip",
        "apt-get": "apt|apt-get",
    }.items():
        lines = regexp_replace(
            lines, rf"{prefix_pattern}(?:{alias_pattern})\n", f"{program}\n"
        )
    return let(split(lines, "\n"), command_mentions)
