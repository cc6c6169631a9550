"""Extract installed packages from a corpus of Dockerfiles and requirements files.

``files`` holds ``(file_id, ftype, file_text)``. The operators expose each extraction step as a
DataFrame. All of them run in a single pass without a shuffle, except ``build_baskets``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    get,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from stackmine.functions import dockerfile, installs, requirements, shell
from stackmine.functions.arrays import (
    collect_sorted,
    drop_first,
    explode_if_nonempty,
    flat_map,
    let,
)
from stackmine.functions.names import token_of

DOCKERFILE = "Dockerfile"
REQUIREMENTS = "Requirements"
FILE_TYPES = (DOCKERFILE, REQUIREMENTS)


def filter_by_file_type(files: DataFrame, ftype: str) -> DataFrame:
    if ftype not in FILE_TYPES:
        raise ValueError(f"ftype must be one of {FILE_TYPES}, not {ftype!r}")
    return files.where(col("ftype") == ftype)


def _explode_with_position(files: DataFrame, items: Column) -> DataFrame:
    """Explode a per-file array into ``(file_id, seq, item)`` rows with a 1-based ``seq``."""
    exploded = files.select("file_id", posexplode(items).alias("index", "item"))
    return exploded.select("file_id", (col("index") + 1).alias("seq"), "item")


def extract_docker_instructions(files: DataFrame) -> DataFrame:
    """Return ``(file_id, pos, op, arg)`` for each ENV and RUN instruction, with continuation lines joined."""
    return filter_by_file_type(files, DOCKERFILE).select(
        "file_id", inline(dockerfile.parse_instructions(col("file_text")))
    )


def extract_env_bindings(instructions: DataFrame) -> DataFrame:
    """Return ``(file_id, pos, var_name, var_value)``, keeping the last value of each variable per instruction."""

    def deduplicate_by_name(pairs: Column) -> Column:
        names = pairs["var_name"]
        return F.filter(
            pairs,
            lambda pair, index: ~array_contains(
                drop_first(names, index + 1), pair["var_name"]
            ),
        )

    pairs = let(dockerfile.env_pairs(col("arg")), deduplicate_by_name)
    return instructions.where(col("op") == "ENV").select(
        "file_id", "pos", inline(pairs)
    )


def extract_shell_commands(instructions: DataFrame) -> DataFrame:
    """Return ``(file_id, pos, cmd_pos, words)`` for each simple command. A malformed RUN produces no rows."""
    commands = posexplode(shell.split_commands(col("arg"))).alias("index", "words")
    exploded = instructions.where(col("op") == "RUN").select("file_id", "pos", commands)
    return exploded.select(
        "file_id", "pos", (col("index") + 1).alias("cmd_pos"), "words"
    )


def expand_variables(files: DataFrame) -> DataFrame:
    """Like ``extract_shell_commands``, with ENV substitution. ``n_unresolved`` counts the words still containing ``$``."""
    commands = filter_by_file_type(files, DOCKERFILE).select(
        "file_id", inline(dockerfile.commands(col("file_text")))
    )
    return commands.withColumn(
        "n_unresolved", size(F.filter("words", lambda word: word.contains("$")))
    )


def _extract_command_operands(
    files: DataFrame, get_operands: Callable[[Column], Column]
) -> DataFrame:
    def get_operands_with_position(command: Column) -> Column:
        position = command["pos"].alias("pos"), command["cmd_pos"].alias("cmd_pos")
        return transform(
            get_operands(command["words"]),
            lambda operand: struct(*position, operand.alias("operand")),
        )

    items = flat_map(dockerfile.commands(col("file_text")), get_operands_with_position)
    return _explode_with_position(filter_by_file_type(files, DOCKERFILE), items).select(
        "file_id", "seq", "item.*"
    )


def extract_apt_packages(files: DataFrame) -> DataFrame:
    """Return ``(file_id, seq, pos, cmd_pos, mention)`` for each package of an ``apt-get install``."""
    return _extract_command_operands(files, installs.apt_installs).withColumnRenamed(
        "operand", "mention"
    )


def extract_pip_packages(files: DataFrame) -> DataFrame:
    """Return ``(file_id, seq, pos, cmd_pos, marker, mention)`` for each operand of a ``pip install``."""
    return _extract_command_operands(files, installs.pip_installs).select(
        "file_id", "seq", "pos", "cmd_pos", "operand.*"
    )


def extract_requirement_lines(files: DataFrame) -> DataFrame:
    """Return ``(file_id, line_no, line_text)`` with comments, long options, markers and versions stripped."""
    return filter_by_file_type(files, REQUIREMENTS).select(
        "file_id", inline(requirements.parse_lines(col("file_text")))
    )


def extract_requirement_packages(files: DataFrame) -> DataFrame:
    """Return ``(file_id, seq, line_no, marker, mention)`` for each entry in a requirements file."""
    operands = _explode_with_position(
        filter_by_file_type(files, REQUIREMENTS),
        requirements.parse_operands(col("file_text")),
    )
    return operands.select(
        "file_id", "seq", "item.line_no", "item.marker", "item.mention"
    )


def file_mentions(lenient: bool = False, ftype: str | None = None) -> Column:
    """Return a file's direct mentions as ``array<struct<pkg_system, kind, mention>>``, or null.

    Pass ``ftype`` when all rows have that file type.
    """
    text = col("file_text")
    if ftype:
        return (
            dockerfile.mentions(text, lenient)
            if ftype == DOCKERFILE
            else requirements.extract_mentions(text)
        )
    return coalesce(
        *(
            when(col("ftype") == name, file_mentions(lenient, name))
            for name in FILE_TYPES
        )
    )


def classify_mentions(files: DataFrame, lenient: bool = False) -> DataFrame:
    """Return ``(file_id, seq, pkg_system, kind, mention, token)`` for both file types, numbered in source order."""
    mentions = _explode_with_position(files, file_mentions(lenient))
    return mentions.select(
        "file_id", "seq", "item.*", token_of(col("item")).alias("token")
    )


def build_file_baskets(
    files: DataFrame, ftype: str, lenient: bool = False
) -> DataFrame:
    """Return non-empty ``(file_id, tokens)`` baskets for one file type. Include directives remain ``pip_req_`` tokens."""
    tokens = transform(file_mentions(lenient, ftype), token_of)
    return filter_by_file_type(files, ftype).select(
        "file_id", explode_if_nonempty(tokens).alias("tokens")
    )


def build_baskets(mentions: DataFrame) -> DataFrame:
    """Aggregate ``(file_id, seq, token)`` mentions, which may be filtered or modified, into ``(file_id, tokens)``."""
    sorted_mentions = collect_sorted("seq", "token")
    return mentions.groupBy("file_id").agg(sorted_mentions["token"].alias("tokens"))


def merge_baskets(
    dockerfile_baskets: DataFrame, requirement_baskets: DataFrame
) -> DataFrame:
    """Union the baskets of both file types into ``(file_id, ftype, tokens)`` without deduplicating."""

    def add_file_type(baskets: DataFrame, ftype: str) -> DataFrame:
        return baskets.select("file_id", lit(ftype).alias("ftype"), "tokens")

    return add_file_type(dockerfile_baskets, DOCKERFILE).unionByName(
        add_file_type(requirement_baskets, REQUIREMENTS)
    )


def build_lenient_baskets(files: DataFrame) -> DataFrame:
    """Return lenient Dockerfile baskets ``(file_id, tokens, n_gained)``. ``n_gained`` counts tokens that strict parsing misses."""

    def extract_command_tokens(command: Column) -> Column:
        mentions = installs.lenient_command_mentions(command["words"])
        is_lenient_only = ~get(command["words"], 0).isin("apt-get", "pip")
        return transform(
            mentions,
            lambda mention: struct(
                token_of(mention).alias("token"), is_lenient_only.alias("gained")
            ),
        )

    flagged_tokens = flat_map(
        dockerfile.commands(col("file_text")), extract_command_tokens
    )
    baskets = filter_by_file_type(files, DOCKERFILE).select(
        "file_id", explode_if_nonempty(flagged_tokens).alias("found")
    )
    n_gained = size(F.filter("found", lambda item: item["gained"]))
    return baskets.select(
        "file_id", col("found.token").alias("tokens"), n_gained.alias("n_gained")
    )
