"""Extract installs nested in a RUN script's compound statements, command substitutions and inline shell scripts.

A file's ``items`` are initialized to its RUN scripts. Each iteration replaces every script with its
installs and the scripts quoted within it. Each nesting level requires more quoting, so few iterations
are needed, and each one only processes the files that still contain an unexpanded script.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    explode,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from stackmine.functions import dockerfile, installs, shell
from stackmine.functions.arrays import flat_map, let
from stackmine.functions.names import token_of
from stackmine.operators.extraction import DOCKERFILE, filter_by_file_type
from stackmine.operators.joins import union_all
from stackmine.sources.scratch import materialize

_MENTION_SCHEMA = "struct<pkg_system: string, kind: string, mention: string>"


def _build_item(
    pos: Column,
    depth: Column,
    is_nested: Column,
    script: Column | None,
    mention: Column | None,
) -> Column:
    location_cols = (
        pos.alias("pos"),
        depth.alias("substitution_depth"),
        is_nested.alias("is_nested"),
    )
    return struct(
        *location_cols,
        lit(script).cast("string").alias("script"),
        lit(mention).cast(_MENTION_SCHEMA).alias("found")
    )


def _run_to_script_item(run: Column) -> Column:
    def to_item(command: Column) -> Column:
        return _build_item(
            run["pos"], lit(0), command.isNotNull(), coalesce(command, run["arg"]), None
        )

    return let(shell.parse_exec_form(run["arg"]), to_item)


def _expand_item(item: Column) -> Column:
    """Expand a script item into an ordered array of installs and nested scripts. Other items pass through."""
    pos = item["pos"]

    def expand_level(level: Column) -> Column:
        depth = item["substitution_depth"] + level["depth"]

        def defer_script(script: Column) -> Column:
            return when(
                script.isNotNull(),
                array(_build_item(pos, depth, lit(True), script, None)),
            )

        def expand_command(raw_words: Column) -> Column:
            def extract_items(words: Column) -> Column:
                is_nested = (
                    item["is_nested"] | (depth > 0) | (size(words) < size(raw_words))
                )
                mentions = let(
                    dockerfile.expand_variables(words, col("bindings"), pos),
                    installs.command_mentions,
                )
                install_items = transform(
                    mentions,
                    lambda mention: _build_item(pos, depth, is_nested, None, mention),
                )
                return coalesce(
                    install_items, let(shell.extract_inline_script(words), defer_script)
                )

            return let(shell.extract_simple_command(raw_words), extract_items)

        command_items = flat_map(
            shell.split_flat_commands(level["text"]), expand_command
        )
        return when(level["is_flat"], command_items).otherwise(
            defer_script(level["text"])
        )

    child_items = flat_map(shell.unnest_substitutions(item["script"]), expand_level)
    return when(item["script"].isNull(), array(item)).otherwise(child_items)


def extract_nested_installs(files: DataFrame) -> DataFrame:
    """Extract every apt and pip install from RUN instructions, including nested ones.

    Covers conditionals, brace groups, function bodies, command substitutions, the JSON exec form,
    and scripts passed to ``sh -c`` or ``eval``, all at any depth. Returns ``(file_id, seq, pos,
    substitution_depth, is_nested, pkg_system, kind, mention, token)``. ``is_nested`` flags the rows
    that ``classify_mentions`` does not return. Within a script, substitutions precede the enclosing text.
    """
    steps = explode(array(dockerfile.parse_instructions(col("file_text")))).alias(
        "steps"
    )
    scripts = transform(
        dockerfile.filter_run_instructions(col("steps")), _run_to_script_item
    ).alias("items")
    # Use a generator so the bindings are evaluated once per file rather than once per reference.
    initial_cols = inline(
        array(struct(dockerfile.bindings(col("steps")).alias("bindings"), scripts))
    )
    pending_df = (
        filter_by_file_type(files, DOCKERFILE)
        .select("file_id", steps)
        .select("file_id", initial_cols)
    )
    completed_dfs = []
    expanded_items = flat_map("items", _expand_item)
    has_script = exists("items", lambda item: item["script"].isNotNull())
    while not (completed_dfs and pending_df.isEmpty()):
        pending_df = materialize(pending_df.withColumn("items", expanded_items))
        completed_dfs.append(pending_df.where(~has_script))
        pending_df = pending_df.where(has_script)
    installs_df = union_all(completed_dfs).select(
        "file_id", posexplode("items").alias("index", "item")
    )
    seq = (col("index") + 1).alias("seq")
    token = token_of(col("item.found")).alias("token")
    return installs_df.select(
        "file_id",
        seq,
        "item.pos",
        "item.substitution_depth",
        "item.is_nested",
        "item.found.*",
        token,
    )
