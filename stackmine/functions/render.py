"""Render a project's ordered ``packages``, ``array<struct<pkg_system, install_name, ...>>``, as text."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_prepend,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    size,
    struct,
    to_json,
    transform,
    when,
)

from stackmine.ecosystems import DEFAULT_ECOSYSTEMS, Ecosystems, PackageSystem
from stackmine.functions.arrays import drop_first
from stackmine.functions.urls import last_segment, strip_trailing_slashes

_STEPS_TYPE = "array<struct<command: string, args: array<string>>>"

_TokenGetter = Callable[[PackageSystem], Sequence[str]]


def _literal(value: str | Sequence[str]) -> Column:
    return (
        lit(value) if isinstance(value, str) else lit(list(value)).cast("array<string>")
    )


def lookup_setting[T](
    name: Column, configs: Mapping[str, T], getter: Callable[[T], str | Sequence[str]]
) -> Column:
    """Look up a setting of the system or language ``name``; return null if it is not in ``configs``."""
    return coalesce(
        *(when(name == key, _literal(getter(configs[key]))) for key in configs)
    )


def _step(command: Column, args: Column) -> Column:
    return struct(command.alias("command"), args.alias("args"))


def _step_tokens(step: Column) -> Column:
    return array_prepend(step["args"], step["command"])


def _join_lines(lines: Column) -> Column:
    return array_join(concat(lines, _literal([""])), "\n")


def _tokens_with_package(
    name: Column, system: Column, ecosystems: Ecosystems, get_tokens: _TokenGetter
) -> Column:
    """Return the system's fixed tokens from ``get_tokens``, followed by the package ``name``."""
    systems = ecosystems.systems
    return coalesce(
        *(
            when(system == key, array(*map(lit, get_tokens(systems[key])), name))
            for key in systems
        )
    )


def systems_requiring_setup(
    packages: Column, ecosystems: Ecosystems = DEFAULT_ECOSYSTEMS
) -> Column:
    """Return the names of the systems in use that have a setup step, in ascending order."""
    names = _literal(
        [name for name, system in ecosystems.systems.items() if system.setup_args]
    )
    return F.filter(names, lambda name: array_contains(packages["pkg_system"], name))


def _render_steps(
    packages: Column, ecosystems: Ecosystems, render: Callable[[Column], Column]
) -> Column:
    """Apply ``render`` to the tokens of each step in ``install_steps``.

    Spark interprets a lambda for every element, so this makes only one pass over the packages.
    """

    def render_setup(system: Column) -> Column:
        return render(
            lookup_setting(
                system, ecosystems.systems, lambda cfg: [cfg.command, *cfg.setup_args]
            )
        )

    def render_install(package: Column) -> Column:
        name = package["install_name"]
        system = package["pkg_system"]
        return render(
            _tokens_with_package(
                name, system, ecosystems, lambda cfg: [cfg.command, *cfg.install_args]
            )
        )

    return concat(
        transform(systems_requiring_setup(packages, ecosystems), render_setup),
        transform(packages, render_install),
    )


def install_steps(
    packages: Column, ecosystems: Ecosystems = DEFAULT_ECOSYSTEMS
) -> Column:
    """Build ``array<struct<command, args>>``: setup steps for the systems in use, by name, then one step per package."""
    systems = ecosystems.systems

    def build_setup_step(name: str, system: PackageSystem) -> Column:
        step = _step(lit(system.command), _literal(system.setup_args))
        return when(array_contains(packages["pkg_system"], name), step)

    def build_install_step(package: Column) -> Column:
        command = lookup_setting(
            package["pkg_system"], systems, lambda cfg: cfg.command
        )
        options = lookup_setting(
            package["pkg_system"], systems, lambda cfg: cfg.install_args
        )
        return _step(command, array_append(options, package["install_name"]))

    setup_steps = array(
        *(
            build_setup_step(name, system)
            for name, system in systems.items()
            if system.setup_args
        )
    )
    return concat(
        array_compact(setup_steps.cast(_STEPS_TYPE)),
        transform(packages, build_install_step),
    )


def step_args(
    system: Column, name: Column, ecosystems: Ecosystems = DEFAULT_ECOSYSTEMS
) -> Column:
    """Return the install arguments for package ``name``, or the system's setup arguments if ``name`` is null."""
    setup_args = lookup_setting(system, ecosystems.systems, lambda cfg: cfg.setup_args)
    return when(name.isNull(), setup_args).otherwise(
        _tokens_with_package(name, system, ecosystems, lambda cfg: cfg.install_args)
    )


def pinned_name(
    system: Column,
    name: Column,
    version: Column,
    ecosystems: Ecosystems = DEFAULT_ECOSYSTEMS,
) -> Column:
    """Return the package name pinned to ``version``, or the bare name if there is no version."""
    separator = lookup_setting(
        system, ecosystems.systems, lambda cfg: cfg.version_separator
    )
    return coalesce(concat(name, separator, version), name)


def install_commands(
    packages: Column, ecosystems: Ecosystems = DEFAULT_ECOSYSTEMS, separator: str = ","
) -> Column:
    """Render the ``install_steps`` as a single line."""
    return array_join(
        _render_steps(packages, ecosystems, lambda tokens: array_join(tokens, " ")),
        separator,
    )


def pip_names(packages: Column) -> Column:
    return F.filter(packages, lambda package: package["pkg_system"] == "pip")[
        "install_name"
    ]


def render_requirements_file(packages: Column) -> Column:
    """Render the pip packages, one per line."""
    return _join_lines(pip_names(packages))


def dockerfile_data(
    project_path: Column,
    lang: Column,
    cmd: Column,
    steps: Column,
    ecosystems: Ecosystems,
) -> Column:
    """Build a struct of the Dockerfile's contents. ``cmd`` defaults to running the copied project."""
    src = strip_trailing_slashes(project_path)
    dst = concat(lit("/"), last_segment(src))
    custom_cmd = array_compact(cmd)
    run_command = lookup_setting(
        lang, ecosystems.languages, lambda cfg: cfg.run_command
    )
    cmd_tokens = when(size(custom_cmd) > 0, custom_cmd).otherwise(
        array(run_command, dst)
    )
    return struct(
        lookup_setting(lang, ecosystems.languages, lambda cfg: cfg.image_name).alias(
            "imagename"
        ),
        lookup_setting(lang, ecosystems.languages, lambda cfg: cfg.image_version).alias(
            "imageversion"
        ),
        _step(get(cmd_tokens, 0), drop_first(cmd_tokens, lit(1))).alias("cmd"),
        steps.alias("run"),
        array(struct(src.alias("src"), dst.alias("dst"))).alias("copy"),
    )


def dockerfile(
    project_path: Column,
    lang: Column,
    cmd: Column,
    packages: Column,
    ecosystems: Ecosystems,
) -> Column:
    """Render ``dockerfile_data`` as text. Commands use exec (JSON) form, so no shell interprets package names."""

    def render_instruction(keyword: str, tokens: Column) -> Column:
        return concat_ws(" ", lit(keyword), to_json(tokens))

    data = dockerfile_data(project_path, lang, cmd, lit(None), ecosystems)
    from_line = array(
        concat(lit("FROM "), data["imagename"], lit(":"), data["imageversion"])
    )
    copy_lines = transform(
        data["copy"], lambda copy: concat_ws(" ", lit("COPY"), copy["src"], copy["dst"])
    )
    run_lines = _render_steps(
        packages, ecosystems, lambda tokens: render_instruction("RUN", tokens)
    )
    return _join_lines(
        concat(
            from_line,
            copy_lines,
            run_lines,
            array(render_instruction("CMD", _step_tokens(data["cmd"]))),
        )
    )
