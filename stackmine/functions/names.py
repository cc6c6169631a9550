"""Build normalized package keys and the tokens that represent packages in baskets.

A package is identified by its system and key. A token is ``apt_NAME``, ``pip_NAME``, ``pip_req_PATH``
for an included requirements file, or ``pip_vcs_URL`` for a package installed from a URL.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    lower,
    replace,
    substr,
    substring,
    substring_index,
    when,
)

from stackmine.ecosystems import DEFAULT_ECOSYSTEMS, Ecosystems
from stackmine.functions import ColumnOrName

PACKAGE_KEY_COLUMNS = ["pkg_system", "pkg_key"]


def pip_key(name: ColumnOrName) -> Column:
    """Normalize a package name for pip, which ignores case and treats ``_`` as ``-``."""
    return replace(lower(name), lit("_"), lit("-"))


def package_key(
    system: Column, name: Column, ecosystems: Ecosystems = DEFAULT_ECOSYSTEMS
) -> Column:
    return when(system.isin(ecosystems.folding), pip_key(name)).otherwise(name)


def mention_key(system: Column, mention: Column) -> Column:
    """Return the package key for a name from an install command, stripping any pip ``[extras]``."""
    return when(system == "pip", pip_key(substring_index(mention, "[", 1))).otherwise(
        mention
    )


def package_label(
    system: ColumnOrName = "pkg_system", key: ColumnOrName = "pkg_key"
) -> Column:
    """Format a package as the ``system:key`` label used in reports."""
    return concat(system, lit(":"), key)


def token_of(mention: Column) -> Column:
    """Build the token for a ``struct<pkg_system, kind, mention>``."""
    tag = when(mention["kind"] != "pkg", mention["kind"])
    return concat_ws("_", mention["pkg_system"], tag, mention["mention"])


def is_package_token(token: Column) -> Column:
    return token.rlike(r"(?s)\A(?:apt_|pip_(?!req_|vcs_)).")


def token_system(token: ColumnOrName) -> Column:
    return substring(token, 1, 3)


def token_name(token: ColumnOrName) -> Column:
    return substr(token, lit(5))


def package_token(system: ColumnOrName, key: ColumnOrName) -> Column:
    return concat(system, lit("_"), key)


def normalized_token(token: Column) -> Column:
    """Replace the name in an apt or pip package token with its key; return null for any other token."""
    system = token_system(token)
    is_package = token.rlike(r"\A(?:apt_|pip_(?!req_|vcs_))")
    return when(
        is_package, package_token(system, mention_key(system, token_name(token)))
    )
