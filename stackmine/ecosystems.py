"""Extensible configuration for the package systems and languages that inference supports."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class PackageSystem:
    """A package manager's install command and one-time setup step.

    With ``fold_names``, package names are compared case-insensitively and ``_`` is treated as ``-``. A ``trusted``
    system can install any package name. Other systems require the package to have a release in their registry.
    """

    command: str
    install_args: Sequence[str]
    version_separator: str = "="
    setup_args: Sequence[str] = ()
    fold_names: bool = False
    trusted: bool = False

    def __post_init__(self):
        for name in ("install_args", "setup_args"):
            if isinstance(getattr(self, name), str):
                raise ValueError(f"{name} must be a list of words")
            object.__setattr__(self, name, tuple(getattr(self, name)))


@dataclass(frozen=True)
class Language:
    """A language's base image, run command, and the package ``system`` used to resolve its imports.

    Source files are always parsed as Python.
    """

    system: str
    image_name: str
    image_version: str
    run_command: str


DEFAULT_LANGUAGE = "python"
_SYSTEMS = {
    "apt": PackageSystem(
        "apt-get", ("install", "-y"), "=", setup_args=("update",), trusted=True
    ),
    "pip": PackageSystem("pip", ("install",), "==", fold_names=True),
}
_LANGUAGES = {DEFAULT_LANGUAGE: Language("pip", "python", "2.7.13", "python")}


@dataclass(frozen=True)
class Ecosystems:
    """The pip, apt and python defaults, extended or overridden by the given ``systems`` and ``languages``.

    Names are matched exactly and stored in ascending order.
    """

    systems: Mapping[str, PackageSystem] = field(default_factory=dict)
    languages: Mapping[str, Language] = field(default_factory=dict)

    def __post_init__(self):
        object.__setattr__(
            self, "systems", dict(sorted({**_SYSTEMS, **self.systems}.items()))
        )
        object.__setattr__(
            self, "languages", dict(sorted({**_LANGUAGES, **self.languages}.items()))
        )
        for name, language in self.languages.items():
            if language.system not in self.systems:
                raise ValueError(
                    f"the language {name} uses the unknown system {language.system}"
                )

    @classmethod
    def from_json(cls, text: str) -> "Ecosystems":
        """Parse ``{"systems": {NAME: {...}}, "languages": {NAME: {...}}}`` into ``PackageSystem`` and ``Language`` entries."""
        section_types = {"systems": PackageSystem, "languages": Language}
        try:
            sections = json.loads(text).items()
            return cls(
                **{
                    section: {
                        name: section_types[section](**config)
                        for name, config in entries.items()
                    }
                    for section, entries in sections
                }
            )
        except (AttributeError, KeyError, TypeError) as error:
            raise ValueError(
                f"not a description of systems and languages: {error}"
            ) from error

    def with_image(self, name: str, version: str) -> "Ecosystems":
        """Return a copy that uses the given base image for the default language."""
        updated_language = replace(
            self.languages[DEFAULT_LANGUAGE], image_name=name, image_version=version
        )
        return replace(
            self, languages={**self.languages, DEFAULT_LANGUAGE: updated_language}
        )

    @property
    def folding(self) -> list[str]:
        return [name for name, system in self.systems.items() if system.fold_names]

    @property
    def trusted(self) -> list[str]:
        return [name for name, system in self.systems.items() if system.trusted]

    @property
    def importable(self) -> list[str]:
        """The package systems that at least one language uses to resolve imports."""
        return sorted({language.system for language in self.languages.values()})


DEFAULT_ECOSYSTEMS = Ecosystems()
