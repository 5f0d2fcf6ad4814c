"""Case-insensitive job options."""

from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import Any

from keelstream.functions.times import parse_utc


class OptionError(ValueError):
    """Raised when a job cannot start because an option is missing or invalid."""


class Options(Mapping[str, str]):
    """A read-only mapping of case-insensitive option names to string values.

    If two names differ only in case, the later one takes precedence. Its casing is preserved
    because some options are passed on to case-sensitive connectors.
    """

    def __init__(self, settings: Mapping[str, Any]):
        self._entries = {
            name.lower(): (name, str(value))
            for name, value in settings.items()
            if value is not None
        }

    def __getitem__(self, name: str) -> str:
        return self._entries[name.lower()][1]

    def __iter__(self) -> Iterator[str]:
        return (name for name, _ in self._entries.values())

    def __len__(self) -> int:
        return len(self._entries)

    def __or__(self, overrides: Mapping[str, Any]) -> "Options":
        return Options({**self.without(*overrides), **overrides})

    def without(self, *names: str) -> "Options":
        """Return a copy that excludes the named options."""
        excluded = {name.lower() for name in names}
        return Options(
            {name: self[name] for name in self if name.lower() not in excluded}
        )

    def require(self, *names: str) -> "Options":
        """Return ``self``, or raise a single error listing every missing or blank option."""
        missing = [name for name in names if not self.get(name, "").strip()]
        if missing:
            raise OptionError(f"missing required options: {', '.join(missing)}")
        return self

    def under(self, prefix: str) -> "Options":
        """Return the options whose names start with ``prefix``, with the prefix removed."""
        names = [name for name in self if name.lower().startswith(prefix.lower())]
        return Options({name[len(prefix) :]: self[name] for name in names})

    def choice(self, name: str, allowed: list[str], default: str) -> str:
        """Return the option's lowercased value, which must be one of ``allowed``."""
        value = self.get(name, default).lower()
        if value not in allowed:
            raise OptionError(
                f"{name} must be one of {', '.join(allowed)}, not {value!r}"
            )
        return value

    def flag(self, name: str, default: bool = False) -> bool:
        """Parse a boolean option."""
        return self.choice(name, ["true", "false"], str(default)) == "true"

    def instant(self, name: str) -> datetime:
        """Parse a required ISO 8601 timestamp, assuming UTC if it has no time zone."""
        text = self.require(name)[name]
        try:
            return parse_utc(text)
        except ValueError as error:
            raise OptionError(
                f"{name} must be an ISO 8601 time, not {text!r}"
            ) from error

    def positive(self, name: str) -> int | None:
        """Parse a positive integer option, or return None if it is not set."""
        if name not in self:
            return None
        if not self[name].isdecimal() or int(self[name]) < 1:
            raise OptionError(
                f"{name} must be a positive whole number, not {self[name]!r}"
            )
        return int(self[name])
