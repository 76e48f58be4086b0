"""Exceptions for expected job failures, with user-facing messages."""


class BoothplanError(Exception):
    """Base class for boothplan exceptions."""


class MissingInputError(BoothplanError):
    """A required sheet or table does not exist."""


class InvalidInputError(BoothplanError):
    """An input exists but fails validation."""


class BuildError(BoothplanError):
    """At least one model failed to build."""
