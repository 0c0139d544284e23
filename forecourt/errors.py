"""Exceptions that callers may want to handle separately."""


class InvalidInputError(ValueError):
    """Raised when an input file is missing or lacks a required column."""


class MissingTable(LookupError):
    """Raised when the target table of a load does not exist."""
