"""Non-retryable errors caused by invalid data or configuration."""


class DataError(Exception):
    """Base class for this package's errors."""


class MissingTableError(DataError, FileNotFoundError):
    """A required table is missing or was only partially written."""


class SchemaError(DataError, ValueError):
    """A declared column is missing from a table or has the wrong type."""


class RunError(DataError, RuntimeError):
    """A run cannot proceed as requested, for example because an upstream stage is incomplete."""
