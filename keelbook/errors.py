"""Keelbook's custom exceptions."""


class KeelbookError(Exception):
    """Base class for all Keelbook exceptions."""


class DeclarationError(KeelbookError):
    """A table spec or option is inconsistent, or is missing something a job requires."""


class UnknownTableError(DeclarationError, KeyError):
    """The table name is not in the catalog, or is ambiguous."""


class SchemaMismatchError(KeelbookError):
    """A declared column is missing from a stored table or has a different data type."""


class IntegrityError(KeelbookError):
    """A job's output failed validation and was not published."""


class OutputError(KeelbookError):
    """No safe output location is available."""
