"""Exceptions that abort a job before it publishes any output."""


class CasemartError(Exception):
    """Base class for all errors raised by this library."""


class SchemaError(CasemartError):
    """A table is missing or does not match its declared schema."""


class ConstraintError(CasemartError):
    """Rows violate a unique-key, not-null or foreign-key constraint."""


class ConcurrentLoadError(CasemartError):
    """Another job published to the same path while this job was running."""
