"""Errors raised by the library."""


class ModelError(ValueError):
    """Raised when a saved model is missing, incomplete or malformed."""
