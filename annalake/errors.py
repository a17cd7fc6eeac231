"""Exception types that callers can handle separately."""


class DataError(ValueError):
    """Raised when data fails a job's validation rules. Not retryable."""


class ConcurrentRunError(RuntimeError):
    """Raised when another run holds the lake's lock or committed its changes first."""


class NotFoundError(LookupError):
    """Raised when a table, query or landing zone does not exist."""
