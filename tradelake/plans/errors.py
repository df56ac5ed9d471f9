"""Custom exceptions raised by jobs."""


class LoadCheckFailed(RuntimeError):
    """Raised when a job's input or output fails one of its validation checks."""
