"""Exceptions that callers can handle."""


class DeedhouseError(Exception):
    """Base class for errors raised by this library."""


class SourceNotFoundError(DeedhouseError, FileNotFoundError):
    """The source file or folder does not exist."""


class MissingColumnsError(DeedhouseError, ValueError):
    """A required column is missing or duplicated in the input."""


class InvalidArgumentError(DeedhouseError, ValueError):
    """A job received an invalid parameter value."""


class EmptyWarehouseError(DeedhouseError):
    """The warehouse folder contains no tables."""

    def __init__(self, path: str):
        super().__init__(f"no tables in {path}: build the warehouse first")


class UnfinishedRewriteError(DeedhouseError):
    """A table rewrite is incomplete, so reads could miss rows."""

    def __init__(self, path: str):
        super().__init__(
            f"a rewrite of {path} is unfinished: let its job end, run it again, or recover the table"
        )


class NotConvergedError(DeedhouseError):
    """An iterative fit did not converge to a usable result."""
