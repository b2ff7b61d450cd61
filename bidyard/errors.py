"""Exceptions for user-actionable job failures."""


class BidyardError(Exception):
    """Base class for all errors explicitly raised by this library."""


class MissingInputError(BidyardError):
    """A required table, file or saved model does not exist."""


class MissingColumnsError(BidyardError):
    """An input is missing required columns."""


class ConstraintError(BidyardError):
    """Rows violate a key or not-null constraint of the target table."""


class OutputInUseError(BidyardError):
    """An output folder contains results from a run with different inputs."""


class LineOrderError(BidyardError):
    """A stream that requires an ordered feed received a new line out of order."""


class ModelError(BidyardError):
    """A model cannot be fitted to, or applied to, the given rows."""


class StageError(BidyardError):
    """A pipeline stage failed; the original exception is chained as the cause."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"Stage '{stage}' failed: {cause}")
        self.stage = stage
