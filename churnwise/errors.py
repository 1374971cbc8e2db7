"""Typed errors raised by the jobs instead of returning empty or partial results."""


class ChurnError(Exception):
    """Base class for errors raised by churnwise jobs."""


class EmptyInputError(ChurnError):
    """The job's input holds no rows, so nothing can be trained, scored or reported."""


class SingleClassError(ChurnError):
    """Training or evaluation needs both classes, each with enough rows."""


class MissingColumnError(ChurnError, KeyError):
    """A required column is absent from the input."""

    def __init__(self, missing):
        self.missing = list(missing)
        super().__init__("missing required column(s): " + ", ".join(self.missing))

    def __str__(self):
        return self.args[0]
