"""Exceptions that abort a job before it modifies a table."""


class EarnlensError(Exception):
    """Base class for the errors raised by this library."""


class NoPricesError(EarnlensError):
    """The run's date window contains no prices, so no valuations can be computed."""


class ConstraintError(EarnlensError):
    """Rows violate a constraint of the valuation table."""


class ConcurrentWriteError(EarnlensError):
    """Another writer committed first; rerunning the job is safe."""


class TableNameConflictError(EarnlensError):
    """The catalog already has a different table with the requested name."""


class InvalidFolderError(EarnlensError):
    """The folder does not contain the type of table, report or export that the job expects."""


class ConvergenceError(EarnlensError):
    """A model did not converge within the maximum number of iterations."""
