"""Exceptions that callers may want to handle."""


class NotConvergedError(RuntimeError):
    """Raised when the result of a search is requested before its distances have converged."""


class NegativeCycleError(NotConvergedError):
    """Raised when a negative-weight cycle can reach the target, so shortest distances are undefined."""


class WrongTargetError(ValueError):
    """Raised when the saved search state belongs to a different target."""
