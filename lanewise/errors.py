"""Exceptions with actionable messages for pipeline operators."""

from collections.abc import Iterable


class MissingInputError(FileNotFoundError):
    """An input does not exist or was only partially written."""


class MissingColumnsError(ValueError):
    """An input is missing columns declared in its schema."""


class MalformedInputError(ValueError):
    """An input is malformed and cannot be split into records."""


class ControlTotalsError(RuntimeError):
    """Order control totals do not reconcile between two stages of a refresh."""


class UnknownNameError(ValueError):
    """The requested measure, field or stage does not exist."""

    def __init__(self, kind: str, name: str, valid_names: Iterable[str]) -> None:
        super().__init__(
            f"Unknown {kind} {name!r}; choose from {', '.join(valid_names)}"
        )


OPERATOR_ERRORS = (
    MissingInputError,
    MissingColumnsError,
    MalformedInputError,
    ControlTotalsError,
    UnknownNameError,
)
