"""Exceptions for job failures that users can act on."""


class PriceloomError(Exception):
    """Base class for all priceloom errors."""


class MissingTableError(PriceloomError, FileNotFoundError):
    """An input does not exist."""


class UnreadableTableError(PriceloomError):
    """An input exists but cannot be read in its expected format."""


class MissingColumnsError(PriceloomError, ValueError):
    """An input is missing required columns."""


class ConflictingColumnsError(PriceloomError, ValueError):
    """Two input columns map to the same catalogue column."""


class InvalidPatternError(PriceloomError, ValueError):
    """A name search pattern is not a valid regular expression."""


class MoveDeniedError(PriceloomError, PermissionError):
    """A directory could not be moved because it is locked or the file system denied the move."""


class NoGamesError(PriceloomError):
    """An export or delivery has no valid games and would overwrite outputs with empty tables."""


class BatchConflictError(PriceloomError):
    """A batch number was already used for different rows."""


class ReferentialIntegrityError(PriceloomError):
    """A foreign key in the dashboard model does not match exactly one dimension row."""


class ReconciliationError(PriceloomError):
    """Mart totals do not reconcile with their source rows."""


class MissingSharedDirectoryError(PriceloomError):
    """A cluster session has no shared directory configured for intermediate results."""


class MissingCheckpointError(PriceloomError):
    """A stream has existing output but no checkpoint recording which input was processed."""
