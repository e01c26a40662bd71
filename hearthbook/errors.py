"""Exceptions raised by Hearthbook jobs."""


class HearthbookError(Exception):
    """Base class for all Hearthbook exceptions."""


class ConfigError(HearthbookError, ValueError):
    """A setting or parameter is unknown, missing or out of range."""


class InputError(HearthbookError, ValueError):
    """The input is empty, too small, too large or missing a required column."""


class QualityError(HearthbookError):
    """Rows violated an enforced data quality rule."""


class NotFoundError(HearthbookError, LookupError):
    """A required input, table, dataset or model does not exist."""


class ConcurrentWriteError(HearthbookError):
    """Another writer committed first. Nothing was changed, so the job is safe to retry."""


class LostCheckpointError(HearthbookError):
    """A stream restarted without its checkpoint on a table that holds its earlier batches, so batch ids would collide."""
