"""Exception types that callers can handle separately."""


class LauterError(Exception):
    """Base class for this library's exceptions."""


class SpecError(LauterError, ValueError):
    """A table specification is inconsistent or does not match the data."""


class NoRecordsError(LauterError):
    """Landing contains no records, so the existing Bronze table was left unchanged."""


class UnreadableFilesError(LauterError):
    """Landing contains files that are not JSON arrays of objects, which the caller disallows."""


class FailedFeedsError(LauterError):
    """The latest crawl failed for some feeds, and the caller disallows stale snapshots."""


class NoFeedsIngestedError(FailedFeedsError, NoRecordsError):
    """No feed was fully ingested, so the run has no new data to process."""


class ConvergenceError(LauterError):
    """An iterative job reached its iteration limit without converging."""


class IncompleteTableError(LauterError):
    """A write to the table is in progress or was interrupted."""


class LayerMismatchError(LauterError):
    """Gold counts do not reconcile with the Silver row count."""


class TruncatedSnapshotError(LauterError):
    """A new snapshot is missing most of the listings for at least one country."""
