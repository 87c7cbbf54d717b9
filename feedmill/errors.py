"""Exceptions raised by feedmill jobs."""


class FeedError(Exception):
    """Base class for all errors raised explicitly by the library."""


class DefinitionError(FeedError):
    """A table definition is inconsistent."""


class UnknownTableError(FeedError):
    """The requested table is not in the data dictionary."""


class EmptyPointerError(FeedError):
    """The pointer does not reference a delivery."""


class MissingDeliveryError(FeedError):
    """The requested delivery was not found in the raw zone."""


class MissingColumnsError(FeedError):
    """A delivery is missing source columns required by a table."""


class OverlappingZonesError(FeedError):
    """Writing to the product zone would overwrite raw data."""


class ReconciliationError(FeedError):
    """The output row counts do not reconcile with the input row count."""


class TooManyRowsError(FeedError):
    """A control table exceeds the row limit for collecting to the driver."""


class MissingSnapshotError(FeedError):
    """A table has never been published, or its last overwrite did not complete."""


class MismatchedStateError(FeedError):
    """A stored result's progress state or partitioning does not match the current run."""
