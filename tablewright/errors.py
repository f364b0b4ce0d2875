"""Custom exceptions raised by jobs."""

from pyspark.sql import DataFrame


class TablewrightError(Exception):
    """Base class for all tablewright exceptions."""


class TableExistsError(TablewrightError):
    """The table already exists and overwrite was not requested."""


class TableMissingError(TablewrightError):
    """A required table does not exist."""


class SchemaMismatchError(TablewrightError):
    """The input schema does not match the target table's schema."""


class BadRowsError(TablewrightError):
    """Rows failed an enforced data quality check."""


class ProtectedDatasetError(TablewrightError):
    """A job attempted to destroy its own input, or to modify external files that the dataset does not own."""


class PublicationError(TablewrightError):
    """A dataset version was blocked from publication, or was never published."""


class LookupTooLargeError(TablewrightError):
    """A lookup table is too large to broadcast."""


def require_no_rows(bad_rows: DataFrame, message: str) -> None:
    """Raise `BadRowsError` with an example row if ``bad_rows`` is not empty. Call this before writing any output."""
    example = bad_rows.first()
    if example is not None:
        raise BadRowsError(f"{message}, for example {example.asDict()}")
