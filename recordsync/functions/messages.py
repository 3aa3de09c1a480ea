"""Error messages of a service outcome."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_ERROR = "Unknown error"


def join_error_messages(errors: Column) -> Column:
    """Join the ``message`` of each error with '; '.

    An error without a message reads 'Unknown error'; null or empty errors give
    the empty string.
    """
    messages = F.transform(errors, lambda e: F.coalesce(e["message"], F.lit(UNKNOWN_ERROR)))
    return F.coalesce(F.array_join(messages, "; "), F.lit(""))
