"""Column expressions shared by the operators.

All of these are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none calls back into Python.
"""

from recordsync.functions.messages import join_error_messages
from recordsync.functions.text import is_blank, strip_ws

__all__ = [
    "is_blank",
    "join_error_messages",
    "strip_ws",
]
