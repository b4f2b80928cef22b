"""Column expressions: lenient parsing, text extraction, time parts and keys.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from zoneflow.functions.keys import content_key
from zoneflow.functions.parsing import (
    leading_token, lenient_bigint, lenient_date, lenient_float, trim_space,
)
from zoneflow.functions.timeparts import epoch_ms_to_timestamp, time_parts

__all__ = ["content_key", "epoch_ms_to_timestamp", "leading_token", "lenient_bigint",
           "lenient_date", "lenient_float", "time_parts", "trim_space"]
