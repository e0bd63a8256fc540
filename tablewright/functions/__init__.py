"""Column functions with the warehouse's NULL and date rules."""

from tablewright.functions.aggregates import any_value, bool_or, listagg
from tablewright.functions.scalar import (after_first, blank_to_null, bool_to_text, concat,
                                          date_trunc, dateadd, datediff, empty_as_null,
                                          last_day, length, md5_hex, null_safe_equal,
                                          position, replace, right, safe_cast,
                                          string_as_time, type_cast)

__all__ = [
    "after_first", "any_value", "blank_to_null", "bool_or", "bool_to_text", "concat",
    "date_trunc", "dateadd", "datediff", "empty_as_null", "last_day", "length", "listagg",
    "md5_hex", "null_safe_equal", "position", "replace", "right", "safe_cast",
    "string_as_time", "type_cast",
]
