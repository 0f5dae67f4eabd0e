"""Lookups in an event's key/value parameter list.

A key may repeat within one event; the last entry counts. The lookup works on the row's
own array (no explode, no join, row count kept) using only expressions with generated
code: the keys and the value slots are projected out of the entries as flat arrays
(``params.key``, ``params.value.string_value``), reversed so that the first match is the
last entry, and read by position. Lambda functions are avoided on purpose: Spark evaluates
them interpreted, element by element, which made them the most expensive part of reading
raw events.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer written as text: optional sign, then digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def param_arrays(params: str | Column = "event_params") -> tuple[Column, Column, Column]:
    """(keys, string slots, integer slots) of a parameter list, last entry first.

    When many keys are read from the same rows, project these once as columns and pass the
    column references to the lookups.
    """
    arr = _col(params)
    return (F.reverse(arr["key"]), F.reverse(arr["value"]["string_value"]),
            F.reverse(arr["value"]["int_value"]))


def _at(key: str, keys: Column, values: Column) -> Column:
    # Position 0 means that the key is missing; there is nothing at -1.
    return F.get(values, (F.array_position(keys, F.lit(key)) - 1).cast("int"))


def integer_text(text: Column) -> Column:
    """Text that is an optional sign and digits, as bigint; anything else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def param_present(key: str, params: str | Column = "event_params",
                  arrays: tuple[Column, Column, Column] | None = None) -> Column:
    """Whether the list holds an entry with this key."""
    keys = (arrays or param_arrays(params))[0]
    return F.coalesce(F.array_position(keys, F.lit(key)) > 0, F.lit(False))


def param_text(key: str, params: str | Column = "event_params",
               arrays: tuple[Column, Column, Column] | None = None) -> Column:
    """The string slot of the last entry with this key."""
    keys, strings, _ = arrays or param_arrays(params)
    return _at(key, keys, strings)


def param_int(key: str, params: str | Column = "event_params",
              arrays: tuple[Column, Column, Column] | None = None) -> Column:
    """The integer slot of the last entry with this key, else its string slot if it holds digits."""
    keys, strings, ints = arrays or param_arrays(params)
    return F.coalesce(_at(key, keys, ints), integer_text(_at(key, keys, strings)))


def param_slots(key: str, arrays: tuple[Column, Column, Column]) -> Column:
    """The integer and string slot of the last entry with this key, for ``slots_int``."""
    keys, strings, ints = arrays
    return F.struct(_at(key, keys, ints).alias("int_value"), _at(key, keys, strings).alias("string_value"))


def slots_int(slots: str) -> Column:
    """``param_int`` of the slots in the column ``slots``."""
    return F.coalesce(F.col(slots)["int_value"], integer_text(F.col(slots)["string_value"]))


def event_time(micros: str | Column = "event_timestamp") -> Column:
    """Epoch microseconds (number or digit text) as an exact UTC timestamp."""
    return F.timestamp_micros(_col(micros).cast("bigint"))
