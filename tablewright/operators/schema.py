"""Schema evolution between a target table and an incoming batch.

Policies (``on_schema_change``):

* ``ignore`` (default): the target's columns win; extra batch columns are
  left out; a target column the batch lacks is an error.
* ``append_new_columns``: new batch columns are added to the target (older
  rows read NULL); a target column the batch lacks is filled with NULL.
* ``sync_all_columns``: as above, and target columns the batch no longer has
  are dropped.
* ``fail``: any difference in columns or types raises before anything is
  written.

Under every policy but ``fail``, a target column whose type is narrower than
the batch's is widened when that is lossless (int to bigint, a decimal with
more digits, float to double, sized text to text); the batch is cast to the
target's types otherwise.  Only schemas are compared on the driver; the data
work stays one ``select`` per side.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, CharType, DataType, DecimalType, DoubleType,
                               FloatType, IntegerType, LongType, NumericType, ShortType, StringType,
                               StructField, StructType, VarcharType)

POLICIES = ("ignore", "append_new_columns", "sync_all_columns", "fail")

_INTEGRAL_DIGITS = {ByteType: 3, ShortType: 5, IntegerType: 10, LongType: 19}


class SchemaChangeError(RuntimeError):
    """The batch's schema differs from the target's and the policy refuses it."""


@dataclass
class SchemaChange:
    add: list[StructField] = field(default_factory=list)
    drop: list[str] = field(default_factory=list)
    widen: dict[str, DataType] = field(default_factory=dict)

    @property
    def empty(self) -> bool:
        return not (self.add or self.drop or self.widen)


def widened_type(old: DataType, new: DataType) -> DataType | None:
    """The wider of two types when ``old`` converts to it without loss,
    else None.  Equal types give ``old``."""
    if old == new:
        return old
    if isinstance(old, (CharType, VarcharType)) and isinstance(new, (StringType, CharType, VarcharType)):
        return StringType()
    ot, nt = type(old), type(new)
    if ot in _INTEGRAL_DIGITS and nt in _INTEGRAL_DIGITS:
        return new if _INTEGRAL_DIGITS[nt] >= _INTEGRAL_DIGITS[ot] else None
    if ot in _INTEGRAL_DIGITS and isinstance(new, DecimalType):
        return new if new.precision - new.scale >= _INTEGRAL_DIGITS[ot] else None
    if isinstance(old, DecimalType) and isinstance(new, DecimalType):
        if new.scale >= old.scale and new.precision - new.scale >= old.precision - old.scale:
            return new
        return None
    if isinstance(old, FloatType) and isinstance(new, DoubleType):
        return new
    if ot in (ByteType, ShortType, IntegerType) and isinstance(new, DoubleType):
        return new
    return None


def common_type(old: DataType, new: DataType) -> DataType | None:
    """The type that holds the values of both without loss, else None.  Types
    that are not both numbers keep the old one, which the batch is cast to."""
    wider = widened_type(old, new)
    if wider is not None:
        return wider
    if not (isinstance(old, NumericType) and isinstance(new, NumericType)) or widened_type(new, old) is not None:
        return old
    whole, scale = [], []
    for t in (old, new):
        if isinstance(t, DecimalType):
            whole.append(t.precision - t.scale)
            scale.append(t.scale)
        elif type(t) in _INTEGRAL_DIGITS:
            whole.append(_INTEGRAL_DIGITS[type(t)])
            scale.append(0)
        else:
            return None
    precision = max(whole) + max(scale)
    return DecimalType(precision, max(scale)) if precision <= 38 else None


def plan_change(target: StructType, batch: StructType, policy: str = "ignore") -> SchemaChange:
    if policy not in POLICIES:
        raise ValueError(f"unknown on_schema_change policy {policy!r}")
    tgt = {f.name.lower(): f for f in target.fields}
    src = {f.name.lower(): f for f in batch.fields}
    change = SchemaChange()
    for f in batch.fields:
        if f.name.lower() not in tgt:
            change.add.append(StructField(f.name, f.dataType, True))
    for f in target.fields:
        if f.name.lower() not in src:
            change.drop.append(f.name)
    for name, tf in tgt.items():
        if name in src and tf.dataType != src[name].dataType:
            w = common_type(tf.dataType, src[name].dataType)
            if w is None:
                raise SchemaChangeError(f"no type holds both {tf.dataType.simpleString()} and "
                                        f"{src[name].dataType.simpleString()} of column {tf.name} without loss")
            if w != tf.dataType:
                change.widen[tf.name] = w
    if policy == "fail":
        narrower = [n for n, tf in tgt.items()
                    if n in src and tf.dataType != src[n].dataType]
        if change.add or change.drop or narrower:
            raise SchemaChangeError(
                f"schema changed: added {[f.name for f in change.add]}, "
                f"removed {change.drop}, retyped {narrower}")
    if policy == "ignore":
        change.add = []
        if change.drop:
            raise SchemaChangeError(f"batch lacks target columns {change.drop}")
    if policy == "append_new_columns":
        change.drop = []
    return change


def apply_change(target: DataFrame | None, batch: DataFrame, policy: str = "ignore"
                 ) -> tuple[DataFrame | None, DataFrame, SchemaChange]:
    """Bring target and batch to one schema under ``policy``.

    Returns the target as it reads after the change (columns added as NULL,
    dropped, widened), the batch projected and cast to that schema, and the
    change itself.
    """
    if target is None:
        return None, batch, SchemaChange()
    if [(f.name.lower(), f.dataType) for f in target.schema.fields] == \
            [(f.name.lower(), f.dataType) for f in batch.schema.fields]:
        return target, batch, SchemaChange()
    change = plan_change(target.schema, batch.schema, policy)
    cols = []
    for f in target.schema.fields:
        if f.name in change.drop:
            continue
        t = change.widen.get(f.name, f.dataType)
        cols.append(StructField(f.name, t, True))
    cols.extend(change.add)
    next_target = target.select(*[
        (F.col(f"`{c.name}`").cast(c.dataType) if c.name in target.columns
         else F.lit(None).cast(c.dataType)).alias(c.name) for c in cols])
    batch_names = {c.lower(): c for c in batch.columns}
    next_batch = batch.select(*[
        (F.col(f"`{batch_names[c.name.lower()]}`").cast(c.dataType)
         if c.name.lower() in batch_names else F.lit(None).cast(c.dataType)).alias(c.name)
        for c in cols])
    return next_target, next_batch, change
