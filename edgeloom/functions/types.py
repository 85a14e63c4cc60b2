"""Data type checks for feature columns, join keys and sort keys."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    CalendarIntervalType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

# Types accepted as features by default. Spark reads unsigned integers of up to 32 bits as the
# next wider signed type. Decimals, which also hold unsigned 64-bit integers, are opt-in.
FEATURE_TYPES = (
    BooleanType,
    ByteType,
    ShortType,
    IntegerType,
    LongType,
    FloatType,
    DoubleType,
)

_TYPE_WIDENING_CHAINS = (
    (ByteType, ShortType, IntegerType, LongType),
    (ByteType, ShortType, FloatType, DoubleType),
    (IntegerType, DoubleType),
)


def is_feature_type(data_type: DataType, allow_decimals: bool = False) -> bool:
    """Return whether this type can be used as a scalar feature."""
    return isinstance(data_type, FEATURE_TYPES) or (
        allow_decimals and isinstance(data_type, DecimalType)
    )


def is_orderable(data_type: DataType) -> bool:
    """Return whether Spark can sort by this type."""
    if isinstance(data_type, ArrayType):
        return is_orderable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(is_orderable(field.dataType) for field in data_type)
    return not isinstance(data_type, (MapType, VariantType, CalendarIntervalType))


def is_fixed_width(data_type: DataType) -> bool:
    """Return whether this type has a fixed width of at most eight bytes."""
    return isinstance(
        data_type, (*FEATURE_TYPES, DateType, TimestampType, TimestampNTZType)
    )


def are_key_types_compatible(left: DataType, right: DataType) -> bool:
    """Return whether two key types compare exactly; a cast would make ``'007'`` equal ``7``."""
    return left == right or (
        isinstance(left, IntegralType) and isinstance(right, IntegralType)
    )


def can_widen_to(source: DataType, target: DataType) -> bool:
    """Return whether type ``source`` can be losslessly widened to type ``target``."""
    if isinstance(source, NullType) or source.simpleString() == target.simpleString():
        return True
    return any(
        type(source) in chain and type(target) in chain[chain.index(type(source)) :]
        for chain in _TYPE_WIDENING_CHAINS
    )
