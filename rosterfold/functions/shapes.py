"""Recursive operations on the leaf fields of nested schemas and columns."""

from __future__ import annotations

import operator
from collections.abc import Callable, Collection
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType


def replace_leaf_types(schema: DataType, leaf_type: DataType) -> DataType:
    """Replace every leaf type with ``leaf_type``, preserving struct and array nesting."""
    if isinstance(schema, ArrayType):
        return ArrayType(replace_leaf_types(schema.elementType, leaf_type))
    if isinstance(schema, StructType):
        return StructType(
            [
                StructField(f.name, replace_leaf_types(f.dataType, leaf_type))
                for f in schema
            ]
        )
    return leaf_type


def filter_leaf_types(
    schema: DataType, allowed_types: Collection[DataType]
) -> DataType | None:
    """Prune leaves whose type is not in ``allowed_types``, along with arrays of such leaves."""
    if isinstance(schema, ArrayType):
        element_type = filter_leaf_types(schema.elementType, allowed_types)
        return None if element_type is None else ArrayType(element_type)
    if isinstance(schema, StructType):
        fields = (
            (field.name, filter_leaf_types(field.dataType, allowed_types))
            for field in schema
        )
        return StructType(
            [
                StructField(name, data_type)
                for name, data_type in fields
                if data_type is not None
            ]
        )
    return schema if schema in allowed_types else None


def any_leaf(
    value: Column, schema: DataType, predicate: Callable[[Column], Column]
) -> Column:
    """Return true if any leaf satisfies ``predicate``, otherwise false or null."""
    if isinstance(schema, ArrayType):
        return F.exists(
            value, lambda item: any_leaf(item, schema.elementType, predicate)
        )
    if isinstance(schema, StructType):
        conditions = (
            any_leaf(value[field.name], field.dataType, predicate) for field in schema
        )
        return reduce(operator.or_, conditions, F.lit(False))
    return predicate(value)


def map_leaves(
    value: Column, schema: DataType, convert: Callable[[Column], Column]
) -> Column:
    """Apply ``convert`` to every leaf. A null struct becomes a struct of converted nulls."""
    if isinstance(schema, ArrayType):
        return F.transform(
            value, lambda item: map_leaves(item, schema.elementType, convert)
        )
    if isinstance(schema, StructType):
        return F.struct(
            *(
                map_leaves(value[f.name], f.dataType, convert).alias(f.name)
                for f in schema
            )
        )
    return convert(value)
