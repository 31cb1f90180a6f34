"""Bringing nested columns of one type to another."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_type(value: Column, found: T.DataType, wanted: T.DataType) -> Column:
    """``value`` of type ``found`` as ``wanted``, level by level.

    Fields of structs are taken by name, whatever their case; missing ones are NULL, further
    ones are dropped, and array order is kept. A text becomes the whole number that it spells.
    A value that is nothing of the wanted kind is NULL.
    """
    nothing = F.lit(None).cast(wanted)
    if isinstance(wanted, T.StructType):
        if not isinstance(found, T.StructType):
            return nothing
        there = {f.name.lower(): f for f in found.fields}
        fields = []
        for f in wanted.fields:
            source = there.get(f.name.lower())
            fields.append((as_type(value[source.name], source.dataType, f.dataType) if source else F.lit(None).cast(f.dataType)).alias(f.name))
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(wanted, T.ArrayType):
        if not isinstance(found, T.ArrayType):
            return nothing
        return F.transform(value, lambda x: as_type(x, found.elementType, wanted.elementType))
    if isinstance(found, T.VariantType):
        # a text, or a number written without a fraction
        whole = F.schema_of_variant(value).isin("STRING", "BIGINT")
        return as_type(F.when(whole, F.try_variant_get(value, "$", "string")), T.StringType(), wanted)
    if isinstance(found, (T.StructType, T.ArrayType)):
        return F.to_json(value) if isinstance(wanted, T.StringType) else nothing
    if isinstance(wanted, T.IntegralType):
        if isinstance(found, T.StringType):
            return F.when(F.trim(value).rlike(r"^[+-]?[0-9]+$"), F.trim(value).try_cast(wanted))
        if isinstance(found, T.FractionalType):
            return F.when(value == F.floor(value), value.try_cast(wanted))
    return value if found == wanted else value.try_cast(wanted)


def with_mixed_numbers(found: T.DataType, wanted: T.DataType) -> T.DataType:
    """``found`` with variants where whole numbers are wanted and texts were found.

    Some of these values may be numbers. Spark's JSON reader opens the file again for every number
    that it returns as text; as a variant, the value comes from the open file."""
    if isinstance(found, T.StructType) and isinstance(wanted, T.StructType):
        types = {f.name.lower(): f.dataType for f in wanted.fields}
        return T.StructType([T.StructField(f.name, with_mixed_numbers(f.dataType, types.get(f.name.lower(), f.dataType))) for f in found.fields])
    if isinstance(found, T.ArrayType) and isinstance(wanted, T.ArrayType):
        return T.ArrayType(with_mixed_numbers(found.elementType, wanted.elementType))
    return T.VariantType() if isinstance(found, T.StringType) and isinstance(wanted, T.IntegralType) else found
