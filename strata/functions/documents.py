"""Strict reading of raw JSON documents, built from Spark's variant functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def json_document(col: Column | str) -> Column:
    """The variant value of a text that is one JSON object, surrounding whitespace allowed; else NULL.

    Spark's JSON functions read the first value and ignore what follows, so
    ``{...} xyz`` alone would pass. The text is therefore parsed as the first
    entry of an array whose second and last entry is the text's own checksum:
    only if nothing but whitespace surrounds the object does the checksum
    come right after it. Single quotes are not JSON.
    """
    c = F.col(col) if isinstance(col, str) else col
    mark = F.xxhash64(c).cast("string")
    array = F.try_parse_json(F.concat(F.lit("["), c, F.lit(',"#'), mark, F.lit('"]')))
    # As a lambda's argument the parsed array is computed once for both uses.
    whole = lambda x: F.when(F.try_variant_get(x, "$[1]", "string") == F.concat(F.lit("#"), mark), F.try_variant_get(x, "$[0]", "variant"))
    return F.when(c.rlike(r"^\s*\{"), F.transform(F.array(array), whole)[0])


def is_json_object(col: Column | str) -> Column:
    """True when the whole text is one JSON object; NULL and invalid text give false."""
    return json_document(col).isNotNull()


def typed(value: Column, kind: DataType, path: str = "$") -> Column:
    """What lies at ``path`` of a variant, as ``kind``.

    A string or whole number that is missing, null or of another JSON type is
    NULL. An array keeps every entry, and an entry that is not an object is a
    struct of NULLs.
    """
    if isinstance(kind, StructType):
        return F.struct(*[typed(value, f.dataType, f"{path}.{f.name}").alias(f.name) for f in kind])
    if isinstance(kind, ArrayType):
        return F.transform(F.try_variant_get(value, path, "array<variant>"), lambda x: typed(x, kind.elementType))
    name = kind.simpleString()
    found = F.schema_of_variant(F.try_variant_get(value, path, "variant"))
    return F.when(found == name.upper(), F.try_variant_get(value, path, name))
