"""Strict JSON checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json(text: Column) -> Column:
    """Whether a text is one JSON value and nothing more.

    Spark's parser stops after the first value.  Inside an array and inside an
    object the text must end where the value does, whatever follows it.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    alone = F.try_variant_get(in_array, "$[1]", "variant").isNull()
    return F.coalesce(in_array.isNotNull() & in_object.isNotNull() & alone & F.try_parse_json(text).isNotNull(), F.lit(False))
