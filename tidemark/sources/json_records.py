"""Flatten stored JSON responses into typed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import is_one_json_value

_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}


def _with_corrupt(schema: T.StructType) -> T.StructType:
    if "_corrupt" in schema.fieldNames():
        return schema
    return T.StructType(schema.fields + [T.StructField("_corrupt", T.StringType())])


def parse_json_column(df: DataFrame, column: str, schema: T.StructType,
                      out: str = "_doc") -> DataFrame:
    """``df`` with ``out`` holding ``column`` decoded by ``schema``, and a
    boolean ``_valid``: the text is one JSON document of that shape (cut off or
    mistyped ones, text behind the document, or a missing list of the schema are
    not valid)."""
    doc = F.from_json(F.col(column), _with_corrupt(schema), _OPTIONS)
    parsed = df.withColumn(out, doc)
    valid = (F.col(out).isNotNull() & F.col(f"{out}._corrupt").isNull()
             & is_one_json_value(F.col(column)))
    for field in schema.fields:
        if isinstance(field.dataType, T.ArrayType):
            valid &= F.col(f"{out}.{field.name}").isNotNull()
    return parsed.withColumn("_valid", valid)


def flatten_json_records(df: DataFrame, column: str, schema: T.StructType, array_field: str,
                         keep: Sequence[str] = (), nested: str | None = None) -> DataFrame:
    """One row per element of ``array_field`` of each valid document, with
    the ``keep`` columns of its row, the element's fields, and the fields of
    its ``nested`` struct spread out as columns."""
    parsed = parse_json_column(df, column, schema).where(F.col("_valid"))
    items = parsed.select(*keep, F.explode(F.col(f"_doc.{array_field}")).alias("_e"))
    element = schema[array_field].dataType.elementType
    top = [F.col(f"_e.{f.name}").alias(f.name) for f in element.fields if f.name != nested]
    inner = [F.col(f"_e.{nested}.{f.name}").alias(f.name)
             for f in element[nested].dataType.fields] if nested else []
    return items.select(*keep, *top, *inner)


def invalid_json_records(df: DataFrame, column: str, schema: T.StructType) -> DataFrame:
    """The rows whose ``column`` is not JSON of ``schema``'s shape."""
    return parse_json_column(df, column, schema).where(~F.col("_valid")).drop("_doc", "_valid")
