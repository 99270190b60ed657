"""Delimited text files with a declared schema, where one unreadable field never costs a row.

Files are comma-separated with a header; texts with commas, quotes or line breaks stand in double quotes,
with quotes doubled.  An empty field is null and ``""`` an empty text.  Every field is first read as text and
then converted to its declared type, so a value that doesn't fit becomes null in its own column only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The reader takes fields that equal ``nullValue`` for null; as no text does, only empty fields without quotes are.
OPTIONS = {"header": True, "quote": '"', "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "nullValue": "\u0001null\u0001"}
#: Forms that dates and times must have; casts alone would also take shortened ones.
FORMS = {T.DateType: r"^\d{4}-\d\d-\d\d$", T.TimestampNTZType: r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?$"}


def converted(text: Column, kind: T.DataType) -> Column:
    """The text as a value of the type, or null where it has none: a date that doesn't exist, too many digits."""
    value = text.try_cast(kind)
    if type(kind) in FORMS:
        return F.when(text.rlike(FORMS[type(kind)]), value)
    if isinstance(kind, T.DecimalType):
        return F.when(text.try_cast(T.DecimalType(38, 18)) == value, value)
    return value


def read_text_feed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The files' records with the schema's columns and ``unreadable``, the names of fields that had a text but no value.

    A record with too few fields has nulls for the rest and ``record`` among its unreadable names; so has one with too many,
    whose further fields are lost.  The header must name the schema's columns in order.
    """
    broken = "_broken_record"
    texts = T.StructType([*(T.StructField(f.name, T.StringType()) for f in schema), T.StructField(broken, T.StringType())])
    rows = spark.read.schema(texts).options(**OPTIONS, enforceSchema=False, columnNameOfCorruptRecord=broken).csv(path)
    values = {f.name: F.col(f.name) if isinstance(f.dataType, T.StringType) else converted(F.col(f.name), f.dataType) for f in schema}
    failed = [F.when(F.col(name).isNotNull() & value.isNull(), F.lit(name)) for name, value in values.items()]
    unreadable = F.array_compact(F.array(*failed, F.when(F.col(broken).isNotNull(), F.lit("record"))))
    return rows.select(*(value.alias(name) for name, value in values.items()), unreadable.alias("unreadable"))
