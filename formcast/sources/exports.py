"""Landing of CSV exports as typed tables.

Exports have a header line. An empty field is NULL and a quoted empty field is
empty text. Fields may hold commas, line breaks and doubled quotes, so a file is
read by one task: large exports should come as many files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formcast.sources import io

# Stands for an empty field while reading, as text can't hold it.
_NULL = "\x00"
_MALFORMED = "_malformed"
# How the text of a value of each type may look.
_FORMS = {
    T.LongType: r"^[+-]?\d+$",
    T.DoubleType: r"^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity)$",
    T.BooleanType: r"^(true|false)$",
}


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Lines of a CSV export as text, and ``_malformed``: the line itself where
    it has too few or too many fields."""
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema] +
                        [T.StructField(_MALFORMED, T.StringType())])
    return (spark.read.schema(text).option("header", True).option("multiLine", True)
            .option("lineSep", "\n").option("escape", '"').option("nullValue", _NULL).option("emptyValue", "")
            .option("columnNameOfCorruptRecord", _MALFORMED).csv(path))


def _typed(field: T.StructField) -> Column:
    """The field's value; NULL where its text doesn't fit the type."""
    form = _FORMS.get(type(field.dataType))
    value = F.col(field.name)
    return value if form is None else F.when(value.rlike(form), value.try_cast(field.dataType))


def split_export(lines: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Typed rows of the lines whose values all fit, and the other lines as text."""
    misfit = reduce(lambda a, b: a | b, [F.col(f.name).isNotNull() & _typed(f).isNull() for f in schema],
                    F.col(_MALFORMED).isNotNull())
    return (lines.where(~misfit).select(*[_typed(f).alias(f.name) for f in schema]), lines.where(misfit))


def land_export(spark: SparkSession, path: str, schema: T.StructType, target: str, quarantine: str) -> DataFrame:
    """Replace the table at ``target`` with the export's rows and the one at
    ``quarantine`` with its refused lines; return the landed table."""
    landed, refused = split_export(read_export(spark, path, schema), schema)
    io.table_overwrite(refused, quarantine)
    return io.table_overwrite(landed, target)
