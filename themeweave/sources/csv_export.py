"""Headered, quoted CSV export of the survey that reads back unchanged.

Rules: comma separated, one header line of column names; a field holding a comma,
quote, line break or leading/trailing space is wrapped in double quotes with inner
quotes doubled; null is an unquoted empty field and empty text a quoted empty field.
Backslashes are ordinary text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    # The parser reports an unquoted empty field as null by itself; a null marker that
    # never occurs keeps a quoted empty field as empty text.
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}

#: Rows in a file. A reader takes a file with line breaks inside fields in one task.
FILE_ROWS = 50_000


def _cell(value: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.isNull(), "").when(value.rlike(r'^$|[,"\r\n]|^\s|\s\z'), quoted).otherwise(value)


def write_survey_csv(survey: DataFrame, path: str, file_rows: int = FILE_ROWS) -> None:
    """Write every column as text under the quoted rules into the new folder ``path``.

    Every part file begins with the header line and holds up to ``file_rows`` rows; an empty
    survey gives an empty file.
    """
    line = F.concat_ws(",", *[_cell(survey[c].cast("string")) for c in survey.columns])
    header = F.concat_ws(",", *[_cell(F.lit(c)) for c in survey.columns])
    # The low 33 bits of this id count the rows of a partition, whose files are filled in turn.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) % file_rows == 0
    lines = survey.select(F.when(first, F.concat(header, F.lit("\n"), line)).otherwise(line).alias("line"))
    lines.write.option("maxRecordsPerFile", file_rows).text(path)


def read_survey_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``write_survey_csv`` with the given schema."""
    return spark.read.options(**_READ_OPTIONS).schema(schema).csv(path)
