"""CSV sink and source that keep JSON cells, quotes, newlines, spaces and nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsight.schema import POSTINGS_SCHEMA
from jobsight.sources.tables import conform

# Cell texts that mean "missing" in the exported CSVs, read back as null.
NULL_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "#N/A", "<NA>")

BOM = "\ufeff"

# Quoted empty cells are read as this mark and turned back into "" after the scan,
# so that empty text and null (an unquoted empty cell) stay distinct.
EMPTY_MARK = "\u0001"

# A file with line breaks in its cells is read by one task, so files are kept to this many rows.
FILE_ROWS = 100_000

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
}

_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "emptyValue": EMPTY_MARK,
}


def write_csv(df: DataFrame, path: str, bom: bool = False, mode: str = "errorifexists", compression: str = "none") -> None:
    """Write a header CSV folder. Empty text and null stay distinct (``""`` against nothing).

    No file has more than ``FILE_ROWS`` rows. ``compression`` may be 'gzip', which ``read_csv`` and most
    other readers undo by themselves.

    With ``bom`` the first header name carries a byte-order mark, the way
    ``utf-8-sig`` writers mark the file.
    """
    out = df.withColumnRenamed(df.columns[0], BOM + df.columns[0]) if bom else df
    out.write.mode(mode).options(**_WRITE_OPTIONS, maxRecordsPerFile=FILE_ROWS, compression=compression).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType = POSTINGS_SCHEMA,
    null_tokens=NULL_TOKENS,
) -> DataFrame:
    """Read a header CSV by header names, then apply the declared types.

    All cells are read as text, the null tokens become null, a leading byte-order mark
    is dropped from the first header name, declared columns are cast (``try_cast``, so
    unparsable text is null) and unknown columns pass through as text.
    """
    raw = spark.read.options(**_READ_OPTIONS).csv(path)
    first = raw.columns[0]
    if first.startswith(BOM):
        raw = raw.withColumnRenamed(first, first[len(BOM):])
    tokens = list(null_tokens)
    declared = {f.name: f.dataType for f in schema.fields}
    cols = []
    for name in raw.columns:
        c = F.col(f"`{name}`")
        c = F.when(c == EMPTY_MARK, F.lit("")).when(~c.isin(tokens) if tokens else F.lit(True), c)
        dt = declared.get(name)
        if dt is not None and not isinstance(dt, T.StringType):
            c = c.try_cast(dt)
        cols.append(c.alias(name))
    return conform(raw.select(cols), schema)
