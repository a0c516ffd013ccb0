"""CSV sources and sinks for raw tables and marts.

Writers quote with doubled quotes, write NULL as an empty field and an empty
string as "", and render times as `yyyy-MM-dd HH:mm:ss`, so a read with the
declared schema gives back the same rows, Unicode included.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.schemas import MARTS, RAW_TABLES, conform
from shoplens.sources import storage

BOM = "\ufeff"  # byte-order mark U+FEFF
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
#: Rows of a part file at most, since one task reads each file as a whole.
ROWS_PER_FILE = 500_000

# Spark's writer trims leading and trailing spaces by default; values such
# as ' impression' or 'Web ' must survive the round trip unchanged.
_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": TIME_FORMAT,
    "timestampFormat": TIME_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

# multiLine: quoted fields may hold line breaks. Each file is then read by one
# task, so parallelism comes from the number of part files our writers make.
_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    # An unquoted empty field becomes this marker and so NULL; a quoted ""
    # stays an empty string.
    "nullValue": "\u0000",
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "timestampNTZFormat": TIME_FORMAT,
    "timestampFormat": TIME_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, folder: str, single_file: bool = False, order: list | None = None,
              header_prefix: str = "") -> None:
    """Replace `folder` with the rows of df as CSV with a header.

    A task starts a new part file after every ROWS_PER_FILE rows.
    single_file=True writes one part file: a `repartition(1)` adds a shuffle
    boundary, so only the (small) final rows meet in one task while the
    plan above keeps its full parallelism. `order` sorts the rows of that
    file; `header_prefix` is written before the first column name.
    """
    out = df.repartition(1) if single_file else df
    if single_file and order:
        out = out.sortWithinPartitions(*order)
    if header_prefix:
        out = out.withColumnRenamed(df.columns[0], header_prefix + df.columns[0])
    rows_per_file = 0 if single_file else ROWS_PER_FILE
    out.write.mode("overwrite").options(**_WRITE_OPTIONS, maxRecordsPerFile=rows_per_file).csv(folder)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Read CSV written with a header against a declared schema.

    Columns are matched by header name, not position; a missing or extra
    column fails, and so does a value that doesn't fit its declared type or a
    part file with another column order. A leading byte-order mark is skipped.
    multi_line=False lets Spark split large files; use it for files without
    line breaks inside values.
    """
    options = _READ_OPTIONS | {"multiLine": str(multi_line).lower()}
    header = spark.read.options(**options).csv(path).columns
    # With this schema enforced by name, Spark compares it with every file's header.
    as_text = T.StructType([T.StructField(c, T.StringType()) for c in header])
    text = spark.read.options(**options, enforceSchema="false").schema(as_text).csv(path)
    names = [c.lstrip(BOM) for c in text.columns]
    text = text.toDF(*names)
    wanted = [f.name for f in schema.fields]
    if sorted(names) != sorted(wanted):
        raise ValueError(f"CSV header {names} does not match the declared columns {wanted}")
    typed = text.select(
        *[(F.col(f.name).cast(f.dataType) if f.dataType != T.StringType() else F.col(f.name)).alias(f.name)
          for f in schema.fields]
    )
    return conform(typed, schema)


def scan_raw_csv(spark: SparkSession, raw_dir: str, table: str, infer: bool = False) -> DataFrame:
    """A raw table (users, items or events) from its CSV folder.

    infer=True lets Spark infer column types first (one extra pass over the
    files) and then casts them to the declared ones; the default reads text
    and casts once, which is cheaper and fails on the first bad value.
    """
    path = f"{raw_dir.rstrip('/')}/{table}"
    if not infer:
        return read_csv(spark, path, RAW_TABLES[table])
    inferred = spark.read.options(**_READ_OPTIONS).option("inferSchema", "true").csv(path)
    return conform(inferred.toDF(*[c.lstrip(BOM) for c in inferred.columns]), RAW_TABLES[table])


def load_mart_csv(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored mart read back from its CSV folder or file."""
    return read_csv(spark, folder, MARTS[name])


def write_csv_with_bom(spark: SparkSession, df: DataFrame, folder: str, name: str,
                       order: list | None = None) -> None:
    """Write exactly one file `<folder>/<name>.csv`, starting with a BOM.

    The BOM is written as the first character of the header, then the single
    part file is moved into place from a staging folder made for this call.
    """
    staged = f"{folder.rstrip('/')}/_staging-{name}-{uuid.uuid4().hex[:8]}"
    write_csv(df, staged, single_file=True, order=order, header_prefix=BOM)
    parts = [p for p in storage.list_files(spark, staged) if p.rsplit("/", 1)[-1].startswith("part-")]
    if len(parts) != 1:
        raise OSError(f"expected one CSV part in {staged}, found {len(parts)}")
    storage.move_file(spark, parts[0], f"{folder.rstrip('/')}/{name}.csv")
    storage.remove_own_folder(spark, staged)
