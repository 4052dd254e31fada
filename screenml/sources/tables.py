"""Readers for the four screening tables, with fixed schemas.

The raw screenings export is read by position: the first 45 columns are the
raw text fields whatever they are called, followed by the load columns.
The site register, corrections and scoring requests are read by name with
fixed schemas.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenml.schema import LOAD_COLUMNS, N_RAW_FIELDS, RAW_FIELDS

RAW_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType(), True) for n in RAW_FIELDS]
    + [
        T.StructField("lote", T.LongType(), True),
        T.StructField("recibido", T.TimestampType(), True),
    ]
)
CARE_SITES_SCHEMA = T.StructType(
    [
        T.StructField("sede", T.StringType(), True),
        T.StructField("nombre", T.StringType(), True),
        T.StructField("municipio", T.StringType(), True),
        T.StructField("zona", T.StringType(), True),
        T.StructField("region", T.StringType(), True),
        T.StructField("nivel", T.IntegerType(), True),
        T.StructField("camas", T.IntegerType(), True),
        T.StructField("abierta_desde", T.DateType(), True),
        T.StructField("activa", T.BooleanType(), True),
    ]
)
RECORD_FIXES_SCHEMA = T.StructType(
    [
        T.StructField("fix_id", T.LongType(), True),
        T.StructField("id_registro", T.StringType(), True),
        T.StructField("posicion", T.IntegerType(), True),
        T.StructField("valor", T.StringType(), True),
        T.StructField("corregido", T.TimestampType(), True),
        T.StructField("usuario", T.StringType(), True),
    ]
)
SCORE_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("sede", T.StringType(), True),
        T.StructField("enviado", T.TimestampType(), True),
        T.StructField("payload", T.StringType(), True),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table was written to ``path``; other read errors are raised."""
    try:
        spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def bind_raw(df: DataFrame) -> DataFrame:
    """Name the raw record's fields by position.

    Load columns are kept by name when present; of the others, the first 45
    become the raw text fields (cast to string). Fails when a record has fewer
    than 45 fields, since positional binding would silently shift every field.
    """
    cols = [c for c in df.columns if c not in LOAD_COLUMNS]
    if len(cols) < N_RAW_FIELDS:
        raise ValueError(
            f"raw screening records need at least {N_RAW_FIELDS} fields, got {len(cols)}"
        )
    out = [F.col(f"`{cols[i]}`").cast("string").alias(RAW_FIELDS[i]) for i in range(N_RAW_FIELDS)]
    types = {"lote": "bigint", "recibido": "timestamp"}
    out += [F.col(name).cast(types[name]) for name in LOAD_COLUMNS if name in df.columns]
    return df.select(*out)


def read_screenings(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw screenings Parquet export and bind its fields by position."""
    return bind_raw(spark.read.parquet(path))


def read_positional_csv(
    spark: SparkSession, path: str, encoding: str = "UTF-8", header: bool = True, line_breaks: bool = True
) -> DataFrame:
    """Read a raw screenings CSV export (all text) and bind fields by position.

    An empty field and a quoted ``""`` both read as null; a single space is
    kept as text. Quoted fields may hold line breaks and doubled quotes.
    ``encoding`` matters for accented codes such as RIÑON. A file whose fields may
    hold line breaks is read by one task; set ``line_breaks`` to False where they
    don't, and many tasks share a large file.
    """
    df = (
        spark.read.option("header", header)
        .option("encoding", encoding)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", line_breaks)
        .option("escape", '"')
        .csv(path)
    )
    return bind_raw(df)


def write_positional_csv(raw: DataFrame, path: str, encoding: str = "UTF-8", rows_per_file: int = 100_000) -> None:
    """Export the 45 text fields in order, with a header, as ``read_positional_csv`` reads them.

    Files stay small, as one task reads a whole file whose fields may hold line breaks.
    """
    (raw.select(*RAW_FIELDS).write.option("header", True).option("encoding", encoding)
     .option("maxRecordsPerFile", rows_per_file).option("quoteAll", True).option("escape", '"').option("nullValue", "").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_care_sites(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CARE_SITES_SCHEMA).parquet(path)


def read_record_fixes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RECORD_FIXES_SCHEMA).parquet(path)


def read_score_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCORE_REQUESTS_SCHEMA).parquet(path)


def screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_screenings(spark, table_path(data_dir, "screenings"))


def care_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_care_sites(spark, table_path(data_dir, "care_sites"))


def record_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_record_fixes(spark, table_path(data_dir, "record_fixes"))


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_score_requests(spark, table_path(data_dir, "score_requests"))
