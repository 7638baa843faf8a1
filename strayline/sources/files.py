"""File and warehouse sources and sinks: CSV hand-off files, wrapped JSON
documents, line-delimited JSON logs and JDBC tables.

CSV files keep NULL and the empty string distinct (NULL is an empty field, the
empty string a quoted one),
keep quotes, commas, line breaks and surrounding spaces, and are read back with
a declared schema.  Warehouse tables are written either through JDBC (a real
database) or as Parquet folders (the file-based warehouse used in tests).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Reading turns an empty field into this text and this text into NULL; no real value holds control characters.
NULL_TOKEN = "\x01null\x01"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def string_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a CSV dataset (header in each part, no index column)."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("nullValue", "").option("emptyValue", '""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV dataset written by :func:`write_csv` with a declared schema."""
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("nullValue", NULL_TOKEN)
            .option("multiLine", "true").option("mode", "PERMISSIVE").csv(path))


def write_json_documents(rows: DataFrame, path: str, desc: str, column_docs: dict[str, str],
                         day_col: str) -> None:
    """Write each row as ``{meta: {desc, cols}, data: [row]}`` under ``day=<value>/``.

    Documents of the written days are replaced (dynamic partition overwrite);
    other days are kept.
    """
    cols = F.create_map(*[x for k, v in column_docs.items() for x in (F.lit(k), F.lit(v))])
    meta = F.struct(F.lit(desc).alias("desc"), cols.alias("cols"))
    data = F.array(F.struct(*[F.col(c) for c in rows.columns]))
    docs = rows.select(meta.alias("meta"), data.alias("data"), F.col(day_col).alias("day"))
    (docs.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").json(path))


def read_json_documents(spark: SparkSession, path: str, day: str,
                        data_columns: list[str] | None = None) -> DataFrame:
    """Rows of every document of one day (only that day's folder is listed and read)."""
    columns = data_columns or ["movie_code", "std_date", "title", "audi_sc", "expe_sc", "neti_sc"]
    schema = T.StructType([
        T.StructField("meta", T.StructType([
            T.StructField("desc", T.StringType()),
            T.StructField("cols", T.MapType(T.StringType(), T.StringType())),
        ])),
        T.StructField("data", T.ArrayType(string_schema(columns))),
        T.StructField("day", T.StringType()),
    ])
    docs = spark.read.schema(schema).json(path).where(F.col("day") == F.lit(day))
    return docs.select(F.inline("data"))


def json_document_scan(spark: SparkSession, paths, schema: T.StructType) -> DataFrame:
    """Read files that each hold one (multi-line) JSON document, with a declared schema.

    A file that does not parse keeps its text in ``_corrupt_record`` and its
    name in ``source_file`` so that callers can report and skip it.
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField("_corrupt_record", T.StringType())])
    df = (spark.read.schema(with_corrupt).option("multiLine", "true").option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", "_corrupt_record").json(paths))
    return df.withColumn("source_file", F.col("_metadata.file_path"))


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a folder of line-delimited JSON with a declared schema."""
    return spark.read.schema(schema).json(path)


def jdbc_read(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Read a whole warehouse table; a numeric partition column splits the read across tasks."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", num_partitions or 8))
    return reader.load()


def jdbc_write(df: DataFrame, url: str, table: str, mode: str, properties: dict | None = None) -> None:
    """Append to (``mode='append'``) or replace (``'overwrite'``) a warehouse table."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
