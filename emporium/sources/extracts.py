"""Reading raw extracts into typed DataFrames, keeping their file order.

Extracts are delivered as one Parquet (or CSV) dataset per table inside an
extracts folder, named ``<table>.parquet``. Loads bind columns by position to
the declared schema and must know which of two rows came first in the
extract, so every reader here adds ``_pos``: a struct of the file path and the
row's place in that file. Ordering by ``_pos`` reproduces file order however
Spark splits the files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from emporium.sources.specs import TableSpec

POS = "_pos"


def extract_path(extracts_dir: str, extract: str, file_format: str = "parquet") -> str:
    """Location of one table's extract inside an extracts folder."""
    return os.path.join(extracts_dir, f"{extract}.{file_format}")


def read_raw(spark: SparkSession, extracts_dir: str, extract: str) -> DataFrame:
    """The extract as stored, without position or casts."""
    return spark.read.parquet(extract_path(extracts_dir, extract))


def _strict_cast(source: Column, target_type, label: str) -> Column:
    """Cast that fails the job on a non-null value that does not convert."""
    converted = source.try_cast(target_type)
    return F.when(source.isNotNull() & converted.isNull(),
                  F.raise_error(F.concat(F.lit(f"value does not convert for {label}: "),
                                         source.cast("string")))
                  ).otherwise(converted)


def conform(df: DataFrame, schema: StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bind ``df``'s columns to ``schema`` by position and cast each one.

    Column names of the input play no part. A different column count, or a
    value that does not convert to its target type, fails the job. Columns
    listed in ``keep`` (such as ``_pos``) are carried through unchanged.
    """
    data_cols = [c for c in df.columns if c not in keep]
    if len(data_cols) != len(schema.fields):
        raise ValueError(
            f"expected {len(schema.fields)} columns, got {len(data_cols)}: {data_cols}")
    source_types = dict(df.dtypes)
    out = []
    for name, field in zip(data_cols, schema.fields):
        col = F.col(f"`{name}`")
        if source_types[name] == "string" and not isinstance(field.dataType, StringType):
            col = _strict_cast(col, field.dataType, field.name)
        else:
            col = col.cast(field.dataType)
        out.append(col.alias(field.name))
    out.extend(F.col(k) for k in keep)
    return df.select(*out)


def with_file_position(df: DataFrame) -> DataFrame:
    """Add ``_pos`` to a Parquet scan: (file path, block start, row index)."""
    return df.select(
        "*",
        F.struct(F.col("_metadata.file_path").alias("file"),
                 F.lit(0).cast("long").alias("block"),
                 F.col("_metadata.row_index").alias("row")).alias(POS))


def read_extract(spark: SparkSession, extracts_dir: str, spec: TableSpec) -> DataFrame:
    """A Parquet extract bound by position to ``spec`` with its file position."""
    raw = with_file_position(read_raw(spark, extracts_dir, spec.extract))
    return conform(raw, spec.schema, keep=(POS,))


def read_csv(spark: SparkSession, path: str | list[str], spec: TableSpec,
             multiline: bool | None = None) -> DataFrame:
    """A comma-separated extract with a header, bound by position to ``spec``.

    Every field is first read as text under positional names, so header names
    play no part and zip prefixes keep their leading zeros. Quoted fields may
    hold commas, doubled quotes and line breaks. Empty fields are null. A
    record with a different number of fields, or a value that does not
    convert, fails the scan. ``_pos`` records the file order of each row.
    """
    multiline = spec.multiline_text if multiline is None else multiline
    text_schema = StructType([StructField(f"c{i + 1}", StringType())
                              for i in range(len(spec.schema.fields))])
    raw = (spark.read.schema(text_schema)
           .option("header", "true")
           .option("multiLine", str(multiline).lower())
           .option("quote", '"')
           .option("escape", '"')
           .option("mode", "FAILFAST")
           .option("enforceSchema", "true")
           .option("ignoreLeadingWhiteSpace", "false")
           .option("ignoreTrailingWhiteSpace", "false")
           .option("nullValue", "")
           .option("emptyValue", "")
           .csv(path))
    positioned = raw.select(
        "*",
        F.struct(F.col("_metadata.file_path").alias("file"),
                 F.col("_metadata.file_block_start").alias("block"),
                 F.monotonically_increasing_id().alias("row")).alias(POS))
    return conform(positioned, spec.schema, keep=(POS,))


def drop_position(df: DataFrame) -> DataFrame:
    return df.drop(POS) if POS in df.columns else df
