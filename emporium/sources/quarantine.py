"""Loading comma-separated extracts that hold damaged records.

The strict reader (``extracts.read_csv``) fails on the first bad record. Here Spark's corrupt-record
column separates them: good records enter their table, damaged ones are set aside as they stood in
the file, with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from emporium.session import fresh_location
from emporium.sources.specs import TableSpec
from emporium.sources.warehouse import Warehouse

RECORD = "_record"


def damage_reason(record: Column, n_columns: int) -> Column:
    """Why a record (raw text, null if good) was set aside."""
    unquoted = F.regexp_replace(record, '"[^"]*+"', "")
    fields = F.size(F.split(unquoted, ",", -1))
    return (F.when(record.isNull(), None).when(fields < n_columns, "missing_field")
            .when(fields > n_columns, "extra_field").otherwise("bad_value"))


def quarantine_table(spec: TableSpec) -> str:
    return f"{spec.name}_quarantine"


def load_with_quarantine(warehouse: Warehouse, path: str, spec: TableSpec) -> DataFrame:
    """Append the good records of the files at ``path`` to their table, the others to its quarantine.

    Both become visible together. Returns every record of the files, repeated ones too: the columns
    of ``spec`` (as far as they could be read), the raw text ``_record`` of damaged ones and
    ``reason``: ``bad_value`` (a value does not convert), ``missing_field`` or ``extra_field``. Empty
    fields are null. Records bind by position, and no key is checked.
    """
    spark = warehouse.spark
    schema = StructType([*spec.schema.fields, StructField(RECORD, StringType())])
    records = (spark.read.schema(schema)
               .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", RECORD)
               .option("header", "true").option("enforceSchema", "true")
               .option("multiLine", str(spec.multiline_text).lower())
               .option("quote", '"').option("escape", '"').option("nullValue", "").option("emptyValue", "")
               .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
               .csv(path))
    # Spark finds bad values only in columns that it reads, so all of them are read and stored once.
    staged = fresh_location(spark, "records")
    records.withColumn("reason", damage_reason(F.col(RECORD), len(spec.columns))).write.parquet(staged)
    records = spark.read.parquet(staged)
    warehouse.append_together({
        spec.name: records.where(F.col("reason").isNull()).select(*spec.columns),
        quarantine_table(spec): records.where(F.col("reason").isNotNull()).select(
            F.col(RECORD).alias("record"), "reason")})
    return records
