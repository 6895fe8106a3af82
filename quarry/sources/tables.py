"""Table readers.

Every table is one Parquet file ``<data_dir>/<name>.parquet`` (or a folder of that
name). Known tables are read with their declared schema. ``row_key`` adds a
``_row_key`` string made of the file path and the row's index in that file: a row
identity that does not depend on how Spark splits the input, which seeded draws use
to stay repeatable whatever the partitioning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import to_number
from quarry.sources.schemas import SCHEMAS

ROW_KEY = "_row_key"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, row_key: bool = False) -> DataFrame:
    """Read a table with its declared schema when one is known."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(data_dir, name))
    if row_key:
        df = df.withColumn(
            ROW_KEY,
            F.concat_ws("#", F.col("_metadata.file_path"),
                        F.col("_metadata.row_index").cast("string")))
    return df


def files_state(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> str:
    """A short text that changes whenever a file of one of the tables does."""
    state = [data_dir]
    for name in tables:
        files = read_table(spark, data_dir, name).select(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        state.append(str(files.agg(F.bit_xor(F.xxhash64(*files.columns))).first()[0]))
    return hashlib.sha1(" ".join(state).encode()).hexdigest()[:12]


# Cells of delimited files that mean a missing value.
NA_TOKENS = ["", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "#N/A", "<NA>"]


def _whole(cell: Column) -> Column:
    return F.when(cell.rlike(r"^[+-]?[0-9]+\z"), cell.try_cast("bigint"))


def _flag(cell: Column) -> Column:
    return F.when(F.lower(cell).isin("true", "false"), cell.try_cast("boolean"))


# Types tried for a text column, in order; a conversion gives NULL for text of another type.
CSV_TYPES = {"bigint": _whole, "double": to_number, "boolean": _flag}


def read_csv(spark: SparkSession, path: str, na_tokens: Sequence[str] = NA_TOKENS) -> DataFrame:
    """Read CSV files with a header. Cells equal to one of ``na_tokens`` become NULL.

    A column gets the first type that fits all its other cells: whole number, number, boolean,
    else text. A column without other cells is a number. Quoted cells may span lines, so each
    file is read by one task; deliver large tables as several files.
    """
    text = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .option("lineSep", "\n").csv(path))
    cells = {c: F.col(f"`{c}`") for c in text.columns}
    text = text.select(*(F.when(~cell.isin(*na_tokens), cell).alias(c) for c, cell in cells.items()))
    fits = text.select(*(F.coalesce(F.bool_and(convert(cell).isNotNull() | cell.isNull()), F.lit(True))
                         for cell in cells.values() for convert in CSV_TYPES.values()),
                       *(F.count(cell) for cell in cells.values())).first()
    typed = []
    for i, (name, cell) in enumerate(cells.items()):
        found = fits[i * len(CSV_TYPES):(i + 1) * len(CSV_TYPES)]
        empty = fits[len(cells) * len(CSV_TYPES) + i] == 0
        kind = "double" if empty else next((kind for kind, fit in zip(CSV_TYPES, found) if fit), None)
        typed.append((CSV_TYPES[kind](cell) if kind else cell).alias(name))
    return text.select(*typed)
