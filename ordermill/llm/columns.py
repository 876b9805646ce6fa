"""Column expressions and naming helpers shared by the operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any in ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any column of the same name."""
    temp_col = unused_column_name(df, "fields")
    with_struct = df.withColumn(temp_col, struct)
    names = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {name: F.col(temp_col)[name] for name in names}
    ).drop(temp_col)


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only, using the much faster ``lower`` when the text is pure ASCII."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def digest(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest, a fixed-size join key for text of any length."""
    return F.unhex(F.sha2(content, 256))


def assign_fold(key: Column | str, num_folds: int) -> Column:
    """Assign a deterministic fold from the CRC-32 of the key as a string. A null key gives null."""
    return (
        F.crc32((F.col(key) if isinstance(key, str) else key).cast("string"))
        % num_folds
    )
