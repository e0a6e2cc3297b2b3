"""Data checks over tables: uniqueness, not-null, duplicates and column profiles.

All checks are aggregations with map-side combining: a hot key value is
pre-counted in every task before the shuffle, so no reducer sees its rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` occurring in more than one row, with their row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count("*").alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def not_null_failures(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per column with its null count, from one pass over ``df``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("failures")) for c in cols]))
        .alias("t")
    ).select("t.*")


def run_tests(tables: dict[str, DataFrame], unique: list[tuple[str, str]], not_null: list[tuple[str, str]]) -> DataFrame:
    """Run declared tests; one row per test with its failure count.  No test stops another."""
    parts = []
    for table, column in unique:
        failures = unique_failures(tables[table], column).agg(F.count("*").alias("failures"))
        parts.append(
            failures.select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit("unique").alias("test"), "failures"
            )
        )
    by_table: dict[str, list[str]] = {}
    for table, column in not_null:
        by_table.setdefault(table, []).append(column)
    for table, cols in by_table.items():
        parts.append(
            not_null_failures(tables[table], cols).select(
                F.lit(table).alias("table_name"), "column_name", F.lit("not_null").alias("test"), "failures"
            )
        )
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("failures", F.col("failures").cast("long")).withColumn("passed", F.col("failures") == 0)


def row_fingerprint(df: DataFrame) -> Column:
    """A 96-bit fingerprint of a whole row (two independent hashes).

    Spark's hashes skip nulls, so it is hashed as well where they stand: null, an empty array and an array of nulls differ.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    cols += [c.isNull() for c in cols]
    cols += [F.transform(f"`{f.name}`", lambda x: x.isNull()) for f in df.schema if isinstance(f.dataType, T.ArrayType)]
    return F.struct(F.xxhash64(*cols).alias("h1"), F.hash(*cols).alias("h2"))


def repeated_key_values(df: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` found in more than one row: row count and number of distinct rows.

    Rows are reduced to (value, fingerprint) before the shuffle, so wide rows
    never cross the network.
    """
    fp = df.where(F.col(column).isNotNull()).select(
        F.col(column).cast("string").alias("value"), row_fingerprint(df).alias("fp")
    )
    per_row = fp.groupBy("value", "fp").agg(F.count("*").alias("n"))
    return (
        per_row.groupBy("value")
        .agg(F.sum("n").cast("long").alias("n_records"), F.count("*").cast("long").alias("n_distinct"))
        .where(F.col("n_records") > 1)
    )


def repeated_rows_per_group(df: DataFrame, group: str) -> DataFrame:
    """Per ``group`` value: rows, distinct rows (whole-row equality) and extra rows."""
    fp = df.select(F.col(group), row_fingerprint(df).alias("fp"))
    per_row = fp.groupBy(group, "fp").agg(F.count("*").alias("n"))
    return (
        per_row.groupBy(group)
        .agg(F.sum("n").cast("long").alias("rows"), F.count("*").cast("long").alias("distinct_rows"))
        .withColumn("extra_rows", F.col("rows") - F.col("distinct_rows"))
    )


def profile(name: str, df: DataFrame) -> DataFrame:
    """One row per column: position (from 1), name, Spark type text, row count and null count."""
    fields = df.schema.fields
    counts = df.agg(
        F.count("*").alias("__rows"), *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"__n{i}") for i, f in enumerate(fields)]
    )
    rows = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"__n{i}").cast("long").alias("nulls"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.col("__rows").cast("long").alias("rows"), F.explode(F.array(*rows)).alias("c")).select(
        F.lit(name).alias("table_name"), "c.position", "c.column_name", "c.data_type", "rows", "c.nulls"
    )
