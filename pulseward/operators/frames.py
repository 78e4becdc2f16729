"""DataFrame utilities shared by the operators."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

_MIN_ROWS_PER_TASK = 20_000
_RANGE_BLOCK = 4096


def empty(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can prune joins and unions with it."""
    return create_literal_df(spark, schema, []).limit(0)


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame of counters or settings from literals, so reading it needs no Python worker."""
    records = F.array(*(F.struct(*map(F.lit, row)) for row in rows)).cast(
        f"array<struct<{schema}>>"
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(records))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but block predicate pushdown into expensive expressions.

    The optimizer pushes a filter through a projection by inlining the expressions, which would parse each
    row several times. It does not push filters through a generator, so a single-row one acts as a barrier.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    record = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(*passthrough_cols, F.inline(F.array(record)))


@contextmanager
def cached(rows: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Eagerly cache a DataFrame for the duration of a `with` block, yielding it and its row count.

    Small results are coalesced into few partitions to avoid writing many small files. Cached partitions
    are recomputed if an executor is lost.
    """
    rows.persist()
    try:
        row_count = rows.count()
        yield rows.coalesce(row_count // _MIN_ROWS_PER_TASK + 1), row_count
    finally:
        rows.unpersist()


def expand_range(
    rows: DataFrame, start_col: str, end_col: str, output_col: str
) -> DataFrame:
    """Explode the inclusive range `start_col` to `end_col` into one row per integer, in blocks to bound array size."""
    blocks = rows.filter(F.col(start_col) <= F.col(end_col)).withColumn(
        "_block", F.explode(F.sequence(start_col, end_col, F.lit(_RANGE_BLOCK)))
    )
    block_end = F.least(end_col, F.try_add("_block", F.lit(_RANGE_BLOCK - 1)))
    return blocks.withColumn(
        output_col, F.explode(F.sequence("_block", block_end))
    ).drop("_block")


def collect_settings(rows: DataFrame, at_most: int) -> list[Row]:
    """Collect a configuration table to the driver, raising `ValueError` if it has more than `at_most` rows."""
    settings = rows.take(at_most + 1)
    if len(settings) > at_most:
        raise ValueError(
            f"expected at most {at_most} rows of settings with columns {rows.columns}"
        )
    return settings
