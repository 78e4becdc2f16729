"""Compute SimHash fingerprints of sliding word windows using built-in Spark functions, without a shuffle.

A fingerprint is the bitwise majority of a window's word hashes. All 64 bit positions are counted in parallel using
bit planes: plane `k` is an integer that holds bit `k` of each count, and hashes are summed with full-adder
logic. Longer windows reuse the counts of shorter windows with the same start.
"""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Index `k` holds the SQL terms that remain to be summed with weight 2**k.
BitPlanes = list[list[str]]


def _apply_adder_layer(planes: BitPlanes) -> BitPlanes:
    next_planes: BitPlanes = [[] for _ in range(len(planes) + 1)]
    for weight, terms in enumerate(planes):
        for offset in range(0, len(terms), 3):
            match terms[offset : offset + 3]:
                case [a, b, c]:
                    next_planes[weight].append(f"{a} ^ {b} ^ {c}")
                    next_planes[weight + 1].append(f"({a} & {b}) | ({c} & ({a} | {b}))")
                case [a, b] if (
                    all(len(lower_plane) < 2 for lower_plane in planes[:weight])
                    and len(terms) == 2
                ):
                    next_planes[weight].append(f"{a} ^ {b}")
                    next_planes[weight + 1].append(f"{a} & {b}")
                case remaining_terms:
                    next_planes[weight] += remaining_terms
    return next_planes[:-1]


def _project_planes(
    df: DataFrame, passthrough_cols: Sequence[str], planes: BitPlanes
) -> tuple[DataFrame, BitPlanes]:
    """Project each term to a column so it is evaluated once, even when an adder references it twice."""
    names = [
        [f"plane_{weight}_{index}" for index in range(len(terms))]
        for weight, terms in enumerate(planes)
    ]
    columns = [
        f"{term} AS {name}"
        for term, name in zip(chain(*planes), chain(*names), strict=True)
    ]
    return df.selectExpr(*passthrough_cols, *columns), names


def _at_least_sql(planes: BitPlanes, min_count: int) -> str:
    """Build SQL for a bitmask of the positions whose count is at least `min_count`. Planes must be fully reduced."""
    mask_sql = "-1L"
    for weight, (plane,) in enumerate(planes):
        mask_sql = f"({plane} {'&' if min_count >> weight & 1 else '|'} {mask_sql})"
    return mask_sql


def window_fingerprints(df: DataFrame, sizes: Sequence[int], stride: int) -> DataFrame:
    """Return one row per window of the `words` array, adding its zero-based `start`, `size` and `fingerprint`.

    `sizes` must be ascending. Windows start every `stride` words and never extend past the end of the array.
    """
    input_cols = df.columns
    last_start = F.greatest(F.size("words") - sizes[0], F.lit(0))
    df = df.withColumn(
        "hashes", F.transform("words", lambda word: F.xxhash64(word))
    ).withColumn("start", F.explode(F.sequence(F.lit(0), last_start, F.lit(stride))))
    passthrough_cols, planes, previous_size = df.columns, [[]], 0
    for size in sizes:
        planes += [[] for _ in range(size.bit_length() - len(planes))]
        planes[0] += [
            f"coalesce(get(hashes, start + {offset}), 0L)"
            for offset in range(previous_size, size)
        ]
        df, planes = _project_planes(df, passthrough_cols, planes)
        while any(len(terms) > 1 for terms in planes):
            df, planes = _project_planes(
                df, passthrough_cols, _apply_adder_layer(planes)
            )
        df = df.withColumn(
            f"majority_{size}", F.expr(_at_least_sql(planes, size // 2 + 1))
        )
        # A single-row generator makes codegen start a new method. The JVM would not compile one very long method.
        df = df.select(F.inline(F.array(F.struct("*"))))
        passthrough_cols, previous_size = [*passthrough_cols, f"majority_{size}"], size

    fingerprints = F.array(*(f"majority_{size}" for size in sizes))
    return (
        df.select(
            *input_cols,
            "start",
            F.posexplode(fingerprints).alias("index", "fingerprint"),
        )
        .select(
            *input_cols,
            "start",
            F.lit(list(sizes))[F.col("index")].alias("size"),
            "fingerprint",
        )
        .filter("start + size <= size(words)")
    )
