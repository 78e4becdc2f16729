"""Sequential algorithms that Spark's built-in functions cannot express. They run on executors over Arrow batches."""

import math
import sys
from collections import deque
from collections.abc import Iterator, Sequence
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A `Point` is a tuple of these fields, with `ts` and `hour` in microseconds.
CHART_POINT_TYPE = pa.struct(
    {
        "ts": pa.int64(),
        "heart_rate": pa.int32(),
        "bed_number": pa.string(),
        "hour": pa.int64(),
    }
)
Point = tuple[int, int, str, int]

_ROWS_PER_BATCH = 10_000


def simplify_polyline(points: Iterator[Point], tolerance: int) -> Iterator[Point]:
    """Yield the vertices of a polyline that stays within `tolerance` of every point, including both endpoints.

    From each vertex, the points scanned so far narrow a cone of feasible slopes. The next vertex is the
    farthest point inside the cone. No farther point is reachable, so no vertex is redundant. Only the
    points after that vertex are buffered, to be rescanned from it.
    """
    vertex, pending = next(points, None), deque()
    while anchor := vertex:
        yield anchor
        min_slope = -math.inf
        max_slope = math.inf
        vertex = None
        lookahead = []
        while min_slope <= max_slope and (
            point := pending.popleft() if pending else next(points, None)
        ):
            dx = point[0] - anchor[0]
            dy = point[1] - anchor[1]
            if min_slope <= dy / dx <= max_slope:
                vertex, lookahead = point, []
            else:
                lookahead.append(point)
            min_slope = max(min_slope, (dy - tolerance) / dx)
            max_slope = min(max_slope, (dy + tolerance) / dx)
        pending.extendleft(reversed(lookahead))


def thin_lines(
    batches: Iterator[pa.RecordBatch], tolerance: int
) -> Iterator[pa.RecordBatch]:
    """Simplify the polyline of each bed and hour in a single pass over sorted batches of `CHART_POINT_TYPE`."""
    rows = chain.from_iterable(
        zip(*batch.to_pydict().values(), strict=True) for batch in batches
    )
    vertices = chain.from_iterable(
        simplify_polyline(line, tolerance)
        for _, line in groupby(rows, lambda row: row[2:])
    )
    while chunk := list(islice(vertices, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, CHART_POINT_TYPE))


def carry_averages(
    batches: Iterator[pa.RecordBatch], time_constant_us: int
) -> Iterator[pa.RecordBatch]:
    """Add `opening`, the exponential moving average at a slice's first point, to each bed's sorted slice summaries."""
    prev_bed, prev_us, ema = None, 0, 0.0
    for batch in batches:
        initial_emas = []
        for summary in batch.to_pylist():
            initial_ema = rate = summary["first_rate"]
            if summary["bed_number"] == prev_bed:
                log_decay = (prev_us - summary["first_us"]) / time_constant_us
                initial_ema = _clamp_to_range(
                    math.exp(log_decay) * ema - math.expm1(log_decay) * rate, ema, rate
                )
            ema = _clamp_to_range(
                (initial_ema + summary["shares"]) / summary["growth"],
                initial_ema,
                summary["lowest"],
                summary["highest"],
            )
            prev_bed = summary["bed_number"]
            prev_us = summary["last_us"]
            initial_emas.append(initial_ema)
        yield batch.append_column("opening", pa.array(initial_emas, pa.float64()))


def _clamp_to_range(value: float, *bounds: float) -> float:
    return min(max(value, min(bounds)), max(bounds))


def sigma_clip_histogram(
    rates: Sequence[int], counts: Sequence[int], sigmas: int
) -> dict[str, float]:
    """Remove rates beyond `sigmas` standard deviations from an ascending histogram, iterating until convergence.

    The comparison uses integer arithmetic, so floating-point error never drops a rate exactly at the threshold.
    """
    bins, iterations = list(zip(rates, counts, strict=True)), 0
    while True:
        n = sum(count for _, count in bins)
        total = sum(rate * count for rate, count in bins)
        scaled_variance = (
            n * sum(rate * rate * count for rate, count in bins) - total * total
        )
        inliers = [
            (rate, count)
            for rate, count in bins
            if (n * rate - total) ** 2 <= sigmas**2 * scaled_variance
        ]
        if len(inliers) == len(bins):
            return {
                "n_kept": n,
                "baseline_hr": total / n,
                "sd_hr": math.sqrt(scaled_variance) / n,
                "rounds": iterations,
            }
        bins, iterations = inliers, iterations + 1


CLIP_RESULT_TYPE = pa.struct(
    [
        ("n_kept", pa.int64()),
        ("baseline_hr", pa.float64()),
        ("sd_hr", pa.float64()),
        ("rounds", pa.int32()),
    ]
)


def make_sigma_clip_udf(sigmas: int):
    """Return a function that applies `sigma_clip_histogram` to Arrow arrays holding one histogram per row."""

    def clip(rates: pa.Array, counts: pa.Array) -> pa.Array:
        histograms = zip(rates.to_pylist(), counts.to_pylist(), strict=True)
        return pa.array(
            [sigma_clip_histogram(*histogram, sigmas) for histogram in histograms],
            CLIP_RESULT_TYPE,
        )

    return clip
