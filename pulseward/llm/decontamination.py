"""Detect benchmark contamination in documents using only built-in Spark functions.

Each document is split into sliding windows of roughly the item length, and each window gets a SimHash of its
words. Item windows are indexed by `radius // 2 + 1` blocks of their fingerprints, along with each block's one-bit
neighbours. Two fingerprints within the Hamming radius differ by at most one bit in some block, so an equi-join
finds every such pair. Each hit is then verified by comparing the shingles of the item with those of the
surrounding passage of the same length. The corpus is never shuffled: only hits leave the task that scans it.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.llm.bits import bit_blocks, bit_mask
from pulseward.llm.documents import prepare_corpus, split_words
from pulseward.llm.window_simhash import window_fingerprints
from pulseward.operators.frames import with_columns_no_pushdown, empty, union_by_name
from pulseward.operators.lookups import join_dimension
from pulseward.storage.folders import materialize

# Each item uses the largest window size that fits in it. Sizes are odd to avoid ties in the SimHash bit votes.
WINDOW_WORDS = (1, 3, 5, 7, 11, 15, 23, 31, 47, 63)
MAX_STRIDE = 4

# The index is broadcast in slices of about this many rows, and each slice requires one scan of the corpus.
MAX_INDEX_ROWS = 2_000_000

_MATCH_SCHEMA = (
    "doc_id bigint, item_id bigint, start_word int, n_words int, similarity double"
)


def _tokenize(text: str) -> Column:
    return split_words(F.lower(text), r"[^\p{L}\p{M}\p{N}]+")


def _item_windows(items: DataFrame, sizes: list[int], stride: int) -> DataFrame:
    """Return windows that cover each item, each at `stride` offsets so that one aligns with a document window."""
    is_covering = (F.col("start") % F.col("size") < stride) | (
        F.col("start") + F.col("size") + stride > F.size("words")
    )
    return (
        window_fingerprints(
            items.select("item", "window_words", "words"), sizes, stride=1
        )
        .filter((F.col("size") == F.col("window_words")) & is_covering)
        .select(
            "item",
            F.size("words").alias("n_words"),
            F.col("start").alias("offset"),
            "size",
            "fingerprint",
        )
    )


def _block_key(fingerprint: Column, blocks: list[range], index: int) -> Column:
    """Pack a block's bits, the block index and the window size into one integer join key."""
    bits = blocks[index]
    value = F.shiftrightunsigned(fingerprint, bits.start).bitwiseAND(
        bit_mask(range(len(bits)))
    )
    return F.shiftleft(
        (F.col("size") * len(blocks) + index).cast("bigint"), len(blocks[-1])
    ).bitwiseXOR(value)


def _build_block_index(windows: DataFrame, blocks: list[range]) -> DataFrame:
    def build_block_keys(index: int) -> Column:
        flip_masks = F.lit([0, *(bit_mask([bit]) for bit in blocks[index])]).cast(
            "array<bigint>"
        )
        return F.transform(
            flip_masks,
            lambda mask: _block_key(
                F.col("fingerprint").bitwiseXOR(mask), blocks, index
            ),
        )

    keyed = windows.withColumn(
        "key", F.explode(F.concat(*map(build_block_keys, range(len(blocks)))))
    )
    return keyed.withColumnsRenamed(
        {"fingerprint": "item_fingerprint", "size": "item_size"}
    )


def join_similar_windows(
    windows: DataFrame, item_windows: DataFrame, radius: int
) -> DataFrame:
    """Join windows that have the same `size` and a `fingerprint` within Hamming distance `radius`.

    A pair appears once per matching block. `item_windows` is broadcast in slices of bounded size.
    """
    blocks = bit_blocks(radius // 2 + 1)
    join_keys = F.array(
        *(
            _block_key(F.col("fingerprint"), blocks, index)
            for index in range(len(blocks))
        )
    )
    probes = windows.withColumn("key", F.explode(join_keys))
    n_slices = max(
        1, math.ceil(item_windows.count() * (64 + len(blocks)) / MAX_INDEX_ROWS)
    )
    slice_id = F.pmod(F.xxhash64(*item_windows.columns), F.lit(n_slices))
    return union_by_name(
        probes.join(
            F.broadcast(_build_block_index(item_windows.filter(slice_id == i), blocks)),
            "key",
        )
        for i in range(n_slices)
    ).filter(
        f"size = item_size AND bit_count(fingerprint ^ item_fingerprint) <= {radius}"
    )


def _shingles(words_col: str, shingle_words: int) -> Column:
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(words_col) - shingle_words + 1, F.lit(1))
    )
    return F.sort_array(
        F.transform(
            starts,
            lambda start: F.array_join(F.slice(words_col, start, shingle_words), " "),
        )
    )


def _with_similarity(pairs: DataFrame, shingle_words: int) -> DataFrame:
    """Add the Dice similarity between `passage` and an item's sorted `shingles`, weighted by count times length.

    Most pairs have no shingle in common, so a cheap substring search filters them out first.
    """

    def number_occurrences(shingles_col: str) -> Column:
        """Suffix each shingle with its occurrence index, so that a set intersection acts as a multiset intersection."""
        return F.transform(
            shingles_col,
            lambda text, i: F.concat_ws(
                "#", text, i - F.array_position(shingles_col, text)
            ),
        )

    def sum_weights(shingles: Column | str) -> Column:
        return F.aggregate(
            shingles,
            F.lit(0.0),
            lambda acc, text: acc + F.length(F.substring_index(text, "#", 1)),
        )

    with_text = with_columns_no_pushdown(pairs, text=F.array_join("passage", " "))
    overlapping = with_text.filter(
        F.exists("shingles", lambda shingle: F.col("text").contains(shingle))
    )
    shared_weight = sum_weights(
        F.array_intersect(number_occurrences("own"), number_occurrences("shingles"))
    )
    with_shingles = with_columns_no_pushdown(
        overlapping, own=_shingles("passage", shingle_words)
    )
    return with_columns_no_pushdown(
        with_shingles,
        similarity=2 * shared_weight / (sum_weights("own") + sum_weights("shingles")),
    )


def _find_matches(
    texts: DataFrame,
    benchmark: DataFrame,
    radius: int,
    shingle_words: int,
    threshold: float,
) -> DataFrame:
    items = materialize(
        benchmark.select(
            F.col("item_id").cast("bigint"), _tokenize("text").alias("words")
        )
        .filter(F.size("words") >= shingle_words)
        .distinct()
        .withColumn("item", F.monotonically_increasing_id())
    )
    min_item_words = items.agg(F.min(F.size("words"))).first()[0]
    if min_item_words is None:
        return empty(texts.sparkSession, _MATCH_SCHEMA)
    stride = min(MAX_STRIDE, min_item_words // 4 + 1)
    eligible_sizes = F.filter(
        F.lit(list(WINDOW_WORDS)), lambda size: size + stride - 1 <= F.size("words")
    )
    items = items.withColumn("window_words", F.array_max(eligible_sizes))
    sizes = sorted(items.agg(F.collect_set("window_words")).first()[0])

    windows = window_fingerprints(
        texts.select("doc_id", _tokenize("text").alias("words")), sizes, stride
    )
    hits = join_similar_windows(
        windows, materialize(_item_windows(items, sizes, stride)), radius
    )
    aligned_start = F.col("start") - F.col("offset")
    start = F.greatest(aligned_start, F.lit(0))
    passage = F.slice("words", start + 1, aligned_start + F.col("n_words") - start)
    passages = hits.select(
        "doc_id", "item", start.alias("start_word"), passage.alias("passage")
    )
    candidates = materialize(passages.distinct())

    item_shingles = items.select(
        "item", "item_id", _shingles("words", shingle_words).alias("shingles")
    )
    pairs = join_dimension(
        candidates.withColumn("n_words", F.size("passage")),
        item_shingles,
        ["item"],
        salt="doc_id",
    )
    verified = _with_similarity(pairs, shingle_words).filter(
        F.col("similarity") >= threshold
    )
    return verified.select("doc_id", "item_id", "start_word", "n_words", "similarity")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    radius: int = 7,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Flag documents that contain a passage whose similarity to a benchmark item is at least `threshold`.

    `benchmark` has the columns `item_id` and `text`. Words are lowercased runs of letters and digits, so a copy
    that differs only in case, punctuation or whitespace is always detected. An edited copy is detected if one of
    its windows stays within Hamming distance `radius`. Returns one row per document with `doc_id`, `contaminated`,
    the number of matched items (`n_items`), and the best match's `item_id`, zero-based `start_word`, `n_words` and
    `similarity`. Ties are broken by the smallest item id, then by the earliest passage.

    A null or empty text is not contaminated and has null match columns. Items that are null or shorter than a
    shingle never match, duplicate items count once, and all items without an id count as one. Duplicate documents,
    missing ids, extra columns and empty tables follow the rules in `pulseward.llm.documents`.
    """
    texts = prepare_corpus(docs)
    match = F.struct("item_id", "start_word", "n_words", "similarity")
    matches_by_doc = (
        _find_matches(texts, benchmark, radius, shingle_words, threshold)
        .groupBy("doc_id")
        .agg(
            F.size(F.collect_set(F.struct("item_id"))).alias("n_items"),
            F.min_by(
                match, F.struct(-F.col("similarity"), "item_id", "start_word")
            ).alias("best"),
        )
    )
    return (
        texts.select("doc_id")
        .join(matches_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            F.isnotnull("best").alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            "best.*",
        )
    )
