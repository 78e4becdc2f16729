"""Plain-Python reference implementations of the operators. Input texts must be in ascending id order."""

import hashlib
import math
import struct
import zlib
from collections import Counter
from collections.abc import Iterable
from itertools import combinations, groupby

import xxhash
from tokenizers import Tokenizer

from pulseward.llm.tokenizer_files import tokenizer_path


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def words(text: str) -> list[bytes]:
    return text.encode().lower().split()


def exact_groups(texts: dict[int, str]) -> list[tuple]:
    digests = {
        doc_id: hashlib.sha256(text.encode().lower()).hexdigest()
        for doc_id, text in texts.items()
    }
    group_sizes = Counter(digests.values())
    keep_ids = {digest: doc_id for doc_id, digest in digests.items()}
    return [
        (doc_id, keep_ids[key], group_sizes[key], doc_id == keep_ids[key], key)
        for doc_id, key in digests.items()
    ]


def encode_texts(texts: dict[int, str], tokenizer_file: str) -> dict[int, list[int]]:
    encodings = Tokenizer.from_file(tokenizer_path(tokenizer_file)).encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    return {
        doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings, strict=True)
    }


def token_counts(texts: dict[int, str]) -> list[tuple]:
    token_ids_by_doc = encode_texts(texts, "word_bpe_49k.json")
    return [
        (doc_id, len(texts[doc_id].encode()), len(ids), len(ids) > 2048)
        for doc_id, ids in token_ids_by_doc.items()
    ]


def split_into_chunks(texts: dict[int, str]) -> list[tuple]:
    rows = []
    for doc_id, ids in encode_texts(texts, "byte_bpe_50k.json").items():
        ids.append(0)
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -2048))):
            chunk = ids[max(0, end - 2048) : end]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            rows.append((doc_id, chunk_index, end - len(chunk), len(chunk), checksum))
    return rows


def simhash(features: Iterable[bytes]) -> int:
    bit_columns = zip(
        *(f"{xxhash.xxh64_intdigest(feature, 42):064b}" for feature in features),
        strict=True,
    )
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in bit_columns), 2
    )


def smallest_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def group_by_hamming_distance(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    )
    return smallest_reachable(fingerprints, edges)


def near_groups(texts: dict[int, str]) -> list[tuple]:
    def shingles(text: str) -> list[bytes]:
        tokens = words(text)
        return [
            b" ".join(tokens[start : start + 3])
            for start in range(max(len(tokens) - 2, bool(tokens)))
        ]

    fingerprints = {doc_id: simhash(shingles(text)) for doc_id, text in texts.items()}
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in group_by_hamming_distance(fingerprints, 3).items()
    ]


def remove_repeated_spans(
    texts: dict[int, str], min_bytes: int
) -> list[tuple[int, bytes, list[dict]]]:
    seen, rows = set(), []
    for doc_id, text in texts.items():
        data = text.encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(data[start : start + min_bytes])
        runs = [
            list(positions)
            for is_removed, positions in groupby(
                range(len(data)), removal_mask.__getitem__
            )
            if is_removed
        ]
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        rows.append(
            (
                doc_id,
                kept_bytes,
                [{"start": run[0], "end": run[-1] + 1} for run in runs],
            )
        )
    return rows


def repeated_bytes(texts: dict[int, str]) -> list[tuple]:
    return [
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, kept_bytes, spans in remove_repeated_spans(texts, 100)
    ]


def unigram_scores(texts: dict[int, str]) -> list[tuple]:
    tokens_by_doc = {doc_id: [*words(text), None] for doc_id, text in texts.items()}
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if assign_fold(doc_id, 5) != 1
        for token in tokens
    )
    total = counts.total()
    return [
        (
            doc_id,
            assign_fold(doc_id, 5) == 1,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokens_by_doc.items()
    ]


def count_bins_best_fit_decreasing(sizes: Iterable[int], capacity: int) -> int:
    free_space: list[int] = []
    for size in sorted(sizes, reverse=True):
        if candidates := [space for space in free_space if space >= size]:
            free_space[free_space.index(min(candidates))] -= size
        else:
            free_space.append(capacity - size)
    return len(free_space)


def compute_sequence_lengths(placements: list[tuple[int, int, int]]) -> list[int]:
    """Return each sequence's length from sorted (sequence, offset, length) tuples. Fails on gaps or overlaps."""
    sequence_lengths: Counter = Counter()
    for sequence, offset, length in placements:
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    return list(sequence_lengths.values())
