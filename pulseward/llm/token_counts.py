"""Count tokens per document without materializing token ids.

A tokenizer that drops whitespace never merges across it, so whitespace-delimited words are pre-tokens and a
text's token count is the sum of its words' token counts. Each distinct word in the corpus is tokenized once,
and its token count is joined to each document's word frequencies.
"""

from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseward.llm.batches import Batches
from pulseward.llm.documents import prepare_corpus
from pulseward.llm.shuffles import checkpoint_to_storage
from pulseward.llm.tokenizer_files import load_tokenizer
from pulseward.llm.vocabulary import sum_over_words, word_counts


def _require_whitespace_pre_tokenizer(definition: str) -> None:
    encode = partial(load_tokenizer(definition).encode, add_special_tokens=False)
    sample_text = " it's\t12\n\nof  the,\v(end)\f.\r\n"
    if encode(sample_text).ids != [
        token for word in sample_text.split() for token in encode(word).ids
    ]:
        raise ValueError(
            "tokens can be counted by word only with a tokenizer that drops white space"
        )


def _with_piece_counts(batches: Batches, definition: Broadcast) -> Batches:
    tokenizer = None
    for batch in batches:
        tokenizer = tokenizer or load_tokenizer(definition.value)
        encodings = tokenizer.encode_batch_fast(
            batch["word"].to_pylist(), add_special_tokens=False
        )
        yield batch.append_column("n_tokens", pa.array(map(len, encodings), pa.int32()))


def token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8 length) and `n_tokens` for each document, excluding BOS and EOS tokens.

    `tokenizer_file` must be the JSON file of a tokenizer that drops whitespace; otherwise `ValueError` is raised.
    A special token that appears literally in a text counts as that token.

    A null, empty or blank text has no tokens, and texts are never truncated. See `pulseward.llm.documents` for
    how duplicate rows, missing ids, extra columns and empty tables are handled.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    _require_whitespace_pre_tokenizer(definition)
    texts = prepare_corpus(docs)
    count_pieces = partial(
        _with_piece_counts,
        definition=docs.sparkSession.sparkContext.broadcast(definition),
    )
    vocabulary = checkpoint_to_storage(
        word_counts(texts).mapInArrow(
            count_pieces, "word string, count bigint, n_tokens int"
        )
    )
    totals = sum_over_words(texts, vocabulary, {"n_tokens": 0}).withColumn(
        "n_tokens", F.col("n_tokens").cast("bigint")
    )
    return texts.select(
        "doc_id", F.octet_length("text").cast("bigint").alias("n_bytes")
    ).join(totals, "doc_id")
