"""BPE encoding and decoding, with a precompiled lexicon of frequent words to speed up encoding.

A single pass counts the words in the corpus. The most frequent are encoded once and compiled into a transducer
that every worker memory-maps. Encoding looks words up in the transducer and falls back to exact BPE merges on a
miss, so token ids never depend on the lexicon, and a lexicon can be reused for other corpora.
"""

from __future__ import annotations

from functools import lru_cache, partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, floor, log2
from pyspark.sql.types import StringType, StructField, StructType

from mailstrata.llm.arrays import ids_to_list_array, iter_batch_slices, lists_to_buffers
from mailstrata.llm.byte_level import ByteLevelBpe
from mailstrata.llm.corpus import select_documents
from mailstrata.llm.tasks import (
    Batches,
    map_batches,
    distribute_file,
    iter_text_batches,
)
from mailstrata.llm.tokenizing import distribute_tokenizer
from mailstrata.llm.transducer import Lexicon, compile_lexicon
from mailstrata.scratch import materialize, scratch_scope

MAX_LEXICON_WORDS = 100_000
MAX_LEXICON_WORD_BYTES = 32

_BANDS_PER_DOUBLING = 16
_BATCH_BYTES = 2 << 20
_MAX_BUFFERED_COUNTS = 1 << 19
_DECODE_BATCH_TOKENS = 1 << 20


def count_words(
    docs: DataFrame,
    tokenizer_path: str | Path,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Count the words that are short enough for a lexicon, returning ``word`` (binary) and its count ``n``."""
    count_fn = partial(
        _count_batches,
        tokenizer=distribute_tokenizer(docs.sparkSession, tokenizer_path),
    )
    partial_counts = map_batches(
        select_documents(docs, id_col, text_col).select("text"),
        count_fn,
        "word binary, n bigint",
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def build_lexicon(
    counts: DataFrame, tokenizer_path: str | Path, max_words: int = MAX_LEXICON_WORDS
) -> bytes:
    """Build a serialized lexicon from up to ``max_words`` of the most frequent words that occur more than once.

    Words are selected in whole frequency bands, which avoids collecting every partition's top-k in a single task.
    """
    bpe = ByteLevelBpe(Path(tokenizer_path).read_bytes())
    band_expr = floor(_BANDS_PER_DOUBLING * log2("n"))
    with scratch_scope(counts.sparkSession):
        candidates = materialize(
            counts.filter(col("n") > 1).select("word", band_expr.alias("band")), "words"
        )
        band_sizes = dict(
            sorted(candidates.groupBy("band").count().collect(), reverse=True)
        )
        top_bands = [
            band
            for band, n_words in zip(band_sizes, accumulate(band_sizes.values()))
            if n_words <= max_words
        ]
        words = (
            candidates.filter(col("band").isin(top_bands))
            .select("word")
            .toArrow()["word"]
            .combine_chunks()
        )
    return compile_lexicon(
        dict(zip(words.to_pylist(), map(tuple, bpe.merge(words).to_pylist())))
    )


def encode(
    docs: DataFrame,
    tokenizer_path: str | Path,
    id_col: str = "doc_id",
    text_col: str = "text",
    lexicon: bytes | None = None,
    with_decoded: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each document, matching ``tokenizers`` with ``add_special_tokens=False``.

    As in ``tokenizers``, an added token in the text is encoded as its id. ``lexicon`` must come from
    :func:`build_lexicon` with the same tokenizer; if omitted, it is built from ``docs``. ``with_decoded`` adds the
    decoded text as ``decoded``, using half as many workers as chaining a separate :func:`decode`.

    Null and empty texts produce no ids, and texts and words are never truncated. Duplicate rows are preserved.
    Rows with a null id and all other columns are dropped. Empty input returns no rows.
    """
    spark = docs.sparkSession
    lexicon = lexicon or build_lexicon(
        count_words(docs, tokenizer_path, id_col, text_col), tokenizer_path
    )
    file_names = {
        "tokenizer": distribute_tokenizer(spark, tokenizer_path),
        "lexicon": distribute_file(spark, lexicon, ".fst"),
    }
    encode_fn = partial(_encode_batches, **file_names, with_decoded=with_decoded)
    schema = "doc_id bigint, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return map_batches(select_documents(docs, id_col, text_col), encode_fn, schema)


def decode(
    encoded: DataFrame,
    tokenizer_path: str | Path,
    ids_col: str = "ids",
    text_col: str = "text",
) -> DataFrame:
    """Replace ``ids_col`` with the decoded text in ``text_col``, overwriting any existing column of that name.

    Added tokens are included in the text. Null and unknown ids are skipped, a null list decodes to an empty string,
    and invalid UTF-8 is replaced with U+FFFD.
    """
    passthrough_df = encoded.drop(ids_col, text_col)
    ids = coalesce(col(ids_col).cast("array<int>"), array().cast("array<int>"))
    ids_last_df = encoded.select(
        *(col(f"`{name}`") for name in passthrough_df.columns), ids.alias(ids_col)
    )
    schema = StructType([*passthrough_df.schema, StructField(text_col, StringType())])
    decode_fn = partial(
        _decode_batches,
        tokenizer=distribute_tokenizer(encoded.sparkSession, tokenizer_path),
        text_col=text_col,
    )
    return map_batches(ids_last_df, decode_fn, schema)


@lru_cache(maxsize=1)
def _load_shared_bpe(tokenizer: str) -> ByteLevelBpe:
    return ByteLevelBpe(Path(SparkFiles.get(tokenizer)).read_bytes())


def _count_batches(batches: Batches, tokenizer: str) -> Batches:
    buffered_counts: list[pa.RecordBatch] = []
    for batch in iter_text_batches(batches, _BATCH_BYTES):
        words, counts = (
            _load_shared_bpe(tokenizer).split(batch["text"])[0].value_counts().flatten()
        )
        batch_counts = pa.record_batch({"word": words.cast(pa.binary()), "n": counts})
        buffered_counts.append(
            batch_counts.filter(
                pc.less_equal(pc.binary_length(words), MAX_LEXICON_WORD_BYTES)
            )
        )
        if sum(map(len, buffered_counts)) > _MAX_BUFFERED_COUNTS:
            yield from _merge_word_counts(buffered_counts)
            buffered_counts = []
    if buffered_counts:
        yield from _merge_word_counts(buffered_counts)


def _merge_word_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    sums = (
        pa.Table.from_batches(counts)
        .group_by("word", use_threads=False)
        .aggregate([("n", "sum")])
    )
    return sums.select(["word", "n_sum"]).rename_columns(["word", "n"]).to_batches()


def _encode_batches(
    batches: Batches, tokenizer: str, lexicon: str, with_decoded: bool
) -> Batches:
    bpe = _load_shared_bpe(tokenizer)
    transducer = Lexicon.mapped(SparkFiles.get(lexicon))
    for batch in iter_text_batches(batches, _BATCH_BYTES):
        words, doc_offsets = bpe.split(batch["text"])
        words = words.dictionary_encode()
        hit_indices, hit_token_ids = transducer.translate(words.dictionary)
        miss_indices = np.delete(np.arange(len(words.dictionary)), hit_indices)
        word_token_ids = pa.concat_arrays(
            [hit_token_ids, bpe.merge(words.dictionary.take(miss_indices))]
        )
        inverse_order = np.argsort(
            np.concatenate([hit_indices, miss_indices]), kind="stable"
        )
        ids, offsets = lists_to_buffers(
            word_token_ids.take(inverse_order[words.indices.to_numpy()])
        )
        encoded = pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": ids_to_list_array(ids, offsets[doc_offsets]),
            }
        )
        yield (
            encoded.append_column("decoded", bpe.spell(encoded["ids"]))
            if with_decoded
            else encoded
        )


def _decode_batches(batches: Batches, tokenizer: str, text_col: str) -> Batches:
    for batch in batches:
        for row_slice in iter_batch_slices(
            batch.columns[-1].offsets.to_numpy().astype(np.int64), _DECODE_BATCH_TOKENS
        ):
            decoded = _load_shared_bpe(tokenizer).spell(batch.columns[-1][row_slice])
            yield batch[row_slice].set_column(batch.num_columns - 1, text_col, decoded)
