"""Token counting with vectorized, rank-synchronous BPE, without materializing each text's token ids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farmcredit.llm.arrays.ragged import reduce_segments
from farmcredit.llm.corpus import repartition_if_small, sanitized_text
from farmcredit.llm.tokenizer.vocabulary import Vocabulary, broadcast_vocabulary


def count_bpe_tokens(vocabulary: Vocabulary, texts: pa.Array) -> np.ndarray:
    """Apply BPE to all distinct pre-tokens in the batch at once, then sum the token counts per text."""
    pretokens, text_offsets = vocabulary.split(texts)
    _, token_offsets = vocabulary.merge(pretokens.dictionary)
    return reduce_segments(
        np.add, np.diff(token_offsets)[pretokens.indices.to_numpy()], text_offsets
    )


def count_tokens(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text`` under a byte-level BPE vocabulary.

    No BOS or EOS token is added. A special token defined by the vocabulary counts as one token.
    Rows are processed independently on the map side, so ids may be null or duplicated.
    Null or empty text has 0 tokens, long text is never truncated, and empty input returns no rows.
    Other columns are preserved; an existing ``n_tokens`` is replaced.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_file)

    @F.arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        return pa.array(count_bpe_tokens(vocabulary.value, texts))

    return repartition_if_small(docs).withColumn(
        "n_tokens", token_count(sanitized_text())
    )
