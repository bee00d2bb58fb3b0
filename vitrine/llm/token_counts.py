"""Exact token counts with a fast path for pre-tokens that encode as a single token.

A string in a BPE vocabulary does not always encode as that token, because the merge order may split it differently.
Each string is therefore encoded once before the job to verify which ones produce a single token. A pre-token that
matches a verified string counts as one token, and only the rest go through BPE merging.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from vitrine.llm import ragged
from vitrine.llm.batches import Columns, annotate
from vitrine.llm.vocabularies import CachedEncoder, Vocabulary


def find_whole_tokens(vocabulary: Vocabulary) -> pa.Array:
    """Return the vocabulary strings that are valid pre-tokens and encode as exactly one token on their own."""
    strings = pc.unique(pa.array(vocabulary.strings(), pa.large_string()))
    with_and_without_space = pa.concat_arrays(
        [strings, pc.utf8_slice_codeunits(strings, 1)]
    )
    candidates = strings.filter(
        pc.is_in(strings, vocabulary.split(with_and_without_space).vocabulary)
    )
    return candidates.filter(np.diff(vocabulary.encode(candidates)[1]) == 1)


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    whole_tokens: pa.Array | None = None,
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return `passthrough_cols`, `n_bytes`, `n_tokens` and `n_shortcut` (tokens counted by the fast path) per row.

    Counts match the tokenizer's output for the full text, without added special tokens. Null text is treated as empty
    and has zero tokens. Null ids and duplicate rows are preserved, and no shuffle is needed. Pass `whole_tokens` to
    reuse a precomputed result of `find_whole_tokens`.
    """
    whole_tokens = (
        find_whole_tokens(vocabulary) if whole_tokens is None else whole_tokens
    )
    count_batch = partial(_count, vocabulary, whole_tokens, CachedEncoder(vocabulary))
    return annotate(
        docs,
        count_batch,
        "n_bytes long, n_tokens long, n_shortcut long",
        passthrough_cols,
        batch_bytes=4 << 20,
    )


def _count(
    vocabulary: Vocabulary,
    whole_tokens: pa.Array,
    encoder: CachedEncoder,
    texts: pa.Array,
) -> Columns:
    pretokens = vocabulary.split(texts)
    is_whole = pc.is_in(pretokens.vocabulary, whole_tokens).to_numpy(
        zero_copy_only=False
    )
    counts = np.ones(len(is_whole), np.int64)
    counts[~is_whole] = np.diff(
        encoder.encode(pretokens.vocabulary.filter(~is_whole))[1]
    )
    return {
        "n_bytes": pc.binary_length(texts),
        "n_tokens": ragged.segment_sums(counts[pretokens.ids], pretokens.offsets),
        "n_shortcut": ragged.segment_sums(is_whole[pretokens.ids], pretokens.offsets),
    }
