import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from tests.llm.corpus import EDGE_CASE_ROWS, corpus
from tests.support import sort_rows, collect_rows
from vitrine.llm import queries
from vitrine.llm.tables import read_table
from vitrine.llm.token_counts import count_tokens, find_whole_tokens
from vitrine.llm.vocabularies import (
    TOKENIZER_DIR_ENV_VAR,
    CachedEncoder,
    load_vocabulary,
)

VOCABULARY_FILES = [queries.COUNTING_VOCABULARY, queries.PACKING_VOCABULARY]


def reference_token_ids(file: str, texts: list[str | None]) -> list[list[int]]:
    path, texts = str(Path(os.environ[TOKENIZER_DIR_ENV_VAR], file)), [
        text or "" for text in texts
    ]
    if file.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode(
            texts, num_threads=1
        )
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize("file", VOCABULARY_FILES)
def test_pretokenization_preserves_token_ids(file):
    rng = random.Random(8)
    whitespace = [*"   \n\t\r\x0b\x1c\x85\xa0\u2003\u180e\u3000▁", " " * 17]
    fragments = [
        "the",
        "é",
        "数",
        "🧴",
        "'s",
        "'",
        "12",
        ".",
        "\x00",
        "�",
        "<s>",
        "<0x41>",
        "<|endoftext|>",
    ]
    encoder = CachedEncoder(load_vocabulary(file), max_bytes=60_000)
    for _ in range(4):
        texts = [
            "".join(rng.choices(whitespace + fragments, k=rng.randrange(12)))
            for _ in range(1_000)
        ]
        ids, offsets = encoder.encode_texts(pa.array(texts))
        assert [
            ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
        ] == reference_token_ids(file, texts)


def test_whole_tokens_exclude_vocabulary_entries_unreachable_by_merges(spark, tmp_path):
    tokens = [*tokenizers.pre_tokenizers.ByteLevel.alphabet(), "ab", "bc", "abc"]
    merges = [("a", "b"), ("b", "c"), ("a", "bc")]
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.BPE({token: i for i, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(
        add_prefix_space=False
    )
    tokenizer.decoder = tokenizers.decoders.ByteLevel()
    tokenizer.save(str(tmp_path / "tiny.json"))
    vocabulary = load_vocabulary("tiny.json", str(tmp_path))
    assert {"ab", "bc", "abc"} & set(find_whole_tokens(vocabulary).to_pylist()) == {
        "ab",
        "bc",
    }
    assert collect_rows(
        count_tokens(corpus(spark, [(1, "abc"), (2, "bc")]), vocabulary)
    ) == [(1, 3, 2, 0), (2, 2, 1, 1)]


def test_rejects_tokenizer_without_safe_pretokenization():
    with pytest.raises(ValueError, match="safely"):
        load_vocabulary("word_bpe_49k.json")


@pytest.mark.parametrize("file", VOCABULARY_FILES)
def test_counts_match_reference_tokenizer_on_edge_case_rows(spark, file):
    encoded = reference_token_ids(file, [text for _, text in EDGE_CASE_ROWS])
    expected = [
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(EDGE_CASE_ROWS, encoded)
    ]
    assert collect_rows(
        count_tokens(corpus(spark, EDGE_CASE_ROWS), load_vocabulary(file)).drop(
            "n_shortcut"
        )
    ) == sort_rows(expected)
    assert count_tokens(corpus(spark, []), load_vocabulary(file)).isEmpty()


def test_counts_match_reference_tokenizer_on_full_table(spark, medium_dir):
    docs = sorted(read_table(spark, medium_dir, "documents").collect())
    encoded = reference_token_ids(
        queries.COUNTING_VOCABULARY, [row.text for row in docs]
    )
    expected = [
        (row.doc_id, len(ids), len(ids) > 4096) for row, ids in zip(docs, encoded)
    ]
    assert (
        collect_rows(
            queries.token_counts(spark, medium_dir).select(
                "doc_id", "n_tokens", "over_limit"
            )
        )
        == expected
    )
