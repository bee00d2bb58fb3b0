import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    corpus,
    ascii_lower,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows, collect_rows
from vitrine.llm import count_models, queries
from vitrine.llm.context_trie import Level, code_lengths
from vitrine.llm.count_models import score_texts
from vitrine.llm.language_models import PpmModel, UnigramModel, score_adaptively


def get_context_byte_pairs(text: str | None, order: int) -> list[tuple[bytes, int]]:
    data = b"\xff" * order + (text or "").encode() + b"\xff"
    return [(data[i - order : i], data[i]) for i in range(order, len(data))]


class ReferencePpm:
    """Byte-by-byte reference implementation of PPM with escape method C and full exclusion."""

    def __init__(self) -> None:
        self.seen = defaultdict(Counter)

    def learn(self, context: bytes, byte: int, count: int = 1) -> None:
        for start in range(len(context) + 1):
            self.seen[context[start:]][byte] += count

    def bits(self, context: bytes, byte: int) -> float:
        probability, excluded = 1.0, set()
        for start in range(len(context) + 1):
            if counts := {
                symbol: count
                for symbol, count in self.seen[context[start:]].items()
                if symbol not in excluded
            }:
                probability *= counts.get(byte, len(counts)) / (
                    sum(counts.values()) + len(counts)
                )
                if byte in counts:
                    return -math.log2(probability)
                excluded |= counts.keys()
        return -math.log2(probability / (256 - len(excluded)))


def reference_bits(
    train_texts: list[str | None], texts: list[str | None], order: int
) -> list[float]:
    model = ReferencePpm()
    for pair, count in Counter(
        pair for text in train_texts for pair in get_context_byte_pairs(text, order)
    ).items():
        model.learn(*pair, count)
    return [
        sum(
            n * model.bits(*pair)
            for pair, n in Counter(get_context_byte_pairs(text, order)).items()
        )
        for text in texts
    ]


def reference_adaptive_bits(text: str | None, order: int) -> float:
    model, bits = ReferencePpm(), 0.0
    for pair in get_context_byte_pairs(text, order):
        bits += model.bits(*pair)
        model.learn(*pair)
    return bits


def test_byte_probabilities_sum_to_one_in_every_context():
    ngrams = [
        int.from_bytes(context + bytes([byte]))
        for context, byte in get_context_byte_pairs(generate_text(1, 300), 3)
    ]
    levels = [
        Level(np.array(ngrams), np.ones(len(ngrams), int)).shortened(order)
        for order in range(4)
    ]
    for context in (b" ba", b"ne ", b"?ti", b"??a", b"???"):
        assert (
            0.5 ** code_lengths(levels, int.from_bytes(context) << 8 | np.arange(256))
        ).sum() == pytest.approx(1)


@pytest.mark.parametrize(("order", "common_keys"), [(4, 10**6), (3, 40), (6, 0)])
def test_scores_match_reference_regardless_of_broadcast_key_count(
    spark, monkeypatch, order, common_keys
):
    monkeypatch.setattr(count_models, "KEYS_PER_TASK", 50)
    train_rows = [*EDGE_CASE_ROWS[:9], (20, generate_text(5, 2_000))]
    models = UnigramModel(corpus(spark, train_rows)), PpmModel(
        corpus(spark, train_rows), order
    )
    counts = Counter(
        token
        for _, text in train_rows
        for token in [*words_of(ascii_lower(text)), None]
    )
    expected_bits = reference_bits(
        [text for _, text in train_rows], [text for _, text in EDGE_CASE_ROWS], order
    )
    expected = []
    for (doc_id, text), bits in zip(EDGE_CASE_ROWS, expected_bits):
        frequencies = np.array(
            [counts[token] for token in [*words_of(ascii_lower(text)), None]]
        )
        unigram_log_prob = np.log10(
            (frequencies + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
        ).sum()
        expected.append(
            (
                doc_id,
                len(frequencies),
                int((frequencies > 0).sum()),
                float(unigram_log_prob),
                bits,
                len((text or "").encode()) + 1,
            )
        )
    assert_same_rows(
        collect_rows(score_texts(corpus(spark, EDGE_CASE_ROWS), models, common_keys)),
        expected,
    )


@pytest.mark.parametrize("order", [1, 4, 6])
def test_adaptive_scores_match_incremental_reference(spark, order):
    expected = [
        (doc_id, reference_adaptive_bits(text, order), len((text or "").encode()) + 1)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        collect_rows(score_adaptively(corpus(spark, EDGE_CASE_ROWS), order)), expected
    )
    assert (1, 8.0, 1) in expected and score_adaptively(
        corpus(spark, []), order
    ).isEmpty()


def test_models_trained_on_empty_corpus_are_uniform(spark):
    models = UnigramModel(corpus(spark, [])), PpmModel(corpus(spark, []))
    assert collect_rows(score_texts(corpus(spark, [(1, "a b")]), models)) == [
        (1, 3, 0, 0.0, 32.0, 4)
    ]
    assert score_texts(corpus(spark, []), models).isEmpty()


def test_held_out_documents_compress_well_but_worse_than_training_documents(
    spark, medium_dir
):
    scores = queries.language_model_scores(spark, medium_dir).toPandas()
    train = scores[~scores.held_out]
    held_out = scores[scores.held_out]
    assert (train.n_known == train.n_tokens).all() and set(scores.train_tokens) == {
        train.n_tokens.sum()
    }
    assert (
        train.bits_per_byte.median() < held_out.bits_per_byte.median() < 2.6
        and (scores.score < 0).all()
    )
