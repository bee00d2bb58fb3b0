import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from tests.llm.corpus import EDGE_CASE_ROWS, corpus
from tests.llm.test_token_counts import reference_token_ids
from vitrine.llm import queries
from vitrine.llm.packing import assemble_sequences, pack_documents
from vitrine.llm.packing_plan import PackingPlan, Piece, attention_cost
from vitrine.llm.tables import read_table
from vitrine.llm.vocabularies import load_vocabulary
from vitrine.storage.scratch import materialize


def test_long_windows_are_filled_from_shorter_tiers():
    windows = PackingPlan(tiers=(4, 8), ranks=1, step_tokens=8).windows(
        [14, 2, 7, 4, 3]
    )
    assert [(window.tier, window.pieces) for window in windows] == [
        (8, [Piece(0, 0, 8)]),
        (8, [Piece(2, 0, 7), Piece(1, 0, 1)]),
        (8, [Piece(0, 8, 6), Piece(1, 1, 1), Piece(4, 0, 1)]),
        (4, [Piece(3, 0, 4)]),
        (4, [Piece(4, 1, 2)]),
    ]


def test_large_pool_has_full_windows_few_splits_and_balanced_steps():
    rng = random.Random(9)
    lengths = [1 + int(rng.lognormvariate(5.5, 1.2)) for _ in range(10_000)]
    windows = list(PackingPlan().windows(lengths))
    assert {window.tier for window in windows} == {256, 512, 1024}
    assert (
        sum(
            sum(piece.length for piece in window.pieces) != window.tier
            for window in windows
        )
        <= 1
    )
    assert sum(len(window.pieces) for window in windows) < 1.1 * sum(
        -(-length // 1024) for length in lengths
    )
    loads = defaultdict(Counter)
    for window in windows:
        loads[window.step, window.tier][window.rank] += attention_cost(window.pieces)
    assert len(loads) == windows[-1].step + 1
    assert sum(8 * max(load.values()) for load in loads.values()) < 1.02 * sum(
        load.total() for load in loads.values()
    )


def test_packing_preserves_all_tokens_of_edge_case_rows(spark):
    vocabulary = load_vocabulary(queries.PACKING_VOCABULARY)
    pieces = materialize(
        pack_documents(
            corpus(spark, EDGE_CASE_ROWS), vocabulary, end_id=50256, pool_tokens=100
        )
    )
    expected_ids = [
        [*ids, 50256]
        for ids in reference_token_ids(
            queries.PACKING_VOCABULARY, [text for _, text in EDGE_CASE_ROWS]
        )
    ]
    actual_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, pos, token)
        for piece in pieces.collect()
        for pos, token in enumerate(
            np.frombuffer(piece.token_ids, "<u4").tolist(), piece.start
        )
    )
    expected_tokens = (
        (doc_id, len(ids), *indexed_token)
        for (doc_id, _), ids in zip(EDGE_CASE_ROWS, expected_ids)
        for indexed_token in enumerate(ids)
    )
    assert actual_tokens == Counter(expected_tokens)
    assert all(
        len(row.token_ids) // 4 == sum(row.lengths) <= row.tier
        for row in assemble_sequences(pieces).collect()
    )
    assert pack_documents(corpus(spark, []), vocabulary, end_id=0).isEmpty()


def test_pieces_cover_every_document_and_sequence_without_gaps(spark, medium_dir):
    pieces = queries.packed_pieces(spark, medium_dir).toPandas()
    docs = read_table(spark, medium_dir, "documents").collect()
    encoded = reference_token_ids(
        queries.PACKING_VOCABULARY, [row.text for row in docs]
    )
    ids_by_doc = {
        row.doc_id: np.array([*ids, 0], "<u4") for row, ids in zip(docs, encoded)
    }
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
    for group_col, offset_col in (("doc_id", "start"), ("sequence_id", "offset")):
        sorted_pieces = pieces.sort_values([group_col, offset_col])
        assert (
            sorted_pieces.groupby(group_col).length.cumsum()
            == sorted_pieces[offset_col] + sorted_pieces.length
        ).all()
    assert pieces.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    sequences = pieces.groupby("sequence_id").agg({"length": "sum", "tier": "max"})
    assert (
        sequences.length <= sequences.tier
    ).all() and sequences.length.sum() > 0.995 * sequences.tier.sum()
