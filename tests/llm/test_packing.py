import math
import zlib
from dataclasses import replace
from itertools import accumulate, groupby, pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from chartprep.llm import queries
from chartprep.llm.packing import (
    CutSearch,
    PackingRules,
    pack_documents,
    padded_sequences,
)
from chartprep.llm.tokenizing import tokenizer_file
from chartprep.sources.tables import read_source
from tests.llm.corpora import count_row_occurrences, read_sorted_texts

TOKENIZER_PATH = tokenizer_file(queries.TRAINING_VOCABULARY)


@given(
    st.lists(
        st.tuples(st.integers(1, 12), st.sampled_from([0, 3, 20])),
        min_size=1,
        max_size=40,
    )
)
def test_cut_search_cost_matches_exhaustive_search(gaps):
    penalties = dict(
        zip(accumulate(gap for gap, _ in gaps), (cost for _, cost in gaps), strict=True)
    )
    min_cost = {0: 0}
    for pos in penalties:
        min_cost[pos] = penalties[pos] + min(
            min_cost[i] + 12 - (pos - i) for i in min_cost if pos - i <= 12
        )
    batch_search = CutSearch(12)
    incremental_search = CutSearch(12)
    incremental_cuts = [0]
    batch_search.extend(penalties, penalties.values())
    cuts = batch_search.settle(is_end=True)
    for pos, cost in penalties.items():
        incremental_search.extend([pos], [cost])
        incremental_cuts += incremental_search.settle()[1:]
    assert incremental_cuts + incremental_search.settle(is_end=True)[1:] == cuts
    assert (cuts[0], cuts[-1]) == (0, max(penalties)) and max(np.diff(cuts)) <= 12
    assert (
        sum(12 - (stop - start) + penalties[stop] for start, stop in pairwise(cuts))
        == min_cost[max(penalties)]
    )


def test_packed_pieces_cover_corpus_in_order_with_low_padding(
    spark, corpus_dir, word_tokenizer
):
    pieces = queries.packed_pieces(spark, corpus_dir).collect()
    pieces.sort(key=lambda piece: (piece.sequence_id, piece.offset))
    remaining = iter(pieces)
    for doc_id, text in read_sorted_texts(corpus_dir):
        ids = np.array(
            [*word_tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        consumed = 0
        while consumed < len(ids):
            piece = next(remaining)
            assert (piece.doc_id, piece.start, piece.doc_tokens) == (
                doc_id,
                consumed,
                len(ids),
            )
            assert piece.ids_crc32 == zlib.crc32(
                ids[consumed : consumed + piece.length]
            )
            consumed += piece.length
    assert next(remaining, None) is None

    sequences = [
        list(group) for _, group in groupby(pieces, lambda piece: piece.sequence_id)
    ]
    for sequence in sequences:
        *offsets, total = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets and total <= 2048
    assert len(sequences) <= 1.02 * math.ceil(
        sum(piece.length for piece in pieces) / 2048
    )


def test_cuts_prefer_document_then_sentence_then_word_boundaries(corpus):
    def get_piece_lengths(*texts):
        rules = PackingRules(
            length=8, sentence_penalty=2, forced_penalty=5, forced_stride=1
        )
        pieces = pack_documents(corpus(*texts), TOKENIZER_PATH, 1, rules).collect()
        return [(piece.sequence_id, piece.length) for piece in pieces]

    assert get_piece_lengths("a b c d", "a. b c") == [(0, 5), (1, 5)]
    assert get_piece_lengths("a b c d e. a b c d e") == [(0, 6), (1, 6)]
    assert get_piece_lengths("a " * 15) == [(0, 8), (1, 8)]


def test_packing_is_independent_of_stretch_tokens_partitioning_and_batch_size(
    spark, tiny_dir, configure
):
    docs = read_source(spark, tiny_dir, "documents")
    rules = PackingRules(run_docs=60, stretch_tokens=20_000)
    baseline = count_row_occurrences(pack_documents(docs, TOKENIZER_PATH, 1, rules))
    for stretch_tokens in (300, 10**9):
        assert (
            count_row_occurrences(
                pack_documents(
                    docs,
                    TOKENIZER_PATH,
                    1,
                    replace(rules, stretch_tokens=stretch_tokens),
                )
            )
            == baseline
        )
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    assert (
        count_row_occurrences(
            pack_documents(docs.repartition(5), TOKENIZER_PATH, 1, rules)
        )
        == baseline
    )
    assert len({(piece[4], piece[5]) for piece in baseline}) == baseline.total()


def test_sequences_are_padded_unless_length_is_power_of_two(corpus):
    pieces = pack_documents(
        corpus("a b", "a b c", "a b c d e f g"),
        TOKENIZER_PATH,
        1,
        PackingRules(length=10),
    )
    first, second = sorted(padded_sequences(pieces, 10, pad_id=9).collect())
    assert (
        first.n_tokens,
        first.offsets,
        np.frombuffer(first.ids, "<u4")[6:].tolist(),
    ) == (7, [0, 3], [1, 9, 9, 9])
    assert (second.n_tokens, len(second.ids)) == (8, 32)
