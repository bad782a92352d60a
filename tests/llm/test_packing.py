import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from soundmart.llm import queries
from soundmart.llm.packing import ID_TYPE, assemble_sequences, pack_documents
from soundmart.llm.packing_plan import (
    enumerate_exact_fits,
    non_negative_least_squares,
    plan_sequences,
)
from soundmart.llm.settings import load_word_tokenizer_config
from soundmart.llm.tokenizing import Encoder
from tests.llm.corpora import TextGenerator, documents
from tests.support.compare import to_multiset, fetch_sql_rows


def encode_texts(texts):
    tokenizer = Tokenizer.from_str(load_word_tokenizer_config().definition)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


@pytest.mark.parametrize("by_word", [True, False])
def test_token_ids_match_full_text_encoding(by_word):
    generator = TextGenerator(12)
    fragments = [
        *" \n\t\x0b\xa0\x1c\u2028\u0301'.7İΣ字🎧\0",
        "  ",
        "s",
        "ll",
        "e",
        "Word",
        "<|endoftext|>",
    ]
    texts = [
        "".join(generator.choices(fragments, k=generator.randint(0, 20)))
        for _ in range(3000)
    ]
    encoder = Encoder(replace(load_word_tokenizer_config(), by_word=by_word))
    encoded = [
        ids.tolist()
        for batch in (texts[:1000], texts[1000:])
        for ids in encoder.encode(pa.array(batch))
    ]
    assert encoded == encode_texts(texts)


def test_enumerates_each_exact_fit_once():
    expected = [
        sizes
        for sizes in combinations_with_replacement(range(13), 4)
        if sum(sizes) == 12
    ]
    assert to_multiset(enumerate_exact_fits(12, 4).tolist()) == to_multiset(expected)


@pytest.mark.parametrize("seed", range(8))
def test_nnls_solution_is_optimal_and_plan_assigns_each_piece_once(seed):
    rng = np.random.default_rng(seed)
    histogram = np.append(
        0, rng.integers(0, 10 ** (1 + seed), 32) * (rng.random(32) < 0.7)
    )
    exact_fits = enumerate_exact_fits(32, 3)
    selected, repeats = non_negative_least_squares(exact_fits, histogram)
    matrix = np.array([np.bincount(sizes, minlength=33)[1:] for sizes in exact_fits]).T
    neg_gradient = (
        matrix.T @ (histogram[1:] - matrix[:, selected] @ repeats) / histogram.max()
    )
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1e-6
        and np.abs(neg_gradient[selected]).max() < 1e-6
    )

    planned_counts = Counter()
    for pattern in plan_sequences(histogram, 3):
        assert sum(pattern.sizes.elements()) <= 32
        planned_counts.update(
            {size: count * pattern.repeats for size, count in pattern.sizes.items()}
        )
    assert planned_counts == Counter(dict(enumerate(histogram)))


def test_packing_round_trips_and_is_independent_of_partitioning(spark):
    generator = TextGenerator(13)
    texts = [None, "", "a " * 63, "a " * 64, generator.prose(5000)]
    texts += [generator.prose(generator.randint(1, 30)) for _ in range(300)]
    packed_df = pack_documents(
        documents(spark, texts), load_word_tokenizer_config(), 64
    )
    repartitioned_df = pack_documents(
        documents(spark, texts).repartition(3), load_word_tokenizer_config(), 64
    )
    assert to_multiset(packed_df) == to_multiset(repartitioned_df)

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 64, pad_id=7).collect()
    }
    restored = defaultdict(list)
    for piece in sorted(packed_df.collect()):
        token_ids = np.frombuffer(sequences[piece.sequence_id].ids, ID_TYPE)
        restored[piece.doc_id] += token_ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert list(restored.values()) == encode_texts(texts)
    assert sorted(sequences) == list(range(len(sequences)))


@pytest.mark.parametrize(("words", "padding"), [(15, 0), (16, 47), (0, 0)])
def test_sequence_is_padded_unless_length_is_power_of_two(spark, words, padding):
    packed_df = pack_documents(
        documents(spark, ["a " * words]), load_word_tokenizer_config(), 64
    )
    (sequence,) = assemble_sequences(packed_df, 64, pad_id=7).collect()
    assert (
        np.frombuffer(sequence.ids, ID_TYPE).tolist()
        == encode_texts(["a " * words])[0] + [7] * padding
    )


def test_query_packs_each_token_once_with_low_padding(spark, medium_dir):
    texts = dict(fetch_sql_rows(medium_dir, "SELECT doc_id, text FROM documents"))
    token_ids = dict(zip(texts, encode_texts(texts.values())))
    pieces = queries.packed_pieces(spark, medium_dir).collect()
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces):
        expected = np.array(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert piece[1:5] == (
            doc_lengths[piece.doc_id],
            len(expected),
            zlib.crc32(expected),
            len(token_ids[piece.doc_id]),
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    assert max(
        sequence_lengths.values()
    ) <= 2048 and sequence_lengths.total() > 0.98 * 2048 * len(sequence_lengths)
