import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from soundmart.llm.batches import WordCache, iter_text_slices
from soundmart.llm.words import hash_words, shingles
from tests.llm.corpora import words_of

TEXTS = st.lists(st.text("abAé İ\n\t.-_7字🎧\0", max_size=30), min_size=1, max_size=6)


def assert_one_to_one(hashes, values):
    pairs = {
        pair
        for row, expected in zip(hashes, values, strict=True)
        for pair in zip(row, expected, strict=True)
    }
    assert (
        len(pairs)
        == len({hashed for hashed, _ in pairs})
        == len({value for _, value in pairs})
    )


@given(TEXTS)
@settings(database=None, deadline=None)
def test_word_hashes_are_one_to_one_and_independent_of_batching(texts):
    unbatched = [row for text in texts for row in hash_words(pa.array([text]))]
    assert_one_to_one(
        [*hash_words(pa.array(texts)), *unbatched], list(map(words_of, texts)) * 2
    )
    assert_one_to_one(
        hash_words(pa.array(texts), with_punctuation=True),
        [text.lower().split() for text in texts],
    )


@given(TEXTS)
@settings(database=None, deadline=None)
def test_shingles_do_not_cross_document_boundaries(texts):
    doc_words = map(words_of, texts)
    expected = [
        [tuple(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        for words in doc_words
    ]
    assert_one_to_one(shingles(hash_words(pa.array(texts)), 3), expected)


def test_slices_cover_batch_and_split_after_long_text():
    texts = pa.array(["a" * 300, "b" * 5000, "", "c", "d" * 300])
    assert [
        texts[row_slice].to_pylist() for row_slice in iter_text_slices(texts, 4000)
    ] == [["a" * 300, "b" * 5000], ["", "c", "d" * 300]]


def test_word_cache_computes_only_cache_misses():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words)
        return pa.array(map(len, words), pa.int64())

    cache = WordCache(compute_lengths, capacity=2)
    assert cache(pa.array(["a", "bb", "a", "ccc"])).to_pylist() == [1, 2, 1, 3]
    assert cache(pa.array(["ccc", "bb", "", "a"])).to_pylist() == [3, 2, 0, 1]
    assert cache_misses == ["a", "bb", "ccc", "ccc", ""]
