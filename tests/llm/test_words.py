"""Test vectorised word splitting and token counting against reference implementations."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from retailrec.llm.arrays import chunk_slices, unpack_binary_array
from retailrec.llm.tokens import Tokenizer, read_rank_file
from retailrec.llm.words import Words, find_word_starts
from tests.llm.corpus import tokenize

TEXTS = st.lists(
    st.none() | st.text("aAbs'1.éÉ😀\0  \n\t\r\x0b\x1c\x85\u00a0", max_size=40)
)


def same_partition(left, right):
    """Return whether grouping positions by value gives the same groups in both sequences."""
    return len(set(left)) == len(set(right)) == len(set(zip(left, right, strict=True)))


@given(TEXTS)
@settings(deadline=None, database=None)
def test_hashes_match_if_and_only_if_words_match(texts):
    words = Words.between_blanks(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [tokenize(text) for text in texts]
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    assert same_partition(
        words.hashes.tolist(), [word for tokens in expected for word in tokens]
    )
    bigrams = [bigram for tokens in expected for bigram in zip(tokens, tokens[1:])]
    assert same_partition(words.shingles(2)[1].tolist(), bigrams)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_byte_offsets_match_with_and_without_hashing(texts):
    column = pa.array(["sliced off", *texts], pa.string())[1:]
    words, (offsets, starts) = Words.between_blanks(column), find_word_starts(
        *unpack_binary_array(column)
    )
    assert (offsets.tolist(), starts.tolist()) == (
        words.offsets.tolist(),
        words.starts.tolist(),
    )


def test_alphanumeric_words_ignore_case_and_punctuation_in_any_script():
    words = Words.alphanumeric(pa.array(["«Été», 2 fois—OUI!", "été 2 fois oui"]))
    assert words.hashes[:4].tolist() == words.hashes[4:].tolist()


def test_chunk_slices_cover_each_text_once():
    texts = pa.array(["a" * 900, None, "", "b" * 5_000, "c"])
    chunks = chunk_slices(texts, 1_000)
    assert len(chunks) == 3
    assert [
        text for chunk in chunks for text in texts[chunk].to_pylist()
    ] == texts.to_pylist()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer(read_rank_file())


@given(TEXTS)
@settings(deadline=None, database=None)
def test_token_count_matches_encoded_length(tokenizer, texts):
    counts = tokenizer.count(pa.array(texts, pa.string()))
    assert counts.tolist() == [len(tokenizer.encode(text or "")) for text in texts]
