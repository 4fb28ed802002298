"""Test word and shingle hashing and incidence matrix products against Python references."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightmart.llm import incidence
from nightmart.llm.shingles import Ragged, hash_words, iter_chunks, build_shingles
from tests.llm.corpus import build_shingle_set, split_words

WORDS = [
    "a",
    "b",
    "a\x00",
    "\x00a",
    "é",
    "12345678",
    "123456789",
    "12345678" * 3,
    " ",
    "\n",
    "\t",
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(WORDS), max_size=25).map("".join), min_size=1
)


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_hashes_match_if_and_only_if_shingles_match(texts, shingle_size):
    sliced_array = pa.array(["not part of it", *texts], pa.string()).slice(1)
    shingle_hashes = build_shingles(hash_words(sliced_array), shingle_size).distinct()
    actual = [set(shingle_hashes.row(i).tolist()) for i in range(len(texts))]
    expected = [build_shingle_set(split_words(text), shingle_size) for text in texts]

    assert shingle_hashes.sizes.tolist() == [len(shingles) for shingles in expected]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_chunks_preserve_all_rows_without_splitting_texts():
    batch = pa.record_batch({"text": ["a" * 4, None, "b" * 25, "", "c" * 6, "d" * 6]})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([batch, batch[:0]], piece_bytes=10)
    ]
    assert chunks == [["a" * 4, None, "b" * 25], ["", "c" * 6], ["d" * 6]]


@pytest.mark.parametrize("advantage", [0, 20, 10**6], ids=["sparse", "both", "dense"])
def test_overlap_counts_match_matrix_product(monkeypatch, advantage):
    monkeypatch.setattr(incidence, "_DENSE_ADVANTAGE", advantage)
    monkeypatch.setattr(incidence, "_WORKING_CELLS", 100)
    matrix = np.random.default_rng(1).random((40, 200)) < np.linspace(0, 0.8, 200) ** 3
    sets = Ragged.of_sizes(matrix.nonzero()[1].astype(np.uint64), matrix.sum(axis=1))
    left_mask = np.arange(40) % 3 == 0

    for right_mask in (~left_mask, left_mask):
        expected = matrix[left_mask].astype(int) @ matrix[right_mask].T
        assert (incidence.count_overlaps(sets, left_mask, right_mask) == expected).all()
