"""Test the tagger's peak memory usage during decoding."""

import tracemalloc

import numpy as np

from millrace.llm.tagger import viterbi_decode_chunked


def test_chunked_viterbi_does_not_copy_emissions_per_tag():
    rng = np.random.default_rng(0)
    emission_chunks = rng.normal(size=(40, 384, 9))
    transitions = rng.normal(size=(9, 9))
    tracemalloc.start()
    try:
        viterbi_decode_chunked([list(emission_chunks)], transitions)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 5 * emission_chunks.nbytes
