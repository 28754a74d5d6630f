"""The character models process texts in chunks, and the chunk size does not affect results."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from steelyard.llm import language, toxicity
from tests.llm.corpus import prose

TEXTS = pa.array(
    [
        "",
        prose(1, 20),
        "a",
        "12 -- " * 9,
        f"th{'.' * 40}e \U0001f416",
        prose(2, 20, "de"),
        "",
    ]
)
NGRAM_SHARES = {
    "e": 0.2,
    "t": 0.1,
    " ": 0.2,
    "th": 0.4,
    " th": 0.5,
    " the": 0.6,
    "th e": 0.7,
}


def cross_entropies(texts: pa.Array) -> np.ndarray:
    shares = pa.table(
        {"gram": list(NGRAM_SHARES), "share": list(NGRAM_SHARES.values())}
    )
    return language._compute_cross_entropies(
        texts, [language._build_hash_arrays(shares, 4)], 4
    )


def held_buckets(texts: pa.Array) -> np.ndarray:
    return np.sort(np.concatenate(list(toxicity._distinct_buckets_per_text(texts))))


def densities(texts: pa.Array) -> np.ndarray:
    matrix = toxicity._build_density_matrix(texts, np.unique(held_buckets(TEXTS)))
    return np.stack([matrix.rows, matrix.columns, matrix.values])


pytestmark = pytest.mark.parametrize(
    ("module", "measure"),
    [(language, cross_entropies), (toxicity, held_buckets), (toxicity, densities)],
)


@pytest.mark.parametrize("size", [1, 2, 3, 7, 64])
def test_result_is_independent_of_chunk_size(monkeypatch, module, measure, size):
    expected = measure(TEXTS)
    monkeypatch.setattr(module, "STRETCH_CHARACTERS", size)
    np.testing.assert_allclose(measure(TEXTS), expected, rtol=1e-12)


def test_peak_memory_grows_by_under_eight_bytes_per_character(
    monkeypatch, module, measure
):
    def measure_peak_bytes(text: str) -> int:
        texts = pa.array([text])
        tracemalloc.start()
        try:
            measure(texts)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    monkeypatch.setattr(module, "STRETCH_CHARACTERS", 20_000)
    text = prose(3, 1000) * 50
    assert measure_peak_bytes(text * 2) - measure_peak_bytes(text) < 8 * len(text)
