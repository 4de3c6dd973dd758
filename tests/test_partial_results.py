"""Tests for the serialization of partial results sent between tasks."""

import numpy as np

from shelfcast.models import blocks


def test_count_histograms_compress_losslessly_to_under_quarter_size():
    histograms = np.random.default_rng(0).poisson(3000, (40, 1024)).astype(float)
    payload = blocks._compress(histograms)
    assert (
        np.array_equal(blocks._decompress(payload), histograms)
        and len(payload) < histograms.nbytes / 4
    )
