"""Tests for applying vectorized functions to fixed-size tiles of rows."""

import numpy as np
import pytest

from crashcast.functions.vectors import apply_in_tiles


@pytest.mark.parametrize(
    "n_rows, in_place", [(3, [False]), (8, [True, True]), (9, [True, True, False])]
)
def test_only_padded_tiles_are_copied(n_rows, in_place):
    def sum_rows(tile):
        tiles.append(tile)
        return tile.sum(1)

    matrix = np.arange(2.0 * n_rows).reshape(-1, 2)
    tiles = []
    np.testing.assert_array_equal(apply_in_tiles(sum_rows, matrix, 4), matrix.sum(1))
    assert {tile.shape for tile in tiles} == {(4, 2)}
    assert [np.shares_memory(tile, matrix) for tile in tiles] == in_place
