import pickle

import numpy as np
import pytest
from scorekit.models.ensemble import TreeEnsemble


@pytest.mark.parametrize("depth", [1, 6, 9])
def test_bitset_traversal_matches_per_row_traversal(depth):
    rng = np.random.default_rng(0)
    trees = TreeEnsemble.blank(3, depth)
    rows = rng.choice([0, 1, 2, 3, np.nan], size=(101, 5))
    for tree in range(2):
        trees.set_split(
            tree, np.arange(2**depth - 1), *rng.integers(4, size=(2, 2**depth - 1))
        )
    for feature, threshold, leaf_indices in zip(
        trees.feature, trees.threshold, trees.descend(lambda f: rows[:, f], 101)
    ):
        node = np.zeros(101, int)
        for _ in range(depth):
            node = (
                2 * node + 1 + (rows[np.arange(101), feature[node]] > threshold[node])
            )
        assert np.array_equal(leaf_indices, node - (2**depth - 1))
