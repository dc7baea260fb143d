"""The binned rows read at each boosting level are compact and produce the same histograms as dense bin codes."""

import pickle

import numpy as np
import pytest

from holdfast.models.bins import MISSING_CODE, BinningSpec, find_bins
from holdfast.models.blocks import Block, TrainingSubset
from holdfast.models.histograms import BinnedRows

ROWS, FEATURES = 20_000, 12
NODE_SPLITS = [
    (0, 0, 1, True),
    (1, 1, 1, False),
    (2, 2, 40, True),
    (3, 3, 1, False),
    (4, 11, 9, False),
]


@pytest.fixture(scope="module")
def case(spark):
    """Bin data that is mostly zero, like window features. The last feature is mostly missing."""
    rng = np.random.default_rng(0)
    values = rng.exponential(size=(FEATURES, ROWS)) * (
        rng.random((FEATURES, ROWS)) < 0.2
    )
    values[rng.random(values.shape) < 0.03] = np.nan
    values[-1, values[-1] == 0] = np.nan
    block = Block(np.zeros(ROWS), rng.integers(0, 2, ROWS, np.int8), values)
    subset = TrainingSubset(0, ROWS, 1, tuple(range(FEATURES)), ("mrr",) * FEATURES)
    [bins] = find_bins(
        spark.sparkContext.parallelize([block], 1), [BinningSpec(subset, 256)]
    )
    return BinnedRows.of(block, subset, bins), bins, np.array(bins.codes(values))


def test_binned_rows_use_less_than_one_byte_per_value(case):
    assert len(pickle.dumps(tuple(case[0]))) < ROWS * FEATURES


@pytest.mark.parametrize("wanted", [[7], [5, 10], [5, 6, 7, 8, 9]])
def test_node_histograms_match_dense_reference(case, wanted):
    (binned_rows, bins, codes), node_ids = case, np.zeros(ROWS, int)
    for split_index, (node, feature, code, missing_left) in enumerate(NODE_SPLITS):
        goes_left = np.where(
            codes[feature] == MISSING_CODE, missing_left, codes[feature] <= code
        )
        node_ids = np.where(node_ids == node, 2 * split_index + 2 - goes_left, node_ids)
    assert binned_rows.reached(NODE_SPLITS).tolist() == node_ids.tolist()

    # At a margin of 0, the Hessian is 0.25 and the gradient is +/-0.5.
    row_stats = np.column_stack(
        [np.full(ROWS, 2**16), 2**14 - 2**15 * binned_rows.y.astype(int)]
    )
    for node, actual in zip(
        wanted, binned_rows.histograms(np.zeros(ROWS), NODE_SPLITS, wanted), strict=True
    ):
        expected = np.zeros((bins.slots, 2), int)
        expected[bins.TOTAL_SLOT] = row_stats[node_ids == node].sum(axis=0)
        for feature_codes, offset, default_code in zip(codes, bins.starts, bins.usual):
            mask = (node_ids == node) & (feature_codes != default_code)
            np.add.at(expected, offset + feature_codes[mask], row_stats[mask])
        assert actual.tolist() == expected.tolist()
