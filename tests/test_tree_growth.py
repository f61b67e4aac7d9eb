"""Test histogram-based gradient-boosted trees against MLlib's GBTRegressor."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from starmatch.operators.tree_growth import BinnedDataset
from starmatch.plans.staging import literal_table
from tests.support import assert_rows_equal, to_tuples

FEATURE_LEVELS = {name: [0.0, 1.0, 2.0, 4.0, 8.0] for name in "abc"}


def make_training_df(spark, features):
    noise = np.random.default_rng(5).normal(0, 0.3, len(features))
    labels = 3 + np.sin(features[:, 0]) + features[:, 1] * features[:, 2] / 64 + noise
    schema = "label DOUBLE, a DOUBLE, b DOUBLE, c DOUBLE"
    return literal_table(spark, np.column_stack([labels, features]).tolist(), schema)


def test_boosted_trees_match_mllib(spark):
    df = make_training_df(
        spark, np.random.default_rng(4).choice(FEATURE_LEVELS["a"], (2_000, 3))
    )
    with BinnedDataset(df, FEATURE_LEVELS, 2_000) as dataset:
        model = dataset.boost(4, 3, 0.2)
    df = df.withColumn("features", array_to_vector(F.array(*FEATURE_LEVELS)))
    mllib_model = GBTRegressor(maxIter=4, maxDepth=3, stepSize=0.2).fit(df)
    assert_rows_equal(
        model.transform(df).drop("features"),
        to_tuples(mllib_model.transform(df).drop("features")),
    )
    np.testing.assert_allclose(
        model.featureImportances.toArray(), mllib_model.featureImportances.toArray()
    )


def test_tied_splits_prefer_first_feature(spark):
    features = np.random.default_rng(6).choice(FEATURE_LEVELS["a"], (2_000, 3))
    features[:, 1] = 8 - features[:, 0]
    with BinnedDataset(
        make_training_df(spark, features),
        FEATURE_LEVELS | {"b": [0.0, 4.0, 6.0, 7.0, 8.0]},
        2_000,
    ) as dataset:
        assert dataset.boost(3, 4, 0.2).featureImportances[1] == 0
