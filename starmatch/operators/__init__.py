"""Core recommender operators, which take DataFrames and return DataFrames or fitted models.

- Data preparation: ``ratings``, ``matrix``, ``feed``, ``core`` and ``profiling``.
- Similarity by shared raters: ``sets``, then ``lsh``, ``jaccard``, ``nearest_sets`` and ``duplicates``.
- Neighborhood predictors: ``cold_start`` and ``pearson``, then ``item_cf``, ``residual_cf`` and ``user_cf``.
- Rating model: ``features``, ``boosting``, ``attribution`` and ``hybrid``.
- Iterative training: ``alternation`` and ``rating_grid``, then ``biases`` and ``factors``.
- Top-k recommendations: ``recommend``, and ``latent_search`` on top of ``vector_search``.
- Evaluation metrics for all of the above: ``evaluation``.

Operators that stage tables or size their query plan do so eagerly when called; the DataFrames they return are lazy.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
