"""Spark jobs for continuous training on tabular data.

Prepare, profile, validate, transform, train, evaluate by slice, promote and score.
"""

from tabflow.spec import FeatureSpec

__all__ = ["FeatureSpec"]
