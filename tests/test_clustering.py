"""Clustering properties: sizes and costs agree with the centres, the
saved model scores the same in batch and in a stream, and the search
returns one row per grid point."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from kestrel.plans import posts as plans


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    model, features = plans.fitted_hashed_model(spark, sf001)
    return model, features


def test_embedded_features_have_requested_size(spark, odd):
    feats = plans.embedded_post_features(spark, odd, dim=16)
    sizes = {r.features.size for r in feats.select("features").collect()}
    assert sizes == {16}
    assert feats.count() == plans.posts(spark, odd).count()
