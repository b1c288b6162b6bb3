from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tastemesh.models import likes
from tastemesh.sources.scratch import materialize
from tests.support import assert_rows, create_table_df


def create_vectors_df(spark, vectors: np.ndarray, id_column: str, vector_column: str):
    return materialize(
        spark.createDataFrame(
            pa.table(
                {id_column: np.arange(len(vectors)), vector_column: vectors.tolist()}
            )
        )
    )


@pytest.mark.parametrize("longest", [2, 10])
def test_user_feature_effects_match_on_array_and_row_paths(spark, monkeypatch, longest):
    monkeypatch.setattr(likes, "LONGEST_PACKED", longest)
    ratings_df = create_table_df(
        spark,
        "ratings",
        [(1, 1, 4), (1, 2, 8), (1, 3, None), (1, 9, 1), (2, 1, 2), (2, 2, None)],
    )
    ratings_df = ratings_df.selectExpr(
        "*", "double(rating) AS excess", "0D AS item_effect", "0D AS user_effect"
    )
    features_df = create_table_df(
        spark, "item_features", [(1, 7), (2, 7), (2, 8), (3, 7), (3, 8)]
    )
    assert_rows(
        likes._user_feature_effects(ratings_df, features_df),
        [(1, 1, 2.0), (1, 2, 1.0), (1, 3, 20 / 6), (2, 2, 0.5)],
    )
