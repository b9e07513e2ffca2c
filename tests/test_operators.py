"""Tests for the generic operators on non-game data, using hand-computed expected values."""

import pytest

from tabwright.operators.encoders import encode, fit_ordinal_encoding
from tabwright.operators.ordering import top_k_by_count
from tabwright.runtime import create_small_dataframe

ORDERS_SCHEMA = "id int, shop string, month int, price double"


@pytest.fixture
def orders(spark):
    rows = [
        (0, "a", 1, 8.0),
        (1, "a", 1, -1.0),
        (2, "a", 2, 6.0),
        (3, "a", 4, 0.0),
        (4, "", 2, -1.0),
    ]
    return create_small_dataframe(
        spark, [*rows, (5, None, 2, 5.0), (6, "c", None, None)], ORDERS_SCHEMA
    )


def features_by_id(block, train_df, df):
    return dict(
        block.transform(df, block.fit(train_df), "features")
        .select("id", "features")
        .collect()
    )


def test_ordinal_encoding_sorts_nulls_last_and_flags_unseen_values(orders):
    encoded_df = encode(
        orders,
        fit_ordinal_encoding(orders.filter("id < 6"), ["shop"]),
        ["shop"],
        {"code": "{}_code"},
    )
    assert dict(encoded_df.select("shop", "shop_code").collect()) == {
        "": 1,
        "a": 2,
        None: 3,
        "c": -1,
    }


def test_top_k_breaks_ties_by_item(spark):
    counts = [("x", "d", 2), ("x", "c", 9), ("x", "b", 2), ("x", "a", 1), ("y", "a", 1)]
    df = create_small_dataframe(spark, counts, "shop string, item string, n long")
    actual = top_k_by_count(df, "item", "n", 2, "shop", "rank").drop("n").collect()
    assert sorted(map(tuple, actual)) == [("x", "b", 2), ("x", "c", 1), ("y", "a", 1)]
