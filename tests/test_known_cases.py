"""Operators on tiny tables with answers worked out by hand."""

import pytest


@pytest.fixture(scope="module")
def xzk(spark):
    # x = 1, 2, 4, 9; z = 2, 1, 7, 8; k constant; class column for grouping.
    rows = [(1, "a", 1.0, 2.0, 5.0), (2, "a", 2.0, 1.0, 5.0), (3, "a", 4.0, 7.0, 5.0), (4, "a", 9.0, 8.0, 5.0)]
    return spark.createDataFrame(rows, "id long, cls string, x double, z double, k double")


def test_summary(xzk):
    from labelscope.operators.stats import describe_numeric

    row = {r.feature: r for r in describe_numeric(xzk, ["x", "k"]).collect()}["x"]
    assert (row.n, row.mean, row.min, row.max) == (4, 4.0, 1.0, 9.0)
    assert row.stddev == pytest.approx(3.559026, abs=1e-6)


def test_correlation_and_constant_column(xzk):
    from labelscope.operators.stats import corr_matrix

    r = {(a.feature_a, a.feature_b): a.r for a in corr_matrix(xzk, ["x", "z", "k"]).collect()}
    assert r[("x", "z")] == pytest.approx(0.853409, abs=1e-6)
    assert r[("x", "k")] is None and r[("k", "k")] is None and r[("x", "x")] == 1.0


def test_minmax_and_standardise(xzk):
    from pyspark.ml.functions import vector_to_array

    from labelscope.operators.features import assemble_vector, minmax_scale, standardize

    scaled = sorted((r.scaled_x, r.scaled_k) for r in minmax_scale(xzk, ["x", "k"]).collect())
    assert [s for s, _ in scaled] == [0.0, 0.125, 0.375, 1.0]
    assert all(k is None for _, k in scaled)
    z = standardize(assemble_vector(xzk, ["x", "k"], "v"), "v", "s")
    values = sorted(tuple(r) for r in z.select(vector_to_array("s")).collect())
    assert [v[0][0] for v in values] == pytest.approx([-0.842927, -0.561951, 0.0, 1.404879], abs=1e-6)
    assert all(v[0][1] == 0.0 for v in values)


def test_label_indexing_by_frequency(spark):
    from labelscope.operators.features import label_index_table

    ints = spark.createDataFrame([(1,), (1,), (0,), (1,)], "v int")
    assert {r.v: r.label for r in label_index_table(ints, "v").collect()} == {1: 0.0, 0: 1.0}
    texts = spark.createDataFrame([("M",), ("B",)], "v string")
    assert {r.v: r.label for r in label_index_table(texts, "v").collect()} == {"B": 0.0, "M": 1.0}


def test_label_encoding_is_exact(spark):
    from labelscope.operators.clean import encode_label

    df = spark.createDataFrame([("M",), ("B",), ("m",), (None,), (" M",)], "d string")
    assert [r.nlabel for r in encode_label(df, "d", "M").collect()] == [1, 0, 0, 0, 0]


def test_target_ranking_puts_a_constant_feature_last(spark):
    from labelscope.operators.stats import target_corr_rank

    rows = [(1.0, 5.0, 0), (2.0, 5.0, 0), (3.0, 5.0, 1), (4.0, 5.0, 1)]
    df = spark.createDataFrame(rows, "x double, k double, y int")
    ranked = [(r.rank, r.feature, r.r) for r in target_corr_rank(df, ["x", "k"], "y").orderBy("rank").collect()]
    assert ranked[-1] == (3, "k", None)
    assert ranked[1] == (2, "y", 1.0)


def test_summaries_of_an_empty_table_list_every_feature(spark):
    from labelscope.operators.stats import column_ranges, describe_numeric

    empty = spark.createDataFrame([], "x double, y double")
    rows = sorted(tuple(r) for r in describe_numeric(empty, ["x", "y"]).collect())
    assert rows == [("x", 0, None, None, None, None), ("y", 0, None, None, None, None)]
    assert sorted(tuple(r) for r in column_ranges(empty, ["x", "y"]).collect()) == [("x", None, None), ("y", None, None)]


def test_vector_assembly_refuses_missing_values(spark):
    from labelscope.operators.features import assemble_vector

    df = spark.createDataFrame([(1.0, None)], "a double, b double")
    with pytest.raises(Exception):
        assemble_vector(df, ["a", "b"], "v").collect()


def test_stock_indexer_orders_by_falling_frequency(spark):
    from labelscope.operators.features import index_label

    df = spark.createDataFrame([(1,), (1,), (0,), (1,)], "v int")
    assert {r.v: r.label for r in index_label(df, "v").collect()} == {1: 0.0, 0: 1.0}
