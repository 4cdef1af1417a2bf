"""Test distributed order statistics and sampling against their single-partition equivalents."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketmill.operators import ranking
from marketmill.operators.sampling import uniform_sample
from tests.comparing import assert_same_rows


@pytest.fixture(autouse=True)
def many_ranges(settings):
    """Disable AQE coalescing so small inputs span several range partitions, like large ones."""
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def make_customers_df(spark, count):
    rng = random.Random(count)
    rows = [
        (
            f"{rng.choice('aZé😀')}{n}",
            rng.choice([1, 1, 1, 2]),
            rng.choice([None, -1.5, n / 7]),
        )
        for n in range(count)
    ]
    return spark.createDataFrame(rows, "id string, visits bigint, spend double")


@pytest.mark.parametrize("count", [0, 1, 4, 7, 1003])
def test_exact_ntiles_match_window_ntile(spark, count):
    df = make_customers_df(spark, count)
    measures = ["visits", "spend"]
    ntiles = ranking.exact_ntiles(df, count, measures, "id", 5)
    expected = (F.ntile(5).over(Window.orderBy(measure, "id")) for measure in measures)
    assert_same_rows(
        df.select("id", *(ntiles[measure] for measure in measures)).collect(),
        df.select("id", *expected).collect(),
    )


@pytest.mark.parametrize("count", [0, 3, 500])
def test_global_row_number_matches_window_row_number(spark, count):
    df = make_customers_df(spark, count)
    order_by = [F.desc("spend"), "id"]
    expected = df.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    assert_same_rows(
        ranking.with_global_row_number(df, order_by, "place").collect(),
        expected.collect(),
    )


def test_exact_median_of_groups_spanning_partitions(spark):
    rng = random.Random(5)
    groups = {
        "hot": [float(rng.randrange(400)) for _ in range(2000)],
        "single": [3.0],
        "pair": [1.0, 2.0],
        "tied": [1.0, 5.0, 5.0, 9.0],
        "split": [1.0, 1.0, 4.0, 4.0],
        "odd": [1.0, 1.0, 2.0, 7.0, 7.0],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    medians = ranking.exact_median(
        spark.createDataFrame(rows, "g string, v double"), ["g"], "v"
    )
    assert dict(medians.collect()) == {
        g: statistics.median(v) for g, v in groups.items()
    }


@pytest.fixture
def population(spark):
    """Return 30,000 rows: a third identical, a third in groups of ten duplicates, a third unique."""
    kind = F.col("id") % 3
    value = F.when(kind == 1, F.floor(F.col("id") / 30)).when(kind == 2, F.col("id"))
    return spark.range(30_000).select(kind.alias("kind"), value.alias("value"))


def test_duplicate_rows_are_sampled_independently(population):
    sample = Counter(uniform_sample(population, 6000, seed=42).collect())
    assert sample.total() == 6000
    assert sample <= Counter(population.collect())
    kind_counts = Counter(row.kind for row in sample.elements())
    assert [kind_counts[kind] for kind in range(3)] == pytest.approx(
        [2000] * 3, abs=130
    )
    sampled_group_count = sum(row.kind == 1 for row in sample)
    assert sampled_group_count == pytest.approx(1000 * (1 - 0.8**10), abs=40)


def test_sample_depends_on_seed_but_not_partitioning(population):
    sample = uniform_sample(population, 500, seed=42).collect()
    assert uniform_sample(population.repartition(5), 500, seed=42).collect() == sample
    assert uniform_sample(population, 500, seed=43).collect() != sample


@pytest.mark.parametrize("size", [0, 1, 29_999, 30_000, 50_000])
def test_sample_has_the_exact_size(population, size):
    assert uniform_sample(population, size, seed=1).count() == min(size, 30_000)
