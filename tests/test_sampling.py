"""Check that dataset splits are exact, unbiased and independent of partitioning."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, run_sql
from tillwatch.operators import sampling
from tillwatch.plans import sampling as plans
from tillwatch.plans.sampling_sql import CLASS_BALANCE


def create_labelled_df(spark, non_fraud_count: int, fraud_count: int):
    return spark.range(non_fraud_count + fraud_count).withColumn(
        "is_fraud", (F.col("id") < fraud_count).cast("int")
    )


def count_by_group(df, *columns: str) -> dict[tuple, int]:
    return {
        row[:-1]: row[-1] for row in collect_sorted_rows(df.groupBy(*columns).count())
    }


def test_split_matches_full_sort_by_hash(spark):
    df = create_labelled_df(spark, 20_003, 1001)
    expected = {}
    for label in (0, 1):
        shuffled = collect_sorted_rows(
            df.filter(F.col("is_fraud") == label).select(sampling.shuffle_key(), "id")
        )
        test_end = round(0.2 * len(shuffled))
        validation_end = round(0.4 * len(shuffled))
        for rank, (_, row_id) in enumerate(shuffled):
            expected[row_id] = (
                "test"
                if rank < test_end
                else "validation" if rank < validation_end else "train"
            )
    assert (
        dict(
            collect_sorted_rows(
                sampling.with_three_way_split(df.repartition(5)), "id", "split"
            )
        )
        == expected
    )


def test_large_split_is_exact_and_uniform_across_id_ranges(spark):
    split_df = sampling.with_three_way_split(create_labelled_df(spark, 3_000_000, 0))
    assert count_by_group(split_df, "split") == {
        ("train",): 1_800_000,
        ("validation",): 600_000,
        ("test",): 600_000,
    }
    bucket_counts_df = split_df.groupBy(F.floor(F.col("id") / 10_000)).agg(
        F.count_if(F.col("split") == "train").alias("train")
    )
    assert all(
        5700 < train_count < 6300
        for (train_count,) in collect_sorted_rows(bucket_counts_df, "train")
    )


def test_different_seed_produces_different_split(spark):
    df = create_labelled_df(spark, 100, 10)
    assert collect_sorted_rows(
        sampling.with_three_way_split(df)
    ) != collect_sorted_rows(sampling.with_three_way_split(df, seed=1))


@pytest.mark.parametrize(
    ("innocents", "frauds", "held", "sampled"),
    [
        (5000, 53, (1000, 11), (420, 42)),
        (50, 50, (10, 10), (40, 40)),
        (10, 0, (2, 0), (0, 0)),
        (1, 1, (0, 0), (1, 1)),
    ],
)
def test_undersampling_is_exact_and_excludes_holdout(
    spark, innocents, frauds, held, sampled
):
    split_df = sampling.with_holdout_and_sample(
        create_labelled_df(spark, innocents, frauds)
    )
    counts = Counter(count_by_group(split_df, "split", "sampled", "is_fraud"))
    assert tuple(counts["holdout", False, label] for label in (0, 1)) == held
    assert tuple(counts["train", True, label] for label in (0, 1)) == sampled
    assert (
        counts.total()
        == sum(held) + sum(sampled) + counts["train", False, 0]
        == innocents + frauds
    )


def test_unlabelled_rows_are_unassigned_and_do_not_shift_split_boundaries(spark):
    labelled_df = create_labelled_df(spark, 500, 20)
    unlabelled_df = spark.range(1000, 1300).withColumn(
        "is_fraud", F.lit(None).cast("int")
    )
    split_rows = collect_sorted_rows(
        sampling.with_holdout_and_sample(labelled_df.union(unlabelled_df))
    )
    assert split_rows[:520] == collect_sorted_rows(
        sampling.with_holdout_and_sample(labelled_df)
    )
    assert {row[1:] for row in split_rows[520:]} == {(None, None, False)}


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_plans_split_and_sample_full_labelled_history(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    class_balance = run_sql(CLASS_BALANCE, data_dir).to_pylist()[0]
    non_fraud_count = class_balance["innocent_cnt"]
    fraud_count = class_balance["fraud_cnt"]

    split_counts = Counter(
        count_by_group(plans.stratified_split(spark, data_dir), "is_fraud", "split")
    )
    for label, class_count in enumerate((non_fraud_count, fraud_count)):
        for split_name, fraction in {
            "train": 0.6,
            "validation": 0.2,
            "test": 0.2,
        }.items():
            assert abs(split_counts[label, split_name] - fraction * class_count) <= 1

    exact_counts = Counter(
        count_by_group(
            plans.undersample_training(spark, data_dir).filter("sampled"), "is_fraud"
        )
    )
    assert exact_counts[0,] == min(
        10 * exact_counts[1,], non_fraud_count - round(non_fraud_count / 5)
    )

    approx_counts = Counter(
        count_by_group(plans.undersample_approx(spark, data_dir), "is_fraud")
    )
    target_count = min(10 * fraud_count, non_fraud_count)
    assert approx_counts[1,] == fraud_count
    assert abs(approx_counts[0,] - target_count) <= 5 * target_count**0.5
