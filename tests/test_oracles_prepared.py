"""Imputation, banding, encoding and feature jobs against DuckDB statements."""

import pytest

from tests.compare import assert_same_rows, data_root, duck
from tabkit.plans import prepared

CASES = [
    (prepared.frequency_impute, prepared.IMPUTED_CELLS_SQL),
    (prepared.distinct_levels, prepared.CODE_DICTIONARY_SQL),
    (prepared.prepare_listings, prepared.ENCODED_LISTINGS_SQL),
    (prepared.label_encode, prepared.ENCODED_CODES_SQL),
    (prepared.class_distribution, prepared.CATEGORY_SHARES_SQL),
    (prepared.describe_imputed, prepared.IMPUTED_NUMERIC_SUMMARY_SQL),
    (prepared.missing_share_imputed, prepared.IMPUTED_MISSING_SHARE_SQL),
    (prepared.encoded_correlation, prepared.ENCODED_CORRELATIONS_SQL),
    (prepared.rank_scores, prepared.BRAND_CORRELATION_RANKS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, fn, sql, sf):
    root = data_root(sf)
    assert_same_rows(fn(spark, root), duck(root), sql)


SAMPLING_CASES = [
    (prepared.stratified_split, prepared.STRATIFIED_SPLIT_SQL),
    (prepared.split_shapes, prepared.SPLIT_SHAPES_SQL),
    (prepared.class_imbalance, prepared.TRAIN_IMBALANCE_SQL),
    (prepared.balanced_sample, prepared.BALANCED_BAGS_SQL),
]


@pytest.mark.parametrize("fn,sql", SAMPLING_CASES, ids=[f.__name__ for f, _ in SAMPLING_CASES])
def test_sampling_matches_sql(spark, fn, sql):
    root = data_root("sf0.01")
    assert_same_rows(fn(spark, root), duck(root), sql)


MORE_CASES = [
    (prepared.label_decode, prepared.DECODED_NAMES_SQL),
    (prepared.features_and_label, prepared.LABELLED_FEATURES_SQL),
    (prepared.standardize, prepared.STANDARDIZED_FEATURES_SQL),
    (prepared.frequency_tables_cleaned, prepared.TEXT_SHARES_BY_STAGE_SQL),
    (prepared.group_summary, prepared.CLASS_SUMMARY_TEXT_SQL),
]


@pytest.mark.parametrize("fn,sql", MORE_CASES, ids=[f.__name__ for f, _ in MORE_CASES])
def test_more_matches_sql(spark, fn, sql):
    root = data_root("sf0.01")
    assert_same_rows(fn(spark, root), duck(root), sql)


def test_class_density_matches_sql(spark):
    from tabkit.plans import cleaned

    root = data_root("sf0.01")
    assert_same_rows(cleaned.class_density_cleaned(spark, root), duck(root), cleaned.KERNEL_DENSITY_SQL, rel=1e-7)
