"""Jobs over raw and cleaned adverts against DuckDB statements of the same results."""

import pytest

from tests.compare import assert_same_rows, data_root, duck
from tabkit.plans import cleaned, raw

CASES = [
    (raw.head, raw.FIRST_FIVE_ADVERTS_SQL),
    (raw.tail, raw.LAST_FIVE_ADVERTS_SQL),
    (raw.column_extent, raw.CRAWL_EXTENT_SQL),
    (raw.key_uniqueness, raw.KEY_OCCURRENCES_SQL),
    (raw.reject_duplicate_keys, raw.DUPLICATE_KEYS_SQL),
    (raw.table_profile, raw.TABLE_PROFILE_SQL),
    (raw.describe, raw.NUMERIC_SUMMARY_SQL),
    (raw.format_decimals, raw.NUMERIC_SUMMARY_TEXT_SQL),
    (raw.value_counts, raw.BRAND_FREQUENCIES_SQL),
    (raw.frequency_tables, raw.TEXT_FREQUENCIES_SQL),
    (raw.missing_share, raw.MISSING_SHARE_SQL),
    (raw.null_mask, raw.MISSING_PRESENT_COUNTS_SQL),
    (raw.unpivot, raw.MISSING_FLAGS_SQL),
    (raw.low_variation_columns, raw.LOW_VARIATION_SQL),
    (raw.drop_columns, raw.KEPT_COLUMNS_SQL),
    (raw.lowercase, raw.LOWER_TITLES_SQL),
    (raw.keyword_relabel, raw.KEYWORD_MATCHES_SQL),
    (raw.recode_groups, raw.BRAND_GROUPS_SQL),
    (raw.sentinel_to_null, raw.PLACEHOLDER_TO_NULL_SQL),
    (raw.ratio_feature, raw.PRICE_PER_PS_SQL),
    (raw.threshold_filter, raw.PRICE_PER_PS_AT_MOST_300_SQL),
    (raw.range_filter, raw.PLAUSIBLE_ADVERTS_SQL),
    (raw.bin_values, raw.BANDS_SQL),
    (raw.plausibility_funnel, raw.FILTER_FUNNEL_SQL),
    (cleaned.clean_adverts, cleaned.CLEANED_ADVERTS_SQL),
    (cleaned.label_adverts, cleaned.ADVERTS_PER_LABEL_SQL),
    (cleaned.brand_class_summary, cleaned.BRAND_CLASS_SUMMARY_SQL),
    (cleaned.describe_cleaned, cleaned.CLEANED_NUMERIC_SUMMARY_SQL),
    (cleaned.missing_share_cleaned, cleaned.CLEANED_MISSING_SHARE_SQL),
    (cleaned.correlation_matrix_cleaned, cleaned.CLEANED_CORRELATIONS_SQL),
    (cleaned.rule_confusion_matrix, cleaned.RULE_CONFUSION_SQL),
    (cleaned.rule_classification_report, cleaned.RULE_REPORT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, fn, sql, sf):
    root = data_root(sf)
    assert_same_rows(fn(spark, root), duck(root), sql)
