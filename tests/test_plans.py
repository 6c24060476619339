"""Physical plans: pruned scans, pushed filters, one scan per profile and no Python nodes."""

import re

import pytest

from tabkit.plans import cleaned, raw

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas")


@pytest.fixture(autouse=True)
def full_metadata(spark):
    """Plan text keeps pushed filters and read schemas whole."""
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", before)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _advert_scans(plan: str) -> list[str]:
    return [s for s in re.findall(r"FileScan parquet [^\n]*", plan) if "adverts.parquet" in s]


def test_cleaning_reads_only_the_columns_it_uses(spark, root_small):
    scans = _advert_scans(_plan(cleaned.cleaned_adverts(spark, root_small)))
    assert len(scans) == 1
    columns = re.match(r"FileScan parquet \[([^\]]*)\]", scans[0]).group(1)
    read = {c.split("#")[0] for c in columns.split(",")}
    assert {"index", "price", "powerPS", "yearOfRegistration", "brand", "name", "dateCrawled"} <= read
    assert not read & {"seller", "offerType", "abtest", "model", "monthOfRegistration", "dateCreated", "nrOfPictures"}


def test_bounds_reach_the_scan(spark, root_small):
    scans = _advert_scans(_plan(raw.range_filter(spark, root_small)))
    assert len(scans) == 1
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", scans[0]).group(1)
    assert "yearOfRegistration" in pushed and "price" in pushed and "powerPS" in pushed


@pytest.mark.parametrize("job", [raw.missing_share, raw.table_profile, raw.null_mask])
def test_profiles_scan_once_for_all_columns(spark, root_small, job):
    assert len(_advert_scans(_plan(job(spark, root_small)))) == 1


@pytest.mark.parametrize(
    "job",
    [
        raw.frequency_tables,
        raw.describe,
        raw.missing_share,
        raw.bin_values,
        raw.keyword_relabel,
        cleaned.brand_class_summary,
        cleaned.correlation_matrix_cleaned,
        cleaned.class_density_cleaned,
        cleaned.label_adverts,
    ],
)
def test_no_python_in_relational_jobs(spark, root_small, job):
    assert not PYTHON_NODES.search(_plan(job(spark, root_small)))
