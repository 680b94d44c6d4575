"""Jobs that load, conform, store and read back tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venue_analytics.operators import categories as cat
from venue_analytics.operators import release
from venue_analytics.operators import reviews as rev
from venue_analytics.schemas import REVIEW_SUMMARY
from venue_analytics.session import new_run_dir
from venue_analytics.sources import exchange
from venue_analytics.sources import ingest as ing
from venue_analytics.sources import keyed_tables as kt
from venue_analytics.sources import tables as src


DIRECTORY = ["business_id", "name", "address", "city", "state", "postal_code", "categories", "stars", "review_count"]


def ingest_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated business rows (quarantine written beside them)."""
    return ing.ingest(spark, data_dir, "businesses", new_run_dir(spark, "ingest")).valid


def ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated review rows (quarantine written beside them)."""
    return ing.ingest(spark, data_dir, "reviews", new_run_dir(spark, "ingest")).valid


def ingest_location_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One validated row per request_id (quarantine written beside them)."""
    return ing.ingest(spark, data_dir, "location_requests", new_run_dir(spark, "ingest")).valid


def dedupe_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every review, written as a table and read back."""
    current = rev.current_reviews(src.reviews(spark, data_dir))
    return kt.commit(spark, f"{new_run_dir(spark, 'reviews')}/current_reviews", current)


def city_guide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city guide, written as a table and read back."""
    guide = cat.city_guide(src.businesses(spark, data_dir))
    return kt.commit(spark, f"{new_run_dir(spark, 'guide')}/city_guide", guide)


def public_demand_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """The public demand table, written and read back."""
    demand = release.public_demand(src.location_requests(spark, data_dir))
    return kt.commit(spark, f"{new_run_dir(spark, 'release')}/public_demand", demand)


def business_directory_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The business directory, written as CSV for spreadsheet users and read back."""
    directory = src.businesses(spark, data_dir).select(*DIRECTORY)
    path = f"{new_run_dir(spark, 'directory')}/business_directory"
    exchange.write_csv(directory, path)
    return exchange.read_csv(spark, path, directory.schema)


def conform_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide review summary matched to the stored table's columns and types."""
    wide = rev.review_summary_wide(src.businesses(spark, data_dir), src.reviews(spark, data_dir))
    return kt.conform(wide, REVIEW_SUMMARY)


def preview_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten review-summary rows in (business_id, name) order."""
    summary = rev.review_summary(src.businesses(spark, data_dir), src.reviews(spark, data_dir))
    return kt.preview(summary, ["business_id", "name"], 10)


INGEST_BUSINESSES_SQL = """
SELECT * FROM businesses WHERE NOT (business_id IS NULL OR trim(business_id, ' ') = '')
  AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
"""

INGEST_REVIEWS_SQL = """
SELECT * FROM reviews WHERE NOT (review_id IS NULL OR trim(review_id, ' ') = '')
  AND NOT (business_id IS NULL OR trim(business_id, ' ') = '') AND date IS NOT NULL
  AND (stars IS NULL OR stars BETWEEN 1 AND 5)
"""

INGEST_LOCATION_REQUESTS_SQL = """
SELECT DISTINCT * FROM location_requests WHERE NOT (user_id IS NULL OR trim(user_id, ' ') = '')
  AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
"""

CONFORM_REVIEW_SUMMARY_SQL = rev.REVIEW_SUMMARY_SQL
PREVIEW_REVIEW_SUMMARY_SQL = rev.PREVIEW_REVIEW_SUMMARY_SQL
BUSINESS_DIRECTORY_SQL = f"SELECT {', '.join(DIRECTORY)} FROM businesses"
