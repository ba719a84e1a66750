"""The persisted table of current listings, which batch and streaming jobs upsert into."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shopclock.domain import WEIGHT_COLUMN
from shopclock.operators.listings import explode_entries, filter_open_listings
from shopclock.operators.versions import get_old_and_new_rows
from shopclock.sinks.keyed_table import INITIAL_VERSION, KeyedTable, MergeRule
from shopclock.sources.tables import read_table

LISTING_COLUMNS = (
    "business_id",
    "name",
    "city",
    "state",
    "postal_code",
    "is_open",
    "hours",
)

# Ordering columns that determine the latest version of a listing.
LISTING_ORDER = ("changed_at", "update_id")
LISTING_RULE = MergeRule(
    ["business_id"],
    best_first="changed_at DESC, update_id DESC",
    exists="NOT is_deleted",
)


def read_initial_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``businesses`` in the update schema, as initial versions that sort before all real updates."""
    return read_table(spark, data_dir, "businesses").select(
        *LISTING_COLUMNS,
        lit(None).cast("timestamp").alias("changed_at"),
        lit(None).cast("bigint").alias("update_id"),
        lit(False).alias("is_deleted"),
    )


def open_listing_table(spark: SparkSession, data_dir: str, path: str) -> KeyedTable:
    """Open the table at ``path``, seeding it with the initial listings if it is new."""
    initial_listings = read_initial_versions(spark, data_dir).withColumn(
        WEIGHT_COLUMN, lit(1)
    )
    table = KeyedTable(spark, path, initial_listings.schema, LISTING_RULE)
    table.commit(INITIAL_VERSION, initial_listings)
    return table


def upsert_listings(table: KeyedTable, updates: DataFrame) -> None:
    """Commit updates that are newer than the stored listings, along with retractions of the rows they replace.

    This is idempotent, since replayed updates are no longer newer than the stored listings.
    """
    changed = get_old_and_new_rows(
        table.lookup(updates).drop(WEIGHT_COLUMN), updates, "business_id", LISTING_ORDER
    )
    changelog = changed.select(
        explode_entries({-1: "old", 1: "new"}, WEIGHT_COLUMN, "listing")
    )
    table.commit(
        table.version() + 1,
        changelog.filter("listing IS NOT NULL").select("listing.*", WEIGHT_COLUMN),
    )


def read_open_listing_changes(table: KeyedTable, since: int) -> DataFrame:
    """Return listings added to (``weight`` 1) or removed from (-1) the reports' input after version ``since``."""
    return filter_open_listings(table.committed_after(since).filter("NOT is_deleted"))
