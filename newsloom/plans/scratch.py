"""Scratch stores initialized from a dataset."""

from pyspark.sql import SparkSession

from newsloom.sources.dataset import read_table, table_path
from newsloom.sources.store import Store

#: The dataset tables that hold a store's state.
STATE_TABLES = ("articles", "search_docs", "landing_lines", "archive_lines")


def load_store(store: Store, data_dir: str, *tables: str) -> Store:
    """Seed a store from a subset of ``STATE_TABLES``. Keyed tables are read in place; lines go into daily files."""
    if "articles" in tables:
        store.articles.adopt(table_path(data_dir, "articles"))
    if "search_docs" in tables:
        store.documents.adopt(table_path(data_dir, "search_docs"))
    if "landing_lines" in tables:
        store.landing.load_lines(read_table(store.spark, data_dir, "landing_lines"))
    if "archive_lines" in tables:
        store.archive.load_lines(read_table(store.spark, data_dir, "archive_lines"))
    return store


def create_scratch_store(spark: SparkSession, data_dir: str, *tables: str) -> Store:
    """Create a store in the shared directory, seeded from the given tables."""
    return load_store(Store.scratch(spark), data_dir, *tables)
