"""Queries that replay a data directory's tables through the streaming jobs in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from gablemark.market.catalog import Analyses
from gablemark.monitoring.ledger import Ledger
from gablemark.session import new_scratch_dir
from gablemark.sources.tables import read_table
from gablemark.streaming.experiments import Conversions
from gablemark.streaming.listings import CurrentListings, PriceChanges, SnapshotIngest
from gablemark.valuation.training import train_model
from gablemark.warehouse.state import Warehouse
