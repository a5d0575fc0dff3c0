"""End-to-end pipelines over the tables in a data directory. Outputs go to shared scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from gablemark.market.catalog import Analyses
from gablemark.operators.joins import lookup
from gablemark.session import new_scratch_dir
from gablemark.sources.tables import read_table, table_path
from gablemark.valuation.model import BoostedModel
from gablemark.valuation.split import assign_splits
from gablemark.warehouse.state import Warehouse
