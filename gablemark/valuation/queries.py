"""Feature and model jobs over the tables in a data directory. Outputs go to shared scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gablemark.monitoring.ledger import Ledger
from gablemark.operators.lineage import checkpoint
from gablemark.operators.unions import union_all
from gablemark.session import new_scratch_dir
from gablemark.sources.store import Store
from gablemark.sources.tables import read_table
from gablemark.valuation import encodings, training
from gablemark.valuation.features import build_feature_matrix
from gablemark.valuation.model import BoostedModel
from gablemark.valuation.split import assign_splits
from gablemark.warehouse.state import Warehouse


def training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's holdout flag and, for training rows, its cross-validation fold."""
    return _load_listings(spark, data_dir).select(
        "hhid", "unit_price", "is_holdout", "fold"
    )


def fit_category_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the category maps for district, business circle and renovation."""
    price_stats = encodings.aggregate_price_stats(
        _load_listings(spark, data_dir), encodings.CATEGORICAL
    )
    store = Store(spark, new_scratch_dir(spark, "encodings"))
    return store.replace("cat_maps", encodings.category_lists(price_stats))


def fit_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save target encodings (smoothed mean prices) for community and business circle."""
    listings = _load_listings(spark, data_dir)
    price_stats = checkpoint(
        encodings.aggregate_price_stats(listings, encodings.TARGET_ENCODED)
    )
    target_encodings = encodings.fit_target_encodings(
        price_stats, price_stats.agg(encodings.global_mean_price()).scalar()
    )
    return Store(spark, new_scratch_dir(spark, "encodings")).replace(
        "te_maps", target_encodings
    )


def out_of_fold_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training listing's target encodings using only the other folds."""
    listings = _load_listings(spark, data_dir).filter(~col("is_holdout"))
    input_df = listings.select("hhid", "fold", "unit_price", *encodings.TARGET_ENCODED)
    return encodings.compute_out_of_fold_encodings(checkpoint(input_df))


def training_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for all listings, with categories and encodings fitted on the training rows."""
    listings = training.build_training_table(Warehouse.from_tables(spark, data_dir))
    fitted_encodings = encodings.Encodings.fit(listings.filter(~col("is_holdout")))
    return build_feature_matrix(
        listings, fitted_encodings, keep=["hhid", "is_holdout", "unit_price"]
    )


def train_linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the linear baseline and return its holdout predictions."""
    return _train_and_predict_holdout(
        spark, data_dir, "linear", training.LINEAR_BASELINE
    ).drop("p10", "p90")


def train_boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees without target encodings and return their holdout predictions."""
    return _train_and_predict_holdout(spark, data_dir, "boosted", training.BOOSTED_FULL)


def train_valuation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the production model and return its uncalibrated holdout predictions."""
    return _train_and_predict_holdout(
        spark, data_dir, "valuation", training.VALUATION_MODEL
    )


def cross_validate_valuation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valuation model's five-fold CV metrics, with their mean and standard deviation."""
    listings = training.build_training_table(Warehouse.from_tables(spark, data_dir))
    return training.cross_validate(listings, training.VALUATION_MODEL)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's share of the valuation model's total split gain."""
    listings = training.build_training_table(Warehouse.from_tables(spark, data_dir))
    return training.VALUATION_MODEL.fit(listings, ~col("is_holdout")).importance()


def score_listings_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a model, then predict calibrated intervals for all current listings."""
    listings = training.build_training_table(Warehouse.from_tables(spark, data_dir))
    location = new_scratch_dir(spark, "model")
    run = training.run_training(listings, training.VALUATION_MODEL, "valuation")
    training.publish_run(run, location, _create_ledger(spark))
    scored_df = BoostedModel.load(spark, location).price(listings)
    return scored_df.select("hhid", "unit_price", "is_holdout", "p10", "p50", "p90")


def _load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_splits(Warehouse.from_tables(spark, data_dir).listings)


def _create_ledger(spark: SparkSession) -> Ledger:
    return Ledger(spark, new_scratch_dir(spark, "ledger"))


def _train_and_predict_holdout(
    spark: SparkSession, data_dir: str, exp_id: str, config: training.Recipe
) -> DataFrame:
    warehouse = Warehouse.from_tables(spark, data_dir)
    location = new_scratch_dir(spark, "model")
    return training.train_model(
        warehouse, exp_id, location, _create_ledger(spark), config
    ).holdout
