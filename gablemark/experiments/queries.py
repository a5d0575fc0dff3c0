"""A/B test queries over the visitor events in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gablemark.experiments import outcomes, readout
from gablemark.session import new_scratch_dir
from gablemark.sources.store import Store
from gablemark.sources.tables import read_table


def ab_visitor_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's exposure time, conversion flag and conversion time."""
    return outcomes.compute_visitor_outcomes(_read_events(spark, data_dir))


def ab_sample_size_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sample size and days each experiment needs to detect a 2 percentage point lift."""
    return readout.plan_sample_size(_read_events(spark, data_dir))


def ab_daily_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment's lift by exposure date."""
    return readout.compute_daily_lift(_read_events(spark, data_dir))


def ab_false_alarm_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each experiment's false positive rates from A/A splits of its control arm."""
    return readout.compute_false_positive_rates(_read_events(spark, data_dir))


def ab_experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full readout with guardrails and return each experiment's effect and decision."""
    readout_df = readout.build_experiment_readout(_read_events(spark, data_dir))
    published_df = Store(spark, new_scratch_dir(spark, "experiments")).replace(
        "readout", readout_df
    )
    return published_df.drop("sample_ratio", "guardrails")


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "visitor_events")
