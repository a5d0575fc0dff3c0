"""Treatment effect estimation, sample size planning and ship decisions for experiments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    size,
    split,
    sqrt,
    struct,
    try_divide,
    when,
)

from gablemark.experiments.design import ARMS, Design, arm_of_digit
from gablemark.experiments.health import guardrails, sample_ratio_test
from gablemark.experiments.outcomes import (
    count_by_arm,
    conversions,
    aggregate_visitor_days,
)
from gablemark.functions.columns import alias_columns
from gablemark.functions.digests import seeded_digest
from gablemark.functions.numbers import share
from gablemark.functions.statistics import two_sided_p


def effect(design: Design) -> dict[str, Column]:
    """Compute lift, its confidence interval and the pooled two-proportion z from ``count_by_arm``."""
    sizes = [col(f"n_{arm}") for arm in ARMS]
    rates = [try_divide(f"conv_{arm}", f"n_{arm}") for arm in ARMS]
    lift = rates[1] - rates[0]
    variance = sum(
        try_divide(p * (1 - p), n) for p, n in zip(rates, sizes, strict=True)
    )
    margin = round(design.z_alpha, 6) * sqrt(variance)
    pooled_rate = try_divide(col("conv_control") + col("conv_treatment"), sum(sizes))
    pooled_se = sqrt(sum(try_divide(pooled_rate * (1 - pooled_rate), n) for n in sizes))
    z = when(pooled_se == 0, 0.0).otherwise(try_divide(lift, pooled_se))
    return {"lift": lift, "ci_low": lift - margin, "ci_high": lift + margin, "z": z}


def build_experiment_readout(events: DataFrame, design: Design = Design()) -> DataFrame:
    """Return counts, effect, ``decision``, ``sample_ratio`` and ``guardrails`` per experiment.

    The decision is 'invalid', regardless of the effect, if the lift is undefined, a visitor has an
    unknown variant or there is a sample ratio mismatch. It is 'ship' if the lift is significant,
    reaches ``min_lift`` and the guardrails pass, and 'hold' otherwise.
    """
    counts = count_by_arm(conversions(aggregate_visitor_days(events)), ["experiment"])
    guardrails_df = guardrails(events, design)
    guardrails_df = guardrails_df.select(
        "experiment", struct(*guardrails_df.columns[1:]).alias("guardrails")
    )
    sample_ratio = struct(*alias_columns(sample_ratio_test(design)))
    lift = col("lift")
    p_value = two_sided_p(col("z"))
    is_invalid = lift.isNull() | (col("n_unknown") > 0) | col("sample_ratio.mismatched")
    should_ship = (
        (p_value < design.alpha) & (lift >= design.min_lift) & col("guardrails.passed")
    )
    effects_df = counts.withColumns(effect(design))
    return (
        effects_df.withColumn("sample_ratio", sample_ratio)
        .join(guardrails_df, "experiment", "left")
        .select(
            *effects_df.columns,
            F.round(p_value, 4).alias("p_value"),
            when(is_invalid, "invalid")
            .when(should_ship, "ship")
            .otherwise("hold")
            .alias("decision"),
            "sample_ratio",
            "guardrails",
        )
    )


def compute_daily_lift(events: DataFrame) -> DataFrame:
    """Compute the lift by day of first exposure, to help detect novelty effects."""
    visitors = conversions(aggregate_visitor_days(events)).filter(
        col("variant").isin(*ARMS)
    )
    exposure_day = col("exposed_at").cast("date").alias("exposure_day")
    counts = count_by_arm(visitors, ["experiment", exposure_day]).drop("n_unknown")
    return counts.withColumn("lift", effect(Design())["lift"])


def plan_sample_size(events: DataFrame, design: Design = Design()) -> DataFrame:
    """Estimate each experiment's required sample size and duration from its baseline and traffic."""
    traffic = (
        conversions(aggregate_visitor_days(events))
        .groupBy("experiment")
        .agg(
            share(when(col("variant") == "control", col("converted"))).alias(
                "baseline_rate"
            ),
            count("*").alias("visitors"),
            size(collect_set(col("exposed_at").cast("date"))).alias("days"),
            least(*[count_if(col("variant") == arm) for arm in ARMS]).alias(
                "smaller_arm"
            ),
        )
    )
    n_per_arm = col("n_per_arm")
    days = ceil(len(ARMS) * n_per_arm * col("days") / col("visitors"))
    return traffic.withColumn(
        "n_per_arm", design.visitors_per_arm(col("baseline_rate"))
    ).select(
        "experiment",
        "baseline_rate",
        "n_per_arm",
        (col("visitors") / col("days")).alias("daily_visitors"),
        when(days < design.min_days, design.min_days)
        .otherwise(days)
        .alias("days_needed"),
        (col("smaller_arm") >= n_per_arm).alias("reached"),
    )


def compute_false_positive_rates(
    events: DataFrame, n_salts: int = 6, design: Design = Design()
) -> DataFrame:
    """Estimate false positive rates with A/A tests on repeated splits of the control group.

    Both halves saw the same page, so each rate should be near ``alpha``. A rate far from it means
    that the assignment or the test doesn't suit this traffic. Each salt gives 32 trials, one for
    each hex digit of the digest.
    """
    digest = seeded_digest(concat_ws("#", "experiment", "salt"), col("visitor_id"))
    aa_assignments = (
        conversions(aggregate_visitor_days(events))
        .filter(col("variant") == "control")
        .withColumn("salt", explode(sequence(lit(1), lit(n_salts))))
        .select("*", posexplode(split(digest, "")).alias("place", "digit"))
        .withColumn("variant", arm_of_digit(col("digit")))
    )
    trial_results = count_by_arm(
        aa_assignments, ["experiment", "salt", "place"]
    ).select(
        "experiment",
        (col("n_control") + col("n_treatment")).alias("n_visitors"),
        coalesce(F.abs(effect(design)["z"]) > design.z_alpha, lit(False)).alias(
            "significant"
        ),
        sample_ratio_test(Design(alpha=design.alpha))["mismatched"].alias("mismatched"),
    )
    return trial_results.groupBy("experiment", "n_visitors").agg(
        count("*").alias("n_trials"),
        share(col("significant")).alias("false_positive_rate"),
        share(col("mismatched")).alias("false_mismatch_rate"),
    )
