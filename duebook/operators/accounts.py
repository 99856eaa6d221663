"""Account histories: tiers, gaps and spend spikes. Unless noted, the input is current statements."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.domain import BALANCE, RATES, SPEND, TIER_BANDS, TIERS
from duebook.functions.arrays import explode_records
from duebook.functions.dates import calendar_months_between
from duebook.functions.loans import amount_tier, enum_or_default
from duebook.operators import markov, months


def derive_amount_tiers(
    statements: DataFrame, bands: Mapping[str, tuple[int, int]] = TIER_BANDS
) -> DataFrame:
    """Derive tiers from the amounts and flag whether they match the reported tiers. Accepts any account rows."""
    spend_tier = amount_tier(SPEND, bands)
    available_tier = amount_tier(BALANCE, bands)
    return statements.select(
        "statement_id",
        "customer_id",
        spend_tier.alias("spend_tier"),
        available_tier.alias("available_tier"),
        F.coalesce(spend_tier == F.col("spend_rate"), F.lit(False)).alias(
            "spend_agrees"
        ),
        F.coalesce(available_tier == F.col("available_money_rate"), F.lit(False)).alias(
            "available_agrees"
        ),
    )


def _compute_tier_transitions(statements: DataFrame) -> DataFrame:
    """Pair each valid tier with next month's tier, per statement and measure, and flag the latest valid tier."""
    tiers = statements.select(
        "customer_id",
        "month",
        *(enum_or_default(rate, TIERS).alias(rate) for rate in RATES),
    )
    full_window = months.ordered_window("customer_id", "month").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    for rate in RATES:
        tiers = tiers.withColumns(
            {
                f"next_{rate}": months.next_month_value(rate, "customer_id", "month"),
                f"last_{rate}": F.max(
                    F.when(F.col(rate).isNotNull(), F.col("month"))
                ).over(full_window),
            }
        )
    transitions = explode_records(
        {
            "measure": rate,
            "from_tier": F.col(rate),
            "to_tier": F.col(f"next_{rate}"),
            "is_last": F.col("month") == F.col(f"last_{rate}"),
        }
        for rate in RATES
    )
    return tiers.select(transitions).dropna(subset="from_tier")


def tier_transitions(statements: DataFrame) -> DataFrame:
    """Compute counts and shares of tier transitions between consecutive months, including self-transitions."""
    return markov.transition_shares(
        _compute_tier_transitions(statements), ["measure"], "from_tier", "to_tier"
    )


def tier_mix_projection(statements: DataFrame, horizon: int = 60) -> DataFrame:
    """Project the share of customers in each tier up to ``horizon`` months ahead.

    The Markov chain starts from each customer's latest tier and uses the observed transition probabilities.
    """
    is_last = F.col("is_last")
    mix = F.array(
        *(
            F.count_if(is_last & (F.col("from_tier") == tier)) / F.count_if(is_last)
            for tier in TIERS
        )
    )
    matrix = markov.transition_matrix("from_tier", "to_tier", TIERS)
    chains = (
        _compute_tier_transitions(statements)
        .groupBy("measure")
        .agg(mix.alias("mix"), matrix.alias("matrix"))
    )
    projection = markov.project_state_shares(
        F.col("mix"), F.col("matrix"), len(TIERS), horizon
    )
    return chains.select(
        "measure", F.posexplode(projection).alias("months_ahead", "shares")
    ).select(
        "measure",
        "months_ahead",
        explode_records(
            {"tier": tier, "share": F.col("shares")[index]}
            for index, tier in enumerate(TIERS)
        ),
    )


def build_tier_history(statements: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of periods with both of a customer's tiers unchanged; ``valid_to`` is exclusive."""
    periods = (
        months.with_run_start(statements, "customer_id", "month", RATES)
        .withColumn(
            "is_latest",
            F.lead("month")
            .over(months.ordered_window("customer_id", "month"))
            .isNull(),
        )
        .groupBy("customer_id", F.col("run_start").alias("valid_from"), *RATES)
        .agg(
            F.count("*").cast("int").alias("month_count"),
            F.bool_or("is_latest").alias("is_latest"),
        )
    )
    valid_to = F.add_months("valid_from", "month_count").alias("valid_to")
    return periods.select(
        "customer_id", "valid_from", valid_to, *RATES, "month_count", "is_latest"
    )


def find_month_gaps(statements: DataFrame) -> DataFrame:
    """Find the ranges of missing months between each customer's statements. Duplicate statements are ignored."""
    customer_months = statements.select("customer_id", "month").distinct()
    month_pairs = customer_months.withColumn(
        "next_month",
        F.lead("month").over(months.ordered_window("customer_id", "month")),
    )
    months_missing = calendar_months_between("next_month", "month") - 1
    return month_pairs.filter(months_missing > 0).select(
        "customer_id",
        F.add_months("month", 1).alias("first_missing"),
        F.add_months("next_month", -1).alias("last_missing"),
        months_missing.alias("months_missing"),
    )


def find_spend_spikes(
    statements: DataFrame, lookback: int = 12, min_history: int = 6, factor: int = 3
) -> DataFrame:
    """Find months whose card spend exceeds ``factor`` times the mean of the preceding ``lookback`` months."""
    window = months.trailing_window("customer_id", "month", lookback)
    count = F.col("history_months")
    total = F.col("history_spend")
    history = statements.dropna(subset=SPEND).withColumns(
        {
            "history_months": F.count("*").over(window).cast("int"),
            "history_spend": F.sum(SPEND).over(window),
        }
    )
    spikes = history.filter(
        (count >= min_history) & (total > 0) & (F.col(SPEND) * count > factor * total)
    )
    return spikes.select(
        "customer_id", "month", SPEND, count, (total / count).alias("usual_spend")
    )


def build_customer_month_panel(
    borrowers: DataFrame, calendar: DataFrame, statements: DataFrame
) -> DataFrame:
    """Return one row per registered customer and calendar month, with that month's statement values or nulls."""
    all_months = calendar.agg(F.collect_set("month")).scalar()
    spine = (
        borrowers.select("customer_id")
        .distinct()
        .withColumn("month", F.explode(all_months))
    )
    return spine.join(statements, ["customer_id", "month"], "left").select(
        "customer_id",
        "month",
        F.col("statement_id").isNotNull().alias("observed"),
        *RATES,
        SPEND,
        BALANCE,
    )
