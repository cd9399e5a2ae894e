"""Empirical Bayes shrinkage with beta priors, for rates over groups of very different sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

# Minimum, default and maximum prior strength, in pseudo-counts. The cap lets a large group's data
# outweigh the prior even when nearly all groups are alike. The default applies when the strength
# cannot be estimated.
WEAKEST, USUAL, STRONGEST = 2.0, 10.0, 200.0


def pooled_rate(groups: DataFrame) -> float:
    """Return total ``failures`` divided by total ``trials``, or 0 if there are no trials."""
    return groups.agg(try_divide(F.sum("failures"), F.sum("trials"))).first()[0] or 0.0


def estimate_prior_strength(
    groups: DataFrame, parent_keys: Sequence[str] = ()
) -> float:
    """Estimate alpha + beta for the distribution of true group rates around their parent's rate.

    Uses the beta-binomial method of moments: any variance beyond binomial sampling noise is
    attributed to real differences between groups. Every group needs at least one trial.
    """
    trials = col("trials").cast("double")
    failures = col("failures").cast("double")
    rate = F.sum(failures) / F.sum(trials)
    variance = rate * (1 - rate)
    dof = count("*") - 1
    sum_squares = F.sum(failures * failures / trials) - F.sum(failures) * rate
    adjusted_trials = F.sum(trials) - F.sum(trials * trials) / F.sum(trials)
    parent_stats = groups.groupBy(*parent_keys).agg(
        (sum_squares - variance * dof).alias("excess"),
        (variance * (adjusted_trials - dof)).alias("utmost"),
    )
    excess, max_excess = parent_stats.agg(F.sum("excess"), F.sum("utmost")).first()
    if (max_excess or 0) < 1e-9:
        return USUAL
    if excess <= 0:
        return STRONGEST
    # Round so that floating-point summation order does not affect downstream decisions.
    return round(min(max(max_excess / excess - 1, WEAKEST), STRONGEST), 6)


def shrunk_rate(
    failures: Column, trials: Column, prior_mean: Column, strength: float
) -> Column:
    """Return the posterior mean rate under a beta prior with the given mean and strength."""
    return (failures + strength * prior_mean) / (trials + strength)
