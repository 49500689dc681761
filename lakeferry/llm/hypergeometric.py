"""SQL expressions for exact hypergeometric sampling."""

from __future__ import annotations

import math

from lakeferry.functions.sql_text import let

# The width of the ratio-of-uniforms hat function is this many standard deviations plus the constant.
_HAT_DEVIATIONS = 2 * math.sqrt(2 / math.e)
_HAT_CONSTANT = 3 - 2 * math.sqrt(3 / math.e)
# The acceptance rate exceeds 20%, so the probability of rejecting every trial is below 1e-24.
_TRIALS = 256


def hypergeometric(
    population_size: str, num_successes: str, num_draws: str, seed: str
) -> str:
    """Build SQL that samples the success count in ``num_draws`` draws without replacement.

    The population has ``population_size`` items, of which ``num_successes`` are successes. All four arguments
    are bigint expressions, and the result is deterministic for a given seed. Cost is independent of the counts;
    see Stadlober, "The Ratio of Uniforms Approach for Generating Discrete Random Variates" (1990).
    """
    params = f"struct({population_size} AS total, {num_successes} AS marked, {num_draws} AS drawn, {seed} AS seed)"
    lower_bound = "greatest(0L, urn.drawn + urn.marked - urn.total)"
    upper_bound = "least(urn.drawn, urn.marked)"
    mean = "urn.drawn / urn.total * urn.marked"
    variance = f"{mean} * (1 - urn.marked / urn.total) * (urn.total - urn.drawn) / (urn.total - 1)"
    mode = "bigint((urn.drawn + 1) / (urn.total + 2) * (urn.marked + 1))"
    hat = f"""struct(
        {mean} + 0.5D AS centre,
        {_HAT_DEVIATIONS}D * sqrt({variance} + 0.5D) + {_HAT_CONSTANT}D AS width,
        {_negative_log_pmf(mode)} AS peak)"""

    proposal = f"floor(hat.centre + hat.width * ({_uniform(1)} - 0.5D) / {_uniform(0)})"
    accept_condition = (
        f"2 * ln({_uniform(0)}) <= hat.peak - {_negative_log_pmf('hits')}"
    )
    accepted = let(
        "hits",
        proposal,
        f"if(hits < {lower_bound} OR hits > {upper_bound}, NULL, if({accept_condition}, hits, NULL))",
    )
    first_accepted = f"aggregate(sequence(1, {_TRIALS}), bigint(NULL), (found, trial) -> coalesce(found, {accepted}))"
    return let(
        "urn",
        params,
        f"if({lower_bound} = {upper_bound}, {upper_bound}, coalesce({let('hat', hat, first_accepted)}, {mode}))",
    )


def _uniform(stream: int) -> str:
    """Build SQL for a uniform variate in the open interval (0, 1), determined by the seed, trial and stream."""
    return f"((shiftrightunsigned(xxhash64(urn.seed, trial, {stream}), 12) + 0.5D) / {2**52}D)"


def _negative_log_pmf(k: str) -> str:
    """Build SQL for the negative log-PMF at ``k``, up to a constant, as a sum of four log-factorials."""
    factorial_args = f"array({k}, urn.marked - {k}, urn.drawn - {k}, urn.total - urn.marked - urn.drawn + {k})"
    stirling = f"(n + 0.5D) * ln(n) - n + {math.log(2 * math.pi) / 2}D + (1 - 1 / (30D * n * n)) / (12D * n)"
    return f"aggregate({factorial_args}, 0D, (logs, n) -> logs + if(n <= 20, ln(factorial(int(n))), {stirling}))"
