"""Rank vouchers by anomaly score relative to their branch's other settlements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from settlebook.config import MARCH_CLOSE, Settings
from settlebook.operators.ordered import occurrence_rank
from settlebook.reconciliation import Reconciliation
from settlebook.sources.storage import materialize

# Weight of the platform-wide prior in each branch profile, as a pseudo-count of vouchers.
PRIOR_VOUCHERS = 2
# Amounts are log-scaled, so this corresponds to a standard deviation of 5%.
MIN_VARIANCE = 0.0025
DEGREES_OF_FREEDOM = 4

_BATCH_KIND_SQL = """
    case
        when outcome in ('pending', 'surplus') then outcome
        when dayname(date(right(trace, 10))) = 'Fri' then 'weekend'
        else 'weekday'
    end"""
_MOMENTS = {
    "size": "size",
    "size_squared": "size * size",
    "gap": "gap",
    "gap_squared": "gap * gap",
    "cleared": "cleared",
}


def score_vouchers(vouchers: DataFrame) -> DataFrame:
    """Add an anomaly `score` (surprisal in nats) and its main `reason` to each voucher.

    Peer groups share a platform, branch and batch type. The score sums the surprisal of the
    amount, the variance (both under a heavy-tailed fit to the peers) and the cleared status.
    Profiles are leave-one-out, so an outlier cannot mask itself, and small groups shrink toward
    the platform prior. Profiles are plain sums, so they scale to branches of any size.
    """
    amount = "if(outcome = 'pending', expected_amount, bank_amount)"
    features = vouchers.selectExpr(
        "*",
        f"struct(platform, {_BATCH_KIND_SQL} as kind, branch) as peers",
        f"signum({amount}) * log1p(abs({amount})) as size",
        "signum(variance) * log1p(abs(variance)) as gap",
        "double(status in ('ok', 'ok_fee')) as cleared",
    )
    sums = ", ".join(f"sum({expr}) as {name}" for name, expr in _MOMENTS.items())
    profiles = features.groupBy("peers").agg(
        F.expr("count(*) as n"), F.expr(f"struct({sums}) as own")
    )
    profiles = materialize(profiles, "profiles")
    means = ", ".join(f"sum(own.{name}) / sum(n) as {name}" for name in _MOMENTS)
    priors = profiles.groupBy("peers.platform", "peers.kind").agg(
        F.expr(f"struct({means}) as prior")
    )

    smoothed_moments = (
        f"(own.{name} - {expr} + {PRIOR_VOUCHERS} * prior.{name}) / (n - 1 + {PRIOR_VOUCHERS})"
        f" as usual_{name}"
        for name, expr in _MOMENTS.items()
    )
    surprisals = {
        "unusual_amount": _surprisal_sql("size"),
        "unusual_variance": f"if(outcome in ('pending', 'surplus'), 0, {_surprisal_sql('gap')})",
        "unusual_status": "-ln(greatest(1 - abs(cleared - usual_cleared), 1e-9))",
    }
    score_components = ", ".join(
        f"struct({expr} as nats, '{name}' as name)" for name, expr in surprisals.items()
    )
    return (
        features.join(profiles, "peers")
        .withColumn("kind", col("peers.kind"))
        .join(broadcast(priors), ["platform", "kind"])
        .selectExpr("*", *smoothed_moments)
        .selectExpr(
            *vouchers.columns,
            f"round({' + '.join(surprisals.values())}, 6) as score",
            f"greatest({score_components}).name as reason",
        )
    )


def _surprisal_sql(name: str) -> str:
    """Return SQL for a column's surprisal relative to its peer mean, under a t-distribution."""
    variance = f"greatest(usual_{name}_squared - pow(usual_{name}, 2), {MIN_VARIANCE})"
    squared_distance = f"pow({name} - usual_{name}, 2) / {variance}"
    return f"{(DEGREES_OF_FREEDOM + 1) / 2}d * log1p({squared_distance} / {DEGREES_OF_FREEDOM})"


def voucher_anomaly_scores(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Return every voucher with its fraud review rank in `place`, highest anomaly score first."""
    scored = score_vouchers(Reconciliation.read(spark, data_dir, settings).vouchers)
    queue = materialize(
        scored.selectExpr("*", "-score as ordinariness"), "scored-vouchers"
    )
    sort_keys = [
        "ordinariness",
        "pay_date",
        "platform",
        "bank_ref",
        "trace",
        "branch_id",
        "segment",
    ]
    return occurrence_rank(queue, [], sort_keys).selectExpr(
        "occurrence as place", *scored.columns
    )
