"""Seeded, stratified train/validation split with exact class proportions."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from funnelcast.functions.hashing import keyed_hash
from funnelcast.functions.sql import (
    quote_identifiers,
    join_identifiers,
    alias_expressions,
    over,
    quote_identifier,
)
from funnelcast.plans.expansion import replicate_rows
from funnelcast.plans.joins import lookup_join
from funnelcast.plans.ordering import with_running_totals
from funnelcast.plans.storage import Materialized, materialize
from funnelcast.schema import HELD_OUT_SHARE, KEY, LABEL, SEED

# Hashes are bucketed by their first two hex digits.
BUCKETS = 256


def assign_holdout(
    rows: DataFrame,
    share: float = HELD_OUT_SHARE,
    seed: int = SEED,
    *,
    key: str = KEY,
    label: str = LABEL,
    by: Sequence[str] = (),
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add a boolean ``held_out`` column, stratified by a 0/1 label within each ``by`` group.

    The holdout size is ``share`` of the rows, rounded up. It is allocated between the labels by the largest remainder
    method (ties go to label 0), and each quota is filled in ascending order of the seeded hash of ``key``, then
    ``ties``. Duplicate rows are counted individually, so they may end up in both splits.

    Each row is compared with its stratum's cutoff, which avoids sorting or shuffling the input. Hashes are uniform,
    so the cutoff is expected near the ``share`` quantile: one pass ranks the hashes there and only counts the rest.
    If the cutoff falls elsewhere, as with small inputs or many duplicates, a second pass ranks its bucket.
    """
    if not 0 < share < 1:
        raise ValueError(f"The held-out share must lie between 0 and 1, not {share}.")
    stratum_cols = [*by, label]
    hashed = rows.selectExpr(
        "*", f"{keyed_hash('split', key, seed)} AS _hash"
    ).selectExpr(
        "*",
        "substr(_hash, 1, 2) AS _bucket",
        f"struct({join_identifiers(['_hash', *ties])}) AS _order",
    )
    expected_buckets = ", ".join(
        f"'{int(share * BUCKETS) + offset:02x}'" for offset in (-1, 0, 1)
    )
    cutoffs = _last_places(
        hashed,
        by,
        label,
        share,
        zone="_bucket",
        ranked=f"_bucket IN ({expected_buckets})",
    )
    if cutoffs.measures["unranked"]:
        with_zone_df = lookup_join(
            hashed,
            cutoffs.bounding(
                cutoffs.frame.select(*quote_identifiers(stratum_cols), "_zone")
            ),
            stratum_cols,
        )
        zone_expr = (
            "CASE WHEN _bucket < _zone THEN -1 WHEN _bucket = _zone THEN 0 ELSE 1 END"
        )
        cutoffs = _last_places(
            with_zone_df, by, label, share, zone=zone_expr, ranked="_bucket = _zone"
        )
    with_cutoff_df = lookup_join(hashed, cutoffs, stratum_cols)
    output_exprs = [
        *quote_identifiers(rows.columns),
        "coalesce(_order <= _cut, false) AS held_out",
    ]
    if not cutoffs.measures["surplus"]:
        return with_cutoff_df.selectExpr(*output_exprs)
    at_cutoff_df = _split_tied_rows(
        with_cutoff_df.where("_order = _cut"), rows.columns, stratum_cols
    )
    return (
        with_cutoff_df.where("NOT (_order <=> _cut)")
        .selectExpr(*output_exprs)
        .unionByName(at_cutoff_df)
    )


def _last_places(
    hashed: DataFrame,
    by: Sequence[str],
    label: str,
    share: float,
    zone: str,
    ranked: str,
) -> Materialized:
    """Find the hash range (``_zone``) containing the holdout cutoff for each stratum with a nonzero quota.

    If that range satisfies the ``ranked`` predicate, ``_cut`` is the sort key of the last held-out row and
    ``_surplus`` is the number of rows with that key that exceed the quota.
    """
    stratum_cols = [*by, label]
    group_keys = quote_identifiers(stratum_cols)
    hash_counts = materialize(
        hashed.selectExpr(
            *group_keys, f"{zone} AS _zone", f"IF({ranked}, _order, NULL) AS _cut"
        )
        .groupBy(*group_keys, "_zone", "_cut")
        .agg(*alias_expressions(_copies="count(*)"))
    )
    quotas = hash_counts.bounding(
        _stratum_quotas(
            hash_counts.frame, by, label, Fraction(share).limit_denominator()
        )
    )
    return materialize(
        lookup_join(
            with_running_totals(
                hash_counts, stratum_cols, ["_zone", "_cut"], _through="_copies"
            ),
            quotas,
            stratum_cols,
        )
        .where("_places > _through - _copies AND _places <= _through")
        .selectExpr(*group_keys, "_zone", "_cut", "_through - _places AS _surplus"),
        unranked="count_if(_cut IS NULL)",
        surplus="max(_surplus)",
    )


def _stratum_quotas(
    counts_df: DataFrame, by: Sequence[str], label: str, share: Fraction
) -> DataFrame:
    """Compute the number of rows to hold out (``_places``) for each stratum."""
    group_keys = quote_identifiers([*by, label])
    holdout_size = (
        f"(_all * {share.numerator} + {share.denominator - 1}) div {share.denominator}"
    )
    # With two labels, the largest remainder method is rounding half up for label 0 and half down for label 1.
    # Use decimals because the product of two row counts can exceed 2^63.
    quota = f"(CAST(2 * ({holdout_size}) AS DECIMAL(17)) * _own + _all - {quote_identifier(label)}) div (2 * _all)"
    sizes_df = counts_df.groupBy(*group_keys).agg(
        *alias_expressions(_own="sum(_copies)", _all=f"sum(sum(_copies)) {over(by)}")
    )
    return sizes_df.selectExpr(*group_keys, f"{quota} AS _places")


def _split_tied_rows(
    tied: DataFrame, columns: Sequence[str], stratum_cols: Sequence[str]
) -> DataFrame:
    """Hold out all but ``_surplus`` of the rows tied at each stratum's cutoff.

    Duplicates are indistinguishable and may be very numerous, so they are counted and then replicated with an index.
    """
    row_counts = materialize(
        tied.groupBy(*quote_identifiers(columns), "_surplus").agg(
            *alias_expressions(_copies="count(*)")
        )
    )
    cumulative_df = with_running_totals(
        row_counts, stratum_cols, quote_identifiers(columns), _through="_copies"
    )
    return replicate_rows(cumulative_df, "_copies", "_copy").selectExpr(
        *quote_identifiers(columns), "_through - _copy > _surplus AS held_out"
    )
