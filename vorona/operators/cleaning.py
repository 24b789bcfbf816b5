"""Feature selection and removal of rows that cannot be clustered.

All of these are narrow projections and filters; Catalyst pushes the null
checks into the Parquet scan and prunes every column that is not selected.
The cleaning report is one aggregation pass, whatever the number of features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vorona.functions.numeric import is_finite, is_infinite, is_missing

# The eleven audio features used for clustering, in their fixed order.
TRACK_FEATURES = [
    "danceability", "energy", "key", "loudness", "speechiness", "acousticness",
    "instrumentalness", "liveness", "valence", "tempo", "duration_ms",
]


def select_features(df: DataFrame, features: Sequence[str] = TRACK_FEATURES,
                    keep: Sequence[str] = ("track_id",)) -> DataFrame:
    """Key columns plus the features converted to DOUBLE; no row is dropped."""
    return df.select(*keep, *[F.col(f).cast("double").alias(f) for f in features])


def all_finite(cols: Sequence[str]) -> Column:
    """True when every column is present and finite."""
    cond = None
    for c in cols:
        # isNotNull first so that Parquet receives an IsNotNull pushed filter
        term = F.col(c).isNotNull() & is_finite(c)
        cond = term if cond is None else cond & term
    return cond


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where no column is null or NaN (infinities are kept)."""
    return df.na.drop(how="any", subset=list(cols))


def drop_infinite(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where no column is +/-Infinity (nulls and NaN are kept)."""
    cond = None
    for c in cols:
        term = ~is_infinite(c)
        cond = term if cond is None else cond & term
    return df.where(cond)


def drop_invalid(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows whose columns are all present and finite."""
    return df.where(all_finite(cols))


def invalid_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: rows holding a null, a NaN or an infinity; plus a '*' row.

    The '*' row counts rows with at least one such value of each kind and,
    in ``n_kept``, the rows with none at all.  One aggregation pass.
    """
    aggs = []
    for i, c in enumerate(cols):
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"null_{i}"),
            F.count_if(F.coalesce(F.isnan(c), F.lit(False))).alias(f"nan_{i}"),
            F.count_if(is_infinite(c)).alias(f"inf_{i}"),
        ]
    any_null = _any([F.col(c).isNull() for c in cols])
    any_nan = _any([F.coalesce(F.isnan(c), F.lit(False)) for c in cols])
    any_inf = _any([is_infinite(c) for c in cols])
    aggs += [
        F.count_if(any_null).alias("null_all"),
        F.count_if(any_nan).alias("nan_all"),
        F.count_if(any_inf).alias("inf_all"),
        F.count_if(all_finite(cols)).alias("kept_all"),
    ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("feature"), F.col(f"null_{i}").alias("n_null"),
                 F.col(f"nan_{i}").alias("n_nan"), F.col(f"inf_{i}").alias("n_inf"),
                 F.lit(None).cast("bigint").alias("n_kept"))
        for i, c in enumerate(cols)
    ]
    rows.append(F.struct(F.lit("*").alias("feature"), F.col("null_all").alias("n_null"),
                         F.col("nan_all").alias("n_nan"), F.col("inf_all").alias("n_inf"),
                         F.col("kept_all").alias("n_kept")))
    return wide.select(F.inline(F.array(*rows)))


def _any(conds: list[Column]) -> Column:
    out = None
    for c in conds:
        out = c if out is None else out | c
    return out


def rejected_rows(df: DataFrame, cols: Sequence[str],
                  keep: Sequence[str] = ("track_id", "loaded_at")) -> DataFrame:
    """Rows with an invalid value, naming the missing and the infinite columns.

    ``missing`` lists null or NaN columns, ``infinite`` the +/-Infinity ones,
    each in column order and empty when there are none.
    """
    missing = F.array_compact(F.array(*[F.when(is_missing(c), F.lit(c)) for c in cols]))
    infinite = F.array_compact(F.array(*[F.when(is_infinite(c), F.lit(c)) for c in cols]))
    return (df.where(~all_finite(cols))
              .select(*keep, missing.alias("missing"), infinite.alias("infinite")))
