"""The batch build: compute, check and store the share tables.

The computed shares are checkpointed once to the shared checkpoint folder, so
the checks and the per-season writes read the same rows without recomputing
them, and a lost executor only repeats the step it was running.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.plans.analytics import assert_share_tables_ok, share_table_checks_of
from gridshare.plans.shares import eligible_play_counts, share_tables, store_share_tables
from gridshare.plans.catalogue import STORED
from gridshare.session import checkpoint_dir
from gridshare.sources.tables import Tables


def run_build(spark: SparkSession, root: str, out_path: str,
              seasons: Sequence[int] | None = None) -> DataFrame:
    """Build, validate and store the share tables; return the check rows.

    With ``seasons`` only those seasons are computed and replaced in the store.
    Raises before writing anything when a denominator group fails its check.
    """
    checkpoint_dir(spark)
    shares = share_tables(Tables(spark, root), STORED)
    eligible = eligible_play_counts(spark, root)
    if seasons is not None:
        shares = shares.where(F.col("seas").isin(*seasons))
        eligible = eligible.where(F.col("seas").isin(*seasons))
    shares = shares.checkpoint(eager=True)
    checks = share_table_checks_of(shares, eligible).checkpoint(eager=True)
    assert_share_tables_ok(checks)
    store_share_tables(shares, out_path, seasons)
    return checks
