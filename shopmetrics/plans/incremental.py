"""Keep the stored star current as export rows keep landing.

Each run processes the export rows that landed after the last processed
landing time (optionally up to ``until``):

1. the rows are merged into the current-visit state (newest ``export_ts`` per
   visit wins; state partitioned by visit date), see
   ``streaming.visit_state``;
2. for every visit date the batch touched, old or new, fact rows and per-day
   dimension fragments are recomputed from the state, so re-delivered visits
   replace their old fact rows;
3. each dimension is the distinct union of its per-day fragments (already
   de-duplicated per day, so far smaller than the visits);
4. the quarantine is rebuilt from the state's visits without a valid date.

All of it is published as one version, together with how far the export has
been processed. A run that stops before leaves the version before it, and is
redone on restart.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.functions.columns import ntz_lit, parse_visit_date, visit_date_is_valid
from shopmetrics.operators import star as star_ops
from shopmetrics.plans.model import DIM_TABLES, QUARANTINE, put_facts, row_counts
from shopmetrics.sources import export as export_src
from shopmetrics.sources.tables import Tables
from shopmetrics.streaming import visit_state


class IncrementalStar:
    """Star tables under ``root`` refreshed batch by batch from the export."""

    def __init__(self, root: str):
        self.root = root

    def last_progress(self, spark: SparkSession) -> tuple[int, _dt.datetime | None, int]:
        """(last batch number, last processed landing time, rows seen of that time); (0, None, 0) before the first."""
        notes = Tables(spark, self.root).notes
        landed = notes.get("landed_until")
        return notes.get("batch", 0), landed and _dt.datetime.fromisoformat(landed), notes.get("last_rows", 0)

    def refresh(self, export: DataFrame, until=None) -> int:
        """Process rows landed after the last run (and at or before ``until``).

        Returns the number of the batch processed (0 when nothing new landed).
        """
        batch_no, since, seen = self.last_progress(export.sparkSession)
        rows = export
        if since is not None:
            # Rows of the last landing time can still arrive; those seen before are left out of the delivered ones.
            rows = rows.where(F.col("export_ts") >= ntz_lit(since))
        if until is not None:
            rows = rows.where(F.col("export_ts") <= ntz_lit(until))
        landed = rows.agg(F.max("export_ts")).first()[0]
        if landed is None:
            return 0
        last_rows = rows.where(F.col("export_ts") == ntz_lit(landed)).count()
        if landed == since and last_rows == seen:
            return 0
        store = Tables(export.sparkSession, self.root)
        touched = visit_state.upsert_visits(store, rows)
        self._refresh_days(store, touched)
        for name in DIM_TABLES:
            store.put(store.read(f"{name}_by_day").drop("_day").distinct(), name)
        undated = store.read(visit_state.STATE, [visit_state.NO_DATE]).withColumn("date_valid", F.lit(False))
        store.put(export_src.quarantine_invalid_visits(undated), QUARANTINE)
        store.notes |= {"batch": batch_no + 1, "landed_until": landed.isoformat(), "last_rows": last_rows}
        store.commit()
        return batch_no + 1

    def _refresh_days(self, store: Tables, touched: visit_state.Touched) -> None:
        visits = store.read(visit_state.STATE, touched.parts).where(visit_date_is_valid("date"))
        valid = visits.withColumn("date_id", parse_visit_date("date"))
        put_facts(valid, store, touched.days, clustered=True)  # as the state has files of one date each
        for name in DIM_TABLES:
            if name == "dim_date":
                fragment = star_ops.dim_date(valid).withColumn("_day", F.col("date_id"))
            else:
                fragment = star_ops.BUILDERS[name](valid.withColumn("_day", F.col("date_id")), keep=("_day",))
            store.put(fragment, f"{name}_by_day", "_day", touched.days)

    def summary(self, spark: SparkSession) -> DataFrame:
        return row_counts(Tables(spark, self.root))
