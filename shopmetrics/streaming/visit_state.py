"""Current-visit state kept up to date from batches of export rows.

The state is a table with a partition per visit date and one for visits
without a valid date. A batch rewrites only the partitions that hold one of
its visits: the batch's dates, and the dates of the versions that it replaces
(a restatement may move a visit to another day). The newest ``export_ts``
wins, so the final state does not depend on the order in which rows arrive;
rows of any lateness are accepted.

State, derived tables and the number of the batch are published together (see
``sources.tables``). A batch that stopped midway has changed nothing, and one
that was published is recognised by its number, so none is applied in part or
twice.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics import schemas
from shopmetrics.functions.columns import epoch_seconds_ntz, visit_date_is_valid
from shopmetrics.sources.export import VISIT_KEY, split_repeated_visits
from shopmetrics.sources.tables import Tables, cluster_for_partitions

STATE = "current_visits"
PART = "part_date"
NO_DATE = "none"
EXPORT_COLUMNS = [f.name for f in schemas.VISIT_EXPORT.fields]


@dataclass(frozen=True)
class Touched:
    """What a batch changed: partitions of the state, and the UTC days on which its visits start or started."""

    parts: list[str]
    utc_days: list[_dt.date]

    @property
    def days(self) -> list[_dt.date]:
        """The visit dates among the partitions."""
        return [_dt.date.fromisoformat(p[1:]) for p in self.parts if p != NO_DATE]


def _partition_value() -> F.Column:
    """``d2025-03-04`` for a valid visit date, so that the value stays text wherever it is read; else ``none``."""
    day = F.concat(F.lit("d"), F.substring("date", 1, 4), F.lit("-"), F.substring("date", 5, 2), F.lit("-"), F.substring("date", 7, 2))
    return F.when(visit_date_is_valid("date"), day).otherwise(NO_DATE)


def _latest(rows: DataFrame) -> DataFrame:
    """Per visit its newest row, with all landing times seen and the number of delivered rows."""
    newest = Window.partitionBy(*VISIT_KEY).orderBy(F.col("export_ts").desc())
    whole = newest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (rows.withColumn("_place", F.row_number().over(newest))
            .withColumn("seen_ts", F.array_distinct(F.flatten(F.collect_list("seen_ts").over(whole))))
            .withColumn("delivered_rows", F.sum("delivered_rows").over(whole))
            .where("_place = 1").drop("_place"))


def upsert_visits(store: Tables, batch: DataFrame, columns: list[str] = EXPORT_COLUMNS) -> Touched:
    """Merge a batch into the state, which keeps ``columns``; the change is published when ``store`` is committed."""
    rows = batch.select(*columns).withColumns({"seen_ts": F.array("export_ts"), "delivered_rows": F.lit(1).cast("long"), PART: _partition_value()})
    utc_day = F.to_date(epoch_seconds_ntz("visitStartTime")).alias("utc_day")
    places = rows.select(PART, utc_day)
    if STATE in store:
        # Keys, day and start are all that is read of the whole state.
        old = store.read(STATE).select(*VISIT_KEY, PART, "visitStartTime").join(rows.select(*VISIT_KEY), VISIT_KEY, "left_semi")
        places = places.union(old.select(PART, utc_day))
    found = places.distinct().collect()  # calendar days
    touched = Touched(sorted({r[PART] for r in found}), sorted({r.utc_day for r in found}))
    rows = rows.withColumn("stored", F.lit(False))
    if STATE in store:
        rows = store.read(STATE, touched.parts).withColumn("stored", F.lit(True)).unionByName(rows)
    single, repeated = split_repeated_visits(rows)
    # Stored visits that the batch leaves as they are come from files of one date each, so they are copied without a shuffle.
    arrived = cluster_for_partitions(single.where("NOT stored").unionByName(_latest(repeated).withColumn(PART, _partition_value())), PART)
    store.put(single.where("stored").unionByName(arrived).drop("stored"), STATE, PART, touched.parts, clustered=True)
    return touched


def state_as_current_visits(state: DataFrame) -> DataFrame:
    """Stored state in the shape of the batch current-visit summary."""
    return state.select(*VISIT_KEY, "export_ts", F.size("seen_ts").cast("long").alias("version_count"),
                        "delivered_rows", visit_date_is_valid("date").alias("date_valid"))
