"""Channel attribution by first-order Markov removal effect.

Each visitor's visits, in start order, form a path of channels that is cut
after every converting visit into journeys: ``start -> c1 -> ... -> conversion``
or, for the visitor's unfinished tail, ``... -> null``.  Transition counts
over all journeys are aggregated in Spark (consecutive visits come from the
skew-safe sequence helper).  The chain is solved on these counts as a table,
with one row per pair of channels, so their number is not bound by the memory
of one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.operators.sequence import hour_bucket, with_previous_and_running
from shopmetrics.session import ensure_checkpoint_dir

START, CONVERSION, NULL = "start", "conversion", "null"


def channel_label() -> F.Column:
    return F.concat(F.coalesce(F.col("trafficSource.source"), F.lit("(none)")), F.lit("/"),
                    F.coalesce(F.col("trafficSource.medium"), F.lit("(none)")))


def journey_transitions(visits: DataFrame) -> DataFrame:
    """Counts of (from, to) transitions over all journeys."""
    v = visits.select("fullVisitorId", "visitStartTime", "visitId", channel_label().alias("channel"),
                      F.coalesce(F.col("totals.transactions") > 0, F.lit(False)).alias("converted"))
    seq = with_previous_and_running(v, "fullVisitorId", ["visitStartTime", "visitId"],
                                    hour_bucket("visitStartTime"), ["channel", "converted"], [])
    starts_journey = F.col("prev_channel").isNull() | F.coalesce(F.col("prev_converted"), F.lit(False))
    entering = F.struct(F.when(starts_journey, F.lit(START)).otherwise(F.col("prev_channel")).alias("src"),
                        F.col("channel").alias("dst"))
    leaving = F.when(F.col("converted"), F.struct(F.col("channel").alias("src"), F.lit(CONVERSION).alias("dst"))) \
        .when(F.col("is_last"), F.struct(F.col("channel").alias("src"), F.lit(NULL).alias("dst")))
    moves = seq.select(F.explode(F.filter(F.array(entering, leaving), lambda x: x.isNotNull())).alias("m"))
    return moves.groupBy(F.col("m.src").alias("src"), F.col("m.dst").alias("dst")) \
        .agg(F.count(F.lit(1)).alias("n"))


def expected_visits(moves: DataFrame, max_doublings: int = 64) -> DataFrame:
    """How often a journey at channel `src` is expected to be at `dst` from then on, as `visits`.

    `moves` holds the probability `p` of each move between channels. The sum
    over all numbers of steps doubles its reach in each pass: with `sum` for
    fewer than n steps and `power` for exactly n, one join with `power`
    extends both to 2n. Passes end when no journey is still under way.
    """
    channels = moves.select(F.col("src").alias("c")).union(moves.select("dst")).distinct()
    state = (moves.select("src", "dst", F.lit(0.0).alias("sum"), F.col("p").alias("power"))
             .unionByName(channels.select(F.col("c").alias("src"), F.col("c").alias("dst"), F.lit(1.0).alias("sum"), F.lit(0.0).alias("power")))
             .groupBy("src", "dst").agg(F.sum("sum").alias("sum"), F.sum("power").alias("power")).checkpoint())
    for _ in range(max_doublings):
        step = state.where(F.col("power") > 0).select(F.col("src").alias("via"), F.col("dst").alias("to"), F.col("power").alias("p"))
        further = (state.join(step, F.col("dst") == F.col("via"))
                   .select("src", F.col("to").alias("dst"), (F.col("sum") * F.col("p")).alias("sum"), (F.col("power") * F.col("p")).alias("power")))
        state = (state.select("src", "dst", "sum", F.lit(0.0).alias("power")).unionByName(further)
                 .groupBy("src", "dst").agg(F.sum("sum").alias("sum"), F.sum("power").alias("power")).checkpoint())
        under_way = state.groupBy("src").agg(F.sum("power").alias("p")).agg(F.max("p")).first()[0]
        if not under_way or under_way < 1e-17:
            return state.select("src", "dst", F.col("sum").alias("visits"))
    raise RuntimeError(f"journeys are still under way after 2^{max_doublings} steps")


def channel_attribution(visits: DataFrame) -> DataFrame:
    """Removal effect and attributed conversions per channel.

    Without a channel, the journeys that would have reached it end there.
    This loses the probability of reaching it times that of converting from
    it. Both are NULL where no journey converts.
    """
    ensure_checkpoint_dir(visits.sparkSession)
    counts = journey_transitions(visits).checkpoint()
    leaving = counts.groupBy("src").agg(F.sum("n").alias("out"))
    chances = counts.join(leaving, "src").select("src", "dst", "n", (F.col("n") / F.col("out")).alias("p")).checkpoint()
    inner = ~F.col("dst").isin(CONVERSION, NULL)
    # A move of probability 0 keeps channels that no other channel leads to or from.
    alone = chances.where(F.col("src") != START).select("src", F.col("src").alias("dst"), F.lit(0.0).alias("p")).distinct()
    between = expected_visits(chances.where((F.col("src") != START) & inner).select("src", "dst", "p").unionByName(alone))

    converting = chances.where((F.col("dst") == CONVERSION)).select(F.col("src").alias("dst"), "p")
    from_channel = between.join(converting, "dst").groupBy(F.col("src").alias("channel")).agg(F.sum(F.col("visits") * F.col("p")).alias("converts"))
    first = chances.where((F.col("src") == START) & inner).select(F.col("dst").alias("src"), "p")
    reached = between.join(first, "src").groupBy(F.col("dst").alias("channel")).agg(F.sum(F.col("visits") * F.col("p")).alias("seen"))
    again = between.where(F.col("src") == F.col("dst")).select(F.col("src").alias("channel"), F.col("visits").alias("returns"))
    entered = first.select(F.col("src").alias("channel"), F.col("p").alias("enters"))
    channels = (again.join(reached, "channel", "left").join(from_channel, "channel", "left").join(entered, "channel", "left")
                .select("channel", F.coalesce(F.col("seen") / F.col("returns") * F.col("converts"), F.lit(0.0)).alias("lost"),
                        F.coalesce(F.col("enters") * F.col("converts"), F.lit(0.0)).alias("share")).checkpoint())

    total = channels.agg(F.sum("share").alias("base"), F.sum("lost").alias("lost")).first()
    conversions = counts.where(F.col("dst") == CONVERSION).agg(F.sum("n")).first()[0]
    if not conversions:
        return channels.select("channel", F.lit(None).cast("double").alias("removal_effect"), F.lit(None).cast("double").alias("attributed"))
    return channels.select("channel", (F.col("lost") / total["base"]).alias("removal_effect"),
                           (F.col("lost") / total["lost"] * float(conversions)).alias("attributed"))
