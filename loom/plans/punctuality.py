"""What delays do: missed connections, the parts of airline, airport and hour, and tails flying twice at once.

The feed delivers clock times without dates. A flight leaves at the moment with its clock time nearest to the
scheduled one, and lands at the first such moment after it left. Time zones are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loom.functions.columns import clock_seconds
from loom.operators.relational import bounded_broadcast
from loom.plans.flights import parse_flight_records
from loom.session import checkpointed
from loom.sources.tables import load_table

DAY = 86_400


def departure_shift(scheduled: Column, actual: Column) -> Column:
    """Seconds from a scheduled clock time to the nearest moment with the actual one, the later if tied."""
    ahead = F.pmod(actual - scheduled, F.lit(DAY))
    return F.when(ahead <= DAY // 2, ahead).otherwise(ahead - DAY)


def next_moment(moment: Column, clock: Column) -> Column:
    """The first moment after ``moment`` with the given clock time."""
    return moment + DAY - F.pmod(moment - clock, F.lit(DAY))


def flight_times(raw: DataFrame) -> DataFrame:
    """Valid flights, one per record, with their moments in seconds since 1970 and ``delay`` in seconds.

    ``scheduled_landing`` is null if its clock can't be read, ``left`` and ``delay`` for a cancelled flight, and
    ``landed`` if either actual clock is missing.
    """
    arrivals = [clock_seconds(f"{kind}_arrival").alias(f"{kind}_arrival_s") for kind in ("scheduled", "actual")]
    flights = (parse_flight_records(raw, "origin", "destination", *arrivals)
               .where("reject_reason is null").dropDuplicates(["record_id"]))
    planned = F.unix_date("flight_date").cast("long") * DAY + F.col("scheduled_departure_s")
    return (flights.withColumn("planned", planned)
            .withColumn("delay", departure_shift(F.col("scheduled_departure_s"), F.col("actual_departure_s")))
            .withColumn("left", F.col("planned") + F.col("delay"))
            .withColumn("scheduled_landing", next_moment(F.col("planned"), F.col("scheduled_arrival_s")))
            .withColumn("landed", next_moment(F.col("left"), F.col("actual_arrival_s"))))


# ---------------------------------------------------------------------------
# Connections


def connection_report(flights: DataFrame, least: int = 30, most: int = 240) -> DataFrame:
    """``(airport, connections, cancelled, missed, missed_share)`` from :func:`flight_times`.

    Two flights connect if one is scheduled to leave where the other lands, ``least`` to ``most`` minutes after it. The
    connection is missed if fewer than ``least`` minutes are left in fact.

    Landings meet departures by airport and by blocks of ``most`` minutes, of which a landing needs two at most. Within a block,
    flights with equal times count as one row with a number. So a large airport is spread over many tasks, and what one block can
    hold does not grow with the years of data.
    """
    first, last = least * 60, most * 60
    block = lambda moment: F.floor(moment / last)
    visit = lambda airport, planned, actual, lands: F.struct(
        F.col(airport).alias("airport"), F.col(planned).alias("planned"), F.col(actual).alias("actual"), F.lit(lands).alias("lands"))
    # Both sides of the join come from one list, so that the flights are read and made unique once.
    visits = flights.select(F.inline(F.array(
        visit("destination", "scheduled_landing", "landed", True), visit("origin", "planned", "left", False))))

    # Of rows with equal times the last stays, with their number. The join needs the same places and order, so it moves and sorts nothing.
    equal = Window.partitionBy("airport", "block", "planned", "actual").orderBy("planned")

    def merged(rows: DataFrame, number: str) -> DataFrame:
        return (rows.repartition("airport", "block").withColumn(number, F.row_number().over(equal).cast("long"))
                .withColumn("next", F.lead("planned").over(equal)).where("next is null"))

    meets = F.explode(F.sequence(block(F.col("planned") + first), block(F.col("planned") + last)))
    landings = merged(visits.where("lands and planned is not null").withColumn("block", meets), "arriving").select(
        "airport", "block", F.col("planned").alias("scheduled_landing"), F.col("actual").alias("landed"), "arriving")
    departures = merged(visits.where("not lands").withColumn("block", block(F.col("planned"))), "leaving").select(
        "airport", "block", "planned", F.col("actual").alias("left"), "leaving")
    pairs = landings.join(departures, ["airport", "block"]).where(
        (F.col("planned") - F.col("scheduled_landing")).between(first, last))
    number, wait = F.col("arriving") * F.col("leaving"), F.col("left") - F.col("landed")
    counted = pairs.groupBy("airport").agg(
        F.sum(number).alias("connections"), F.sum(F.when(wait.isNull(), number).otherwise(0)).alias("cancelled"),
        F.sum(F.when(wait < first, number).otherwise(0)).alias("missed"))
    flown = F.col("connections") - F.col("cancelled")
    return counted.withColumn("missed_share", F.when(flown > 0, F.col("missed") / flown))


def missed_connections(spark: SparkSession, root: str) -> DataFrame:
    """Per airport: connections of 30 to 240 minutes, and how many fail because flights are late."""
    return connection_report(flight_times(load_table(spark, root, "flight_records")))


# ---------------------------------------------------------------------------
# Tails in the air twice


def overlapping_flights(flights: DataFrame) -> DataFrame:
    """``(tail_number, flights, conflicting, peak)`` for tails that were on several flights at one moment.

    A flight lasts a day at most. It is compared with the others of its tail on each day that it touches, one or two. This
    also splits placeholders, which may stand for a large part of all flights.
    """
    first_day, last_day = F.floor(F.col("left") / DAY), F.floor((F.col("landed") - 1) / DAY)
    # Flights are sent to their tail and day before each becomes a departure and a landing, so half as many rows move.
    seen = (flights.where("tail_number is not null and landed is not null")
            .select("tail_number", "left", "landed", F.explode(F.sequence(first_day, last_day)).alias("day"))
            .repartition("tail_number", "day"))
    event = lambda at, change, overnight: F.struct(at.alias("at"), F.lit(change).alias("change"), overnight.alias("overnight"))
    events = seen.select("tail_number", "day", F.inline(F.array(
        event(F.col("left"), 1, first_day < last_day), event(F.col("landed"), -1, F.lit(False)))))

    # At equal times landings come first. A flight is alone if no other is in the air when it leaves and the next event is its landing.
    in_order = Window.partitionBy("tail_number", "day").orderBy("at", "change")
    departures = (events.withColumn("in_air", F.sum("change").over(in_order)).withColumn("next", F.lead("change").over(in_order))
                  .where("change = 1").withColumn("alone", F.expr("in_air = 1 and next = -1")))

    # A flight over midnight has to be alone on both days. It is known by its departure: no other of its tail left just then.
    counted = departures.groupBy("tail_number", F.when(F.col("alone") & F.col("overnight"), F.col("at")).alias("overnight")).agg(
        F.count_if(F.floor(F.col("at") / DAY) == F.col("day")).alias("flights"), F.count_if("alone").alias("alone"), F.max("in_air").alias("peak"))
    alone = F.when(F.col("overnight").isNull(), F.col("alone")).otherwise((F.col("alone") == 2).cast("long"))
    return (counted.groupBy("tail_number")
            .agg(F.sum("flights").alias("flights"), (F.sum("flights") - F.sum(alone)).alias("conflicting"), F.max("peak").alias("peak"))
            .where("conflicting > 0"))


def tail_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Tail numbers on several flights at once, such as placeholders and mistyped tails."""
    return overlapping_flights(flight_times(load_table(spark, root, "flight_records")))


# ---------------------------------------------------------------------------
# Parts of a delay


def _multiply(vector: np.ndarray):
    """The equations of :func:`additive_effects` times a vector, one number per place and task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vector))
        for batch in batches:
            lists = batch.column("places")
            places, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy()
            row = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
            shares = np.bincount(row, times * vector[places], len(batch)) / batch.column("weight").to_numpy()
            total += np.bincount(places, times * shares[row], len(vector))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vector)), pa.int32()), pa.array(total)], ["place", "x"])
    return run


def additive_effects(rows: DataFrame, factors: list[str], value: str, penalty: float = 1.0, tolerance: float = 1e-12) -> DataFrame:
    """``(factor, level, rows, mean, effect)``: ``value`` split into a base and one effect for each level of each factor.

    The effects minimise the squared errors plus ``penalty`` times the squared effects, and those of a factor sum to 0. The
    factor with the most levels may have any number: each of its effects follows from the others, so it is eliminated from
    the equations and stays in Spark. The rest is solved by conjugate gradients. Each step is one pass over the levels that
    occur together, and Spark's driver holds a few numbers for each level of the other factors, never a matrix. Rows
    with a null factor or value are left out.
    """
    spark = rows.sparkSession
    # All further steps read these sums: a row per combination of levels.
    cells = checkpointed(rows.dropna(subset=[*factors, value]).groupBy(*[F.col(f).cast("string").alias(f) for f in factors])
                         .agg(F.count(F.lit(1)).alias("n"), F.sum(value).cast("double").alias("total")))
    sizes = cells.agg(*[F.count_distinct(f).alias(f) for f in factors]).first()
    many = max(factors, key=lambda f: sizes[f])
    few = [f for f in factors if f != many]
    if not sizes[many]:
        return spark.createDataFrame([], "factor string, level string, rows long, mean double, effect double")

    # Place 0 is the base; each level of the smaller factors has one of the others.
    marks = F.inline(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("level")) for f in few]))
    levels = cells.select("n", "total", marks).groupBy("factor", "level").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect()
    for f in few:
        placed = spark.createDataFrame([(r.level, i) for i, r in enumerate(levels, 1) if r.factor == f], f"`{f}` string, `{f} place` int")
        cells = cells.join(bounded_broadcast(placed), f)
    places = F.array(F.lit(0), *[F.col(f"`{f} place`") for f in few])

    # The equations are a sum over rows: times_i * times_j / weight at (i, j), and times_i * total / weight on the right.
    joint = cells.groupBy(places.alias("places")).agg(F.sum("n").cast("double").alias("weight"), F.sum("total").alias("total"))
    joint = joint.select(F.lit(None).cast("string").alias("level"), "places", F.transform("places", lambda _: F.col("weight")).alias("times"), "weight", "total")
    met = (cells.select(F.col(many).alias("level"), "n", "total", F.explode(places).alias("place")).groupBy("level", "place")
           .agg(F.sum("n").cast("double").alias("n"), F.sum("total").alias("total")))
    # What the largest factor explains is taken off, so its rows have negative weights.
    eliminated = met.groupBy("level").agg(
        F.collect_list(F.struct("place", "n")).alias("met"), F.max(F.when(F.col("place") == 0, F.col("n"))).alias("all"),
        F.max(F.when(F.col("place") == 0, F.col("total"))).alias("total"))
    eliminated = eliminated.select("level", F.col("met.place").alias("places"), F.col("met.n").alias("times"), (-F.col("all") - penalty).alias("weight"), "total")
    equations = checkpointed(joint.unionByName(eliminated))

    ridge = np.array([0.0] + [penalty] * len(levels))
    diagonal, left = ridge.copy(), np.zeros(len(ridge))
    terms = equations.select("weight", "total", F.inline(F.arrays_zip("places", "times")))
    for r in terms.groupBy("places").agg(F.sum(F.col("times") * F.col("times") / F.col("weight")).alias("square"),
                                         F.sum(F.col("times") * F.col("total") / F.col("weight")).alias("right")).collect():
        diagonal[r.places] += r.square
        left[r.places] = r.right
    groups = [np.array([i for i, r in enumerate(levels, 1) if r.factor == f]) for f in few]

    def direction(left: np.ndarray) -> np.ndarray:
        """Where to go next; the effects of each factor keep their sum of 0."""
        step = left / diagonal
        for g in groups:
            step[g] -= step[g].sum() / (1 / diagonal[g]).sum() / diagonal[g]
        return step

    solved, ahead = np.zeros(len(ridge)), direction(left)
    along, size = ahead, left @ ahead
    enough = size * tolerance ** 2
    for _ in range(1000):
        if size <= enough:
            break
        product = equations.select("places", "times", "weight").mapInArrow(_multiply(along), "place int, x double")
        product = product.groupBy("place").agg(F.sum("x").alias("x")).orderBy("place").toArrow()["x"].to_numpy() + ridge * along
        length = size / (along @ product)
        solved, left = solved + length * along, left - length * product
        ahead = direction(left)
        before, size = size, left @ ahead
        along = ahead + size / before * along
    else:
        raise ArithmeticError("the effects did not settle; a larger penalty helps")

    known = spark.createDataFrame([(r.factor, r.level, r.n, r.total / r.n, float(x)) for r, x in zip(levels, solved[1:])],
                                  "factor string, level string, rows long, mean double, effect double")
    effects = bounded_broadcast(spark.createDataFrame([(i, float(x)) for i, x in enumerate(solved)], "places int, effect double"))
    rest = (equations.where("level is not null").select("level", "weight", "total", F.inline(F.arrays_zip("places", "times")))
            .join(effects, "places").groupBy("level").agg(F.first("weight").alias("weight"), F.first("total").alias("total"),
                                                         F.sum(F.col("times") * F.col("effect")).alias("explained")))
    number = F.round(-F.col("weight") - penalty)
    return known.union(rest.select(F.lit(many), "level", number.cast("long"), F.col("total") / number,
                                   (F.col("explained") - F.col("total")) / F.col("weight")))


def delay_effects(spark: SparkSession, root: str) -> DataFrame:
    """Minutes of departure delay owed to each airline, airport and scheduled hour, the other two held equal."""
    flights = flight_times(load_table(spark, root, "flight_records")).where("not cancelled").select(
        F.col("carrier_code").alias("carrier"), "origin", F.pmod(F.floor(F.col("scheduled_departure_s") / 3600), F.lit(24)).alias("hour"),
        (F.col("delay") / 60).alias("delay"))
    return additive_effects(flights, ["carrier", "hour", "origin"], "delay").select(
        "factor", "level", F.col("rows").alias("flights"), F.col("mean").alias("mean_delay"), "effect")
