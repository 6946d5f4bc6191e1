"""What waiting in an area at an hour is worth to a free taxi."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.columns import fixed_to_double, to_fixed
from fleetpulse.operators.sessionize import sessionize
from fleetpulse.plans.operations import DROPOFF, PICKUP, TRIP, waiting_minutes
from fleetpulse.sources.workspace import checkpointed

STEP_MINUTES = 15


def _moves(clean: DataFrame, longest_wait_hours: float) -> DataFrame:
    """Trips between places (area and hour), counted by the time they take.

    `steps` is the wait before a trip and its drive, in quarter hours, rounded up.
    """
    trips = sessionize(
        clean.select(*TRIP, PICKUP, DROPOFF, "trip_seconds", (to_fixed("fare") + to_fixed("tips")).alias("_earned")),
        ties=(
            F.col(PICKUP).asc_nulls_last(),
            F.col("trip_seconds").asc(),
            F.col(DROPOFF).asc_nulls_last(),
            F.col("_earned").asc(),
        ),
    )
    start = F.col("trip_start_timestamp")
    seconds = waiting_minutes(longest_wait_hours) * 60 + F.col("trip_seconds")
    end_second = F.hour(start) * 3600 + F.minute(start) * 60 + F.second(start) + F.col("trip_seconds")
    return (
        trips.filter(F.col(PICKUP).isNotNull() & F.col(DROPOFF).isNotNull())
        .groupBy(
            F.col(PICKUP).alias("area"),
            F.hour(start).alias("hour"),
            F.col(DROPOFF).alias("end_area"),
            (F.floor(end_second / 3600) % 24).cast("int").alias("end_hour"),
            F.ceil(seconds / (STEP_MINUTES * 60)).cast("int").alias("steps"),
        )
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("_earned").alias("earned"))
    )


def reposition_value(clean: DataFrame, hours: int = 4, longest_wait_hours: float = 4.0) -> DataFrame:
    """Driver earnings to expect over the next `hours` from waiting in each place.

    A place is a pickup area and an hour of day. From there a taxi makes one of
    the trips that others made, ends in that trip's drop-off area, and goes on from
    there with the time that is left; a trip that takes longer counts in part. So
    the value for n quarter hours follows from those for fewer, in as many rounds as
    there are quarter hours. Each round adds one value per place to a small table
    (areas times 24 rows a round), which is sent to all tasks. Where no trip
    starts, the mean over all trips is expected.
    """
    moves = checkpointed(_moves(clean, longest_wait_hours))
    places = ["area", "hour"]
    known = moves.select(F.col("area").alias("end_area"), F.col("hour").alias("end_hour"), F.lit(True).alias("known"))
    # Ends where no trip starts share one place without a name.
    moves = moves.join(F.broadcast(known.distinct()), ["end_area", "end_hour"], "left")
    moves = checkpointed(
        moves.groupBy(
            *places, "steps", *[F.when(F.col("known"), F.col(f"end_{c}")).alias(f"end_{c}") for c in places]
        ).agg(F.sum("trips").alias("trips"), F.sum("earned").alias("earned"))
    )
    horizon = hours * 60 // STEP_MINUTES

    def within(n: int) -> Column:
        """Earnings of the trips, of those that take longer a part."""
        return F.sum(F.col("earned") * F.least(F.lit(1.0), F.lit(float(n)) / F.col("steps")))

    own = checkpointed(
        moves.groupBy(*places).agg(
            F.sum("trips").alias("trips"), *[within(n).alias(f"earned_{n}") for n in range(1, horizon + 1)]
        )
    )
    values = None
    for n in range(1, horizon + 1):
        total = own.select(*places, "trips", F.col(f"earned_{n}").alias("total"))
        if values is not None:
            left = (F.lit(n) - F.col("steps")).alias("left")
            later = (
                moves.filter(F.col("steps") < n)
                .select(*places, "end_area", "end_hour", "trips", left)
                .join(
                    F.broadcast(values),
                    F.col("end_area").eqNullSafe(F.col("at_area"))
                    & F.col("end_hour").eqNullSafe(F.col("at_hour"))
                    & (F.col("left") == F.col("for_steps")),
                )
                .groupBy(*places)
                .agg(F.sum(F.col("trips") * F.col("value")).alias("later"))
            )
            total = total.join(later, places, "left").withColumn("total", F.col("total") + F.coalesce("later", F.lit(0.0)))
        # The row without a place is the mean over all trips.
        found = total.groupingSets([[F.col("area"), F.col("hour")], []], "area", "hour").agg(
            (F.sum("total") / F.sum("trips")).alias("value")
        )
        found = checkpointed(
            found.select(F.col("area").alias("at_area"), F.col("hour").alias("at_hour"), F.lit(n).alias("for_steps"), "value")
        )
        values = found if values is None else values.unionByName(found)
    return own.join(found, (F.col("area") == F.col("at_area")) & (F.col("hour") == F.col("at_hour"))).select(
        F.col("area").alias(PICKUP),
        F.col("hour").alias("hour_of_day"),
        "trips",
        fixed_to_double("value").alias("expected_earnings"),
    )
