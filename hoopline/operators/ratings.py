"""Team ratings by least squares over score margins.

The normal equations are a table with a row for each pair of teams that met,
and conjugate gradients solve them with one join and one aggregation a round.
Only sums over all teams reach the driver, whatever the number of teams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.session import materialize


def _meetings(games: DataFrame) -> DataFrame:
    """Per ordered pair of teams: games, home games less visits, and their margins summed likewise."""
    sides = F.array(
        F.struct(F.col("home").alias("team"), F.col("visitor").alias("other"), F.lit(1.0).alias("sign")),
        F.struct(F.col("visitor").alias("team"), F.col("home").alias("other"), F.lit(-1.0).alias("sign")),
    )
    return (games.where(F.col("home").isNotNull() & F.col("visitor").isNotNull())
            .select("margin", F.explode(sides).alias("s")).select("margin", "s.*")
            .groupBy("team", "other")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("sign").alias("lead"),
                 F.sum(F.col("sign") * F.col("margin")).alias("won"),
                 F.sum(F.when(F.col("sign") > 0, F.col("margin")).otherwise(0)).alias("home_margin")))


def least_squares_ratings(games: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    """Ratings r and one home advantage h minimising the squared margin residuals.

    ``games`` holds ``home, visitor, margin``; the residual of a game is
    ``margin - h - r(home) + r(visitor)``.  Of all minimising solutions the
    one nearest to zero is found, in which the ratings of every connected
    group of teams sum to 0.  Games without one of the teams say nothing about
    a rating and are left out.  Returns ``team, rating, home_advantage``.
    ``tolerance`` is the size of what remains of the equations' right side
    when the search ends.
    """
    met = materialize(_meetings(games))
    teams = met.groupBy("team").agg(
        F.sum("n").cast("double").alias("n"), F.sum("lead").alias("lead"), F.sum("won").cast("double").alias("rest"))
    teams = materialize(teams.select("team", "n", "lead", "rest", F.lit(0.0).alias("rating"), F.col("rest").alias("step")))
    totals = met.agg(F.sum("n") / 2, F.sum("home_margin").cast("double")).first()
    count, rest = totals[0] or 0.0, totals[1] or 0.0
    advantage, step, goal = 0.0, rest, None
    while True:
        pull = met.select("team", "other", F.col("n").alias("games")).join(
            teams.select(F.col("team").alias("other"), F.col("step").alias("theirs")), "other")
        pull = pull.groupBy("team").agg(F.sum(F.col("games") * F.col("theirs")).alias("pull"))
        teams = materialize(teams.join(pull, "team").select(
            *teams.columns, (F.col("n") * F.col("step") - F.col("pull") + F.col("lead") * step).alias("image")))
        size, along, across, length, lead = (x or 0.0 for x in teams.agg(
            F.sum(F.col("rest") * F.col("rest")), F.sum(F.col("step") * F.col("image")),
            F.sum(F.col("rest") * F.col("image")), F.sum(F.col("image") * F.col("image")),
            F.sum(F.col("lead") * F.col("step"))).first())
        image = count * step + lead
        size += rest * rest
        goal = tolerance ** 2 * size if goal is None else goal
        if size <= goal or size == 0:
            return teams.select("team", "rating", F.lit(advantage).alias("home_advantage"))
        far = size / (along + step * image)
        left = max(0.0, size - 2 * far * (across + rest * image) + far * far * (length + image * image))
        advantage, rest = advantage + far * step, rest - far * image
        step = rest + left / size * step
        smaller = F.col("rest") - far * F.col("image")
        teams = teams.select("team", "n", "lead", smaller.alias("rest"),
                             (F.col("rating") + far * F.col("step")).alias("rating"),
                             (smaller + left / size * F.col("step")).alias("step"))
