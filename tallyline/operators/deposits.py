"""Bank deposits that lost their reference, and the payouts that they pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ONE_ENTRY = "One Entry"
TWO_ENTRIES = "Two Entries"
AMBIGUOUS = "Ambiguous"
NONE = "None"


def match_lost_deposits(deposits: DataFrame, payouts: DataFrame, days: int = 5) -> DataFrame:
    """Each deposit with the payout that it pays, alone or together with a second one.

    ``deposits`` has entry_id, value_date and amount; ``payouts`` has payout_id, due (what is still missing) and day.
    A payout can be paid by one or two deposits of exactly the missing amount, 0 to ``days`` days after its day.
    Whatever has a solution of one deposit takes no part in those of two. A solution holds if its payout and deposits
    have no other one.

    Deposits of equal amount and date are alike, and so are payouts of equal amount and day. All work is done on such
    groups with their counts, so many equal amounts never multiply. Only what one deposit can't explain is searched
    for two: the open payouts of a day against the larger deposits of the days after it.
    """
    found = deposits.where("amount > 0").groupBy("amount", "value_date").agg(F.count(F.lit(1)).alias("n"))
    wanted = (
        payouts.where("due > 0 and day is not null")
        .groupBy("due", "day")
        .agg(F.count(F.lit(1)).alias("payouts"), F.min("payout_id").alias("payout_id"))
    )
    dated = wanted.withColumn("value_date", F.explode(F.sequence("day", F.date_add("day", days))))
    single = dated.withColumnRenamed("due", "amount").join(found, ["amount", "value_date"])
    of_payout = F.sum("n").over(Window.partitionBy("amount", "day"))
    of_deposit = F.sum("payouts").over(Window.partitionBy("amount", "value_date"))
    holds = (of_payout == 1) & (of_deposit == 1)
    ones = single.select("amount", "value_date", "day", F.when(holds, F.col("payout_id")).alias("payout_id"))

    left = found.join(ones, ["amount", "value_date"], "left_anti")
    open_still = dated.join(ones.withColumnRenamed("amount", "due"), ["due", "day"], "left_anti")
    twos = _pairs(open_still, left, days)

    verdicts = _verdicts(ones, ONE_ENTRY).unionByName(_verdicts(twos, TWO_ENTRIES))
    return deposits.join(verdicts, ["amount", "value_date"], "left").select(
        "entry_id", "value_date", "amount", "payout_id", F.coalesce("match", F.lit(NONE)).alias("match")
    )


def _pairs(dated: DataFrame, found: DataFrame, days: int) -> DataFrame:
    """Groups of deposits (amount, value_date) in solutions of two, with the payout of the solution that holds."""
    larger = (F.col("amount") < F.col("due")) & (F.col("amount") * 2 >= F.col("due"))
    first = dated.join(found, "value_date").where(larger).withColumn("rest", (F.col("due") - F.col("amount")).cast("decimal(20,2)"))
    second = found.select(F.col("amount").alias("rest"), F.col("value_date").alias("rest_date"), F.col("n").alias("rest_n"))
    both = first.join(second, "rest").where(F.col("rest_date").between(F.col("day"), F.date_add("day", days)))
    # of two equal amounts, the later one comes first
    both = both.where("rest < amount or rest_date <= value_date")
    alike = (F.col("rest") == F.col("amount")) & (F.col("rest_date") == F.col("value_date"))
    ways = F.when(alike, F.col("n") * (F.col("n") - 1) / 2).otherwise(F.col("n") * F.col("rest_n"))
    both = both.withColumn("ways", ways.cast("long")).where("ways > 0")
    both = both.withColumn("of_payout", F.sum("ways").over(Window.partitionBy("due", "day")))
    # solutions that one deposit of each side is in
    side = lambda amount, date, others: F.struct(
        F.col(amount).alias("amount"), F.col(date).alias("value_date"), (F.col("payouts") * others).alias("solutions")
    )
    one = F.array(side("amount", "value_date", F.col("n") - 1))
    two = F.array(side("amount", "value_date", F.col("rest_n")), side("rest", "rest_date", F.col("n")))
    sides = both.withColumn("side", F.explode(F.when(alike, one).otherwise(two)))
    sides = sides.select("due", "day", "payout_id", "payouts", "of_payout", "side.*")
    of_deposit = F.sum("solutions").over(Window.partitionBy("amount", "value_date"))
    sides = sides.withColumn("alone", (F.col("payouts") == 1) & (F.col("of_payout") == 1) & (of_deposit == 1))
    # one solution is left for such a payout, so all of its rows belong together
    holds = F.min("alone").over(Window.partitionBy("due", "day"))
    return sides.select("amount", "value_date", F.when(holds, F.col("payout_id")).alias("payout_id"))


def _verdicts(solutions: DataFrame, match: str) -> DataFrame:
    of_group = solutions.groupBy("amount", "value_date").agg(F.max("payout_id").alias("payout_id"))
    return of_group.withColumn("match", F.when(F.col("payout_id").isNull(), AMBIGUOUS).otherwise(match))
