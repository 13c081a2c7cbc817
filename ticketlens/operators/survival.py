"""How long tickets stay unfinished, counting open ones for as long as they are known.

Leaving open tickets out would make resolution look faster than it is, and counting them as
finished would too. The product-limit estimate (Kaplan and Meier) uses both: at each time
at which tickets finish, it takes the share that did among all that were still watched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions import wallclock
from ticketlens.policy import DEFAULT_POLICY, Policy

HOUR_S = 3600


def resolution_curves(tickets: DataFrame, exports: DataFrame, hours: int = 96, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per priority and for each full hour: ``at_risk``, the tickets watched for longer, and
    ``unfinished_share``, the estimated share that takes longer than that.

    A ticket with a duration is finished at that time. One without, and still open, is watched from its
    opening to the last extract run. Others, and those with an unknown or negative time, are left out.
    Times beyond the last hour count as one, so a priority has at most as many rows as seconds.
    """
    waiting = [x for x in policy.open_status_labels if x != policy.resolved_status]
    last_run = exports.agg(F.unix_micros(F.max("exportado_em"))).first()[0]
    watched = (F.lit(last_run).cast("bigint") - F.unix_micros(wallclock("aberto").ts)) / 1_000_000
    done = F.col("duracao").isNotNull()
    time = F.when(done, F.col("duracao").cast("double")).when(F.col("status").isin(*waiting), watched)
    known = tickets.select("prioridade", done.alias("_done"), time.alias("_t")).where("_t >= 0")
    timed = known.withColumn("_t", F.least("_t", F.lit(hours * HOUR_S + 1.0)))
    times = timed.groupBy("prioridade", "_t").agg(F.count("*").alias("_n"), F.count_if("_done").alias("_d"))

    still = F.sum("_n").over(Window.partitionBy("prioridade").orderBy(F.col("_t").desc()))
    # The hour at whose end this time has passed; the rest lies beyond the last one.
    hour = F.greatest(F.ceil(F.col("_t") / HOUR_S), F.lit(1)).cast("int")
    steps = times.select("prioridade", hour.alias("hours"), "_n", (1 - F.col("_d") / still).alias("_stay"))
    per_hour = steps.groupBy("prioridade", "hours").agg(F.sum("_n").alias("_n"), F.product("_stay").alias("_stay"))

    every = times.groupBy("prioridade").agg(F.sum("_n").alias("_all")).withColumn("hours", F.explode(F.sequence(F.lit(1), F.lit(hours))))
    same = every.prioridade.eqNullSafe(per_hour.prioridade) & (every.hours == per_hour.hours)
    joined = every.join(per_hour, same, "left").select(every.prioridade, every.hours, "_all", F.coalesce("_n", F.lit(0)).alias("_n"), F.coalesce("_stay", F.lit(1.0)).alias("_stay"))
    so_far = Window.partitionBy("prioridade").orderBy("hours")
    return joined.select(
        "prioridade", "hours", (F.col("_all") - F.sum("_n").over(so_far)).alias("at_risk"), F.product("_stay").over(so_far).alias("unfinished_share")
    )
