"""Walking a management hierarchy stored as ``emp_id -> manager_id``.

Each employee has at most one manager, so following managers from any
employee either ends (a NULL manager id, or an id that is not an employee)
or runs into a loop.  Only employees whom somebody names as manager can stand
in the middle of a chain, so the walks cover those alone; everybody else
takes over the manager's result in one join at the end.

The walks use *pointer jumping*: each round doubles the distance covered, so
the number of rounds grows with the logarithm of the longest chain.  A row
that has reached its end leaves the joins.  Every round's result is written
to the session's shared checkpoint folder, so plans stay small and a lost
executor costs one round.

Terms used below, for employee ``e`` and ``f(e)`` its manager when the
manager is an employee:

* a *terminal* employee has no ``f``; ``ends`` is 'top' when its manager id
  is NULL and 'unknown' when the id is not an employee;
* a *cycle* is a loop of employees; someone who manages themself is a
  cycle of length 1;
* the *chain* of ``e`` is ``f(e), f(f(e)), ...``, stopped before an
  employee already in it (or ``e`` itself).
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import work_folder


def _written(df: DataFrame) -> DataFrame:
    """Write one round's result to the shared checkpoint folder and read it again.

    Rows are dealt anew by employee: a join with a small side keeps all
    partitions of the other, which would double them in every round.  Files
    also tell the optimizer their true size; the estimate that a checkpoint
    carries on is squared by every self-join.
    """
    place = work_folder(df.sparkSession, f"hierarchy-{uuid.uuid4().hex}")
    df.repartition("emp_id").write.parquet(place)
    return df.sparkSession.read.schema(df.schema).parquet(place)


def manager_links(staff: DataFrame) -> DataFrame:
    """One row per employee: ``emp_id, up, ends, direct``.

    ``up`` is the manager when that is an employee; ``ends`` says why there is
    none.  ``direct`` counts the others who report to the employee and is NULL
    for those whom nobody names as manager.
    """
    e = staff.select("emp_id", "manager_id")
    ids = e.select(F.col("emp_id").alias("_mid"))
    named = e.where("manager_id IS NOT NULL").groupBy(F.col("manager_id").alias("_boss")).agg(
        F.count_if(F.col("emp_id") != F.col("manager_id")).alias("direct"))
    ends = (F.when(F.col("manager_id").isNull(), F.lit("top"))
            .when(F.col("_mid").isNull(), F.lit("unknown")))
    known = e.join(ids, e["manager_id"] == ids["_mid"], "left")
    return known.join(named, known["emp_id"] == named["_boss"], "left").select(
        "emp_id", F.col("_mid").alias("up"), ends.alias("ends"), "direct").transform(_written)


def _bosses(links: DataFrame) -> DataFrame:
    return links.where("direct IS NOT NULL")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _walk(start: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Follow ``start`` (emp_id, to, dist, done) until every row is done or known never to be.

    Done rows point at their stop.  Each round moves every other row to where
    its target points.  A round that finishes nothing leaves only rows that
    lead into a loop; these are returned second, each pointing at the same
    number of steps up.
    """
    start = start.transform(_written)
    finished, waiting = [start.where("done")], start.where("NOT done")
    left = waiting.count()
    while left:
        target = _union([*finished, waiting]).select(
            F.col("emp_id").alias("_t"), F.col("to").alias("_to"), F.col("dist").alias("_dist"), F.col("done").alias("_done"))
        moved = waiting.join(target, waiting["to"] == target["_t"]).select(
            "emp_id", F.col("_to").alias("to"), (F.col("dist") + F.col("_dist")).alias("dist"), F.col("_done").alias("done")).transform(_written)
        finished.append(moved.where("done"))
        waiting, before = moved.where("NOT done"), left
        left = waiting.count()
        if left == before:
            break
    return _union(finished), waiting


def _to_the_end(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Walk all managers of somebody to the end of their chains."""
    return _walk(_bosses(links).select(
        "emp_id", F.coalesce("up", "emp_id").alias("to"),
        F.col("up").isNotNull().cast("long").alias("dist"), F.col("up").isNull().alias("done")))


def _loop_members(links: DataFrame, endless: DataFrame) -> DataFrame:
    """emp_id, cycle_length, cycle_id for employees on a loop.

    ``endless`` holds all managers whose walk never ends and where each is
    after the same number of steps.  The places reached shrink with every
    doubling of the steps; once they stay as many, walking only permutes them,
    so they are the loop members.
    """
    hops, before = endless.select("emp_id", "to"), endless.count()
    while True:
        members = hops.select(F.col("to").alias("emp_id")).distinct().transform(_written)
        now = members.count()
        if now == before:
            break
        before, further = now, hops.select(F.col("emp_id").alias("_t"), F.col("to").alias("_to"))
        hops = hops.join(further, hops["to"] == further["_t"]).select("emp_id", F.col("_to").alias("to")).transform(_written)
    # The least id among ever more neighbours on the loop, until none gets smaller.
    state = members.join(links.select("emp_id", F.col("up").alias("to")), "emp_id").select(
        "emp_id", "to", F.least("emp_id", "to").alias("low"), F.lit(True).alias("fell")).transform(_written)
    while not state.where("fell").isEmpty():
        t = state.select(F.col("emp_id").alias("_t"), F.col("to").alias("_to"), F.col("low").alias("_low"))
        state = state.join(t, state["to"] == t["_t"]).select(
            "emp_id", F.col("_to").alias("to"), F.least("low", "_low").alias("low"), (F.col("_low") < F.col("low")).alias("fell")).transform(_written)
    sizes = state.groupBy(F.col("low").alias("cycle_id")).agg(F.count("*").cast("int").alias("cycle_length"))
    return state.select("emp_id", F.col("low").alias("cycle_id")).join(sizes, "cycle_id") \
        .select("emp_id", "cycle_length", "cycle_id").transform(_written)


def cycles(links: DataFrame) -> DataFrame:
    """emp_id, cycle_length and cycle_id (the smallest member) of every employee on a loop."""
    return _loop_members(links, _to_the_end(links)[1])


def _boss_depths(links: DataFrame) -> DataFrame:
    """emp_id, depth, top_id, ends for everybody whom somebody names as manager."""
    finished, endless = _to_the_end(links)
    ends = _bosses(links).select(F.col("emp_id").alias("to"), "ends")
    terminal = finished.join(ends, "to").select("emp_id", F.col("dist").alias("depth"), F.col("to").alias("top_id"), "ends")
    loops = _loop_members(links, endless)
    # Those who lead into a loop walk again, up to the first member they meet.
    on_loop = loops.select("emp_id", F.lit(True).alias("_on"))
    start = endless.select("emp_id").join(links.select("emp_id", "up"), "emp_id").join(on_loop, "emp_id", "left").select(
        "emp_id", F.when(F.col("_on"), F.col("emp_id")).otherwise(F.col("up")).alias("to"),
        F.col("_on").isNull().cast("long").alias("dist"), F.col("_on").isNotNull().alias("done"))
    tails, _ = _walk(start)
    # Entering a loop of L at member a after t steps, the chain goes round the
    # loop once and stops before a: t + L - 1 managers, the last being the
    # member whose manager is a.
    last = loops.join(links.select("emp_id", "up"), "emp_id").select(
        F.col("up").alias("to"), F.col("emp_id").alias("top_id"), "cycle_length")
    looped = tails.join(last, "to").select(
        "emp_id", (F.col("dist") + F.col("cycle_length") - 1).alias("depth"), "top_id", F.lit("cycle").alias("ends"))
    return terminal.unionByName(looped).transform(_written)


def depths(links: DataFrame) -> DataFrame:
    """emp_id, depth (managers above), top_id (the last one) and ends of every employee."""
    bosses = _boss_depths(links)
    above = bosses.select(F.col("emp_id").alias("_m"), F.col("depth").alias("_depth"), "top_id", F.col("ends").alias("_ends"))
    others = links.where("direct IS NULL")
    others = others.join(above, others["up"] == above["_m"], "left").select(
        "emp_id", F.coalesce(F.col("_depth") + 1, F.lit(0)).alias("depth"),
        F.coalesce("top_id", "emp_id").alias("top_id"), F.coalesce("_ends", "ends").alias("ends"))
    return bosses.unionByName(others).withColumn("depth", F.col("depth").cast("int"))


def chains(links: DataFrame) -> DataFrame:
    """(emp_id, ancestor_id, depth) for every manager in every employee's chain.

    Round k adds, for each manager, the part of the chain between 2^k and
    2^(k+1) steps up: that is the known part of the manager 2^k steps up.
    Only these new pairs are written.
    """
    heights = _boss_depths(links).select("emp_id", F.col("depth").alias("height"))
    jump = _bosses(links).where("up IS NOT NULL").join(heights, "emp_id") \
        .select("emp_id", F.col("up").alias("to"), "height").transform(_written)
    parts, span = [jump.where("height > 0").select("emp_id", F.col("to").alias("ancestor_id"), F.lit(1).alias("depth"))], 1
    while not (longer := jump.where(F.col("height") > span)).isEmpty():
        far = _union(parts).select(F.col("emp_id").alias("_x"), "ancestor_id", F.col("depth").alias("_d"))
        parts.append(longer.join(far, (longer["to"] == far["_x"]) & (far["_d"] + span <= longer["height"])).select(
            "emp_id", "ancestor_id", (F.col("_d") + span).alias("depth")).transform(_written))
        further = jump.select(F.col("emp_id").alias("_t"), F.col("to").alias("_to"))
        jump = jump.join(further, jump["to"] == further["_t"]).select("emp_id", F.col("_to").alias("to"), "height").transform(_written)
        span *= 2
    known = _union(parts)
    others = links.where("direct IS NULL AND up IS NOT NULL").select("emp_id", "up")
    far = known.select(F.col("emp_id").alias("up"), "ancestor_id", (F.col("depth") + 1).alias("depth"))
    return _union([known, others.select("emp_id", F.col("up").alias("ancestor_id"), F.lit(1).alias("depth")),
                   others.join(far, "up").select("emp_id", "ancestor_id", "depth")])


def subtree_sizes(links: DataFrame) -> DataFrame:
    """emp_id, direct and all reports (0 when nobody reports to them).

    Sizes double their reach in each round: a manager's gain is the sum of
    what those 2^k steps below have gathered.  Loops are cut open first; all
    members of a loop have everybody in and below it as reports.
    """
    loops = cycles(links).select("emp_id", "cycle_id")
    others = links.where("direct IS NULL AND up IS NOT NULL").groupBy(F.col("up").alias("emp_id")).agg(F.count("*").alias("_others"))
    state = _bosses(links).join(others, "emp_id", "left").join(loops, "emp_id", "left").select(
        "emp_id", F.when(F.col("cycle_id").isNull(), F.col("up")).alias("to"),
        (F.coalesce("_others", F.lit(0)) + 1).alias("size")).transform(_written)
    parts, moving = [state.select("emp_id", "size")], state.where("to IS NOT NULL")
    while not moving.isEmpty():
        gained = moving.groupBy(F.col("to").alias("emp_id")).agg(F.sum("size").alias("size")).transform(_written)
        parts.append(gained)
        further = moving.select(F.col("emp_id").alias("_t"), F.col("to").alias("_to"))
        moving = moving.join(further, moving["to"] == further["_t"]).join(gained.withColumnRenamed("size", "_gain"), "emp_id", "left") \
            .select("emp_id", F.col("_to").alias("to"), (F.col("size") + F.coalesce("_gain", F.lit(0))).alias("size")).transform(_written)
    sizes = _union(parts).groupBy("emp_id").agg(F.sum("size").alias("size")).join(loops, "emp_id", "left").transform(_written)
    whole = sizes.where("cycle_id IS NOT NULL").groupBy("cycle_id").agg(F.sum("size").alias("_whole"))
    sizes = sizes.join(whole, "cycle_id", "left").select("emp_id", F.coalesce("_whole", "size").alias("size"))
    return links.join(sizes, "emp_id", "left").select(
        "emp_id", F.coalesce("direct", F.lit(0)).alias("direct"), F.coalesce(F.col("size") - 1, F.lit(0)).alias("reports"))
