"""Links followed to any length: what each ticket leads to, and which nodes hang together.

`reachability` expands breadth first.  Each round joins only the newest frontier (pairs first reached in the previous round) to the edge
list and keeps pairs not reached before, so every pair is produced once, at its fewest hops.
Lineage is cut every round by checkpointing to the session's checkpoint folder, so the plan does
not grow with the number of rounds and a lost executor recomputes at most one round.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.sinks.versioned import work_dir

# Rounds whose pairs are kept apart before they are written together.
ROUNDS_PER_TABLE = 20


def reachability(spark: SparkSession, edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(ticket_id, reachable, hops) for every pair joined by a path of one or more edges.

    `edges` has columns ticket_id and target; repeats are ignored.  A ticket on a cycle reaches
    itself.  The loop ends when a round finds no new pair, which takes as many rounds as the
    longest shortest path; `max_rounds` only guards against runaway input and raises if hit."""
    work_dir(spark)
    e = edges.select(F.col("ticket_id").alias("src"), F.col("target").alias("dst")).distinct().checkpoint()
    frontier = e.select(F.col("src").alias("ticket_id"), F.col("dst").alias("reachable"), F.lit(1).alias("hops"))
    rounds = [frontier]
    hops = 1
    while True:
        if max_rounds is not None and hops >= max_rounds:
            raise RuntimeError(f"bug link closure did not converge in {max_rounds} rounds")
        reached = frontier.select("ticket_id", F.col("reachable").alias("src"))
        step = reached.join(e, "src").select("ticket_id", F.col("dst").alias("reachable")).distinct()
        frontier = step.join(reduce(DataFrame.unionByName, rounds), ["ticket_id", "reachable"], "left_anti").select(
            "ticket_id", "reachable", F.lit(hops + 1).alias("hops")
        ).checkpoint()
        if frontier.isEmpty():
            break
        rounds.append(frontier)
        hops += 1
        if len(rounds) == ROUNDS_PER_TABLE:
            rounds = [reduce(DataFrame.unionByName, rounds).checkpoint()]
    return reduce(DataFrame.unionByName, rounds)


def _point_at_smallest(links: DataFrame) -> DataFrame:
    """For (a, b) rows: each a with the smallest of itself and its b, joined back to the rows."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return links.join(smallest, "a")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b), root being the smallest node it reaches.

    Links have no direction and may repeat.  A node that is linked only to itself is left out.

    Each round points the neighbours of every node at the smallest of them, first those above the
    node, then those below it, until only stars are left.  The number of rounds grows with the
    logarithm of a component's size, not with its length."""
    work_dir(links.sparkSession)
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = _point_at_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        down = _point_at_smallest(up)
        stars = (
            down.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(down.select("a", F.col("low").alias("b")))
            .distinct()
            .checkpoint()
        )
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def families(edges: DataFrame) -> DataFrame:
    """Every key of `edges` (ticket_id, target) with its family: the keys that links connect, named after
    the smallest, and how many they are.  Edges without a target are ignored."""
    work_dir(edges.sparkSession)
    # Read more than once below; the edges may come from a whole sync.
    links = edges.where("target IS NOT NULL").select(F.col("ticket_id").alias("a"), F.col("target").alias("b"))
    links = links.distinct().checkpoint()
    roots = smallest_reachable(links).withColumnRenamed("node", "ticket_id")
    keys = links.select(F.explode(F.array("a", "b")).alias("ticket_id")).distinct()
    named = keys.join(roots, "ticket_id", "left").select("ticket_id", F.coalesce("root", "ticket_id").alias("family"))
    sizes = named.groupBy("family").agg(F.count(F.lit(1)).alias("members"))
    return named.join(sizes, "family").select("ticket_id", "family", "members")


def _spread_smallest(links: DataFrame) -> DataFrame:
    """(node, low) for every node of the directed `links` (src, dst), low being the smallest node that
    leads to it, itself included."""
    lows = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct().withColumn("low", F.col("node")).checkpoint()
    while True:
        offered = links.join(lows, F.col("src") == F.col("node")).groupBy("dst").agg(F.min("low").alias("offer"))
        lows = lows.select("node", "low").join(offered, F.col("node") == F.col("dst"), "left").select(
            "node", F.least("low", "offer").alias("low"), (F.col("offer") < F.col("low")).alias("changed")
        ).checkpoint()
        if lows.where("changed").isEmpty():
            return lows.select("node", "low")


def rings(edges: DataFrame) -> DataFrame:
    """Keys of `edges` (ticket_id, target) that lead back to themselves, with their ring, named after its
    smallest key, and its number of keys.  Keys that lead to each other share a ring.

    Each round finds for every key the smallest one that leads to it.  Where this key can be reached back, it
    is the smallest of a ring.  Links between keys with different smallest ones are on no ring and go,
    as do those of the rings found, until none are left."""
    spark = edges.sparkSession
    work_dir(spark)
    links = edges.where("target IS NOT NULL").select(F.col("ticket_id").alias("src"), F.col("target").alias("dst")).distinct()
    found = spark.createDataFrame([], "ticket_id string, ring string")
    while True:
        # A link on a ring has a link before it and one behind it.
        links = links.join(links.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
        links = links.join(links.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi").checkpoint()
        if links.isEmpty():
            break
        lows = _spread_smallest(links)
        inside = links.join(lows.toDF("src", "ring"), "src").join(lows.toDF("dst", "ring"), ["dst", "ring"]).checkpoint()
        reached = newest = inside.where("dst = ring").select(F.col("src").alias("node"), "ring").distinct().checkpoint()
        while not newest.isEmpty():
            back = inside.join(newest.withColumnRenamed("node", "dst"), ["dst", "ring"]).select(F.col("src").alias("node"), "ring")
            newest = back.distinct().join(reached, ["node", "ring"], "left_anti").checkpoint()
            reached = reached.unionByName(newest)
        found = found.unionByName(reached.select(F.col("node").alias("ticket_id"), "ring")).checkpoint()
        done = reached.select("node").unionByName(inside.select(F.col("ring").alias("node"))).distinct()
        links = inside.join(done.toDF("src"), "src", "left_anti").join(done.toDF("dst"), "dst", "left_anti").select("src", "dst")
    return found.join(found.groupBy("ring").agg(F.count("*").alias("members")), "ring").select("ticket_id", "ring", "members")
