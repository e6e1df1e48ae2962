"""Balanced shards from a consistent-hash ring with bounded loads.

Every shard owns many points on a ring of 64-bit hashes, and a row belongs to
the first point at or after the hash of its key.  A shard takes at most its
equal share of the rows; what goes beyond that continues clockwise to the next
points whose shards have room.  Row counts therefore differ by one at most,
and because many points even out the arcs, few rows leave their own shard.

Only row counts per arc are needed to place everything, so the row pass is one
window over the arcs (thousands of them, whatever the number of shards), and
the placement table that it joins has a size set by the ring, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.llm import storage

SHARDS = 40
#: Points of each shard on the ring.
POINTS = 256
#: Hashes are looked up by their leading bits first.
CELL_BITS = 12


def ring(spark: SparkSession, shards: int, points: int = POINTS) -> DataFrame:
    """The points in clockwise order: ``arc`` (from 0), ``home`` (the shard), ``copy`` and ``at``.

    A point depends on its shard and copy alone, so another shard adds points
    and moves none.
    """
    owners = spark.range(shards * points).select(
        (F.col("id") % shards).cast("int").alias("home"), F.floor(F.col("id") / shards).alias("copy")
    )
    placed = owners.withColumn("at", F.xxhash64(F.lit("point"), "home", "copy"))
    return placed.withColumn("arc", F.row_number().over(Window.orderBy("at", "home", "copy")) - 1)


def arc_ranges(points: DataFrame) -> DataFrame:
    """The hashes ``low`` to ``high`` of every arc, once for each ``cell`` of leading bits that they touch."""
    order = Window.orderBy("arc")
    lowest, highest = F.lit(-(2**63)), F.lit(2**63 - 1)
    ranges = points.select("arc", F.coalesce(F.lag("at").over(order) + 1, lowest).alias("low"), F.col("at").alias("high"))
    last = points.agg((F.max("at") + 1).alias("low")).select(F.lit(0).alias("arc"), "low", highest.alias("high"))
    return ranges.unionByName(last).where("low <= high").withColumn("cell", F.explode(F.sequence(_cell("low"), _cell("high"))))


def _cell(hashed: str):
    return F.shiftright(hashed, 64 - CELL_BITS)


def placement(points: DataFrame, counts: DataFrame, shards: int) -> DataFrame:
    """Where the rows of each arc go, from the row ``count`` of every ``arc``.

    Rows ``first`` to ``first + size - 1`` of an arc (numbered from 0) go to
    ``shard``, where they take the slots from ``slot`` on.
    """
    loads = points.join(F.broadcast(counts), "arc", "left").fillna(0, ["count"])
    loads = loads.withColumn("rows", F.sum("count").over(Window.partitionBy()))
    loads = loads.withColumn("share", F.expr(f"rows div {shards} + if(home < rows % {shards}, 1, 0)"))
    own = Window.partitionBy("home")
    before = F.coalesce(F.sum("count").over(own.orderBy("arc").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    loads = loads.withColumn("kept", F.greatest(F.lit(0), F.least("count", F.col("share") - before)))
    # The room that a shard has left is spread evenly over its points.
    loads = loads.withColumn("left", F.col("share") - F.sum("kept").over(own)).withColumn("n_points", F.count("*").over(own))
    loads = loads.withColumn("room", F.expr("left div n_points + if(copy < left % n_points, 1, 0)"))
    loads = loads.withColumn("excess", F.col("count") - F.col("kept"))

    # Excess equals room in total.  Seen from the arc after the one where the
    # excess so far falls furthest behind the room so far, every excess row
    # meets its room later on, so the n-th excess row takes the n-th free place.
    around = Window.orderBy("arc")
    loads = loads.withColumn("balance", F.sum(F.col("excess") - F.col("room")).over(around))
    loads = loads.withColumn("start", F.min(F.struct("balance", "arc")).over(Window.partitionBy())["arc"])
    loads = loads.withColumn("turn", F.when(F.col("arc") > F.col("start"), 0).otherwise(1))
    earlier = Window.orderBy("turn", "arc").rowsBetween(Window.unboundedPreceding, -1)
    for amount in ("excess", "room"):
        loads = loads.withColumn(f"{amount}_from", F.coalesce(F.sum(amount).over(earlier), F.lit(0)))

    leaving = loads.where("excess > 0").select(
        F.col("excess_from").alias("place"), F.struct("arc", "kept", "excess_from").alias("source"), F.lit(None).cast("int").alias("shard")
    )
    taking = loads.where("room > 0").select(F.col("room_from").alias("place"), F.col("home").alias("shard"))
    cuts = leaving.unionByName(taking, allowMissingColumns=True).groupBy("place").agg(F.max("source").alias("source"), F.max("shard").alias("shard"))
    upto = Window.orderBy("place")
    cuts = cuts.select(
        "place",
        F.last("source", ignorenulls=True).over(upto).alias("source"),
        F.last("shard", ignorenulls=True).over(upto).alias("shard"),
        F.lead("place").over(upto).alias("next"),
    ).crossJoin(loads.agg(F.sum("excess").alias("moved")))
    moved = cuts.select(
        F.col("source.arc").alias("arc"),
        (F.col("source.kept") + F.col("place") - F.col("source.excess_from")).alias("first"),
        (F.coalesce("next", "moved") - F.col("place")).alias("size"),
        "shard",
    )
    stayed = loads.where("kept > 0").select("arc", F.lit(0).cast("long").alias("first"), F.col("kept").alias("size"), F.col("home").alias("shard"))
    pieces = stayed.unionByName(moved)
    slots = Window.partitionBy("shard").orderBy("arc", "first").rowsBetween(Window.unboundedPreceding, -1)
    return pieces.withColumn("slot", F.coalesce(F.sum("size").over(slots), F.lit(0)))


def assign_shards(rows: DataFrame, key: str, shards: int, points: int = POINTS) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards - 1``), ``slot`` (its place there, from 0) and ``home_shard``.

    ``home_shard`` is the shard whose arc holds the key; it differs from
    ``shard`` where that one was full.  Columns of these three names are
    replaced.  Rows of equal key, NULL included, lie in one arc in the order
    of their other columns, so keys should be near unique; equal rows are
    interchangeable.  An empty table gives an empty result.
    """
    spark = rows.sparkSession
    points_table = storage.stored(ring(spark, shards, points), "ring")
    rows = rows.drop("shard", "slot", "home_shard")
    keyed = rows.select(F.struct("*").alias("row"), F.xxhash64(F.col(key)).alias("hashed"))
    ranges = F.broadcast(arc_ranges(points_table))
    located = keyed.withColumn("cell", _cell("hashed")).join(ranges, "cell").where("hashed between low and high").select("row", "hashed", "arc")

    counts = located.groupBy("arc").count()
    pieces = storage.stored(placement(points_table, counts, shards), "placement")
    pieces = pieces.join(F.broadcast(points_table.select("arc", "home")), "arc")
    order = Window.partitionBy("arc").orderBy("hashed", "row")
    numbered = located.withColumn("nth", F.row_number().over(order) - 1)
    return (
        numbered.join(F.broadcast(pieces), "arc")
        .where("nth >= first and nth < first + size")
        .select("row.*", "shard", (F.col("slot") + F.col("nth") - F.col("first")).alias("slot"), F.col("home").alias("home_shard"))
    )


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Put all documents into 40 shards whose row counts differ by one at most.

    ``size`` counts the text's UTF-8 bytes and 16 more for its row; a NULL text
    counts as empty.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    slim = storage.read(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(slim, "doc_id", SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "home_shard",
    )
