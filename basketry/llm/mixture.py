"""Mix sources to target weights by Pareto order sampling, repeating or thinning whole documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.session import materialize, sized_broadcast
from basketry.sources.tables import read_table

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (3, 1, 2)

#: The mix holds so many times the words of its input, and no document more often than this.
SHARE = 1.5
MAX_REPEATS = 2

#: A document with twice the words of another is wanted 2 ** LENGTH_POWER times as often: long
#: texts show how distant passages hang together.
LENGTH_POWER = 0.25

#: Ranks of a source are cut into so many intervals, which are summed and sorted apart.
RANK_CELLS = 1 << 12


def _with_level(rows: DataFrame, total: Column, group: str, order: Sequence[Column]) -> DataFrame:
    """Add ``level``, at which ``min(limit, level * weight)`` adds up to ``total`` in each group.

    It is the largest quotient of words left by weights left, when the rows of a group fill up
    in the order of ``limit / weight``, which ``order`` gives.
    """
    filling = Window.partitionBy(group).orderBy(*order)
    full = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weights = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return rows.withColumn("level", F.try_divide(total - full, weights)).withColumn(
        "level", F.coalesce(F.max("level").over(Window.partitionBy(group)), F.lit(0.0)))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: int) -> DataFrame:
    """Words wanted of each source, from rows of ``source`` and ``size``.

    Sources take the weights in code-point order, a null source last. Each gets its share by
    weight, at most ``max_repeats`` times its own words; what a source cannot take goes to the
    others by weight. The windows run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (number % len(weights) + 1).cast("int"))
    totals = totals.select("source", "source_size", number.alias("source_no"), weight.alias("weight"), F.lit(0).alias("all"),
                           (F.col("source_size") * max_repeats).alias("limit"))
    wanted = F.sum("source_size").over(Window.partitionBy("all")) * share
    filled = _with_level(totals.withColumn("wanted", wanted), F.col("wanted"), "all",
                         [F.col("limit") / F.col("weight"), F.col("source_no")])
    return filled.select("source", "source_size", "source_no",
                         F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target"))


def _length_class(size: Column) -> Column:
    return F.floor(F.log2(F.greatest(size, F.lit(1)))).cast("int")


def inclusion_odds(sizes: DataFrame, targets: DataFrame, max_repeats: int) -> DataFrame:
    """How often documents are wanted, by source and length class (powers of two).

    Adds to the targets ``length_class``, ``copies`` (the certain whole part), ``share`` (the
    probability of one more) and ``room``: the source's words that are left to chance. The words
    wanted of all documents of a source add up to its target.
    """
    words = sizes.groupBy("source", _length_class(F.col("size")).alias("length_class")).agg(F.sum("size").alias("words"))
    liking = F.pow(F.lit(2.0), F.col("length_class") * LENGTH_POWER)
    classes = words.join(targets, words["source"].eqNullSafe(targets["source"])).drop(words["source"]).withColumns(
        {"limit": F.col("words") * max_repeats, "weight": F.col("words") * liking})
    # Rounding keeps a whole number whole.
    wanted = F.least(F.lit(float(max_repeats)), F.round(F.col("level") * liking, 9))
    certain = F.sum(F.col("copies") * F.col("words")).over(Window.partitionBy("source_no"))
    return (
        _with_level(classes, F.col("target"), "source_no", [F.desc("length_class")])
        .withColumn("copies", F.floor(wanted)).withColumn("share", wanted - F.col("copies"))
        .withColumn("room", F.col("target") - certain)
        .drop("words", "limit", "weight", "level")
    )


def _uniform(*columns: Column) -> Column:
    """A number strictly between 0 and 1 that depends only on the columns' values."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def _fill(rows: DataFrame, rooms: DataFrame, n_sources: int) -> DataFrame:
    """Which documents fit, when each source takes them in the order of rank while it has room.

    A document longer than the words still missing is passed over, and the next ones are tried,
    until none fits. Each pass finds the first document of a source that no longer fits. The
    documents before it are a stretch: those of at most ``room`` words are taken. Returns the
    stretches of every source, as an array. Running sums are built from the sums of rank
    intervals, so no task sorts a whole source, and documents are never shuffled by source.
    """
    nowhere = F.struct(F.lit(-1.0).alias("rank"), F.lit(-1).cast("long").alias("row"))
    begin = materialize(rooms.withColumn("after", nowhere), "rooms")
    found = None
    while not begin.isEmpty():
        fitting = rows.join(sized_broadcast(begin, n_sources), "source_no").where(
            (F.col("size") <= F.col("room")) & (F.col("place") > F.col("after")))
        cells = fitting.groupBy("source_no", "room", "cell").agg(F.sum("size").alias("words"))
        until = Window.partitionBy("source_no").orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cells = cells.withColumn("sum", F.sum("words").over(until)).where(F.col("sum") > F.col("room"))
        crossing = cells.groupBy("source_no").agg(
            F.min(F.struct("cell", (F.col("sum") - F.col("words")).alias("base"))).alias("crossing")).select("source_no", "crossing.*")
        inside = Window.partitionBy("source_no").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        last = fitting.join(sized_broadcast(crossing, n_sources), ["source_no", "cell"]).withColumn(
            "sum", F.col("base") + F.sum("size").over(inside)).where(F.col("sum") > F.col("room"))
        last = last.groupBy("source_no").agg(
            F.min(F.struct("place", (F.col("sum") - F.col("size")).alias("used"))).alias("last"))
        stretch = materialize(begin.join(last, "source_no", "left").select(
            "source_no", "room", "after", F.col("last.place").alias("before"), F.col("last.used").alias("used")), "stretches")
        found = stretch if found is None else found.unionByName(stretch)
        begin = stretch.where("before IS NOT NULL").select(
            "source_no", (F.col("room") - F.col("used")).alias("room"), F.col("before").alias("after"))
    if found is None:
        return rooms.select("source_no", F.array(F.struct("room", nowhere.alias("after"), nowhere.alias("before"))).alias("stretches"))
    return found.groupBy("source_no").agg(F.collect_list(F.struct("room", "after", "before")).alias("stretches"))


def _one_more(rows: DataFrame, rooms: DataFrame, n_sources: int) -> DataFrame:
    """Choose one more document of a source where that brings its words nearer to the target.

    It is the first in the order of rank that is shorter than twice the words missing.
    """
    used = rows.groupBy("source_no").agg(F.sum(F.when(F.col("chosen"), F.col("size")).otherwise(0)).alias("used"))
    missing = rooms.join(used, "source_no").select("source_no", (F.col("room") - F.col("used")).alias("missing"))
    nearer = rows.where(~F.col("chosen") & F.col("place").isNotNull()).join(
        sized_broadcast(missing, n_sources), "source_no").where(F.col("size") < 2 * F.col("missing"))
    last = nearer.groupBy("source_no").agg(F.min("place").alias("last"))
    return rows.join(sized_broadcast(last, n_sources), "source_no", "left").withColumn(
        "chosen", F.col("chosen") | F.coalesce(F.col("place") == F.col("last"), F.lit(False)))


def mix_sources(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source",
                weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_repeats: int = MAX_REPEATS,
                seed: int = 17, draw_by: str | None = None) -> DataFrame:
    """How often to take each document so that the sources' words come near their targets.

    Within a source, long documents are wanted more often than short ones (``LENGTH_POWER``),
    none more than ``max_repeats`` times. The whole part of that number is certain. The rest,
    ``p``, is the inclusion probability in a sample of fixed size in words: documents are ranked
    by ``(u / (1 - u)) / (p / (1 - p))`` with a random number ``u``, and taken in that order as
    long as they fit the words. One more is taken where the source then ends nearer to its
    target, if above it.

    ``u`` comes from a hash of the text and the column ``draw_by`` (the id, unless given), so the
    same rows always give the same mix, however they are split into files and tasks. Of rows that
    agree in both, any may be the one that is taken.

    Returns one row per input row: the id, ``size`` (words), ``source_size``, ``target`` (of
    its source), ``taken`` (words taken, repeats counted) and ``copies``. A null text has no
    words and is copied like the shortest of its source, only for the whole part; a null source
    is a source of its own.
    """
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    sizes = materialize(docs.select(
        F.col(id).alias("id"), F.col(source).alias("source"), size.alias("size"), F.monotonically_increasing_id().alias("row"),
        _uniform(F.col(draw_by or id), F.col(text), F.lit(seed)).alias("u")), "sizes")
    targets = materialize(source_targets(sizes, weights, share, max_repeats), "targets")
    n_sources = targets.count()
    odds = materialize(inclusion_odds(sizes, targets, max_repeats), "odds")
    same = sizes["source"].eqNullSafe(odds["source"]) & (_length_class(sizes["size"]) == odds["length_class"])
    rank = (F.col("u") / (1 - F.col("u"))) / (F.col("share") / (1 - F.col("share")))
    drawn = (F.col("share") > 0) & (F.col("size") > 0)
    rows = materialize(
        sizes.join(sized_broadcast(odds, odds.count()), same)
        .withColumn("rank", F.when(drawn, rank))
        .select("id", "size", "source_no", "source_size", "target", "copies",
                F.floor(RANK_CELLS * F.col("rank") / (1 + F.col("rank"))).alias("cell"),
                F.when(drawn, F.struct("rank", "row")).alias("place")), "mixture")
    rooms = odds.select("source_no", "room").distinct()
    stretches = _fill(rows.where("place IS NOT NULL").select("source_no", "size", "cell", "place"), rooms, n_sources)
    taken = F.exists("stretches", lambda x: (F.col("size") <= x["room"]) & (F.col("place") > x["after"])
                     & (x["before"].isNull() | (F.col("place") < x["before"])))
    chosen = rows.join(sized_broadcast(stretches, n_sources), "source_no").withColumn("chosen", F.coalesce(taken, F.lit(False)))
    copies = F.col("copies") + F.col("chosen").cast("long")
    return _one_more(chosen.drop("stretches"), rooms, n_sources).select(
        F.col("id").alias(id), "size", "source_size", "target", (F.col("size") * copies).alias("taken"), copies.alias("copies"))


def mix_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents to one and a half times their words, by source weights."""
    return mix_sources(read_table(spark, folder, "documents"))
