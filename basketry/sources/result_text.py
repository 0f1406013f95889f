"""Saved mining results: ``<run>/K<k>/part-*`` (``items...,support``) and ``<run>/C<k>/part-*``.

Only files whose name starts with ``part-`` hold results; ``_SUCCESS`` markers and ``.crc``
files are skipped. The level ``k`` comes from the folder name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions import digits_only, item_line, parse_integer_or_fail, tokens
from basketry.sources.tables import file_system, source_file, without_escapes

_LEVEL_PATH = r"^[^/]+/([KC])([0-9]+)/part-[^/]*$"


def _is_level(kind: str, path: str = "path") -> Column:
    return F.regexp_extract(F.col(path), _LEVEL_PATH, 1) == F.lit(kind)


def level_lines(result_lines: DataFrame, kind: str, path: str = "path") -> DataFrame:
    """Lines of ``kind`` (``'K'`` or ``'C'``) part files, with ``k`` from the folder name."""
    k_col = F.regexp_extract(F.col(path), _LEVEL_PATH, 2)
    return result_lines.where(_is_level(kind, path)).withColumn("k", k_col.try_cast("int"))


def level_folders(result_lines: DataFrame, path: str = "path") -> DataFrame:
    """Every level folder of every run: ``run_id``, ``kind`` (K or C) and ``k``.

    A level that came out empty holds only a marker file; its folder counts all the same.
    """
    part = lambda i: F.regexp_extract(F.col(path), r"^[^/]+/([KC])([0-9]+)/[^/]+$", i)
    found = result_lines.select("run_id", part(1).alias("kind"), part(2).try_cast("int").alias("k"))
    return found.where("kind <> ''").distinct()


def _where() -> Column:
    return F.concat(F.lit("saved line "), F.concat_ws(":", "path", F.col("line_no").cast("string")))


def _checked(kind: str, expected: Column, value: Column) -> Column:
    """``value``, or a job failure naming the line when its token count is wrong.

    The failure condition names the kind of line it applies to, so it stays false on
    every other file's lines wherever the optimizer decides to evaluate it (inferred
    not-null filters of later joins can be pushed below the level filter).
    """
    message = F.concat(F.lit("expected "), expected.cast("string"), F.lit(" tokens in "), _where())
    relevant = _is_level(kind)
    return F.when(~relevant, F.lit(None)).when(F.size("_tokens") != expected, F.raise_error(message)).otherwise(value)


def read_itemsets(result_lines: DataFrame) -> DataFrame:
    """One row per line of a ``K<k>`` part file: ``(path, line_no, run_id, k, items, support)``.

    A line must hold ``k + 1`` integers; any other line fails the job.
    """
    lines = level_lines(result_lines, "K").withColumn("_tokens", tokens(F.col("line")))
    expected = F.col("k") + 1
    where = _where()
    items = F.transform(F.slice("_tokens", 1, F.col("k")), lambda t: parse_integer_or_fail(t, where))
    support = parse_integer_or_fail(F.element_at("_tokens", -1), where)
    return lines.select(
        "path", "line_no", "run_id", "k",
        _checked("K", expected, items).alias("items"),
        _checked("K", expected, support).alias("support"),
    )


def read_candidates(result_lines: DataFrame) -> DataFrame:
    """One row per line of a ``C<k>`` part file: ``(path, line_no, run_id, k, items)``.

    A line must hold exactly ``k`` integers; any other line fails the job.
    """
    lines = level_lines(result_lines, "C").withColumn("_tokens", tokens(F.col("line")))
    where = _where()
    items = F.transform(F.col("_tokens"), lambda t: parse_integer_or_fail(t, where))
    return lines.select("path", "line_no", "run_id", "k", _checked("C", F.col("k"), items).alias("items"))


def candidate_sets(result_lines: DataFrame) -> DataFrame:
    """``(run_id, k, items)`` for every ``C<k>`` part line, its items as the set they name.

    Unlike :func:`read_candidates` this takes a line's items whatever their number, for
    jobs that use saved candidate sets as they are; non-integer tokens still fail.
    """
    lines = level_lines(result_lines, "C").withColumn("_tokens", tokens(F.col("line")))
    where = _where()
    items = F.transform(F.col("_tokens"), lambda t: parse_integer_or_fail(t, where))
    items = F.when(_is_level("C"), F.array_sort(F.array_distinct(items)))
    return lines.select("run_id", "k", items.alias("items"))


def result_tree_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the tree ``<root>/<run>/<K or C><k>/part-*``: ``run_id, path, line_no, line``.

    ``path`` starts at the run's folder, as in the tables of saved lines, so the readers above
    take the result. Signs that a folder name cannot hold are restored in ``run_id``. Lines of a text file have no number here; ``line_no`` is null.
    """
    lines = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").schema(
        "value string").text(root)
    part = lambda i: F.element_at(F.split(source_file(), "/"), i)
    run = without_escapes(part(-3))
    path = F.concat_ws("/", run, part(-2), part(-1))
    return lines.select(run.alias("run_id"), path.alias("path"), F.lit(None).cast("bigint").alias("line_no"),
                        F.col("value").alias("line"))


def load_result_tree(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Saved sets below ``root``, and the lines set aside because they do not fit their folder.

    The sets are ``run_id, kind, k, items, support``, each once per folder with its largest
    support (null for candidates). The lines set aside are ``path, line``.
    """
    lines = result_tree_lines(spark, root)
    lines = level_lines(lines, "K").withColumn("kind", F.lit("K")).unionByName(
        level_lines(lines, "C").withColumn("kind", F.lit("C")))
    is_set = F.col("kind") == "K"
    toks = F.split("line", ",", -1)
    numbers = F.transform(toks, lambda t: F.when(digits_only(t), t.try_cast("bigint")))
    lines = lines.withColumn("numbers", numbers)
    fits = (F.size("numbers") == F.col("k") + is_set.cast("int")) & F.forall("numbers", lambda x: x.isNotNull())
    items = F.array_sort(F.slice("numbers", 1, F.col("k")))
    sets = lines.where(fits).select(
        "run_id", "kind", "k", items.alias("items"), F.when(is_set, F.element_at("numbers", -1)).alias("support"))
    sets = sets.groupBy("run_id", "kind", "k", "items").agg(F.max("support").alias("support"))
    return sets, lines.where(~F.coalesce(fits, F.lit(False))).select("path", "line")


def write_run_tree(rows: DataFrame, root: str, kind: str, with_support: bool, levels: DataFrame | None = None) -> None:
    """Write ``(run_id, k, items[, support])`` as text folders ``<root>/<run>/<kind><k>``.

    One partitioned write serves all runs; its folders then move to their names. ``levels``
    (``run_id, k``) lists folders that must exist: a level without rows holds only a marker
    file. An existing level folder is an error. Signs that a file name cannot hold are escaped
    in a run's folder name as Spark does it for partitions.
    """
    spark = rows.sparkSession
    jvm, fs = spark.sparkContext._jvm, file_system(spark, root)
    path = jvm.org.apache.hadoop.fs.Path
    staged = f"{root.rstrip('/')}/_staged-{uuid.uuid4().hex[:12]}"
    line = item_line(F.col("items"), F.col("support")) if with_support else item_line(F.col("items"))
    level = F.concat(F.lit(kind), F.col("k").cast("string"))
    rows.select(F.col("run_id").alias("run"), level.alias("level"), line.alias("value")).write.partitionBy(
        "run", "level").text(staged)
    finish = lambda folder: fs.create(path(folder, "_SUCCESS")).close()
    for run in fs.listStatus(path(staged)):
        if not run.isDirectory():
            continue
        for found in fs.listStatus(run.getPath()):
            target = path(path(root, run.getPath().getName().partition("=")[2]), found.getPath().getName().partition("=")[2])
            if fs.exists(target):
                raise FileExistsError(f"level folder already exists: {target.toString()}")
            fs.mkdirs(target.getParent())
            if not fs.rename(found.getPath(), target):
                raise OSError(f"cannot write level folder {target.toString()}")
            finish(target)
    fs.delete(path(staged), True)
    if levels is not None:
        escape = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
        for row in levels.select("run_id", "k").distinct().toLocalIterator():  # one row for each folder
            target = path(path(root, escape(row["run_id"])), f"{kind}{row['k']}")
            if not fs.exists(target):
                fs.mkdirs(target)
                finish(target)


def saved_level_folders(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """The ``(run, level)`` folders below ``root``, also those that hold only a marker file."""
    fs = file_system(spark, root)
    below = lambda folder: [x.getPath() for x in fs.listStatus(folder) if x.isDirectory()]
    top = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    return sorted((run.getName(), level.getName()) for run in below(top) for level in below(run))


def folders_without_sets(spark: SparkSession, root: str, sets: DataFrame) -> DataFrame:
    """The level folders below ``root`` from which no set was loaded: ``run_id, kind, k``."""
    found = spark.createDataFrame(saved_level_folders(spark, root), "run_id string, level string")
    part = lambda i: F.regexp_extract("level", "^([KC])([0-9]+)$", i)
    levels = found.select(without_escapes(F.col("run_id")).alias("run_id"), part(1).alias("kind"), part(2).try_cast("int").alias("k")).where("kind <> ''")
    return levels.join(sets.select("run_id", "kind", "k").distinct(), ["run_id", "kind", "k"], "left_anti")


def write_level_folders(levels: dict[int, DataFrame], root: str, kind: str = "K", with_support: bool = True) -> list[str]:
    """Write each level as text folder ``<root>/<kind><k>``; return the folders written.

    Lines are ``item1,...,itemk,support`` (or items only for candidates). Nothing is
    overwritten: Spark's default save mode fails on an existing folder.
    """
    written = []
    for k, df in sorted(levels.items()):
        line = item_line(F.col("items"), F.col("support")) if with_support else item_line(F.col("items"))
        folder = f"{root.rstrip('/')}/{kind}{k}"
        df.select(line.alias("value")).write.text(folder)
        written.append(folder)
    return written


def read_itemset_folder(spark: SparkSession, folder: str, k: int) -> DataFrame:
    """Read one written ``K<k>`` folder back as ``(k, items, support)``."""
    lines = spark.read.option("pathGlobFilter", "part*").text(folder)
    toks = tokens(F.col("value"))
    return lines.select(
        F.lit(k).alias("k"),
        F.transform(F.slice(toks, 1, F.greatest(F.size(toks) - 1, F.lit(0))), lambda t: t.cast("bigint")).alias("items"),
        F.element_at(toks, -1).cast("bigint").alias("support"),
    )
