"""Word frequencies over a corpus of text lines.

A word is a maximal run of Unicode letters, Unicode numbers and '_', lower-cased
after splitting (see :mod:`dockyard.functions.words`). Lines are tokenised by a
JVM regular expression, exploded, and counted with a hash aggregate whose partial
step runs before the shuffle, so very frequent words never concentrate raw rows
in one task. Top-k lists are bounded ``orderBy().limit()`` plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockyard.functions.words import lower_words
from dockyard.session import work_folder
from dockyard.sources import tables


def words_of(lines: DataFrame, line_col: str = "line", keep=()) -> DataFrame:
    """One row per lower-cased word occurrence (empty lines give none)."""
    return lines.where(F.length(line_col) > 0).select(*keep, F.explode(lower_words(line_col)).alias("word"))


def word_count_frame(lines: DataFrame, line_col: str = "line") -> DataFrame:
    return words_of(lines, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words_frame(lines: DataFrame, k: int = 3, line_col: str = "line") -> DataFrame:
    counts = word_count_frame(lines, line_col)
    return counts.orderBy(F.desc("count"), F.asc("word")).limit(k).select("count", "word")


def stage_text(lines: DataFrame, folder: str, line_col: str = "line") -> None:
    """Write lines as text files into ``folder``, replacing its contents."""
    lines.select(F.col(line_col).alias("value")).write.mode("overwrite").option("lineSep", "\n").text(folder)


def read_staged_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read staged text back, one row per line (only '\\n' ends a line)."""
    return spark.read.option("lineSep", "\n").text(folder).select(F.col("value").alias("line"))


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of every lower-cased word of the corpus."""
    return word_count_frame(tables.corpus_lines(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k most frequent words, ties by word in code-point order; count first."""
    return top_words_frame(tables.corpus_lines(spark, tables_dir), k)


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word: number of files containing it and total occurrences."""
    w = words_of(tables.corpus_lines(spark, tables_dir), keep=("path",))
    per_file = w.groupBy("word", "path").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("files"), F.sum("n").cast("long").alias("count"))


def file_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words of each file that are frequent in it and in few other files.

    A word scores its count times the logarithm of all files over those that hold it. Words
    that every file has are left out.
    """
    counts = words_of(tables.corpus_lines(spark, tables_dir), keep=("path",)).groupBy("path", "word").agg(F.count(F.lit(1)).alias("count"))
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    all_files = counts.agg(F.count_distinct("path")).scalar()
    score = F.round(F.col("count") * F.ln(all_files / F.col("files")), 6)
    scored = counts.join(files.where(F.col("files") < all_files), "word").withColumn("score", score)
    best = F.row_number().over(Window.partitionBy("path").orderBy(F.desc("score"), "word"))
    return scored.withColumn("rank", best).where(F.col("rank") <= k).select("path", "rank", "word", "count", "files", "score")


def text_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage corpus lines as text in the shared folder and read back the non-empty ones."""
    folder = work_folder(spark, "corpus_text")
    stage_text(tables.corpus_lines(spark, tables_dir), folder)
    return read_staged_text(spark, folder).where(F.length("line") > 0)


def top_words_report(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The word-count job end to end: stage the corpus as text, read it back, top three words."""
    folder = work_folder(spark, "corpus_text")
    stage_text(tables.corpus_lines(spark, tables_dir), folder)
    return top_words_frame(read_staged_text(spark, folder), k)


def approx_distinct_words(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate vocabulary size per file and for the whole corpus (path NULL).

    HyperLogLog++ sketches per group are merged in a rollup, so memory per group is
    fixed whatever the vocabulary. Files without words report 0.
    """
    lines = tables.corpus_lines(spark, tables_dir)
    words = lines.select("path", F.explode_outer(lower_words("line")).alias("word"))
    return words.rollup("path").agg(F.approx_count_distinct("word", rsd).alias("distinct_words"))


def heavy_hitters(words: DataFrame, k: int = 20, epsilon: float = 0.0005) -> DataFrame:
    """The k most frequent values of ``word`` using memory bounded by 1/epsilon.

    A frequent-items summary (Misra-Gries style, at most 1/epsilon counters per task,
    merged) finds every word with a share of at least ``epsilon``; that candidate set is
    bounded by 1/epsilon entries, so it is broadcast and the candidates are counted
    exactly in a second pass whose aggregation state is the candidate set. Counts are
    therefore exact for the reported words, and any word more frequent than the k-th
    plus 2 * epsilon * N is reported.
    """
    candidates = words.freqItems(["word"], epsilon).select(F.explode("word_freqItems").alias("word"))
    counted = (
        words.join(F.broadcast(candidates), "word", "left_semi")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return counted.orderBy(F.desc("count"), F.asc("word")).limit(k)


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 20, epsilon: float = 0.0005) -> DataFrame:
    """Heavy hitters: the k most frequent words with their counts, in bounded memory."""
    return heavy_hitters(words_of(tables.corpus_lines(spark, tables_dir)), k, epsilon)
