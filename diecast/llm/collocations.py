"""Collocations: phrases that occur more often than their parts would by chance.

Every word opens one window of the longest phrase length. Counting these
windows, padded where a piece of text ends, is enough: the count of a shorter
phrase is the sum over the windows that begin with it, which Spark's ROLLUP
adds up. Texts are taken apart once, not once per phrase length.

Most long windows occur once and could never belong to a frequent phrase. A
first pass therefore counts words and pairs of neighbours by their hash. A
window ends where a pair is too rare, as any phrase across it is, and rare
words open empty windows, so few windows are left to shuffle. What to keep is
marked in a bit table of fixed size. Hashes that clash only leave a window
longer than needed; all counts are exact.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diecast.llm.storage import written

#: Words of the longest phrase.
LONGEST = 5
#: Where pieces of text end, and what stands for that among the words.
PIECE_ENDS, END = r"[.,;:!?\x0A-\x0D]", "."
#: The bit table has 2^TABLE words of 64 bits: 2 MB.
TABLE = 18


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, capitals, capitals.lower())).otherwise(F.lower(text))


def windows(texts: DataFrame, text: str, part: str) -> DataFrame:
    """``part`` and ``w1`` to ``w5`` for every word: the word and those after
    it, ``END`` where a piece of text ends, null past the end of the text."""
    words = F.array_remove(F.split(F.regexp_replace(
        ascii_lower(F.coalesce(F.col(text), F.lit(""))), PIECE_ENDS, f" {END} "), r"[\x20\x09]+"), "")
    rows = texts.select(F.coalesce(F.col(part), F.lit("und")).alias("part"), words.alias("words"))
    shifted = [F.col("words") if i == 0 else F.slice("words", F.lit(i + 1), F.size("words")) for i in range(LONGEST)]
    opened = rows.select("part", F.inline(F.arrays_zip(*[s.alias(f"w{i + 1}") for i, s in enumerate(shifted)])))
    return opened.filter(F.col("w1") != END)


def term_hash(*words: str) -> Column:
    """The hash of a word, or of two neighbouring ones, of one part."""
    return F.xxhash64("part", *words)


def frequent_terms(opened: DataFrame, least: int) -> DataFrame:
    """The bit table of words and pairs that occur ``least`` times: one row,
    one array."""
    word, pair = term_hash("w1"), term_hash("w1", "w2")
    terms = opened.select(F.explode(F.when(F.col("w2") != END, F.array(word, pair)).otherwise(F.array(word))).alias("term"))
    marks = (terms.groupBy("term").count().filter(F.col("count") >= least)
             .groupBy(F.shiftrightunsigned("term", 64 - TABLE).alias("at"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"),
                                           F.col("term").bitwiseAND(F.lit(63)).cast("int"))).alias("bits")))
    table = opened.sparkSession.range(1 << TABLE).join(marks, F.col("id") == F.col("at"), "left")
    cells = F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))))
    return table.agg(cells["bits"].alias("bits"))


def count_phrases(texts: DataFrame, text: str, part: str, least: int) -> DataFrame:
    """How often phrases of up to five words occur in each part.

    Returns ``part``, ``words`` (an array) and ``a``, for phrases that occur
    ``least`` times, and for each part its number of words, with no ``words``.
    """
    opened = windows(texts, text, part)
    bits = written(frequent_terms(opened, least), "frequent-terms").scalar()

    def is_marked(*words: str) -> Column:
        term = term_hash(*words)
        cell = F.get(bits, F.shiftrightunsigned(term, 64 - TABLE).cast("int"))
        return F.getbit(cell, term.bitwiseAND(F.lit(63)).cast("int")) == 1

    names = [f"w{i + 1}" for i in range(LONGEST)]
    opened = opened.withColumn("w1", F.when(is_marked("w1"), F.col("w1")).otherwise(F.lit("")))
    for left, right in zip(names, names[1:]):
        goes_on = (F.col(left) != "") & (F.col(right) != END) & is_marked(left, right)
        opened = opened.withColumn(right, F.when(goes_on, F.col(right)).otherwise(F.lit("")))
    # In a rolled-up row the words left out are null. Rows that end in padding
    # repeat a shorter phrase; this filter is applied before anything is summed.
    sums = opened.rollup("part", *names).agg(F.count("*").alias("a")).filter(
        reduce(and_, [F.col(name).isNull() | (F.col(name) != "") for name in names], F.col("part").isNotNull()))
    return sums.filter(F.col("w1").isNull() | (F.col("a") >= least)).select(
        "part", F.array_compact(F.array(*names)).alias("words"), "a")


def collocations(texts: DataFrame, text: str, part: str, least: int = 100, best: int = 2000) -> DataFrame:
    """The phrases of two to five words that most exceed chance, per part.

    Texts are split into pieces at punctuation and line ends, A-Z count as
    a-z. A phrase that occurs ``a`` times, at least ``least``, is cut in two
    where that makes it least surprising: into parts that occur ``l`` and
    ``r`` times among ``n`` words. Its ``score`` is 1000 a n / (l r), rounded
    down; of cuts with equal scores the first counts. A phrase that occurs
    only inside a longer one is left out.

    Returns the ``best`` phrases of each part by score, then ``a``, then
    alphabet: ``part``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``,
    ``n`` and ``score``. Null parts are the part ``und``, null texts are empty,
    repeated rows count each. The words of one text have to fit in a task.
    """
    counts = written(count_phrases(texts, text, part, least), "phrases")
    totals = counts.filter(F.size("words") == 0).select(F.col("part").alias("whole"), F.col("a").alias("n"))
    phrases = counts.filter(F.size("words") > 0)
    longer = phrases.filter(F.size("words") > 1)
    # A phrase that is part of a longer one as often as it occurs at all is so
    # for each length in between, so looking one word further is enough.
    size = F.size("words")
    inside = (longer.select("part", "a", F.explode(F.array(
        F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))).alias("words")).distinct())
    kept = longer.join(inside, ["part", "words", "a"], "left_anti")

    cuts = kept.select("part", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.select("*", F.slice("words", F.lit(1), F.col("cut")).alias("first"),
                       F.slice("words", F.col("cut") + 1, size).alias("rest"))

    def occurrences(name: str, count: str) -> DataFrame:
        return phrases.select("part", F.col("words").alias(name), F.col("a").alias(count))

    exact = lambda name: F.col(name).cast("decimal(17,0)")  # products may pass 64 bits
    score = F.call_function("div", 1000 * exact("a") * exact("n"), exact("l") * exact("r"))
    scored = (cuts.join(occurrences("first", "l"), ["part", "first"]).join(occurrences("rest", "r"), ["part", "rest"])
              .join(totals, F.col("part") == F.col("whole")).withColumn("score", score))
    least_surprising = (scored.groupBy("part", "words", "a", "n")
                        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")))
    ranked = least_surprising.select("part", F.array_join("words", " ").alias("phrase"), "a", "best.l", "best.r",
                                     "n", "best.score")
    order = Window.partitionBy("part").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (ranked.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
            .select("part", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
