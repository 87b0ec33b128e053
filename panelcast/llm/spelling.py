"""Spelling variants: words one letter apart, and the common form each rare one leads to.

Two words are near when one inserted, deleted or replaced character turns one into the
other.  Such an edit touches at most one of two bigrams that don't overlap.  Every word
gives two of those, its pivots, chosen by dynamic programming among its rarest bigrams (its
prefix) to be as rare as possible together.  Of two near words, the one whose prefix ends
earlier in the order of rarity has a pivot in the other's prefix, at a position that the
edit can have moved by one at most.  On one side of that pivot nothing has changed, nor has
one half of the other side.  Pivots are looked up by all this; what is found is verified.

Defined results: null texts have no words; repeated rows count as often as they occur; an
empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.spread import task_slots
from panelcast.sources.storage import cut_lineage, run_dir

LETTERS = "A-Za-zÀ-ÿ"
EDITS = 1
PIVOTS = EDITS + 1
HELD = 500_000  # distinct words a task counts before it passes them on
GRAM = "array<struct<gram int, at int, side_only int>>"
KEYS = f"word string, n long, last int, pivots {GRAM}, prefix {GRAM}"


def spellings(docs: DataFrame, least_length: int, typo_share: int | None = None) -> DataFrame:
    """``word, n``: how often every word of at least ``least_length`` letters occurs.

    With ``typo_share`` one run of letters in so many loses a letter, by a hash of its
    document and itself: misspellings whose right form is known, for measuring.
    """
    runs = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                own = Counter(runs.findall(text.encode().lower().decode()))  # A-Z only
                if typo_share:
                    start = crc32(f"{doc}:".encode())
                    for word in list(own):
                        h = crc32(word.encode(), start)
                        if h % typo_share == 0:
                            at, n = h % len(word), own.pop(word)
                            if len(word) > least_length:
                                held[word[:at] + word[at + 1:]] += n
                held.update(own)
                if len(held) > HELD:
                    yield _counted(held)
                    held.clear()
        yield _counted(held)

    return (docs.selectExpr("cast(doc_id as long) doc_id", "text").where("text is not null")
            .mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")))


def _counted(held: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())],
                                      names=["word", "n"])


def rarest_apart(prefix: list[tuple[int, int]], count: int = PIVOTS) -> list[tuple[int, int]]:
    """The ``count`` bigrams (rank, position) of ``prefix`` that don't overlap and have the
    smallest sum of ranks, by dynamic programming from left to right."""
    grams = sorted(prefix, key=lambda g: g[1])
    best: list[list[tuple[int, list]]] = []  # best[i][k]: k bigrams of the first i
    for i, gram in enumerate([None, *grams]):
        if gram is None:
            best.append([(0, [])])
            continue
        apart = i - 1
        while apart and grams[apart - 1][1] > gram[1] - 2:
            apart -= 1
        row = list(best[i - 1])
        for k, (cost, chosen) in enumerate(best[apart][:count]):
            option = (cost + gram[0], [*chosen, gram])
            if k + 1 == len(row):
                row.append(option)
            elif option < row[k + 1]:
                row[k + 1] = option
        best.append(row)
    return best[-1][count][1]


def _with_grams(words: DataFrame) -> DataFrame:
    """Each word with its prefix, its pivots, and the rank at which its prefix ends."""
    grams = words.select(F.explode(F.expr("transform(sequence(1, char_length(word) - 1), i -> substring(word, i, 2))")).alias("gram"))
    # The alphabet has 90 letters, so there are at most 8,100 bigrams.
    ranks = {r["gram"]: i for i, r in enumerate(grams.groupBy("gram").count().orderBy("count", "gram").collect())}

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()):
                ranked = sorted((ranks[word[i:i + 2]], i) for i in range(len(word) - 1))
                last = ranked[2 * EDITS][0]
                prefix = [g for g in ranked if g[0] <= last]  # bigrams of one rank stay together
                pivots = [{"gram": g, "at": i, "side_only": side} for side, (g, i) in enumerate(rarest_apart(prefix))]
                rows.append((word, n, last, pivots, [{"gram": g, "at": i} for g, i in prefix]))
            gram = pa.list_(pa.struct([("gram", pa.int32()), ("at", pa.int32()), ("side_only", pa.int32())]))
            kinds = (pa.string(), pa.int64(), pa.int32(), gram, gram)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)],
                                             names=["word", "n", "last", "pivots", "prefix"])

    return words.repartition(task_slots(words)).mapInArrow(choose, KEYS)


def _sides(grams: DataFrame, which: str, moves: dict[int, list[tuple[int, int]]]) -> DataFrame:
    """A key for every bigram in ``which``, side of it that an edit may have left alone, half of
    the other side that it has left alone too, and length and position in the other word.

    ``moves[side]`` lists how the edit can have changed length and position; side 0 is
    before the bigram, side 1 after it.
    """
    cases = F.inline(F.array(*[F.struct(F.lit(side).alias("side"), F.lit(longer).alias("longer"), F.lit(later).alias("later"),
                                        F.lit(end).alias("end"))
                               for side, found in moves.items() for longer, later in found for end in (0, 1)]))
    rows = (grams.select("word", "n", "last", F.explode(which).alias("g"))
            .select("word", "n", "last", "g.gram", "g.at", "g.side_only", cases)
            .where("side_only is null or side = side_only")
            .withColumn("size", F.expr("char_length(word) + longer")).withColumn("there", F.expr("at + later"))
            .withColumn("same", F.expr("if(side = 0, substring(word, 1, at), substring(word, at + 3))"))
            .withColumn("rest", F.expr("if(side = 0, substring(word, at + 3), substring(word, 1, at))"))
            # Half of the shorter rest, as either word can tell.
            .withColumn("half", F.expr("greatest(0, (if(side = 0, size - there - 2, there) - 1) div 2)"))
            .withColumn("part", F.expr("if(end = 0, left(rest, half), right(rest, half))")))
    return rows.select(F.xxhash64("gram", "size", "there", "side", "end", "same", "part").alias("key"), "word", "n", "last")


def near_words(words: DataFrame) -> DataFrame:
    """Every ordered pair of near words of ``words`` (word, n; at least four letters each)."""
    grams = _with_grams(words)
    # An edit after the first pivot leaves that one and all before it alone; any other edit
    # leaves the second pivot and all after it alone.
    pivots = _sides(grams, "pivots", {0: [(0, 0), (1, 0), (-1, 0)], 1: [(0, 0), (1, 1), (-1, -1)]})
    index = _sides(grams, "prefix", {0: [(0, 0)], 1: [(0, 0)]}).select(
        "key", F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("last").alias("other_last"))
    # Both sides have many rows for every word, by whose table Spark would judge them small enough to broadcast.
    found = (pivots.hint("merge").join(index, "key").where("last <= other_last and word != other")
             .where(F.levenshtein("word", "other", EDITS) == EDITS)
             .select("word", "n", "other", "other_n"))
    return found.union(found.select("other", "other_n", "word", "n")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last form reached from every word that has one.

    Each step doubles how far a word looks ahead.  A form is at least ten times as frequent
    as its word, so there are no circles and few steps.
    """
    ahead = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = ahead.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = cut_lineage(ahead.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        ahead = step.select("word", "root")
        if step.where("moved").isEmpty():
            return ahead


def variant_groups(words: DataFrame, times: int = 10) -> DataFrame:
    """Every word with its near words' number, its form and its root.

    A word's form is its most frequent near word (ties: the first in code-point order), if
    that one is at least ``times`` as frequent.
    """
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("minus"), "other")).alias("top"))
    rows = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), (-F.col("top.minus")).alias("form_n"), "top.other")
    led = F.col("form_n") >= times * F.col("n")
    rows = cut_lineage(rows.select("word", F.when(led, F.col("other")).alias("form"), "n", "n_near",
                                   F.when(led, F.col("form_n")).alias("form_n")))
    roots = _roots(rows.where("form is not null"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variants among all words of seven letters and more that occur twice, known typos included."""
    folder = run_dir(spark, "spelling")
    (spellings(spark.read.parquet(f"{data_dir}/documents.parquet"), 7, 31).where("n >= 2").write.parquet(folder))
    return variant_groups(spark.read.schema("word string, n long").parquet(folder))
