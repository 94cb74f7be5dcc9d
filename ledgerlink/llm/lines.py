"""Removing passages that occur more than once, line run by line run.

Every line gets an id from its trimmed text. Prefix doubling turns line ids
into names for runs of 1, 2, 4, ... lines: equal runs have equal names. A run
of any length is named by the two power-of-two runs that cover it, as in a
suffix array whose suffixes are sorted only as deep as needed. Suffixes with
one name form a longest-common-prefix interval.

The runs compared are the shortest ones with ``min_words`` words, beginning or
ending at each line. Together they cover every repeated run of that many words
in full. In each interval the first place in the corpus (by document id, then
line) keeps its lines, and later copies lose theirs.

Shorter runs, down to ``SHARED_WORDS`` words, are compared in the same way, but
count as copies only if many documents have them: notices, menus and the like.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.llm.tables import corpus_table, with_row_key
from ledgerlink.session import checkpointed

# Runs of so many words are copies wherever they are repeated.
MIN_WORDS = 50
# Shorter ones are copies if so many documents share them. Below SHARED_WORDS, a
# common line can't be told from a phrase or a line of code.
SHARED_WORDS = 8
SHARED_BY = 20

ROW_KEY = ["row_file", "row_index"]


def _words(line: Column) -> Column:
    return F.size(F.split(line, r"\s+"))


def _shortest_run(words: Column, wanted: int) -> Column:
    """The first entries of ``words`` that add up to ``wanted``: their number (lines) and sum (words); null if all are too few."""
    start = F.struct(F.lit(0).alias("lines"), F.lit(0).alias("words"))

    def step(so_far: Column, w: Column) -> Column:
        longer = F.struct((so_far["lines"] + 1).alias("lines"), (so_far["words"] + w).alias("words"))
        return F.when(so_far["words"] >= wanted, so_far).otherwise(longer)

    return F.aggregate(words, start, step, lambda s: F.when(s["words"] >= wanted, s))


def _doubled(names: str, length: int) -> Column:
    """Names of runs of ``2 * length`` lines from those of ``length``, for every line that begins one."""
    first = F.expr(f"slice({names}, 1, greatest(size({names}) - {length}, 0))")
    return F.transform(first, lambda name, i: F.xxhash64(name, F.element_at(F.col(names), i + length + 1)))


def _runs_at_each_line(wanted: int, enough: int) -> Column:
    """The shortest runs of ``wanted`` words that begin or end at each line: first line, lines, and whether they have fewer than ``enough`` words."""

    def run(first: Column, found: Column) -> Column:
        return F.struct(first.alias("first"), found["lines"].alias("lines"), (found["words"] < enough).alias("short"))

    lines = F.expr("sequence(1, size(words))")
    after = F.transform(lines, lambda i: F.transform(F.array(_shortest_run(F.slice("words", i, wanted), wanted)), lambda s: run(i, s))[0])
    before = F.transform(
        lines,
        lambda i: F.transform(
            F.array(_shortest_run(F.reverse(F.slice("words", F.greatest(i - wanted + 1, F.lit(1)), F.least(i, F.lit(wanted)))), wanted)),
            lambda s: run(i - s["lines"] + 1, s),
        )[0],
    )
    return F.concat(after, before)


def line_runs(documents: DataFrame, min_words: int, shared_words: int = SHARED_WORDS) -> DataFrame:
    """The runs to compare: name_a, name_b (128 bits together), doc_id, row key, line (from 0), last, short if under ``min_words``, and first_here at a run's first place in its row."""
    cut = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("at"), F.trim(F.regexp_replace(line, r"[\t\r\f\x0B]", " ")).alias("text")))
    runs = documents.where("text IS NOT NULL").select("doc_id", *ROW_KEY, F.filter(cut, lambda x: x["text"] != "").alias("cut"))
    runs = runs.where("size(cut) > 0").select(
        "doc_id",
        *ROW_KEY,
        F.col("cut.at").alias("at"),
        F.transform("cut.text", _words).alias("words"),
        F.transform("cut.text", lambda x: F.xxhash64(x)).alias("a0"),
        F.transform("cut.text", lambda x: F.xxhash64(F.lit(1), x)).alias("b0"),
    )
    # Every line has a word, so no run needs more lines than words.
    levels = (min_words - 1).bit_length()
    for k in range(levels - 1):
        runs = runs.withColumns({f"{x}{k + 1}": _doubled(f"{x}{k}", 1 << k) for x in "ab"})
    lengths = sorted({min(min_words, shared_words), min_words})
    wanted = F.filter(F.array_distinct(F.concat(*(_runs_at_each_line(n, min_words) for n in lengths))), lambda r: r["lines"].isNotNull())

    def name(x: str, run: Column) -> Column:
        chosen = None
        for k in range(levels):
            both = F.xxhash64(F.element_at(F.col(f"{x}{k}"), run["first"]), F.element_at(F.col(f"{x}{k}"), run["first"] + run["lines"] - (1 << k)), run["lines"])
            fits = run["lines"] < (2 << k)
            chosen = F.when(fits, both) if chosen is None else chosen.when(fits, both)
        return chosen

    placed = F.transform(
        wanted,
        lambda r: F.struct(name("a", r).alias("name_a"), name("b", r).alias("name_b"), F.element_at("at", r["first"]).alias("line"), F.element_at("at", r["first"] + r["lines"] - 1).alias("last"), r["short"].alias("short")),
    )
    # Sorted by name, so that the first place of each run in its document shows.
    named = runs.select("doc_id", *ROW_KEY, F.array_sort(placed).alias("named"))

    def marked(run: Column, i: Column) -> Column:
        before = F.get("named", i - 1)
        again = before["name_a"].eqNullSafe(run["name_a"]) & before["name_b"].eqNullSafe(run["name_b"])
        return F.struct(run.alias("run"), (~again).alias("first_here"))

    return named.select("doc_id", *ROW_KEY, F.explode(F.transform("named", marked)).alias("r")).select("doc_id", *ROW_KEY, "r.run.*", "r.first_here")


def _texts_by_row(documents: DataFrame, key: str) -> DataFrame:
    return documents.select("doc_id", "text", F.col(f"{key}.file").alias("row_file"), F.col(f"{key}.index").alias("row_index"))


def _copied_lines(keyed: DataFrame, min_words: int, shared_words: int, shared_by: int) -> DataFrame:
    """Row key, doc_id and the numbers (from 0) of the row's lines that copy an earlier place in the corpus."""
    runs = checkpointed(line_runs(keyed, min_words, shared_words))
    place, name = F.struct("doc_id", *ROW_KEY, "line"), ["name_a", "name_b", "short"]
    # Long runs count wherever they stand, short ones once for each document.
    copies_so_far = F.sum((F.col("first_here") | ~F.col("short")).cast("int"))
    found = runs.groupBy(name).agg(F.min(place).alias("first"), copies_so_far.alias("copies"))
    first = checkpointed(found.where(F.col("copies") >= F.when(F.col("short"), shared_by).otherwise(2)).drop("copies"))
    copies = runs.join(first, name).where(place > F.col("first"))
    removed = F.array_distinct(F.flatten(F.collect_set(F.sequence("line", "last"))))
    return copies.groupBy("doc_id", *ROW_KEY).agg(removed.alias("removed"))


def repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS, shared_words: int = SHARED_WORDS, shared_by: int = SHARED_BY) -> DataFrame:
    """doc_id and the numbers (from 0) of its lines that copy an earlier place in the corpus, per row that has any."""
    return _copied_lines(_texts_by_row(*with_row_key(documents)), min_words, shared_words, shared_by).select("doc_id", "removed")


def without_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS, shared_words: int = SHARED_WORDS, shared_by: int = SHARED_BY) -> DataFrame:
    """``documents`` (doc_id, text, ...) less the later copies, with ``removed_lines`` (bigint) added.

    Copies are runs of ``min_words`` words or more that stand in two places, and
    runs of ``shared_words`` or more that ``shared_by`` documents share.

    Every line that goes is still in place where the corpus first has it. Blank
    lines do not break a run, and go with it where it is removed. Each row is a
    document of its own, also where ids are null or repeated. A null text stays
    null. Other columns stay as they are, except one that is itself called
    removed_lines.
    """
    columns = [c for c in documents.columns if c not in ("text", "removed_lines")]
    keyed, key = with_row_key(documents)
    removed = _copied_lines(_texts_by_row(keyed, key), min_words, shared_words, shared_by).select(*ROW_KEY, "removed")
    same = (F.col(f"d.{key}.file") == F.col("r.row_file")) & (F.col(f"d.{key}.index") == F.col("r.row_index"))
    both = keyed.alias("d").join(removed.alias("r"), same, "left")
    lines = F.split(F.col("d.text"), "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("r.removed"))
    kept = F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")
    return both.select(
        *(F.col(f"d.`{c}`") for c in columns),
        F.when(F.col("r.removed").isNull(), F.col("d.text")).otherwise(kept).alias("text"),
        F.coalesce(F.size("r.removed"), F.lit(0)).cast("bigint").alias("removed_lines"),
    )


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document, or an earlier place in it, already has."""
    return without_repeated_lines(corpus_table(spark, folder, "documents"))
