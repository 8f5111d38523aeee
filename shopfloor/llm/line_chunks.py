"""Removing repeated passages of several lines.

A hash rolls over the hashes of neighbouring lines and chooses where a text is
cut into chunks. The choice depends on the lines alone, so a passage is cut
alike wherever it stands, and text added before it shifts nothing. The longer
two lines are, the likelier is a boundary between them: boundaries follow the
amount of text and not the number of lines, so that a passage of two long lines
holds one as surely as a passage of many short ones.

Boundaries are looked up in all documents. Where one was met in an earlier
place, the chunks on either side are compared with those there, line by line
and byte by byte, as far as they agree. What agrees from one boundary to the
next and beyond is one passage, which stands as a whole in the earlier document.
Blank lines belong to the line before them: they neither make a passage of a
single line nor keep two lines apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.llm.columns import free_names
from shopfloor.llm.lines import identity, let, without
from shopfloor.session import shared_dir

#: Characters of a passage that is worth removing. Two neighbouring lines that have as many always have a boundary between them.
LEAST = 60
#: SQL for the lines of a text, each with the blank lines after it; joined by line breaks they give the text.
LINES = r"split(coalesce(text, ''), '\\n(?=[\\x20\\x09\\x0B-\\x0D]*+[^\\x20\\x09-\\x0D])', -1)"
#: The same without blanks at their ends.
BARE = rf"transform({LINES}, line -> trim(TRAILING ' \t\n\r\u000B\u000C' FROM line))"
#: SQL for the boundaries of a text: the line before (from 0), the hash, and the lines to the boundaries before and after it.
#: Only the start of a text can be a blank line; there is no boundary after it.
BOUNDARIES = let("lines", BARE, let("hashes", "transform(lines, line -> xxhash64(line))", let("cuts", f"""
    filter(transform(slice(hashes, 2, size(hashes)), (next, i) -> struct(i AS place, xxhash64(hashes[i], next) AS key)),
           cut -> lines[cut.place] != '' AND pmod(cut.key, {LEAST}) < length(lines[cut.place]) + length(lines[cut.place + 1]))""", """
    transform(cuts, (cut, i) -> struct(cut.key, cut.place, cut.place - coalesce(get(cuts, i - 1).place, -1) AS back,
                                       coalesce(get(cuts, i + 1).place, size(lines) - 1) - cut.place AS ahead))""")))
#: SQL for the lines around each of the boundaries ``found``: those before in reverse, so that both run away from the boundary.
AROUND = let("lines", BARE, """transform(found, cut -> struct(cut.key, cut.place, cut.origin,
                     reverse(slice(lines, cut.place - cut.back + 2, cut.back)) AS before, slice(lines, cut.place + 2, cut.ahead) AS after))""")


def agreeing(ours: str, theirs: str) -> str:
    """SQL for the number of lines at the start of two arrays that are equal."""
    return f"""coalesce(nullif(array_position(zip_with({ours}, {theirs}, (a, b) -> coalesce(a = b, false)), false), 0) - 1,
                        least(size({ours}), size({theirs})))"""


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc, first, last): the lines of each document (``doc``, doc_id, text) that stand in an earlier place as one passage."""
    at = F.struct("doc_id", "doc", "cut.place")
    cuts = docs.select("doc_id", "doc", F.explode(F.expr(BOUNDARIES)).alias("cut")).select("doc", at.alias("at"), "cut")
    origins = (cuts.groupBy(F.col("cut.key").alias("key")).agg(F.min("at").alias("origin"), F.count("*").alias("places"))
                   .where("places > 1").select("key", "origin").checkpoint())  # stored, so that the join can split a frequent key
    found = (cuts.join(origins, F.col("cut.key") == F.col("key")).groupBy(F.col("doc").alias("of"))
                 .agg(F.collect_set(F.struct("cut.*", "origin")).alias("found")))
    # with the same columns as in the last join of the job, so that the texts are shuffled once for both
    around = (docs.select("doc_id", "text", "doc").join(found, F.col("doc") == F.col("of"))
                  .select("doc_id", "doc", F.explode(F.expr(AROUND)).alias("cut")).select("doc", "cut.*", F.struct("doc_id", "doc", "cut.place").alias("at"))
                  .withColumn("half", F.pmod("key", F.lit(2))))
    # joined by both columns, the lines of the sources are dealt anew, and the join can split a frequent key
    known = (around.where("at = origin").groupBy("key").agg(F.first(F.struct("before", "after")).alias("known"))
                   .withColumn("half", F.pmod("key", F.lit(2))))
    shift = F.when(F.col("origin.doc") == F.col("doc"), F.col("place") - F.col("origin.place"))
    met = (around.where("at != origin").join(known, ["key", "half"])
                 .select("doc", "place", "origin", shift.alias("shift"), F.expr(agreeing("before", "known.before")).alias("back"),
                         F.expr(agreeing("after", "known.after")).alias("ahead"))
                 .where("back > 0 AND ahead > 0 AND coalesce(shift > 1, true)")
                 # within one document a passage must not overlap the one it repeats
                 .select("doc", F.struct("origin.doc_id", "origin.doc", F.expr("place - origin.place").alias("shift")).alias("source"),
                         F.expr("IF(shift IS NULL, place - back + 1, place)").alias("first"),
                         F.expr("place + least(ahead, coalesce(shift - 1, ahead))").alias("last"))
                 .repartition("doc").distinct())  # dealt once for all that follows
    # what follows on in the same source is one passage
    along = Window.partitionBy("doc", "source").orderBy("first", "last")
    reached = F.max("last").over(along.rowsBetween(Window.unboundedPreceding, -1))
    runs = (met.withColumn("new", F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int"))
               .withColumn("run", F.sum("new").over(along)).groupBy("doc", "source", "run")
               .agg(F.min("first").alias("first"), F.max("last").alias("last")))
    # where passages of different sources overlap, the later one keeps what is left of it
    before = F.max("last").over(Window.partitionBy("doc").orderBy("first", F.desc("last"), "source").rowsBetween(Window.unboundedPreceding, -1))
    return runs.withColumn("first", F.greatest("first", F.coalesce(before + 1, F.lit(0)))).where("last > first").select("doc", "first", "last")


def remove_repeated_chunks(docs: DataFrame, cuts: str = "n_cut") -> DataFrame:
    """``docs`` (doc_id, text, ...) with repeated passages cut from the text, plus ``cuts``: the number of passages that went.

    A passage has two lines and ``LEAST`` characters at least. The first copy,
    by doc_id and place, stays, so every line that goes still stands in an
    earlier place. Null texts stay null, texts of one line stay whole, and a
    text that is one large copy becomes empty. Blanks at the end of a line
    don't count. Rows equal in id and text are one document and keep or lose
    the same lines. A column of ``docs`` called like ``cuts`` is replaced, all
    others pass through. An empty table stays empty.
    """
    shared_dir(docs.sparkSession)
    docs = docs.drop(cuts)
    doc, gone = free_names(docs, "doc", "gone")
    passages = (repeated_passages(docs.select("doc_id", "text", identity().alias("doc")))
                .groupBy(F.col("doc").alias(doc)).agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias(gone)))
    worth = let("lines", BARE, f"""filter(coalesce(`{gone}`, array()), passage -> {LEAST} <=
        aggregate(slice(lines, passage.first + 1, passage.last - passage.first + 1), 0, (n, line) -> n + length(line)))""")
    marked = docs.withColumn(doc, identity()).join(passages, doc, "left").withColumn(gone, F.expr(worth))
    places = f"flatten(transform(`{gone}`, passage -> sequence(passage.first, passage.last)))"
    text = F.expr(f"IF(size(`{gone}`) = 0, text, array_join({without(LINES, places)}, '\n'))")
    return marked.select(*(text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns), F.size(gone).alias(cuts))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without passages of lines that an earlier document or place holds already."""
    return remove_repeated_chunks(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
