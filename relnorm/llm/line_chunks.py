"""Remove passages of several lines that occur elsewhere in the corpus.

Every two neighbouring lines are looked up among all documents, so a repeated
passage is found from its first line to its last, however short it is and
wherever it stands. Blank lines are no neighbours: they belong to the line
before them. Of each repeated pair of lines the first place stays whole, by
document id and position, and all others are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relnorm.llm.support import let, read_table, stored

BLANK = " \t\r\v\f"


def has_word(line: Column) -> Column:
    """Whether a line is more than white space."""
    return F.btrim(line, F.lit(BLANK)) != ""


def line_chunks(text: Column) -> Column:
    """The text cut before each line that holds a word; joined by line ends the chunks give the text again."""

    def cut(lines: Column) -> Column:
        last = F.size(lines)

        def chunks(starts: Column) -> Column:
            return F.transform(starts, lambda s, i: F.array_join(
                F.slice(lines, s + 1, F.coalesce(F.get(starts, i + 1), last) - s), "\n"))

        return let(F.filter(F.sequence(F.lit(0), last - 1), lambda i: (i == 0) | has_word(F.get(lines, i))), chunks)

    return let(F.split(text, "\n"), cut)


def line_pairs(text: Column) -> Column:
    """For each chunk but the last, its text and the first line of the next one; null if the chunk is blank."""
    first = lambda chunk: F.substring_index(chunk, "\n", 1)

    def pairs(chunks: Column) -> Column:
        return F.transform(F.slice(chunks, 1, F.size(chunks) - 1), lambda chunk, i: F.when(
            has_word(first(chunk)), F.concat(chunk, F.lit("\n"), first(F.get(chunks, i + 1)))))

    return let(line_chunks(text), pairs)


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """The documents without the passages of two lines or more that occur at an earlier place; columns stay as they are.

    A line goes if it and a neighbour stand together at an earlier place, unless
    it also belongs to the first place of another repeated pair, and blank lines
    after it go with it. So the first place of every repeated pair stays whole.
    Equal hashes only name candidates; texts are compared before anything
    goes. Rows with the same ``doc_id`` and text count as one place, so they
    keep the same text; null texts stay null, and a document may become empty.
    """
    row = F.xxhash64("doc_id", "text").alias("row")
    hashes = F.transform(line_pairs(F.col("text")), lambda pair: F.when(pair.isNotNull(), F.xxhash64(pair)))
    coded = stored(docs.select(row, F.posexplode(hashes).alias("at", "code")).where("code IS NOT NULL"), "pairs")
    repeated = coded.groupBy("code").agg(F.count("*").alias("places")).where("places > 1").select("code")
    marked = coded.join(repeated.hint("merge"), "code", "left_semi").groupBy("row").agg(F.collect_set("at").alias("marks"))

    texts = let(line_pairs(F.col("text")), lambda pairs: F.transform("marks", lambda at: F.struct(at.alias("at"), F.get(pairs, at).alias("pair"))))
    found = stored(docs.select("doc_id", "text", row).join(stored(marked, "marked").hint("merge"), "row")
                   .select("doc_id", "row", F.inline(texts)).withColumn("code", F.xxhash64("pair")), "repeated")
    place = F.struct("doc_id", "row", "at")
    firsts = found.groupBy("code", "pair").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").drop("last")
    later = place != F.col("first")
    gone = (found.join(firsts, ["code", "pair"]).groupBy("row")
            .agg(F.collect_set(F.when(later, F.col("at"))).alias("gone"), F.collect_set(F.when(~later, F.col("at"))).alias("held")))

    def rest(parts: Column) -> Column:
        lines = lambda pairs: F.concat(pairs, F.transform(pairs, lambda i: i + 1))
        kept = F.array_sort(F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.array_except(lines("gone"), lines("held"))))
        return F.array_join(F.transform(kept, lambda i: F.get(parts, i)), "\n")

    own = docs.select(F.struct(*docs.columns).alias("_own"), row)
    text = F.when(F.col("gone").isNull(), F.col("_own.text")).otherwise(let(line_chunks(F.col("_own.text")), rest))
    joined = own.join(stored(gone, "gone").hint("merge"), "row", "left").withColumn("_text", text)
    return joined.select(*[F.col("_text").alias(c) if c == "text" else F.col("_own")[c].alias(c) for c in docs.columns])


def deduplicate_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove multi-line passages that repeat across all documents."""
    return remove_repeated_chunks(read_table(spark, data_dir, "documents"))
