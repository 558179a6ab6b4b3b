"""Quality rules for documents: one table of thresholds, compiled into one Spark projection."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relnorm.llm.support import let, read_table

# Languages whose frequent function words are listed: English, German, French and Spanish.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = (
    "the and of to in is that for with it as der die das und ist nicht ein eine zu den von mit "
    "le la les et de des un une est que dans pour el los las y en por con del se"
).split()

# measure, least and greatest value that a kept document has (null: no bound)
RULES = [
    ("n_words", 50, None),
    ("mean_word_chars", 2.0, 15.0),
    ("symbol_ratio", None, 0.10),
    ("stop_word_ratio", 0.01, None),
    ("dup_line_ratio", None, 0.50),
    ("repeat_word_ratio", None, 0.50),
]


def covered_words(windows: str) -> Column:
    """How many words lie in windows of three that occur twice or more, given the hash of the window at each word."""

    def starts(ordered: Column) -> Column:
        same = lambda x, j: F.coalesce(F.get(ordered, j)["h"] == x["h"], F.lit(False))
        return F.array_sort(F.transform(F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"]))

    def words(at: Column) -> Column:
        new = F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3))))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    placed = F.arrays_zip(F.col(windows).alias("h"), F.sequence(F.lit(1), F.size(windows)).alias("i"))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(let(F.sort_array(placed), starts), words))


def uses_listed_words(docs: DataFrame) -> Column:
    """Whether the stop words are those of the text's language: by its ``lang`` if it has one, else if most letters are A to Z."""
    latin = 2 * F.length(F.regexp_replace("text", "[^A-Za-z]+", "")) >= F.length(F.regexp_replace("text", "[^\\p{L}]+", ""))
    known = F.substring_index(F.lower(F.col("lang").cast("string")), "-", 1).isin(*STOP_WORD_LANGUAGES) if "lang" in docs.columns else F.lit(None)
    return F.coalesce(known, latin, F.lit(True))


def measure(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules judge; a null text counts as empty.

    Words are compared by 64-bit hashes, and a window of three words by its
    words' hashes, shifted and combined.
    """
    text = F.coalesce("text", F.lit(""))
    spaced = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), "\t\n\v\f\r", text)
    words = F.array_remove(F.transform(F.split(spaced, " "), lambda w: F.xxhash64(w)), F.xxhash64(F.lit("")))
    windows = F.transform("_words", lambda h, i: h.bitwiseXOR(F.shiftleft(F.get("_words", i + 1), 1))
                          .bitwiseXOR(F.shiftleft(F.get("_words", i + 2), 2)))
    stops = [F.xxhash64(F.lit(w)) for word in STOP_WORDS for w in (word, word.capitalize(), word.upper())]
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\v\f\r")) != "")
    return (docs.withColumns({
        "_words": words, "_lines": lines, "listed_language": uses_listed_words(docs),
        "word_chars": F.length(F.replace(spaced, F.lit(" "), F.lit(""))).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long")})
        .withColumn("_windows", F.slice(windows, 1, F.greatest(F.size("_words") - 2, F.lit(0))))
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "n_stop_words": F.size(F.filter("_words", lambda h: h.isin(stops))).cast("long"),
            "n_repeat_words": covered_words("_windows").cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")})
        .drop("_words", "_lines", "_windows"))


def verdict(rules: list[tuple[str, float | None, float | None]]) -> Column:
    """One boolean expression from the table of thresholds, over the columns of ``measure``."""
    per = lambda count, whole: F.col(count) / F.greatest(F.col(whole), F.lit(1))
    measures = {
        "n_words": F.col("n_words"),
        "mean_word_chars": per("word_chars", "n_words"),
        "symbol_ratio": per("n_symbols", "word_chars"),
        "stop_word_ratio": F.when(F.col("listed_language"), per("n_stop_words", "n_words")).otherwise(1.0),
        "dup_line_ratio": per("n_dup_lines", "n_lines"),
        "repeat_word_ratio": per("n_repeat_words", "n_words"),
    }
    bounds = [b for name, low, high in rules for b in (
        [measures[name] >= low] * (low is not None) + [measures[name] <= high] * (high is not None))]
    return reduce(lambda a, b: a & b, bounds, F.lit(True))


def keep_good(docs: DataFrame, rules: list[tuple[str, float | None, float | None]] = RULES) -> DataFrame:
    """The documents that pass every rule, with their own columns; null and empty texts fail the least length.

    Spark would move a plain filter below the projection and there split the
    text again for every word. It does not move one on an exploded value.
    """
    own = docs.select(F.struct(*docs.columns).alias("_own"), "text", *(["lang"] if "lang" in docs.columns else []))
    return measure(own).select("_own", F.explode(F.array(verdict(rules))).alias("good")).where("good").select("_own.*")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document and say whether the rules keep it."""
    measured = measure(read_table(spark, data_dir, "documents").select("doc_id", "text", "lang"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~failed & verdict(RULES)).alias("kept"))
