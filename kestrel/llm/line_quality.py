"""Line-first cleaning of documents: rules drop single lines, then documents that lose too much.

Everything here is a column expression, so the whole job is one scan without a shuffle.
Steps that look at neighbours in an array read a column of their own; that keeps Spark
from computing the array again for each element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.staging import spare_names

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50  # of words, in three-word windows that occur more than once
MAX_LOST_PERCENT = 40      # of words, in lines that a rule removes

#: Short lines with one of these phrases belong to the page, not to its text.
BOILERPLATE = (
    "accept cookies|all rights reserved|back to top|click here|enable javascript|javascript is disabled|"
    "log in|lorem ipsum|privacy policy|read more|share this|sign in|sign up|skip to content|subscribe|"
    "terms of service|terms of use|use cookies"
)

_WORD = r"[^\x20\x09-\x0D]+"


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def line_fails(line: Column) -> Column:
    """Whether a line breaks a rule on punctuation, navigation or boilerplate.

    * punctuation: a third of its words hold ``! ? #`` or another symbol, or it has no
      letter or digit at all;
    * navigation: a separator (``| > » · •``) stands after every third word or more often;
    * boilerplate: up to 150 characters with one of the phrases in ``BOILERPLATE``.

    Each rule starts with a cheap test that ordinary lines fail.
    """
    marked = _count(line, r"[!?#*$%&<>{}=~^\\][^\x20\x09-\x0D]*")
    separators = _count(line, r"[|>»·•](?![^\x20\x09-\x0D])")
    return (((marked >= 1) & (3 * marked >= _count(line, _WORD)) & (_count(line, _WORD) >= 3))
            | ((separators >= 2) & (4 * separators >= _count(line, _WORD)))
            | ((F.length(line) <= 150) & line.rlike(f"(?i)\\b({BOILERPLATE})\\b"))
            | ~line.rlike(r"[\p{L}\p{N}]"))


def is_label(line: Column) -> Column:
    """Whether a line is like an entry of a menu: one to three words that end without punctuation."""
    return (F.length(line) <= 40) & line.rlike(r"^\s*(?:\S+\s+){0,2}\S*[\p{L}\p{N}]\s*$")


def judge_lines(documents: DataFrame, max_lost_percent: int = MAX_LOST_PERCENT) -> DataFrame:
    """``documents`` with quality counts, a verdict and the text that is left.

    Adds ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words`` (words
    in three-word windows found more than once), ``base_failed`` (fewer than 50 words, or
    more than half of them repeated), ``lost_words`` (in lines that a rule removes),
    ``kept`` and ``clean_text`` (the lines that passed; blank lines stay). Besides the lines of
    :func:`line_fails`, menus go: two or more lines in a row that :func:`is_label` recognises.
    A single one is taken for a heading and stays.

    A document is kept unless it fails the base test or loses more than
    ``max_lost_percent`` percent of its words. Null texts count as empty and fail. Rows are
    judged each for itself; further columns are passed through, and columns that have one
    of the new names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "lost_words", "kept",
           "clean_text"]
    words, lines, hashes, full, clean, windows, repeated = spare_names(
        documents, "_words", "_lines", "_hashes", "_full", "_clean", "_windows", "_repeated")
    rows = documents.drop(*new)
    rows = rows.withColumns({
        words: F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""),
        lines: F.split(text, "\n"),
    })
    beside = lambda i: F.coalesce(is_label(F.get(lines, i)), F.lit(False))
    rows = rows.withColumns({
        hashes: F.transform(words, lambda word: F.xxhash64(word)),
        full: F.filter(lines, lambda line: line.rlike(_WORD)),
        clean: F.filter(lines, lambda line, i: ~line.rlike(_WORD) | ~(line_fails(line) | (is_label(line) & (
            beside(i - 1) | beside(i + 1))))),
    })
    rows = rows.withColumn(windows, F.sort_array(F.transform(
        F.slice(hashes, 3, F.greatest(F.size(hashes), F.lit(1))), lambda third, i: F.struct(
            F.xxhash64(F.get(hashes, i), F.get(hashes, i + 1), third).alias("hash"), i.alias("at")))))
    rows = rows.withColumn(repeated, F.filter(windows, lambda w, i: (
        (w["hash"] == F.get(windows, i - 1)["hash"]) | (w["hash"] == F.get(windows, i + 1)["hash"]))))
    rows = rows.withColumn("clean_text", F.array_join(clean, "\n"))
    n_words = F.size(words).cast("long")
    n_repeated = F.size(F.array_distinct(F.flatten(F.transform(
        repeated, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2))))).cast("long")
    rows = rows.withColumns({
        "n_words": n_words,
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": _count(text, "[#*$%&|<>]").cast("long"),
        "n_dup_lines": (F.size(full) - F.size(F.array_distinct(full))).cast("long"),
        "n_repeat_words": n_repeated,
        "lost_words": F.when(F.size(clean) == F.size(lines), 0).otherwise(
            n_words - _count(F.col("clean_text"), _WORD)).cast("long"),
    })
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    # Spark may not move a filter on the verdict below a column that depends on the row's place.
    # Moved down, it would compute the arrays again for each of their elements.
    in_place = F.monotonically_increasing_id() >= 0
    kept = ~F.col("base_failed") & (100 * F.col("lost_words") <= max_lost_percent * F.col("n_words")) & in_place
    return (rows.withColumn("base_failed", failed).withColumn("kept", kept)
            .select(*[c for c in documents.columns if c not in new], *new))


def clean_documents(documents: DataFrame, max_lost_percent: int = MAX_LOST_PERCENT) -> DataFrame:
    """The documents kept by :func:`judge_lines`, with the failed lines taken out of ``text``."""
    judged = judge_lines(documents, max_lost_percent).where("kept").withColumn("text", F.col("clean_text"))
    if "n_chars" in documents.columns:
        judged = judged.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return judged.select(documents.columns)
