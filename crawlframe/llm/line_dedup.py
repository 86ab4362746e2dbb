"""Removing passages of three or more lines that another document, or the same one, already has.

Every three consecutive lines that hold a word form a window. Windows that occur
more than once anywhere are found by their hash; all lines under an occurrence
other than the first are removed, so overlapping windows merge into passages of
any length. Only built-in DataFrame functions are used.

Many texts have whole paragraphs on one line. Such lines are folded after a
clause of some length, wherever it stands, so a passage folds alike in every text and
is found inside longer lines too. Where no clause is long enough, words chosen by their last letter end a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm import corpus

WINDOW = 3
#: Where a line ends: after a line break, or after a clause of 30 or more characters (10 in Chinese and Japanese,
#: which say more in each). Only ASCII punctuation needs a space behind it. (The first test of a clause is the cheap one.)
LINE_END = (r"(?<=\n)|(?<=[.!?,;:] )(?<=[^.!?,;:\n]{30}[.!?,;:] )"
            r"|(?<=[^\x00-\u05FF])(?:(?<=[،؛؟۔।॥])(?<=[^،؛؟۔।॥\n]{30}[،؛؟۔।॥])"
            r"|(?<=[。！？，、；：｡､])(?<=[^。！？，、；：｡､\n]{10}[。！？，、；：｡､]))")
#: Lines longer than this have no such clause for a while and are folded after certain words.
LONG = 200
#: Last letters of these words: an eighth of all letters, so that every script has some.
_OTHERS = "".join(map(chr, range(0x106, 0x1200, 8))) + "".join(f"{chr(c)}-{chr(c + 63)}" for c in range(0xAC00, 0xD7A0, 512))
_LAST = "".join(map(chr, range(0x66, 0x100, 8))) + rf"[\u0100-\uD7FF&&[{_OTHERS}]]"  # the range spares Latin text the long list
_WORD = rf"[{_LAST}][.!?,;:]?"
#: The same for scripts without spaces: one in sixteen characters.
_UNSPACED = r"[\u0E00-\u109F\u1780-\u17FF\u3040-\u9FFF]"
_SIGNS = "".join(f"{chr(c)}-{chr(c + 3)}" for block in ((0xE00, 0x10A0), (0x1780, 0x1800), (0x3040, 0xA000)) for c in range(*block, 64))
#: After such a word or character, if none stands shortly before it.
LONG_LINE_END = (rf"(?=[^\n])(?:(?<= )(?<={_WORD} )(?<=(?:(?<! (?<={_WORD} ))[^\n]){{30}})"
                 rf"|(?<={_UNSPACED})(?<=[{_SIGNS}])(?<=[^{_SIGNS}]{{12}}[{_SIGNS}]))")


def folded(text: Column | str) -> Column:
    """The lines of a text. Where they end depends on the characters around the end, so a passage folds alike in every text.

    Long lines are marked with line breaks first, as ``split`` compiles its pattern for every line and
    ``regexp_replace`` does so once. Their own line break is the last character, so the marks are told apart.
    """
    return F.flatten(F.transform(F.split(text, LINE_END), lambda line: F.when(
        F.length(line) > LONG, F.split(F.regexp_replace(line, LONG_LINE_END, "\n"), r"\n(?=[^\n])")).otherwise(F.array(line))))


def repeated_lines(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, text_hash, covered``: line numbers (from 0) under later occurrences of a window.

    Occurrences are ordered by doc_id, the text's hash and position. Rows equal
    in doc_id and text count as one document.
    """
    numbered = F.transform(folded("text"), lambda x, i: F.struct(x.alias("line"), i.alias("at")))
    worded = F.transform(F.filter(numbered, lambda x: x["line"].rlike(r"[^\x20\x09-\x0D]")),
                         lambda x: F.struct(F.xxhash64(F.btrim(x["line"], F.lit(" \t\r\n"))).alias("hash"), x["at"].alias("at")))
    # texts are split once, so the filter comes after; what later steps read again is short
    hashed = corpus.saved(docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), worded.alias("w"))
                   .select("doc_id", "text_hash", "w.hash", "w.at")).where(F.size("at") >= window)
    windows = F.transform(F.sequence(F.lit(0), F.size("at") - window), lambda i: F.struct(
        F.xxhash64(*[F.get("hash", i + k) for k in range(window)]).alias("hash"),
        F.get("at", i).alias("first"), F.get("at", i + window - 1).alias("last")))
    found = hashed.select("doc_id", "text_hash", F.explode(windows).alias("w")).select("doc_id", "text_hash", "w.*")
    place = F.struct("doc_id", "text_hash", "first")
    firsts = (found.groupBy("hash").agg(F.min(place).alias("kept"), F.max(place).alias("latest"))
              .where(F.col("kept") != F.col("latest")).select("hash", "kept"))
    later = found.join(firsts, "hash").where(~place.eqNullSafe(F.col("kept")))
    covered = F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last"))))
    return later.groupBy("doc_id", "text_hash").agg(F.sort_array(covered).alias("covered"))


def without_lines(lines: Column, covered: Column) -> Column:
    """The text of the lines between the covered ones. ``covered`` is sorted."""
    stops = F.concat(F.array(F.lit(-1)), covered, F.array(F.size(lines)))
    kept = corpus.let(F.struct(lines.alias("lines"), stops.alias("stops")), lambda v: F.flatten(F.transform(
        F.sequence(F.lit(0), F.size(v["stops"]) - 2),
        lambda i: F.slice(v["lines"], F.get(v["stops"], i) + 2,
                          F.get(v["stops"], i + 1) - F.get(v["stops"], i) - 1))))
    return F.array_join(kept, "")


def drop_repeated_lines(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, with ``n_lines`` (line breaks and one) and
    ``n_removed`` (folded lines cut).

    The first occurrence of a passage stays. Blank lines neither break nor form
    windows; those inside a removed passage go with it. Lines are compared without
    the white space around them, and long ones are folded at clauses. Texts with fewer than ``window`` lines that hold a word,
    empty texts and null texts stay as they are. A document may lose all its
    lines; its text is then empty. Columns named ``n_lines`` or ``n_removed`` are replaced.
    """
    docs = docs.drop("n_lines", "n_removed")
    covered = repeated_lines(docs, window).alias("r")
    d = docs.withColumn("_text_hash", F.xxhash64("text")).alias("d")
    joined = d.join(covered, F.col("d.doc_id").eqNullSafe(F.col("r.doc_id"))
                    & (F.col("d._text_hash") == F.col("r.text_hash")), "left")
    lines = folded("d.text")
    gone = F.col("r.covered")
    text = F.when(gone.isNull(), F.col("d.text")).otherwise(without_lines(lines, gone))
    return joined.select(
        *[text.alias("text") if c == "text" else F.col(f"d.`{c}`") for c in docs.columns],
        F.when(F.col("d.text").isNull(), 0).otherwise(F.size(F.split("d.text", "\n"))).cast("long").alias("n_lines"),
        F.when(gone.isNull(), 0).otherwise(F.size(gone)).cast("long").alias("n_removed"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that an earlier document or line already has."""
    docs = corpus.table(spark, root, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs)
