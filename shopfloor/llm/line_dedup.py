"""Lines that repeat, exactly or within a few edits, anywhere in a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.common import written
from shopfloor.session import load_table

_LINE = ["hash", "check"]
_PLACE = ["doc_id", "doc", "n"]
#: Edits for whole corpora. Each line has 4 keys with one edit, 12 with two and 26 with three.
CORPUS_EDITS = {"max_edits": 1}


def _lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Every line that is not blank, with its place and a 128-bit mark of its text."""
    return (
        docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("doc"), F.posexplode(F.split(text, "\n")).alias("n", "line"))
        .where(F.trim("line", F.lit(" \t\r\x0b\x0c")) != "")
        .withColumns({"hash": F.xxhash64("line"), "check": F.xxhash64(F.lit(1), "line")})
    )


def _allowed(length: Column, max_edits: int, chars_per_edit: int) -> Column:
    """Edits at which a line of this length still counts as similar to a longer one."""
    return F.least(F.floor(length / chars_per_edit), F.lit(max_edits))


def _segment_keys(line: Column, max_edits: int, chars_per_edit: int, min_chars: int) -> Column:
    """Keys of which similar lines share one that is ``indexed`` for the shorter.

    A line that may have ``k`` edits is indexed by its ``k + 1`` segments: one of them
    stays whole in any line within that many edits. So a line also probes, for each
    length up to ``k`` less than its own, the substrings that such a segment can have
    become, given how many edits fit before and after it. Keys that do not apply are null.
    """
    length, none = F.length(line), F.array().cast("array<struct<key:bigint,indexed:boolean>>")
    bands = [none]
    for k in range(1, max_edits + 1):
        low, high = max(k * chars_per_edit, min_chars), (k + 1) * chars_per_edit if k < max_edits else 2**31 - 1
        if low >= high:
            continue
        keys = []
        for less in range(k + 1):
            size = length - less
            for i in range(k + 1):
                start, end = F.floor(size * i / (k + 1)), F.floor(size * (i + 1) / (k + 1))
                after = k - i
                for shift in range(max(-i, less - after), min(i, less + after) + 1):
                    piece = F.substr(line, (start + shift + 1).cast("int"), (end - start).cast("int"))
                    keys.append(F.struct(
                        F.when((size >= low) & (size < high), F.xxhash64(F.lit(i), size, piece)).alias("key"),
                        F.lit(less == 0 and shift == 0).alias("indexed"),
                    ))
        bands.append(F.when((length >= low) & (length - k < high), F.array(*keys)).otherwise(none))
    return F.concat(*bands)


def _links(lines: DataFrame, max_edits: int, chars_per_edit: int, min_chars: int) -> DataFrame:
    """``(hash, check, other, edits)``: each line with every earlier one within the allowed edits.

    Copies count as one line, and ``other`` is the mark of the earlier one. First only
    hashes are compared: most lines share no segment with another, and their text is
    never moved. The rest are compared by edit distance.
    """
    lines = lines.where(F.length("line") >= min_chars)
    segments = _segment_keys(F.col("line"), max_edits, chars_per_edit, min_chars)
    keys = lines.select(*_LINE, F.inline(segments)).where("key is not null")
    shared = (
        keys.groupBy("key")
        .agg(F.min("hash").alias("low"), F.max("hash").alias("high"), F.bool_or("indexed").alias("indexed"))
        .where("indexed and low != high")
    )
    some = keys.join(shared, "key", "left_semi").select(*_LINE).distinct()
    close = written(
        lines.join(some, _LINE, "left_semi").groupBy(*_LINE).agg(F.min(F.struct(*_PLACE)).alias("first"), F.min("line").alias("line")),
        "lines",
    )
    probing = close.select("*", F.inline(segments)).where("key is not null")
    a, b = probing.where("indexed").alias("a"), probing.alias("b")
    edits = F.levenshtein("a.line", "b.line", max_edits)
    allowed = _allowed(F.least(F.length("a.line"), F.length("b.line")), max_edits, chars_per_edit)
    near = (F.col("a.key") == F.col("b.key")) & (F.col("a.first") != F.col("b.first")) & edits.between(0, allowed)
    mark = lambda side: F.struct(f"{side}.hash", f"{side}.check")
    later = F.col("a.first") > F.col("b.first")
    return (
        a.join(b, near)
        .select(
            F.when(later, mark("a")).otherwise(mark("b")).alias("line"),
            F.when(later, mark("b")).otherwise(mark("a")).alias("other"),
            edits.alias("edits"),
        )
        .distinct()
        .select("line.*", "other", "edits")
    )


def line_classes(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", max_edits: int = 1, chars_per_edit: int = 1, min_chars: int = 20
) -> DataFrame:
    """Every place of a line that has a copy or a similar line: ``(doc_id, doc, n, line, links, dropped)``.

    ``n`` is the line's number in its document, from 0, and ``line`` the same mark for
    all its copies. ``links`` has the mark of each different line that first occurs
    earlier and is within ``max_edits`` edits (inserted, deleted or replaced
    characters), but one for each ``chars_per_edit`` characters of the shorter line at
    most, with their number; it stands at the first copy only. A line is
    ``dropped`` if it has a link or an earlier copy. Documents count in the order of
    their ids, nulls first. Blank lines
    stay, and lines of fewer than ``min_chars`` characters have no links, only copies.
    ``doc`` is the hash of the text: rows with the same id and text are one document.
    """
    lines = _lines(docs, doc_id, text)
    links = written(_links(lines, max_edits, chars_per_edit, min_chars), "links")
    linked = (
        links.select(*_LINE, F.struct("other", "edits").alias("link"))
        .union(links.select("other.*", F.lit(None).cast(links.select(F.struct("other", "edits")).schema[0].dataType)))
        .groupBy(*_LINE)
        .agg(F.collect_list("link").alias("links"))
    )
    seen = lines.select(*_LINE, F.struct(*_PLACE).alias("place"))
    # Written, so that the copies of a very common line can be split among tasks when they are joined.
    verdicts = written(
        seen.groupBy(*_LINE).agg(F.min("place").alias("first"), F.max("place").alias("last"))
        .join(linked, _LINE, "left")
        .where("links is not null or first != last"),
        "repeated-lines",
    )
    return seen.join(verdicts, _LINE).select(
        "place.*",
        F.struct(*_LINE).alias("line"),
        F.when(F.col("place") == F.col("first"), F.array_sort("links")).alias("links"),
        (F.coalesce(F.size("links") > 0, F.lit(False)) | (F.col("place") != F.col("first"))).alias("dropped"),
    )


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options: int) -> DataFrame:
    """``(doc_id, doc, repeats)``: the numbers, from 0, of the lines to drop from a document.

    They are those that ``line_classes`` marks. Documents with nothing to drop have no row.
    """
    dropped = line_classes(docs, doc_id, text, **options).where("dropped")
    return dropped.groupBy("doc_id", "doc").agg(F.array_sort(F.collect_set("n")).alias("repeats"))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options: int) -> DataFrame:
    """``docs`` with the ``repeated_lines`` cut from their texts; null texts stay null."""
    found = repeated_lines(docs, doc_id, text, **options).toDF("_id", "_doc", "_repeats")
    lines = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_repeats")
    cut = F.array_join(F.transform(kept, lambda n: F.get(lines, n)), "\n")
    same = F.col(doc_id).eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_doc"))
    return docs.join(found, same, "left").select(
        *(F.when(F.col("_repeats").isNull(), F.col(c)).otherwise(cut).alias(c) if c == text else c for c in docs.columns)
    )


def line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, which of them repeat an earlier line, and the classes and links of all such lines."""
    docs = load_table(spark, tables_dir, "documents")
    found = line_classes(docs, **CORPUS_EDITS).groupBy(F.col("doc_id").alias("_id"), "doc").agg(
        F.array_sort(F.collect_set(F.when(F.col("dropped"), F.col("n")))).alias("repeats"),
        F.array_sort(F.collect_set(F.struct("n", "line", "links"))).alias("classes"),
    )
    sizes = docs.select("doc_id", F.xxhash64("text").alias("_doc"), F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    none = lambda name: F.coalesce(name, F.array().cast(found.schema[name].dataType)).alias(name)
    return sizes.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_doc") == F.col("doc")), "left").select(
        "doc_id", "n_lines", F.coalesce(F.size("repeats"), F.lit(0)).alias("n_repeats"), none("repeats"), none("classes")
    )
