"""Main text of web pages, by wrapper induction over the pages of each host."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.common import written
from shopfloor.llm.page_tree import Page, align
from shopfloor.session import load_table

_BLOCKS = "array<struct<place:int,mark:bigint,body:bigint,text:string>>"


def _mark(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def page_blocks(html: str | None) -> tuple[str, list[dict]]:
    """The shape of a page and its blocks of possible main text.

    ``body`` marks the longest other block: copies of a page share it, different
    articles under one template don't.
    """
    page = Page(html or "")
    found = page.main_blocks()
    shape, places = page.shape([node for node, _ in found])
    marks = [_mark(text) for _, text in found]
    longest = sorted(range(len(found)), key=lambda i: (-len(found[i][1]), i))[:2]
    return shape, [
        {"place": places[node], "mark": mark, "text": text,
         "body": marks[longest[-1] if longest[0] == i else longest[0]]}
        for i, ((node, text), mark) in enumerate(zip(found, marks))
    ]


def _parsed(pages: DataFrame) -> DataFrame:
    """``page`` and ``host`` with the ``shape`` and ``blocks`` of ``html``."""
    schema = pages.select("page", "host", F.lit("").alias("shape"), F.lit(None).cast(_BLOCKS).alias("blocks")).schema
    kind = pa.list_(pa.struct([("place", pa.int32()), ("mark", pa.int64()), ("body", pa.int64()), ("text", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                shapes, blocks = zip(*(page_blocks(html.as_py()) for html in part.column("html")))
                yield pa.RecordBatch.from_arrays(
                    [part.column("page"), part.column("host"), pa.array(shapes), pa.array(blocks, kind)],
                    ["page", "host", "shape", "blocks"],
                )

    return pages.mapInArrow(run, schema)


def _slots(shapes: DataFrame) -> DataFrame:
    """``(host, shape, slots)``: each place of a shape under its number in the host's wrapper.

    The wrapper is the shape that most pages of the host have.
    """
    wrappers = shapes.groupBy("host").agg(F.max_by("shape", F.struct("pages", "shape")).alias("wrapper"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("shape").to_pylist(), batch.column("wrapper").to_pylist())
            slots = pa.array([align(shape, wrapper) for shape, wrapper in pairs], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("shape"), slots], ["host", "shape", "slots"])

    return shapes.join(wrappers, "host").select("host", "shape", "wrapper").mapInArrow(run, "host string, shape string, slots array<bigint>")


def template_blocks(parsed: DataFrame, template_share: float, least_pages: int) -> DataFrame:
    """``(host, shape, template)``: the blocks of a shape that its host repeats on most pages."""
    pages = parsed.where("host is not null").select("host", "shape", F.expr("transform(blocks, b -> struct(b.place, b.mark, b.body))").alias("blocks"))
    slots = written(_slots(pages.groupBy("host", "shape").agg(F.count("*").alias("pages"))), "page-slots")
    seen = pages.select("host", "shape", F.inline("blocks")).distinct().join(slots, ["host", "shape"]).select(
        "host", F.expr("slots[place]").alias("slot"), "mark", "body"
    )
    repeated = seen.distinct().groupBy("host", "slot", "mark").agg(F.count("*").alias("bodies")).where(F.col("bodies") >= least_pages)
    hosts = pages.where("size(blocks) > 0").select("host", F.expr("blocks[0].body").alias("body")).distinct().groupBy("host").agg(F.count("*").alias("all"))
    constant = repeated.join(hosts, "host").where(F.col("bodies") >= template_share * F.col("all")).select("host", "slot", "mark")
    places = slots.select("host", "shape", F.posexplode("slots").alias("place", "slot"))
    return constant.join(places, ["host", "slot"]).groupBy("host", "shape").agg(
        F.collect_set(F.struct("place", "mark")).alias("template")
    )


def extract_text(
    pages: DataFrame, url: str = "url", html: str = "html", template_share: float = 0.8, least_pages: int = 3
) -> DataFrame:
    """``pages`` without their html, with the main ``text`` of each and its length ``n_chars``.

    Elements that are by their kind or name beside the article (menus, footers,
    adverts, forms, reader comments and so on) are cut first. The trees of a host's
    pages are then aligned with its most common one: what stands in the same place
    on ``template_share`` of its different articles, and on ``least_pages`` at
    least, is template; what varies is content. Repeated siblings are one place.

    Blocks are joined by one line break, with white space inside a block as one
    space. A null, empty or textless page has the text ''. Pages without a host,
    and copies of one article, are judged by their elements alone. Repeated rows
    stay repeated; columns named ``text`` or ``n_chars`` are replaced.
    """
    host = F.lower(F.regexp_extract(F.col(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rest = [c for c in pages.columns if c not in (html, "text", "n_chars")]
    parsed = written(
        _parsed(pages.select(F.struct(*rest).alias("page"), F.nullif(host, F.lit("")).alias("host"), F.col(html).alias("html"))),
        "page-blocks",
    )
    templates = written(template_blocks(parsed, template_share, least_pages), "page-templates")
    content = "transform(filter(blocks, b -> template is null or not array_contains(template, struct(b.place, b.mark))), b -> b.text)"
    return (
        parsed.join(templates, ["host", "shape"], "left")
        .select("page.*", F.array_join(F.expr(content), "\n").alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def main_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_text(load_table(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")
