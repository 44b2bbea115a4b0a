"""Main text of web pages by consensus over each host's pages.

1. Every page scores its containers: a block of text counts for the element
   that holds it, and less for each element further out; link text counts
   little. The best containers vote for their tag-class path, in which
   numbers are generalised.
2. Votes are summed per host and path. A host's winning paths are those with
   at least a hundredth of its votes, most votes first.
3. Every page is read again and takes its host's first winning path that it
   has, or else its own best container. That is often just the body of the
   article, so the page gives the text of the whole article around it.

The winners are a staged table with a few paths per host, so Spark broadcasts
them while they are small and joins by host otherwise.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casewait.llm.common import Staging, read_table
from casewait.llm.page_blocks import HEADINGS, Block, Element, content_blocks

#: A host's path wins with at least this share of its votes; pages with a rarer layout use their own best container.
WINNING_SHARE = 0.01
#: Share of a block's worth that the next container further out gets.
OUTWARD = 0.6
#: A page's votes, dealt out to its best containers.
VOTES = 1000
#: Elements of running text. Text right in other elements is content from this many characters on.
PROSE = HEADINGS | frozenset("p li dd dt pre blockquote figcaption caption table tr".split())
LONG_TEXT = 100

BALLOT = T.ArrayType(T.StructType([T.StructField("path", T.StringType()), T.StructField("votes", T.LongType())]))


def container_scores(blocks: list[Block]) -> dict[str, float]:
    """Worth of each container path of a page."""
    scores: dict[str, float] = defaultdict(float)
    for block in blocks:
        worth = (len(block.text) - 0.9 * min(block.links, len(block.text))) ** 0.5
        holder = block.holder
        # A paragraph or heading speaks for the element around it.
        if holder.parent is not None and holder.tag not in ("div", "section", "article", "main", "body"):
            holder = holder.parent
        while holder is not None:
            scores[holder.path] += worth
            worth *= OUTWARD
            holder = holder.parent
    return scores


def _ranked(scores: dict[str, float]) -> list[str]:
    return sorted(scores, key=lambda path: (-scores[path], path))


@F.pandas_udf(BALLOT)
def _ballot(pages: pd.Series) -> pd.Series:
    def votes(page: str | None) -> list[tuple[str, int]]:
        scores = container_scores(list(content_blocks(page)))
        best = _ranked(scores)[:2]
        total = sum(scores[p] ** 2 for p in best)
        return [(p, round(VOTES * scores[p] ** 2 / total)) for p in best] if total else []

    return pd.Series([votes(p) for p in pages])


def _outward(holder: Element | None) -> Iterator[Element]:
    """The element and those around it, the innermost first."""
    while holder is not None:
        yield holder
        holder = holder.parent


def _is_prose(block: Block) -> bool:
    """Whether a block beside the main container belongs to the article, unlike link lists, labels and legal lines."""
    running = block.holder.tag in PROSE or len(block.text) >= LONG_TEXT
    return running and 2 * block.links < len(block.text) and "\N{COPYRIGHT SIGN}" not in block.text


def _whole_article(container: Element, spans: dict[int, tuple[int, int]], others: list[int]) -> range:
    """Numbers of the blocks in the article around a container.

    The article is the outermost element named so, else the main element, else
    the container itself, and then any container further out that adds only
    prose. ``others`` counts the blocks before each one that aren't prose.
    """
    chain = list(_outward(container))
    named = [i for i, e in enumerate(chain) if e.names_article] or [i for i, e in enumerate(chain) if e.tag == "main"]
    start = named[-1] if named else 0
    first, end = spans[id(chain[start])]
    for outer in chain[start + 1 :]:
        wider, until = spans[id(outer)]
        if others[first] > others[wider] or others[until] > others[end]:
            break
        first, end = wider, until
    return range(first, end)


def main_text(page: str | None, paths: list[str]) -> str:
    """Text of the article around the first of the given paths that the page has, blocks parted by an empty line."""
    blocks = list(content_blocks(page))
    spans: dict[int, tuple[int, int]] = {}  # an element's blocks follow each other
    under: dict[str, list[Element]] = defaultdict(list)
    for i, block in enumerate(blocks):
        for element in _outward(block.holder):
            if id(element) not in spans:
                under[element.path].append(element)
            spans[id(element)] = (spans.get(id(element), (i, i))[0], i + 1)
    own = _ranked(container_scores(blocks))[:1]
    others = list(accumulate((not _is_prose(b) for b in blocks), initial=0))
    found: set[int] = set()
    for container in next((under[p] for p in [*paths, *own] if p in under), []):
        if spans[id(container)][0] not in found:
            found.update(_whole_article(container, spans, others))
    return "\n\n".join(blocks[i].text for i in sorted(found))


@F.pandas_udf(T.StringType())
def _main_text(pages: pd.Series, paths: pd.Series) -> pd.Series:
    return pd.Series([main_text(page, [] if p is None else list(p)) for page, p in zip(pages, paths, strict=True)])


def host_of(url: Column) -> Column:
    """Host of a URL in lower case; null if there is none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def winning_paths(pages: DataFrame, staging: Staging) -> DataFrame:
    """Each host's winning container paths, most votes first, from pages (host, html)."""
    votes = (
        pages.where("host is not null")
        .select("host", F.explode(_ballot("html")).alias("vote"))
        .groupBy("host", "vote.path")
        .agg(F.sum("vote.votes").alias("votes"))
    )
    votes = staging.write(votes, "votes")
    all_votes = votes.groupBy("host").agg(F.sum("votes").alias("all"))
    return (
        votes.join(all_votes, "host")
        .where(F.col("votes") >= WINNING_SHARE * F.col("all"))
        .groupBy("host")
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("votes")).alias("order"), "path"))).getField("path").alias("paths"))
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text, to pages with ``url`` and ``html``.

    A null page or one without content gives an empty text. Pages without a
    host use their own best container. Other columns are kept, but ``text``
    is replaced.
    """
    own = [c for c in pages.columns if c != "text"]
    staging = Staging(pages.sparkSession, "page-paths")
    winners = staging.write(winning_paths(pages.select(host_of(F.col("url")).alias("host"), "html"), staging), "paths")
    winners = winners.select(F.col("host").alias("_host"), F.col("paths").alias("_paths"))
    joined = pages.join(winners, host_of(F.col("url")) == F.col("_host"), "left")
    return joined.select(*own, _main_text("html", "_paths").alias("text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every captured web page, with its length in characters."""
    texts = extract_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
