"""Main text of web pages, found where the pages of a host agree that it stands.

Pages of one host share a template. Every page names the smallest element that
holds its whole article, headline included, as a path of tags and classes
without numbers, and the pages of a host vote on the path. The text is then
extracted anew from the elements on the winning path. A page whose article
doesn't lie wholly within them uses its own path.

Menus, adverts, comments and the like are told by tags and names. Wrappers of
the whole page may bear such names too, so elements around the main text are
never taken for noise.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.bpe import BATCH_ROWS
from depotflow.llm.url_filter import url_host

#: A comment, an element whose content is no text, a tag, or text.
PARTS = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(?P<raw>script|style|template|noscript|iframe|svg|textarea|title|select|math|object)\b(?:[^>"']|"[^"]*"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^<>"']|"[^"]*"|'[^']*')*+)>"""
    r"""|<[!?/][^>]*+>"""
    r"""|[^<]++|<""", re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
CLASS = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i img ins kbd label mark q s samp small span strong sub "
                   "sup time tt u var wbr".split())
#: Elements that may hold a whole article.
CONTAINERS = frozenset("html body main article section div td".split())
#: Elements that a tag of the same kind closes if it was left open, up to the nearest element that holds them.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
            "option": {"option"}}
LISTS = frozenset("ul ol dl table".split())

NOISE_TAGS = frozenset("head nav footer aside form button dialog menu".split())
#: Words in an element's class, id or role that say it is no part of the article.
NOISE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer login masthead menu modal nav navbar navigation newsletter notice notices "
    "pagination popup promo promoted recommended related replies respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe subscription toolbar widget widgets".split())
#: Words that also name layouts: in "content-sidebar-wrap" or "with-sidebar" they don't say that the element is a sidebar.
LAYOUT_NAMES = frozenset("banner footer masthead menu nav navbar navigation search sidebar toolbar widget widgets".split())
#: How much text counts in an element that is surely noise by its look, and in an article, when the main text is sought.
NOISE_WEIGHT, ARTICLE_WEIGHT = 0.1, 10.0
#: Elements whose text belongs to the article even if all of it is links. Elsewhere, blocks of links are lists of other pages.
ARTICLE_TAGS = frozenset("article main p h1 h2 h3 h4 h5 h6 blockquote pre".split())


class Block(NamedTuple):
    """A run of text between two block boundaries, the path of each element around it, and whether it must be in the article."""

    text: str
    paths: tuple[str, ...]
    in_article: bool


class Element(NamedTuple):
    """An open element: its path, the elements around it that look like noise, itself included, and the weight of its text."""

    tag: str
    path: str
    noise: tuple[str, ...]
    weight: float


def _opened(tag: str, path: str, attributes: str, outer: Element, in_article: bool) -> Element:
    """The element that ``tag`` opens in ``outer``; ``in_article`` says whether an article or main element is around it."""
    names = " ".join("".join(found) for found in ATTRIBUTE.findall(attributes)).lower()
    words = NOISE_NAMES.intersection(re.split(r"[^a-z]+", names)) if names and tag not in ("html", "body", "main") else ()
    whole = words and not NOISE_NAMES.isdisjoint(re.sub(r"[^a-z]+$", "", name) for name in names.split())
    article = tag in ("article", "main") and not in_article
    noise, weight = outer.noise, outer.weight * (ARTICLE_WEIGHT if article else 1)
    by_tag = tag in NOISE_TAGS or (tag == "header" and not in_article)
    if by_tag or (words and (whole or tag != "article" or "/article" in outer.path)):
        noise += (f"{path} {re.sub('[0-9]+', '', names)}",)
        if by_tag and tag != "form":
            weight *= NOISE_WEIGHT
        if whole or not LAYOUT_NAMES.issuperset(words):
            weight *= NOISE_WEIGHT
    return Element(tag, path, noise, weight)


def _path_step(tag: str, attributes: str) -> str:
    found = CLASS.search(attributes)
    names = re.sub(r"\d+", "", "".join(filter(None, found.groups()))).lower().split() if found else []
    return ".".join([tag, *sorted(set(names))])


def text_blocks(page: str) -> list[Block]:
    """The blocks of a page outside scripts, menus, forms, adverts, comments and the like, in page order.

    Of the elements that look like noise, those around the main text are none.
    The main text is the largest share of text that has the same such elements
    around it; text in an article counts more, text in likely noise less.
    """
    blocks: list[tuple[tuple[str, ...], Block]] = []
    sizes: dict[tuple[str, ...], float] = {(): 0.0}
    run: list[str] = []
    page_itself = Element("", "", (), 1.0)
    stack: list[Element] = []
    in_link = unlinked = False

    def end_block() -> None:
        nonlocal in_link, unlinked
        text = " ".join(html.unescape("".join(run)).split())
        run.clear()
        if text:
            inner = stack[-1] if stack else page_itself
            tagged = any(one.tag in ARTICLE_TAGS for one in stack)
            blocks.append((inner.noise, Block(text, tuple(one.path for one in stack if one.tag in CONTAINERS), unlinked or tagged)))
            if unlinked and (tagged or inner.weight >= 1):
                sizes[inner.noise] = sizes.get(inner.noise, 0.0) + inner.weight * len(text)
        in_link = unlinked = False

    def close(upto: int) -> None:
        end_block()
        del stack[upto:]

    for part in PARTS.finditer(page):
        tag = part["tag"]
        if tag is None:
            if part["raw"] is None and not part[0].startswith(("<!", "<?", "</")):
                run.append(part[0])
                unlinked = unlinked or not in_link and any(map(str.isalnum, html.unescape(part[0])))
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not part["close"] and "href" in part["attributes"].lower()
        if stack and stack[-1].tag == "head" and not part["close"] and tag not in VOID:
            close(len(stack) - 1)
        if tag in INLINE:
            # Inline elements matter only if they are noise as a whole; then they hide their text as blocks do.
            outer = stack[-1] if stack else page_itself
            if not part["close"] and tag not in VOID:
                inner = _opened(tag, outer.path, part["attributes"], outer, True) if part["attributes"] else outer
                if inner.noise != outer.noise:
                    end_block()
                    stack.append(inner)
            elif part["close"] and outer.tag == tag:
                close(len(stack) - 1)
            continue
        if part["close"]:
            opened = next((at for at in range(len(stack) - 1, -1, -1) if stack[at].tag == tag), None)
            if opened is not None:
                close(opened)
            else:
                end_block()
            continue
        if stack and stack[-1].tag == "p" and tag not in VOID:
            close(len(stack) - 1)
        if tag in SIBLINGS:
            at = len(stack)
            while at and stack[at - 1].tag not in LISTS and stack[at - 1].tag not in SIBLINGS[tag]:
                at -= 1
            if at and stack[at - 1].tag in SIBLINGS[tag]:
                close(at - 1)
        end_block()
        if tag not in VOID:
            outer = stack[-1] if stack else page_itself
            path = f"{outer.path}/{_path_step(tag, part['attributes'])}"
            stack.append(_opened(tag, path, part["attributes"], outer, any(one.tag in ("article", "main") for one in stack)))
    end_block()
    wrappers = set(max(sizes, key=sizes.get))
    return [block for noise, block in blocks if wrappers.issuperset(noise)]


def article_path(blocks: list[Block]) -> str:
    """Path of the smallest container with the whole article; empty if no container has it."""
    shared = [set(block.paths) for block in blocks if block.in_article]
    return max(set.intersection(*shared), key=lambda path: path.count("/"), default="") if shared else ""


def article_text(page: str, path: str | None) -> str:
    """The text of the containers on ``path``; of the page's own choice if they don't hold its whole article."""
    blocks = text_blocks(page)
    articles = [block for block in blocks if block.in_article]
    if not articles or not all(path in block.paths for block in articles):
        path = article_path(blocks)
    return " ".join(block.text for block in blocks if not path or path in block.paths)


def host_paths(pages: DataFrame) -> DataFrame:
    """host and path: the path that most pages of the host name. ``pages`` has host and html."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [article_path(text_blocks(page)) for page in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["host"], pa.array(paths, pa.string())], ["host", "path"])

    votes = pages.mapInArrow(vote, "host string, path string").where("path != ''").groupBy("host", "path").count()
    return votes.groupBy("host").agg(F.max_by("path", F.struct("count", "path")).alias("path"))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page.

    ``pages`` has page_id, url and html; other columns are ignored. Character
    references are decoded, white space inside a block becomes one space, and
    blocks are joined by one space. A null, empty or textless page has an empty
    text. Repeated pages are extracted each.
    """
    rows = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    located = rows.join(host_paths(rows.select("host", "html")), "host", "left").select("page_id", "url", "html", "path")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                texts = map(article_text, part["html"].to_pylist(), part["path"].to_pylist())
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string())],
                                                 ["page_id", "url", "text"])

    kind = rows.schema["page_id"].dataType.simpleString()
    return located.mapInArrow(extract, f"page_id {kind}, url string, text string")
