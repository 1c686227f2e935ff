"""The main text of web pages, told from the rest by a style tree of each site.

Pages of one host share a layout. Merging their element trees by style (the
path of tags and classes) shows what varies: a branch that has the same inner
layout and the same text on most pages says little about any one page. Each
branch gets an importance from the entropy of its layouts and of its texts over
the different pages of the host, copies counted once. In branches of low
importance, the texts that different pages share are removed; a text that only
one page has always stays.

Statistics need several pages and can't tell a changing advert from a
paragraph, so what an element declares counts too: ``article`` and ``main``
hold the text where a page has them, and elements whose tag, role or class
names a menu, footer, advert, form, comment section or the like never do. The
tree is built of what is left by that, and so decides inside articles as well.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from scrubline.session import materialize

TEXT_HOLDERS = {"article", "main"}
LAYOUT_HOLDERS = {"html", "body", "main"}
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "ol", "p", "pre",
    "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
NOISE = {
    "aside", "button", "canvas", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript", "object",
    "select", "svg", "template", "title",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Opening one of these ends an open element of the same set before it.
SIBLINGS = [{"p"}, {"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"option"}]
# Words in a class, id or role that mark an element as something other than the text.
NOISE_NAMES = (
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disclaimer|footer|"
    r"menu|modal|nav\w*|newsletter|notices?|pagination|popup|promo\w*|related|replies|search|share|sharing|sidebar|"
    r"social|sponsor\w*|subscribe|widget"
)

# A host needs this many pages with a branch before its statistics count.
LEAST_PAGES = 5
LEAST_IMPORTANCE = 0.3
# A text is shared if it is on two pages and on this share of the pages with its branch,
# so that a branch has a hundred shared texts at most, however large the host.
LEAST_SHARED = 0.01
# Hashes of texts to remove, up to which they go to every task (8 MB).
FEW_HASHES = 1_000_000


class PageParser:
    """Cuts pages into blocks of text; one instance serves many pages."""

    def __init__(self) -> None:
        self.tokens = re.compile(
            r"<!--.*?(?:-->|\Z)|<(script|style|textarea)\b.*?(?:</\1\s*>|\Z)"
            r"|<[!?][^>]*>|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>",
            re.I | re.S,
        )
        self.names = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
        self.is_comment = re.compile(r"comments?|reply|replies", re.I).fullmatch
        self.is_noise = re.compile(rf"(?:^|[\s_-])(?:{NOISE_NAMES})(?:$|[\s_-])", re.I).search

    def names_noise(self, tag: str, names: str) -> bool:
        """Whether an element's class, id or role says that it holds no text of the page itself."""
        if tag in LAYOUT_HOLDERS:
            return False  # such names, like no-sidebar, describe the layout
        if tag == "article":
            return any(map(self.is_comment, names.split()))
        return bool(self.is_noise(names))

    def blocks(self, page: str) -> Iterator[tuple[str, bool, str]]:
        """Each block of text that isn't marked as noise: its style path, whether a text holder has it, its text."""
        # Open elements: tag, style path, in a text holder, noise.
        stack = [("", "", False, False)]
        opened: Counter[str] = Counter()
        words: list[str] = []
        at = 0

        def flush() -> Iterator[tuple[str, bool, str]]:
            _, path, held, noise = stack[-1]
            text = " ".join(html.unescape("".join(words)).split())
            words.clear()
            if text and not noise:
                yield path, held, text

        def close(depth: int) -> None:
            opened.subtract(tag for tag, *_ in stack[depth:])
            del stack[depth:]

        for token in self.tokens.finditer(page):
            if token.start() > at:
                words.append(page[at : token.start()])
            at = token.end()
            if not token[3]:
                continue
            tag = token[3].lower()
            if tag == "br":
                words.append(" ")
            if tag in BLOCKS or tag in NOISE:
                yield from flush()
            if token[2]:
                if opened[tag]:
                    close(max(depth for depth in range(len(stack)) if stack[depth][0] == tag))
                continue
            if tag in VOID:
                continue
            for tags in SIBLINGS:
                if tag in tags and any(opened[other] for other in tags):
                    for depth in range(len(stack) - 1, 0, -1):
                        if stack[depth][0] in tags:
                            close(depth)
                            break
                        if stack[depth][0] in BLOCKS or stack[depth][0] in NOISE:
                            break
            _, path, held, noise = stack[-1]
            names = " ".join(filter(None, (x for found in self.names.findall(token[4]) for x in found))) if token[4] else ""
            held = held or tag in TEXT_HOLDERS
            noise = noise or tag in NOISE or tag == "header" and not held or bool(names and self.names_noise(tag, names))
            if tag in BLOCKS or noise:
                path = f"{path}/{tag}.{names}" if names else f"{path}/{tag}"
            stack.append((tag, path, held, noise))
            opened[tag] += 1
        words.append(page[at:])
        yield from flush()


def branch(path: str) -> str:
    """The style path of the element that holds a block: without the paragraph or heading itself."""
    return path.rpartition("/")[0] or path


def mark(*parts: str) -> int:
    """A 64-bit hash of some strings in order."""
    return int.from_bytes(hashlib.blake2b("\n".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def main_blocks(parser: PageParser, page: str | None) -> list[tuple[str, str]]:
    """The style path and text of each block in a page's text holders, or of all its blocks if it has none."""
    blocks = list(parser.blocks(page or ""))
    declared = any(held for _, held, _ in blocks)
    return [(path, text) for path, held, text in blocks if held or not declared]


def branches_of(blocks: list[tuple[str, str]]) -> dict[str, list[tuple[str, str]]]:
    """The style path and text of each block by the branch that it is in."""
    branches: dict[str, list[tuple[str, str]]] = {}
    for path, text in blocks:
        branches.setdefault(branch(path), []).append((path, text))
    return branches


def _style_rows(pages: DataFrame) -> DataFrame:
    """The text and layout of every branch of every page, and all text of the page, as hashes."""

    def run(batches: Iterator) -> Iterator:
        parser = PageParser()
        for batch in batches:
            rows = []
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                blocks = main_blocks(parser, page)
                whole = mark(*(text for _, text in blocks))
                for name, inside in branches_of(blocks).items():
                    rows.append((host, name, mark(*(path for path, _ in inside)), mark(name, *(text for _, text in inside)), whole))
            kinds = (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64())
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.record_batch(columns, ["host", "branch", "layout", "content", "page"])

    return pages.select("host", "html").mapInArrow(run, "host string, branch string, layout long, content long, page long")


def shared_texts(pages: DataFrame) -> DataFrame:
    """Per ``host`` the hashes of the texts that say little: ``shared``.

    They are in branches of low importance, and different pages have them.
    Importance is the mean of two entropies, those of a branch's layouts and of
    its texts over the host's different pages, each relative to its maximum.
    """
    rows = materialize(_style_rows(pages).dropDuplicates(["host", "page", "branch"]))

    def entropy(column: str) -> DataFrame:
        counts = rows.groupBy("host", "branch", column).agg(F.count("*").alias("n"))
        total, weighted = F.sum("n"), F.sum(F.col("n") * F.log2("n"))
        # log2(total) - sum(n log2 n) / total, over log2(total)
        relative = 1 - weighted / (total * F.log2(F.greatest(total, F.lit(2))))
        return counts.groupBy("host", "branch").agg(total.alias("pages"), relative.alias(f"{column}_entropy"))

    both = entropy("layout").join(entropy("content").drop("pages"), ["host", "branch"])
    importance = (F.col("layout_entropy") + F.col("content_entropy")) / 2
    low = both.filter((F.col("pages") >= LEAST_PAGES) & (importance < LEAST_IMPORTANCE)).select("host", "branch", "pages")
    texts = rows.groupBy("host", "branch", "content").agg(F.count("*").alias("n")).filter("n > 1").join(low, ["host", "branch"])
    return texts.filter(F.col("n") >= LEAST_SHARED * F.col("pages")).groupBy("host").agg(F.collect_set("content").alias("shared"))


def _main_text(page: Column, shared: Column) -> Column:
    def extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        parser = PageParser()
        for pages, hashes in batches:
            texts = []
            for one, shared_here in zip(pages.to_pylist(), hashes.to_pylist()):
                blocks = main_blocks(parser, one)
                low = set()
                if shared_here:
                    marks = {name: mark(name, *(text for _, text in inside)) for name, inside in branches_of(blocks).items()}
                    low = {name for name, found in marks.items() if found in shared_here}
                texts.append("\n\n".join(text for path, text in blocks if branch(path) not in low))
            yield pa.array(texts, pa.string())

    return F.arrow_udf(extract, StringType())(page, shared)


def extract_text(pages: DataFrame) -> DataFrame:
    """Add the main text of every page.

    ``pages`` has ``url`` and ``html``. Returns one row per row: ``row``, the row
    as it was, and ``text``: the text blocks in page order, parted by empty lines,
    with character references decoded and white space within a block made one
    space. A page without html or without text has an empty text. Pages without a
    host in their address count as one host.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    named = pages.select(F.struct("*").alias("row"), host.alias("host"))
    low = materialize(shared_texts(named.select("host", "row.html")))
    hashes = low.agg(F.sum(F.size("shared"))).first()[0]
    if hashes:
        low = F.broadcast(low) if hashes <= FEW_HASHES else low
        named = named.join(low, "host", "left")
    else:
        named = named.withColumn("shared", F.array().cast("array<long>"))
    return named.select("row", _main_text(F.col("row.html"), F.col("shared")).alias("text"))
