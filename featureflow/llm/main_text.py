"""The main text of web pages.

A page is read as a flat row of text blocks: runs of text between tags that start a new line. Each block has its
number of words, the share of them that are links, the same two figures of its neighbours, and whether the elements
around it are named as content (``article``, ``main``, a class such as ``post-body``) or as something else (``nav``,
``footer``, ``aside``, a class such as ``comments`` or ``ad``). A decision tree, trained on the labelled blocks of
``EXAMPLES`` or on others, says which blocks are main text.

Character references are decoded, white space becomes single spaces, and whole pages are read, cut-off tags included.
A null or empty page has an empty text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureflow.session import read_table

CONTENT, OTHER, UNNAMED = 1, -1, 0
FEATURES = ["named", "words", "linked", "words_before", "linked_before", "words_after", "linked_after"]

#: Labelled blocks of made-up pages, one page a paragraph, in page order.
#: Each is: how it is named (1 content, -1 other, 0 not), words, share of linked words, whether it is main text.
EXAMPLES = """
-1 1 1 0; -1 2 1 0; -1 1 1 0; -1 8 0 0; 1 9 0 1; 1 3 0 1; 1 64 0 1; 1 5 0.2 1; 1 120 0.05 1; 1 1 0 1; 1 41 0 1; -1 9 0 0

-1 3 1 0; -1 40 0 0; -1 2 0 0; 1 6 0 1; 1 210 0 1; 1 33 0.1 1; 1 2 0 1; 1 12 0 1; -1 25 0 0; -1 60 0.02 0; -1 31 0 0; -1 4 0.5 0

-1 12 0.1 0; 1 2 0 1; 1 4 0 1; 1 1 0 1; 1 18 0 1; 1 75 0.3 1; 1 4 1 0; 1 6 1 0; 1 5 1 0; -1 90 0 0; -1 7 0 0

0 1 1 0; 0 1 1 0; 0 2 1 0; 0 1 1 0; 0 7 0 1; 0 55 0 1; 0 80 0.04 1; 0 23 0 1; 0 6 0 1; 0 95 0.1 1; 0 3 1 0; 0 2 1 0; 0 4 0.5 0

0 2 1 0; 0 3 1 0; 0 4 0 0; 0 2 1 0; 0 9 0 1; 0 38 0 1; 0 150 0 1; 0 14 0 1; 0 61 0.15 1; 0 5 0 0; 0 3 1 0; 0 6 1 0; 0 8 0.25 0

0 5 0.6 0; 0 3 0.7 0; 0 11 0 1; 0 29 0 1; 0 47 0.06 1; 0 18 0.9 0; 0 12 1 0; 0 16 0.8 0; 0 2 0 0

0 300 0 1

0 12 0 1; 0 26 0 1

1 4 0 1

1 1 0 1; 1 2 0 1

-1 2 1 0; 1 8 0 1; 1 30 0.6 1; 1 3 0.67 1; 1 25 0.45 1; 1 2 1 1; 1 44 0 1; 1 6 0.5 1; 1 19 0.8 1; 1 52 0 1; -1 6 0.5 0

-1 9 0.4 0; 1 7 0 1; 1 88 0 1; 1 5 1 1; 1 31 0.1 1; 1 12 1 0; 1 9 1 0; 1 11 1 0; 1 10 1 0; -1 14 0 0

-1 150 0 0; -1 45 0.4 0; 0 3 1 0; 0 31 0 1; 0 44 0 1; 0 4 0 1; 0 70 0 1; -1 3 0 0; -1 2 1 0
"""

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*(?:>|\Z)
    | <(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    | <(?P<cut_end>/?)(?P<cut_name>[a-zA-Z][^\s/>]*+)[^>]*+(?:>|\Z)""", re.S | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

UNREAD = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math", "object", "canvas", "audio", "video"}
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small span "
             "strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
CONTENT_NAMES = set("article content entry main post story".split())
OTHER_NAMES = set(
    "ad ads advert adverts advertisement alert aside banner breadcrumb breadcrumbs button comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disqus footer form gdpr head header label legal login masthead menu modal nav navbar "
    "navigation newsletter notice overlay pager pagination popup promo promotion recommended related replies reply respond search select "
    "share sharing sidebar signup social sponsor sponsored subscribe subscription teaser toolbar widget".split())
AROUND_CONTENT = {"banner", "form", "header"}  # some pages stand in a form as a whole, or open an article in a header
ENDED_BY_NEXT = {"li", "dt", "dd", "tr", "td", "th", "option"}


def _named(tag: str, rest: str, around: int, may_reopen: bool) -> tuple[int, bool]:
    """How the text in an element is named, given the element around it; and if content may stand in it all the same."""
    if tag in ("html", "body"):
        return UNNAMED, True
    words = [tag]
    for value in _NAMES.findall(rest):
        found = [w.lower() for w in _WORD.findall("".join(value))]
        words += [w for before, w in zip(["", *found], found) if before not in ("has", "no", "with")]
    content, other = CONTENT_NAMES.intersection(words), OTHER_NAMES.intersection(words)
    if other == {"header"} and (content or around == CONTENT):
        other = set()  # the head of an article
    if _HIDDEN.search(rest) or around == OTHER and not (may_reopen and content and not other):
        return OTHER, may_reopen and around == OTHER
    if other:
        return OTHER, other <= AROUND_CONTENT
    return (CONTENT if content else around), True


def text_blocks(page: str) -> list[tuple[str, int, int, float]]:
    """(text, how it is named, words, share of linked words) of each block with text, in page order."""
    blocks: list[tuple[str, int, int, float]] = []
    parts: list[str] = []
    linked: list[str] = []
    around = [("", UNNAMED, True)]  # the open elements
    in_link, at = False, 0

    def end_block() -> None:
        words = "".join(parts).split()
        if words:
            blocks.append((" ".join(words), around[-1][1], len(words), min(1.0, len("".join(linked).split()) / len(words))))
        parts.clear()
        linked.clear()

    while at < len(page):
        tag = _TAG.search(page, at)
        parts.append(html.unescape(page[at:tag.start() if tag else len(page)]))
        if in_link:
            linked.append(parts[-1])
        if not tag:
            break
        at = tag.end()
        name, ends = (tag["name"] or tag["cut_name"] or "").lower(), tag["end"] or tag["cut_end"]
        if name in UNREAD and not ends:
            close = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = close.end() if close else len(page)
        elif name == "a":
            in_link = not ends
            linked.append(" ")
        elif name == "br":
            parts.append(" ")
        elif name and name not in INLINE:
            end_block()
            if ends and any(name == t for t, _, _ in around):
                while around.pop()[0] != name:
                    pass
            elif not ends and name not in VOID:
                if around[-1][0] == "p" or around[-1][0] == name in ENDED_BY_NEXT:
                    around.pop()
                around.append((name, *_named(name, tag["rest"] or "", *around[-1][1:])))
    end_block()
    return blocks


def features(blocks: list[tuple[int, int, float]]) -> list[list[float]]:
    """The ``FEATURES`` of each block (how it is named, words, share of linked words) of one page."""
    sizes = [(0, 0.0), *[(words, linked) for _, words, linked in blocks], (0, 0.0)]
    return [[float(x) for x in (named, *sizes[i + 1], *sizes[i], *sizes[i + 2])] for i, (named, _, _) in enumerate(blocks)]


def labelled_blocks(examples: str = EXAMPLES) -> list[list[float]]:
    """Features and label of every block in a table written like ``EXAMPLES``."""
    rows = []
    for page in examples.strip().split("\n\n"):
        blocks = [[float(x) for x in block.split()] for block in page.split(";")]
        rows += [[*x, main] for x, (_, _, _, main) in zip(features([b[:3] for b in blocks]), blocks)]
    return rows


def block_tree(spark: SparkSession, labelled: list[list[float]]):
    """A decision tree as nested (feature, threshold, at most, above); its leaves are 0.0 or 1.0."""
    table = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        spark.createDataFrame(labelled, ", ".join(f"{c} double" for c in [*FEATURES, "label"])))
    lines = iter(DecisionTreeClassifier(maxDepth=6, seed=0).fit(table).toDebugString.splitlines()[1:])

    def node():
        line = next(lines)
        if "Predict" in line:
            return float(line.split(":")[1])
        feature, threshold = re.search(r"feature (\d+) <= (\S+)\)", line).groups()
        below = node()
        next(lines)
        return int(feature), float(threshold), below, node()

    return node()


def is_main(tree, block: list[float]) -> bool:
    while isinstance(tree, tuple):
        feature, threshold, below, above = tree
        tree = below if block[feature] <= threshold else above
    return tree == 1.0


def main_text(page: str | None, tree) -> str:
    """The blocks of a page that the tree takes for main text, joined by a space."""
    blocks = text_blocks(page or "")
    return " ".join(b[0] for b, x in zip(blocks, features([b[1:] for b in blocks])) if is_main(tree, x))


def extract_main_text(pages: DataFrame, labelled: list[list[float]] | None = None, column: str = "main_text") -> DataFrame:
    """``pages`` with the main text of ``html`` in ``column``; one row a row, other columns unchanged."""
    tree = block_tree(pages.sparkSession, labelled or labelled_blocks())
    kept = [c for c in pages.columns if c not in ("html", column)]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py(), tree) for page in batch["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], texts], names=[*kept, column])

    schema = T.StructType([*[pages.schema[c] for c in kept], T.StructField(column, T.StringType())])
    return pages.select(*kept, "html").mapInArrow(extract, schema)


def main_text_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Main text of every page, and its length in characters."""
    pages = read_table(spark, table_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, column="text").withColumn("n_chars", F.length("text").cast("long"))
