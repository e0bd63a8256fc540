"""Main text of web pages as the best-scoring contiguous run of tokens.

A page is a sequence of words and tags.  Words score positive and tags
negative; a linear scan finds the run with the greatest sum, which is the
content region.  The weights come from labelled pages: pages whose authors mark
the main text with an ``article`` or ``main`` element.  For each kind of block,
named by its element, class and id words, they say how much of its text belongs
to the content; kinds that no labelled page shows start from what their names
mean.  Inside the region, blocks of a kind that is not content are left out.

Text that its author marked is main text whatever other pages say: neither the
learned weights nor the names of elements around the mark count against it, only
names such as ``aside`` or ``comments`` inside it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.tables import corpus_table, unique_columns
from tablewright.llm.words import batches_of

# Links count against a region more than other tags: menus are made of them.
LINK_SCORE, TAG_SCORE = -0.8, -0.05
MOST_LABELLED = 2000
PRIOR_WORDS = 200.0
NAMELESS_SHARE = 0.9
BESIDE_SHARE, CONTENT_SHARE = 0.02, 0.98

# Elements whose content is never text of the page.
HIDDEN = frozenset("script style noscript template svg math iframe object embed select option textarea button input head title".split())
# Elements that start or end a block of text.
BLOCKS = frozenset("""address article aside blockquote body br center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in element, class, id or role names of blocks beside the main text.
BESIDE = frozenset("""ad ads advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs byline-share comment
comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus flash footer form gdpr header login
masthead menu message modal nav navbar navigation newsletter notice notification pager pagination pagefoot pagehead paywall popup
privacy promo promotion reader-comments related replies reply respond rail search share sharing sidebar signup site-footer
site-header skip social sponsor sponsored subscribe subscription teaser toolbar topbar warning widget""".split())
# Elements that hold main text and everything else alike, so their name says nothing.
NEUTRAL = frozenset("html body div span section p ul ol li dl dt dd table tbody thead tfoot tr td th center br hr".split())
CONTENT = frozenset("article main content post story entry body text".split())
MARKS = frozenset(("article", "main"))
# Names that an article may give to parts of its own text.
AMBIGUOUS = frozenset("search privacy social".split())
# Inside marked text a header holds its headline, not the site's.
BESIDE_IN_MARKED = BESIDE - {"header"}

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_RAW = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "textarea", "title", "noscript", "template")}
_HIDDEN_ATTRIBUTE = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)


@dataclass(eq=False)
class Element:
    """An open element; ``kinds`` are its labels, and its name if that says
    something."""

    name: str
    kinds: tuple[str, ...]
    hidden: bool


@dataclass
class Block:
    """A run of text without a block border inside.

    ``marked`` says that it lies in an ``article`` or ``main`` element,
    ``beside`` that it is no main text even so.  ``wrappers`` are those of its
    elements that hold such an element besides this text.
    """

    text: str
    elements: tuple[Element, ...]
    tag_score: float
    marked: bool = False
    beside: bool = False
    wrappers: frozenset[Element] = frozenset()

    @property
    def words(self) -> int:
        return 1 + self.text.count(" ")

    @property
    def kinds(self) -> set[str]:
        return {k for e in self.elements for k in e.kinds}

    def evidence(self) -> set[str]:
        """The kinds that the block's text says something about.  Names with a
        meaning of their own are not learned, and explain the text they hold; a
        wrapper is not to blame for what stands beside the marked text."""
        kinds = {k for e in self.elements if e not in self.wrappers for k in e.kinds}
        if self.beside or not self.marked and any(_means(k, BESIDE) for k in kinds):
            return set()
        return {p for k in kinds for p in (k, *_parts(k))} - BESIDE


def _kinds(name: str, attributes: str) -> tuple[str, ...]:
    found = [] if name in NEUTRAL else [name]
    for groups in _NAMES.findall(attributes):
        found += "".join(groups).lower().split()
    return tuple(dict.fromkeys(found))


def _parts(kind: str) -> list[str]:
    return [p for p in re.split(r"[-_:]+", kind) if p]


def _means(kind: str, names: frozenset[str]) -> bool:
    return kind in names or not names.isdisjoint(_parts(kind))


def _is_prose(text: str) -> bool:
    """Whether a block reads as sentences rather than as a menu or a label."""
    return text.count(" ") >= 7 and text.rstrip("\"')]»”’").endswith((".", "!", "?", "…", ":"))


def text_blocks(page: str) -> list[Block]:
    """Visible blocks of a page in order, and which of them its author marked
    as main text.

    An article in an element such as ``aside`` or ``comments`` is beside the main
    text.  If all are, that element wraps the whole content: the names around the
    longest article then say nothing.
    """
    blocks = list(_visible_blocks(page))
    around: dict[Element, tuple[Element, ...]] = {}
    words: Counter[Element] = Counter()
    for block in blocks:
        last = max((i for i, e in enumerate(block.elements) if e.name in MARKS), default=None)
        if last is not None:
            block.marked = True
            around[block.elements[last]] = block.elements[:last + 1]
            words[block.elements[last]] += block.words
    named = {mark: {e for e in chain if not BESIDE.isdisjoint(e.kinds)} for mark, chain in around.items()}
    if named and all(named.values()):
        excused = set(around[max(words, key=words.__getitem__)])
        named = {mark: found - excused for mark, found in named.items()}
    wrappers = frozenset(e for chain in around.values() for e in chain)
    for block in blocks:
        if block.marked:
            last = max(i for i, e in enumerate(block.elements) if e.name in MARKS)
            hides = BESIDE_IN_MARKED - AMBIGUOUS if _is_prose(block.text) else BESIDE_IN_MARKED
            block.beside = bool(named[block.elements[last]]) or any(_means(k, hides) for e in block.elements[last + 1:] for k in e.kinds)
        else:
            block.wrappers = wrappers
    return blocks


def _visible_blocks(page: str) -> Iterator[Block]:
    """Visible blocks of a page in order, with the elements around each;
    unclosed and stray tags are tolerated."""
    stack: list[Element] = []
    parts: list[str] = []
    at, tags = 0, 0.0

    def flush() -> Iterator[Block]:
        nonlocal tags
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text and not any(e.hidden for e in stack):
            yield Block(text, tuple(stack), tags)
            tags = 0.0

    while at < len(page):
        found = _TOKEN.search(page, at)
        if not found:
            parts.append(page[at:])
            break
        parts.append(page[at:found.start()])
        at = found.end()
        if not found[2]:
            continue
        closing, name, attributes = found[1], found[2].lower(), found[3] or ""
        tags += LINK_SCORE if name == "a" and not closing else TAG_SCORE
        if name in BLOCKS or name in HIDDEN:
            yield from flush()
        if closing:
            if any(e.name == name for e in stack):
                while stack.pop().name != name:
                    pass
        elif name in _RAW:
            end = _RAW[name].search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID and not attributes.endswith("/") and (name in BLOCKS or name in HIDDEN):
            if name in ("p", "li") and stack and stack[-1].name == name:
                stack.pop()
            stack.append(Element(name, _kinds(name, attributes), name in HIDDEN or bool(_HIDDEN_ATTRIBUTE.search(attributes))))
    yield from flush()


@dataclass
class BlockWeights:
    """For each kind of block, the share of its words that is main text."""

    shares: dict[str, float]

    def word_score(self, block: Block) -> float:
        """From -1 (never main text) to 1.  The author's mark decides, and
        without one the least likely kind."""
        if block.marked:
            return 2 * (BESIDE_SHARE if block.beside else CONTENT_SHARE) - 1
        return 2 * min((self.share(k) for k in block.kinds), default=NAMELESS_SHARE) - 1

    def share(self, kind: str) -> float:
        """That of the whole label, or else of its least likely part."""
        if kind in self.shares:
            return self.shares[kind]
        return min((self.shares.get(p, _prior(p)) for p in (kind, *_parts(kind))))

    def main_text(self, page: str) -> str:
        """The blocks of the best-scoring run, one line each."""
        blocks = list(text_blocks(page))
        scores = [self.word_score(b) for b in blocks]
        best, total, start, chosen = 0.0, 0.0, 0, (0, 0)
        for i, (block, score) in enumerate(zip(blocks, scores)):
            if total <= 0:
                total, start = 0.0, i
            # Something else inside a content element is left out, but parts nothing.
            within = block.marked or any(_means(k, CONTENT) for k in block.kinds)
            total += block.tag_score + (max(score, 0.0) if within else score) * block.words
            if total > best:
                best, chosen = total, (start, i + 1)
        return "\n".join(b.text for b, s in zip(blocks[slice(*chosen)], scores[slice(*chosen)]) if s > 0)


def _prior(kind: str) -> float:
    return BESIDE_SHARE if kind in BESIDE else CONTENT_SHARE if kind in CONTENT else NAMELESS_SHARE


def fit_block_weights(pages: DataFrame, most_labelled: int = MOST_LABELLED) -> BlockWeights:
    """Count, over about ``most_labelled`` pages with a marked main text, how
    many words of each kind of block lie inside it."""
    html_text = F.coalesce("html", F.lit(""))
    marked = unique_columns(pages, "html").filter(html_text.rlike("(?i)<(article|main)[\\s>]"))
    share = min(1.0, most_labelled / max(1, marked.count()))
    sample = marked.filter(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside: Counter[str] = Counter()
        every: Counter[str] = Counter()
        for batch in batches:
            for page in batch.column("html").to_pylist():
                for block in text_blocks(page):
                    for kind in block.evidence():
                        every[kind] += block.words
                        inside[kind] += block.words * block.marked
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(every), pa.string()), pa.array([inside[k] for k in every], pa.int64()), pa.array(list(every.values()), pa.int64())],
            names=["kind", "inside", "words"])

    rows = (sample.mapInArrow(count, "kind string, inside bigint, words bigint").groupBy("kind")
            .agg(F.sum("inside").alias("inside"), F.sum("words").alias("words")).filter(F.col("words") >= PRIOR_WORDS)
            .orderBy(F.desc("words"), "kind").limit(5000).collect())
    return BlockWeights({r["kind"]: (r["inside"] + PRIOR_WORDS * _prior(r["kind"])) / (r["words"] + PRIOR_WORDS)
                         for r in rows})


def main_texts(pages: DataFrame, weights: BlockWeights) -> DataFrame:
    """``page_id, url, text`` for every row; a null or empty page, or one
    without content, has the empty text.  Very long pages are read whole."""
    shared = pages.sparkSession.sparkContext.broadcast(weights)
    rows = unique_columns(pages, "page_id", "url", "html").withColumn("html", F.coalesce("html", F.lit("")))
    kind = {f.name: f.dataType.simpleString() for f in rows.schema.fields}

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [shared.value.main_text(page) for page in batch.column("html").to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                          names=["page_id", "url", "text"])

    return rows.mapInArrow(batches_of("html", work), f"page_id {kind['page_id']}, url {kind['url']}, text string")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = corpus_table(spark, folder, "pages")
    return main_texts(pages, fit_block_weights(pages)).withColumn("n_chars", F.char_length("text").cast("bigint"))
