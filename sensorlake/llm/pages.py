"""Main text of web pages, by wrappers inferred for each host.

Pages of one host come from the same few templates.  Each page is read as a
stream of block tags and texts, and the streams of a host are aligned one after
another.  A repeated group of tokens becomes one group, tokens that only some
pages have become optional, and a place whose text differs becomes a text slot.
The result is a union-free regular expression, the host's wrapper.

A text that stays the same on many pages of the host belongs to the wrapper, not
to a slot: it is a notice, a menu or a list of links, whatever its markup.  The
main text is what a page puts into the slots of its article.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.llm.common import other_columns, read, written
from sensorlake.llm.url_filter import host_of

#: The wrappers that tasks found for a host are aligned in this many parts
#: before the parts are.
PARTS = 256
WRAPPER = "host string, wrapper string"
#: Longer groups are not folded, and longer runs of optional tokens become a group.
LONGEST_GROUP = 8
#: A text belongs to the template when at least this many pages of the host, and this share of them, have it.
TEMPLATE_PAGES = 3
TEMPLATE_SHARE = 0.25

# Elements that only mark words inside a block.
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements without content.
EMPTY = set("area br col embed hr img input link meta source track wbr".split())
# Elements that hold other blocks and so tell where a text stands.
CONTAINERS = set("head body article main section div nav header footer aside form ul ol dl table blockquote figure details dialog menu".split())
# Containers whose text is not the article's.
ASIDE = set("head nav footer aside form dialog menu".split())
# Elements that mean nothing by themselves, so that their class tells what they are.
GENERIC = set("div section ul ol dl table p li span a small strong em b i".split())
# Class names, ids and roles of what is not the article's.
ASIDE_WORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments commentlist consent cookie cookies disqus footer links "
    "menu modal nav navbar navigation newsletter notice popup promo related replies share sharing sidebar social sponsored subscribe".split()
)
# Words that may stand beside them in a name such as ``comment-list``.
LAYOUT_WORDS = set("area bar block bottom box buttons container content inner left list main page posts right section site top widget wrapper".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|button|iframe|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/a-z][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_LABEL = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


def is_aside(tag: str, attributes: str) -> bool:
    """Whether a generic element's class, id or role says that it is not the article's.

    Every part of a name must agree: ``comment-list`` counts, ``share-price`` doesn't.
    """
    if tag not in GENERIC or "=" not in attributes:
        return False
    for found in _LABEL.findall(attributes):
        for name in "".join(found).lower().split():
            parts = set(re.split(r"[-_]+", name))
            if parts & ASIDE_WORDS and parts <= ASIDE_WORDS | LAYOUT_WORDS:
                return True
    return False


def tokens(page: str | None) -> Iterator[tuple[str, str]]:
    """(tag, "") for each block tag and (slot, text) for each stretch of text.

    A slot is named by the containers around it; ``!`` marks what a class tells
    to be no part of the article.  Closing tags that nothing opened, and
    containers left open, do no harm.
    """
    page = page or ""
    around: list[tuple[str, str]] = []
    words: list[str] = []
    block = ""
    # An inline element marked as no part of the article, and how deep it is open.
    inline, depth = "", 0
    at = 0

    def slot() -> Iterator[tuple[str, str]]:
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if text:
            yield "#" + "/".join([*(label for _, label in around), *filter(None, (block, inline and inline + "!"))]), text

    for m in _TOKEN.finditer(page):
        words.append(page[at : m.start()])
        at = m.end()
        closing, tag, attributes = m[2], (m[3] or "").lower(), m[4]
        if not tag:
            continue
        if tag in INLINE:
            if inline:
                if tag == inline:
                    depth += -1 if closing else 1
                    if not depth:
                        yield from slot()
                        inline = ""
            elif not closing and tag not in EMPTY and is_aside(tag, attributes):
                yield from slot()
                inline, depth = tag, 1
            continue
        yield from slot()
        yield f"{closing}{tag}", ""
        if tag in EMPTY:
            continue
        block, inline = "", ""
        marked = not closing and is_aside(tag, attributes)
        if tag not in CONTAINERS:
            block = tag + "!" if marked else ""
        elif closing:
            opened = [i for i, (name, _) in enumerate(around) if name == tag]
            del around[opened[-1] if opened else len(around):]
        else:
            around.append((tag, tag + "!" if marked else tag))
    words.append(page[at:])
    yield from slot()


@lru_cache(maxsize=10_000)
def is_content(slot: str) -> bool:
    """Whether a slot's markup allows it to be the article's."""
    inside = slot[1:].split("/")
    # An article's own header holds its title.
    header = "header" in inside and not {"article", "main"} & set(inside[: inside.index("header")])
    return not header and not any(label in ASIDE or label.endswith("!") for label in inside)


@lru_cache(maxsize=10_000)
def in_article(slot: str) -> bool:
    return bool({"article", "main"} & set(slot[1:].split("/")))


def text_key(slot: str, text: str) -> str:
    return blake2b(f"{slot} {text}".encode("utf-8", "replace"), digest_size=8).hexdigest()


@dataclass
class Part:
    """A token or group of a wrapper, the pages that have it, and how many of them have each text there."""

    shape: str
    pages: int = 1
    texts: Counter = field(default_factory=Counter)

    def merged(self, other: Part) -> Part:
        return Part(self.shape, self.pages + other.pages, self.texts + other.texts)


@dataclass
class Wrapper:
    """The parts that ``pages`` pages are made of; a part of fewer pages is optional."""

    pages: int
    parts: list[Part]

    def dumps(self) -> str:
        return json.dumps([self.pages, [[p.shape, p.pages, p.texts] for p in self.parts]], separators=(",", ":"), sort_keys=True)

    @classmethod
    def loads(cls, text: str) -> Wrapper:
        pages, parts = json.loads(text)
        return cls(pages, [Part(shape, n, Counter(texts)) for shape, n, texts in parts])

    def __str__(self) -> str:
        return " ".join(p.shape + ("?" if p.pages < self.pages else "") for p in self.parts)


def fold(parts: list[Part]) -> list[Part]:
    """Write runs of a repeated group of tokens as one part ``(group)+``."""
    shapes = [p.shape for p in parts]
    folded, i = [], 0
    while i < len(parts):
        for n in range(1, LONGEST_GROUP + 1):
            group, end = shapes[i : i + n], i + n
            while shapes[end : end + n] == group:
                end += n
            if end > i + n:
                texts = Counter({key: 1 for p in parts[i:end] for key in p.texts})
                folded.append(Part(f"({' '.join(group)})+", 1, texts))
                i = end
                break
        else:
            folded.append(parts[i])
            i += 1
    return folded


def page_wrapper(page: str | None) -> Wrapper:
    """The wrapper that fits one page: its folded stream.

    Only texts that may turn out to be the template's are kept, as hashes.  An
    article's own texts never do, however often a host repeats them.
    """
    parts = []
    for name, text in tokens(page):
        known = text and is_content(name) and not in_article(name)
        parts.append(Part(name, 1, Counter([text_key(name, text)] if known else [])))
    return Wrapper(1, fold(parts))


def _grouped(parts: list[Part], pages: int) -> list[Part]:
    """Long runs of optional parts become one optional repeated group, so a wrapper
    never grows much beyond the parts that all pages have."""
    grouped: list[Part] = []
    run: list[Part] = []
    for part in [*parts, None]:
        if part and part.pages < pages:
            run.append(part)
            continue
        if len(run) > LONGEST_GROUP:
            inner = sorted({token.strip("()+?") for p in run for token in p.shape.split(" ")})
            texts: Counter = Counter()
            for p in run:
                texts.update(p.texts)
            run = [Part(f"({' '.join(t + '?' for t in inner)})+", max(p.pages for p in run), texts)]
        grouped += run + ([part] if part else [])
        run = []
    return grouped


def align(a: Wrapper, b: Wrapper) -> Wrapper:
    """The wrapper that fits the pages of both: what only one has is optional."""
    pages = a.pages + b.pages
    ours, theirs = [p.shape for p in a.parts], [p.shape for p in b.parts]
    if ours == theirs:
        parts = [p.merged(q) for p, q in zip(a.parts, b.parts)]
    else:
        parts = []
        for kind, i, j, k, m in SequenceMatcher(None, ours, theirs, autojunk=False).get_opcodes():
            parts += [p.merged(q) for p, q in zip(a.parts[i:j], b.parts[k:m])] if kind == "equal" else a.parts[i:j] + b.parts[k:m]
        parts = _grouped(parts, pages)
    if pages.bit_length() > max(6, a.pages.bit_length(), b.pages.bit_length()):
        # Texts far too rare for the template are forgotten each time the pages double.
        for part in parts:
            part.texts = Counter({key: n for key, n in part.texts.items() if n >= pages * TEMPLATE_SHARE / 4})
    return Wrapper(pages, parts)


def _infer(group: pd.DataFrame) -> pd.DataFrame:
    wrappers = [Wrapper.loads(w) for w in sorted(group["wrapper"])]
    # In pairs, so that large wrappers are merged seldom.
    while len(wrappers) > 1:
        wrappers = [align(*pair) if len(pair) == 2 else pair[0] for pair in (wrappers[i : i + 2] for i in range(0, len(wrappers), 2))]
    return pd.DataFrame({"host": group["host"].iloc[:1].to_numpy(), "wrapper": [wrappers[0].dumps()]})


def _infer_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            yield pd.concat([_infer(group) for _, group in batch.groupby("host")])


@F.pandas_udf(T.StringType())
def _page_wrapper(pages: pd.Series) -> pd.Series:
    return pd.Series([page_wrapper(p).dumps() for p in pages], dtype=object)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) from all ``pages`` (host, html).

    Only the different streams of a host are aligned, so copies of a page do not
    make its text a template: first batch by batch where they lie, then the
    few results in parts, so no task gathers all streams of a host with a
    third of all pages.
    """
    streams = pages.select("host", _page_wrapper("html").alias("wrapper")).distinct()
    aligned = streams.mapInPandas(_infer_batches, WRAPPER)
    parts = aligned.withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(PARTS))).groupBy("host", "part")
    return parts.applyInPandas(lambda group: _infer(group), WRAPPER).groupBy("host").applyInPandas(lambda group: _infer(group), WRAPPER)


def template_texts(wrapper: Wrapper) -> set[str]:
    """Keys of the texts that the wrapper holds itself."""
    least = max(TEMPLATE_PAGES, wrapper.pages * TEMPLATE_SHARE)
    return {key for part in wrapper.parts for key, n in part.texts.items() if n >= least}


def main_text(page: str | None, template: set[str]) -> str:
    """The article's blocks in page order, joined by a space.

    A page without an article element gives its other text, but for the template's.
    """
    found = [(name, text) for name, text in tokens(page) if text and is_content(name)]
    article = [text for name, text in found if in_article(name)]
    return " ".join(article or [text for name, text in found if text_key(name, text) not in template])


def extract(pages: DataFrame, url_col: str = "url", html_col: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of each; null or empty html gives ''.

    Pages without a usable address share one wrapper.  Repeated rows all stay,
    and a column called ``name`` is replaced.
    """
    @F.pandas_udf(T.StringType())
    def text_of(html_texts: pd.Series, templates: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, set(template)) for page, template in zip(html_texts, templates)], dtype=object)

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def template_of(wrappers: pd.Series) -> pd.Series:
        return pd.Series([sorted(template_texts(Wrapper.loads(w))) for w in wrappers], dtype=object)

    hosted = pages.select(F.struct(*other_columns(pages, name)).alias("row"), F.col(html_col).alias("html"), host_of(F.col(url_col)).alias("host"))
    templates = written(infer_wrappers(hosted.select("host", "html")).select("host", template_of("wrapper").alias("template")), "wrappers")
    return hosted.join(templates, "host").select("row.*", text_of("html", "template").alias(name))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(page_id, url, text, n_chars) of every crawled page."""
    pages = extract(read(spark, data_dir, "pages", "page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
