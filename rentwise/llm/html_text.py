"""The main text of web pages, found by a probabilistic model over the tree of their elements.

Every block element is content or not.  What an element looks like (its tag,
the purpose that names tell, how much text, links and punctuation it holds)
speaks for one or the other, and so does its parent: content mostly stands in
content.  Sum-product message passing, once up the tree and once down, weighs
all of this together and gives each element its probability of being content.

The model is counted from labelled pages: a bounded sample of the corpus,
labelled by its authors' own markup (``article`` and ``main``, without the
menus, forms and comments in them), and a few example pages for purposes that
the sample may lack.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentwise.llm.page_tree import PageTree, clean

TRAINING_PAGES = 2000
EXAMPLE_WEIGHT = 10

#: Purposes other than content, by words in an element's tag, class, id or role.
PURPOSES = {
    "menu": "nav navigation menu menubar breadcrumb breadcrumbs pagination pager toc tabs",
    "frame": "header footer masthead banner copyright contentinfo",
    "side": "aside sidebar widget related recommended trending complementary",
    "advert": "ad ads advert advertisement adverts sponsor sponsored promo promotion",
    "notice": "cookie cookies consent notice alert popup modal overlay gdpr paywall",
    "form": "form newsletter subscribe signup login search",
    "talk": "comment comments reply replies disqus discussion respond",
    "share": "share sharing social follow",
}
_PURPOSE = {word: purpose for purpose, words in PURPOSES.items() for word in words.split()}

_PROSE = "The committee met again on Monday, and its members agreed on a plan for the coming year. Work starts in spring. " * 2
#: Made-up pages for the purposes above; their content is in ``main``.
EXAMPLES = tuple(
    f"<body><{tag} class='{word}'>{text}</{tag}><main><h1>A plan for the coming year</h1><p>{_PROSE}</p>"
    f"<{tag} class='{word}'>{text}</{tag}><p>{_PROSE}</p></main></body>"
    for words in PURPOSES.values() for word in words.split()[:4] for tag in ("div", "section")
    for text in ("<a href='/a'>More</a> <a href='/b'>News</a>", f"<p>I do not agree with this at all.</p><p>{_PROSE}</p>"))


def _around_content(page: PageTree, own: list[str]) -> set[int]:
    """Elements that hold ``main``, the longest article or most of the text, comments left aside.

    Their names speak of the page's layout (``has-sidebar``, ``widget``), not of what they hold.
    """
    length, aside = [0] * len(own), []
    for i, (purpose, parent) in enumerate(zip(own, page.parents)):
        aside.append(purpose == "talk" or page.tags[i] in ("aside", "nav") or bool(i and aside[parent]))
    for block, text, _ in page.runs:
        length[block] += 0 if aside[block] else len(text)
    for i in range(len(own) - 1, 0, -1):
        length[page.parents[i]] += length[i]
    articles = [i for i, tag in enumerate(page.tags) if tag == "article" and length[i]]
    core = {i for i, tag in enumerate(page.tags) if tag == "main"} | set(sorted(articles, key=length.__getitem__)[-1:])
    found = {i for i, n in enumerate(length) if 2 * n > length[0]}
    for i in core:
        while i and page.parents[i] not in found:
            i = page.parents[i]
            found.add(i)
    return found


def _purposes(page: PageTree) -> list[str]:
    """What each element is for, by its own words or else by those of the elements around it."""
    own = [next((_PURPOSE[word] for word in (tag, *names) if word in _PURPOSE), "") if tag not in ("html", "body", "main", "article") else ""
           for tag, names in zip(page.tags, page.names)]
    around = _around_content(page, own)
    found: list[str] = []
    for i, (purpose, parent) in enumerate(zip(own, page.parents)):
        told = purpose if purpose == "talk" or page.tags[i] in ("aside", "nav") or i not in around else ""
        found.append(told or (found[parent] if found else "none"))
    return found


def _looks(page: PageTree) -> list[tuple[str, ...]]:
    """What each element shows of itself, as a few discrete traits."""
    size, linked, marks = ([0] * len(page.tags) for _ in range(3))
    for block, text, links in page.runs:
        length = len(text) - text.count(" ") - text.count("\n")
        if length:
            size[block] += length
            linked[block] += min(links, length)
            marks[block] += text.count(".") + text.count(",")
    return [
        (f"tag {tag}", f"purpose {purpose}", f"size {min(n.bit_length() // 2, 5)}",
         f"links {min(2 * a // n, 1) if n else 'none'}", f"marks {min(40 * m // n, 2) if n else 'none'}")
        for tag, purpose, n, a, m in zip(page.tags, _purposes(page), size, linked, marks)]


def _labels(page: PageTree) -> list[int] | None:
    """1 for content by the page's own markup, else 0; None for a page that does not mark its content."""
    if not {"article", "main"} & set(page.tags):
        return None
    labels = [0] * len(page.tags)
    for i, (tag, purpose, parent) in enumerate(zip(page.tags, _purposes(page), page.parents)):
        labels[i] = int(purpose == "none" and (tag in ("article", "main") or bool(i and labels[parent])))
    return labels


def count_labelled(pages: Iterable[str], weight: int = 1) -> Counter:
    """How often each trait and each parent's label go with either label, over pages that mark their content."""
    counts: Counter = Counter()
    for html in pages:
        page = PageTree(html)
        labels = _labels(page)
        if labels:
            for i, (traits, label) in enumerate(zip(_looks(page), labels)):
                for trait in (*traits, f"parent {labels[page.parents[i]]}" if i else "root"):
                    counts[trait, label] += weight
    return counts


class ContentModel:
    """Log weights of traits and of parent-child pairs, from counts of labelled elements."""

    def __init__(self, counts: Counter):
        kinds: dict[str, set[str]] = {}
        for trait, _ in counts:
            kinds.setdefault(trait.split()[0], set()).add(trait)
        self.traits: dict[str, np.ndarray] = {}
        for kind, traits in kinds.items():
            totals = [sum(counts[t, label] for t in traits) + len(traits) for label in (0, 1)]
            for trait in traits:
                self.traits[trait] = np.log([(counts[trait, label] + 1) / totals[label] for label in (0, 1)])
        pairs = np.array([[counts[f"parent {up}", label] + 1 for label in (0, 1)] for up in (0, 1)], float)
        self.pairs = np.log(pairs / pairs.sum(axis=1, keepdims=True))
        self.unseen = np.zeros(2)

    def content(self, pages: list[PageTree]) -> list[np.ndarray]:
        """For each page the probability of each element to be content, all trees at once, level by level."""
        starts = np.cumsum([0, *(len(page.tags) for page in pages)])
        depth = np.concatenate([page.depths for page in pages])
        parent = np.concatenate([np.array(page.parents) + start for page, start in zip(pages, starts)])
        up = np.array([sum((self.traits.get(trait, self.unseen) for trait in traits), self.unseen)
                       for page in pages for traits in _looks(page)])
        order = np.argsort(depth, kind="stable")
        levels = np.split(order, np.cumsum(np.bincount(depth))[:-1])
        sent, down = np.zeros_like(up), np.zeros_like(up)
        for level in reversed(levels[1:]):
            sent[level] = np.logaddexp.reduce(self.pairs[None] + up[level][:, None, :], axis=2)
            np.add.at(up, parent[level], sent[level])
        for level in levels[1:]:
            above = parent[level]
            rest = up[above] + down[above] - sent[level]
            down[level] = np.logaddexp.reduce(self.pairs[None] + rest[:, :, None], axis=1)
        both = up + down
        return np.split(1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -500, 500))), starts[1:-1])

    def texts(self, htmls: list[str]) -> list[str]:
        """The content blocks of each page in page order, an empty line between them."""
        pages = [PageTree(html) for html in htmls]
        if not pages:
            return []
        return ["\n\n".join(filter(None, (clean(text) for block, text, _ in page.runs if share[block] > 0.5)))
                for page, share in zip(pages, self.content(pages))]


def _count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield pd.DataFrame([(trait, label, n) for (trait, label), n in count_labelled(frame["html"]).items()], columns=["trait", "label", "n"])


def fit_content_model(pages: DataFrame, most: int = TRAINING_PAGES) -> ContentModel:
    """A model from the example pages and at most ``most`` rows of ``pages(page_id, html)``, the same ones in every run."""
    chosen = pages.filter("html is not null").select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(most).distinct()
    sample = pages.filter("html is not null").select("page_id", "html").join(F.broadcast(chosen), "page_id", "left_semi")
    counts = sample.mapInPandas(_count, "trait string, label int, n long").groupBy("trait", "label").agg(F.sum("n").alias("n"))
    return ContentModel(count_labelled(EXAMPLES, EXAMPLE_WEIGHT) + Counter({(r["trait"], r["label"]): r["n"] for r in counts.collect()}))


def main_text(model: ContentModel, spark: SparkSession):
    """A column function: a page's HTML to its main text; empty for a null, empty or content-free page."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(T.StringType())
    def extract(pages: pa.Array) -> pa.Array:
        out, held, size = [], [], 0
        for page in pages:
            held.append(page.as_py() or "")
            size += len(held[-1])
            if size > 1 << 21:
                out += shared.value.texts(held)
                held, size = [], 0
        return pa.array(out + shared.value.texts(held), pa.string())

    return extract


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page of a folder."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    text = main_text(fit_content_model(pages), spark)
    return pages.select("page_id", "url", text("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
