"""Extract the main text of web pages with a tree-structured graphical model over their elements.

Each block element either belongs to the main text or doesn't.  Its tag, its names and its text speak for one or the other;
parent-child potentials say how likely the choice changes from an element to those inside it.  Sum-product
messages, passed from the leaves to the root and back, give every element's exact marginal.  The
weights are learned from labelled pages by following the gradient of their likelihood.
"""

from __future__ import annotations

import functools
import math
import re
from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.dom import Page, parse_page
from landfall.llm.layouts import labelled_pages

#: What the parts of a class, id or role say about an element.
HINTS = {
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs tabs tablist toolbar pagination pager skip",
    "head": "header masthead topbar banner logo branding",
    "foot": "footer copyright legal contentinfo bottom colophon",
    "side": "sidebar aside widget widgets related recommended recommendations trending popular tags complementary more",
    "notice": "cookie cookies consent gdpr notice notices alert popup modal overlay dialog disclaimer warning",
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo promoted promotion",
    "form": "login signin signup newsletter subscribe subscription search form",
    "talk": "comment comments reply replies respond discussion disqus responses reviews",
    "share": "share sharing social follow",
    "text": "article content post entry main story body text articlebody",
}
_HINTS = {word: group for group, words in HINTS.items() for word in words.split()}
#: Names with one of these parts tell what is elsewhere on the page, or what a text is about, as in "with-sidebar".
_REMARKS = frozenset("with without has no is on off the of for fixed sticky enabled".split())
_PARTS = re.compile(r"[a-z]+(?=[A-Z])|[A-Z]?[a-z]+|[A-Z]+")


@functools.lru_cache(maxsize=20_000)
def _hints(names: str) -> frozenset[str]:
    found = set()
    for name in names.split():
        parts = [p.lower() for p in _PARTS.findall(name)]
        if _REMARKS.isdisjoint(parts):
            found.update(_HINTS[part] for part in parts if part in _HINTS)
    return frozenset(found)


def element_features(page: Page) -> list[tuple[list[str], str]]:
    """For each element, what speaks for or against it, and the kind of step from its parent to it."""
    chars, links = [e.chars for e in page.elements], [e.link_chars for e in page.elements]
    for k in range(len(page.elements) - 1, 0, -1):
        chars[page.elements[k].parent] += chars[k]
        links[page.elements[k].parent] += links[k]
    inside, out = [], []
    for k, element in enumerate(page.elements):
        hints = _hints(element.names) if element.names else frozenset()
        inside.append(element.tag == "article" or hints == {"text"} or (k > 0 and inside[element.parent]))
        tag = element.tag if element.tag not in ("header", "footer") or not inside[k] else f"{element.tag} in article"
        found = [f"tag {tag}", *(f"named {hint}" for hint in hints)]
        if links[k] > 0.6 * chars[k]:
            found.append("mostly links in article" if inside[k] else "mostly links")
        marked = hints - {"text"} or tag in ("nav", "header", "footer", "aside", "form", "section")
        out.append((found, "marked" if marked else "plain"))
    return out


Weights = dict[str, float]


def content_marginals(parents: list[int], features: list[tuple[list[str], str]], weights: Weights) -> tuple[list[float], list[tuple]]:
    """Each element's probability of being main text, and the joint ones of (parent, element) as (00, 01, 10, 11)."""
    get, size = weights.get, len(parents)
    own = [1 / (1 + math.exp(-max(-30.0, min(30.0, sum(get(f, 0.0) for f in found))))) for found, _ in features]
    tables = {step: tuple(math.exp(get(f"{step} {a}{b}", 0.0)) for a in (0, 1) for b in (0, 1)) for step in ("plain", "marked")}
    below = [(1 - p, p) for p in own]  # own evidence times the messages from the element's children
    upward = [(1.0, 1.0)] * size
    for k in range(size - 1, 0, -1):
        (t00, t01, t10, t11), (b0, b1) = tables[features[k][1]], below[k]
        m0, m1 = t00 * b0 + t01 * b1, t10 * b0 + t11 * b1
        upward[k] = m0, m1 = m0 / (m0 + m1), m1 / (m0 + m1)
        p0, p1 = below[parents[k]]
        total = p0 * m0 + p1 * m1
        below[parents[k]] = p0 * m0 / total, p1 * m1 / total
    belief, pairs = [below[0]] * size, [(0.0, 0.0, 0.0, 0.0)] * size
    for k in range(1, size):
        (t00, t01, t10, t11), (b0, b1), (q0, q1), (m0, m1) = tables[features[k][1]], below[k], belief[parents[k]], upward[k]
        r0, r1 = q0 / max(m0, 1e-300), q1 / max(m1, 1e-300)  # the parent's belief without what this element told it
        joint = r0 * t00 * b0, r0 * t01 * b1, r1 * t10 * b0, r1 * t11 * b1
        total = sum(joint)
        pairs[k] = joint = tuple(x / total for x in joint)
        belief[k] = joint[0] + joint[2], joint[1] + joint[3]
    return [b[1] for b in belief], pairs


def train(pages: Iterable[str], rounds: int = 60, rate: float = 0.5, decay: float = 0.002) -> Weights:
    """Weights that make the labels of ``pages`` likely; ``drop`` marks an element outside the main text."""
    examples = []
    for source in pages:
        page = parse_page(source)
        labels: list[int] = []
        for element in page.elements:
            labels.append(int(element.parent < 0 or (labels[element.parent] and not re.search(r"\bdrop\b", element.attributes))))
        examples.append(([e.parent for e in page.elements], element_features(page), labels))
    weights: Weights = defaultdict(float)
    squares: Weights = defaultdict(lambda: 1e-6)
    for _ in range(rounds):
        gradient: Weights = defaultdict(float)
        for parents, features, labels in examples:
            marginals, pairs = content_marginals(parents, features, weights)
            for k, (found, step) in enumerate(features):
                for name in found:
                    gradient[name] += labels[k] - marginals[k]
                if k:
                    gradient[f"{step} {labels[parents[k]]}{labels[k]}"] += 1
                    for pair, share in zip(("00", "01", "10", "11"), pairs[k], strict=True):
                        gradient[f"{step} {pair}"] -= share
        for name, slope in gradient.items():
            slope = slope / len(examples) - decay * weights[name]
            squares[name] += slope * slope
            weights[name] += rate * slope / math.sqrt(squares[name])
    return dict(weights)


def main_text(source: str | None, weights: Weights) -> str:
    """The page's main text: its blocks in page order, one a line; empty if there is none."""
    page = parse_page(source)
    if not page.blocks:
        return ""
    marginals, _ = content_marginals([e.parent for e in page.elements], element_features(page), weights)
    return "\n".join(text for element, text in page.blocks if marginals[element] >= 0.5)


def extract_text(pages: DataFrame, weights: Weights | None = None) -> DataFrame:
    """``pages`` with the main text of column ``html`` in column ``text``; a null html gives an empty text.

    ``weights`` come from :func:`train`; by default from the layouts that come with the library.
    """
    learned = weights or train(labelled_pages())

    @F.arrow_udf("string")
    def extract(sources: pa.Array) -> pa.Array:
        return pa.array([main_text(s, learned) for s in sources.to_pylist()], pa.string())

    return pages.withColumn("text", extract(F.col("html").cast("string")))
