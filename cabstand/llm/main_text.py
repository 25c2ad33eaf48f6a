"""Main text extraction from web pages using composite text density.

Article content has many characters per tag and few links; boilerplate has the opposite. This
implements Sun, Song and Liao, "DOM based content extraction via text density" (2011), with one
extension: elements the page marks as boilerplate count as link text and are never output.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.llm.arrays import Batches, split_batches_by_bytes
from cabstand.llm.columns import sanitize_text
from cabstand.llm.html_tree import CONTAINER_TAGS, HEADING_TAGS, PROSE_TAGS, Page

# Minimum fraction of the highest density sum for a subtree elsewhere to continue the article.
_CONTINUATION_SHARE = 0.3
# A low-density block inside the article is treated as a menu above this link text ratio.
_MENU_LINK_SHARE = 0.8
_MENU_TAGS = CONTAINER_TAGS - {"td"} | {"ul", "ol"}


@dataclass(slots=True, eq=False)
class Node:
    """Metrics for an element's subtree. ``peak`` is its container with the highest density sum."""

    tag: str
    parent: "Node | None" = None
    linked: bool = False
    furniture: bool = False
    classes: str = ""
    own_chars: int = 0
    plain_chars: int = 0
    link_chars: int = 0
    furniture_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    peak: "Node | None" = None

    def path(self) -> Iterator["Node"]:
        """Yield this node and its ancestors, up to the body."""
        node = self
        while node:
            yield node
            node = node.parent

    def continues(self, article: "Node") -> bool:
        """Return whether this node resembles ``article`` and is dense or a sibling section."""
        signature, article_signature = (
            (node.tag, node.classes, node.own_chars > 0) for node in (self, article)
        )
        is_section = self.parent is article.parent and (
            self.tag == "section" or self.classes != ""
        )
        is_dense = self.density_sum >= _CONTINUATION_SHARE * article.density_sum
        return signature == article_signature and (is_section or is_dense)


def composite_density(
    plain_chars: int, link_chars: int, tags: int, link_tags: int, body_link_ratio: float
) -> float:
    """Compute characters per tag, weighted to favor nodes with a lower link ratio than the page."""
    if not plain_chars:
        return 0.0
    chars = plain_chars + link_chars
    tags = max(tags, 1)
    base = math.log(chars / plain_chars * link_chars + body_link_ratio * chars + math.e)
    return (
        chars
        / tags
        * math.log(chars / max(link_chars, 1) * tags / max(link_tags, 1), base)
    )


def _compute_node_counts(page: Page) -> list[Node]:
    nodes = [Node("body")]
    for element in page.elements[1:]:
        parent = nodes[element.parent.number]
        in_link = parent.linked or element.is_link
        is_boilerplate = parent.furniture or element.marked
        nodes.append(
            Node(element.tag, parent, in_link, is_boilerplate, element.classes)
        )
    for element, text in filter(None, page.pieces):
        node = nodes[element.number]
        length = len(text.strip())
        if node.furniture:
            node.furniture_chars += length
        elif node.linked:
            node.link_chars += length
        else:
            node.plain_chars += length
            node.own_chars += length
    for node, element in zip(nodes[:0:-1], reversed(page.elements)):
        if not element.unseen:
            parent = node.parent
            parent.plain_chars += node.plain_chars
            parent.link_chars += node.link_chars
            parent.furniture_chars += node.furniture_chars
            parent.tags += node.tags + 1
            parent.link_tags += node.link_tags + (element.is_link or node.furniture)
    return nodes


def compute_densities(page: Page) -> list[Node]:
    """Return one node per element, with its density and the sum of its children's densities."""
    nodes = _compute_node_counts(page)
    body_link_chars = max(nodes[0].link_chars + nodes[0].furniture_chars, 1)
    link_ratio = body_link_chars / (body_link_chars + nodes[0].plain_chars)
    for node in reversed(nodes):
        link_chars = node.link_chars + node.furniture_chars
        node.density = composite_density(
            node.plain_chars, link_chars, node.tags, node.link_tags, link_ratio
        )
        if node.tag in CONTAINER_TAGS:
            # Text directly inside a container counts as an additional child.
            node.density_sum += composite_density(node.own_chars, 0, 0, 0, link_ratio)
            if not node.peak or node.density_sum >= node.peak.density_sum:
                node.peak = node
        if parent := node.parent:
            parent.density_sum += node.density
            if node.peak and (
                not parent.peak or node.peak.density_sum >= parent.peak.density_sum
            ):
                parent.peak = node.peak
    return nodes


def _find_tagged_element(
    tag: str, best: Node, subtree_nodes: list[Node]
) -> Node | None:
    """Find the nearest ``tag`` element enclosing ``best``, or else the only one in its subtree."""
    matches = [node for node in subtree_nodes if node.tag == tag]
    unique_match = matches[0] if len(matches) == 1 else None
    return next((node for node in best.path() if node.tag == tag), unique_match)


def _find_headline_container(best: Node, subtree_nodes: list[Node]) -> Node | None:
    """Find the smallest container with a headline and more than half of the subtree's text."""
    headline_ancestors = set()
    for node in reversed(subtree_nodes):
        if node.tag == "h1" or node in headline_ancestors:
            if node.tag in CONTAINER_TAGS and 2 * node.plain_chars > best.plain_chars:
                return node
            headline_ancestors.add(node.parent)
    return None


def _find_dense_subtrees(nodes: list[Node], best: Node, threshold: float) -> set[Node]:
    """Traverse nodes that meet the density threshold top-down and collect the article's subtrees."""
    visited, selected = {nodes[0]}, {best}
    for node in nodes:
        if node.parent in visited and node.density >= threshold:
            visited.add(node)
            if node.peak and node.peak.continues(best):
                selected.add(node.peak)
    selected -= set(best.path()) - {best}
    # Headlines and lead paragraphs are often siblings of the main paragraph container.
    parents = {node.parent for node in selected}
    prose = {node for node in visited if node.tag in PROSE_TAGS}
    prose |= {node for node in nodes if node.tag in HEADING_TAGS}
    if best.parent is not nodes[0]:
        prose |= {node.parent for node in nodes if node.tag == "h1"}
    return selected | {node for node in prose if node.parent in parents}


def _select_article_nodes(nodes: list[Node], best: Node, threshold: float) -> set[Node]:
    """Select the subtree with the highest density sum, adjusted to any article bounds in the markup."""
    subtree = {best}
    for node in nodes:
        if node.parent in subtree:
            subtree.add(node)
    subtree_nodes = [node for node in nodes if node in subtree and node.plain_chars]
    headline_container = _find_headline_container(best, subtree_nodes)
    semantic_root = (
        _find_tagged_element("article", best, subtree_nodes)
        or not headline_container
        and _find_tagged_element("main", best, subtree_nodes)
    )
    return (
        {semantic_root}
        if semantic_root
        else _find_dense_subtrees(nodes, headline_container or best, threshold)
    )


def _select_content_nodes(nodes: list[Node]) -> set[Node]:
    best = nodes[0].peak
    threshold = min(node.density for node in best.path())
    content = _select_article_nodes(nodes, best, threshold)
    for node in nodes:
        mostly_links = node.link_chars > _MENU_LINK_SHARE * (
            node.link_chars + node.plain_chars
        )
        is_menu = mostly_links and node.density < threshold and node.tag in _MENU_TAGS
        if node.parent in content and not is_menu:
            content.add(node)
    return {node for node in content if not node.furniture}


def main_text(html: str) -> str:
    """Return the article's text blocks in document order, one per line, separated by blank lines."""
    page = Page(html)
    nodes = compute_densities(page)
    content = _select_content_nodes(nodes) if nodes[0].plain_chars else set()
    blocks = (
        "".join(text for element, text in fragments if nodes[element.number] in content)
        for is_text, fragments in groupby(page.pieces, key=bool)
        if is_text
    )
    return "\n\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def _extract_batches(batches: Batches) -> Batches:
    for batch in split_batches_by_bytes(batches, 2**22, "html"):
        texts = pa.array(
            [main_text(html) for html in batch["html"].to_pylist()], pa.string()
        )
        yield batch.drop_columns("html").append_column("text", texts)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and the :func:`main_text` of its ``html`` as ``text``.

    Null or empty HTML and pages with only links and boilerplate produce an empty string. Pages are
    parsed in full regardless of length, depth or malformed markup. Ties in density sum go to the
    outer subtree, then the earlier one. Null ids, null URLs and duplicate pages pass through.
    Empty input returns no rows, and other columns are ignored. No shuffle is required.
    """
    id_columns = F.col("page_id").cast("long"), F.col("url").cast("string")
    return pages.select(*id_columns, sanitize_text("html")).mapInArrow(
        _extract_batches, "page_id long, url string, text string"
    )
