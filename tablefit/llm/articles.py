"""Extract each page's article from the template it shares with other pages of the same site.

Text that is constant across pages is template, and text that varies is content. Menus, ads and comments
also vary, so the article is the region where content is concentrated, excluding slots that are mostly
links, are marked as boilerplate, or appear in a separate section under a template caption.
"""

import re
from collections.abc import Sequence
from itertools import takewhile

from tablefit.llm.dom import TABLE_TAGS, HEADING_TAGS, PROSE_TAGS, Page, TextBlock
from tablefit.llm.wrappers import Node, align_pages, walk

# Pages that differ in less than this fraction of their text are treated as duplicates of one article.
MIN_VARYING_SHARE = 0.1
MAX_LINK_SHARE = 0.6
MAIN_REGION_SHARE = 0.6
MINOR_SHARE = 0.2
PAGE_FORM_SHARE = 0.9
RECORD_WEIGHT = 0.2

TITLE_TAGS = frozenset({"h1", "h2"})
# Name tokens that mark a header as part of the article, and captions that mark boilerplate.
ARTICLE_NAMES = frozenset({"article", "entry", "post", "story"})
BOILERPLATE_CAPTION_PATTERN = re.compile(
    r"[\W\d]*+(?:advert|advertisement|anzeige|commentaires|comentarios|(?:reader )?comments?|kommentare"
    r"|leave a (?:comment|reply)|publicidad|publicité|related (?:articles|posts|stories)|replies"
    r"|sponsored)[\W\d]*+",
    re.IGNORECASE,
)
COPYRIGHT_PATTERN = re.compile(r"©|copyright\b|all rights reserved", re.IGNORECASE)


def extract_articles(pages: Sequence[Page]) -> list[str]:
    """Return each page's article text, with blocks in document order and joined by single spaces."""
    return [
        extract_article_text(page.blocks, tree)
        for page, tree in zip(pages, align_pages(pages))
    ]


def extract_article_text(blocks: Sequence[TextBlock], tree: Node) -> str:
    """Extract the article from one page's blocks, given its tree with every node aligned to a slot."""

    def collect_content(region: Node) -> list[TextBlock]:
        content_blocks = {
            block
            for node in walk(region)
            for block in _get_content_blocks(node, exclude_template)
        }
        return [block for block in blocks if block in content_blocks]

    _prune_boilerplate(tree, tree.chars, landmarks=frozenset())
    total_chars = sum(len(block.text) for node in walk(tree) for block in node.blocks)
    varying_chars = sum(
        len(block.text)
        for node in walk(tree)
        for block in _get_content_blocks(node, True)
    )
    exclude_template = (
        varying_chars >= MIN_VARYING_SHARE * total_chars or _has_varying_headline(tree)
    )
    _drop_asides(tree, total_chars)
    _compute_subtree_weights(
        tree, exclude_template, _detect_headline_tag(collect_content(tree))
    )
    return " ".join(block.text for block in collect_content(_find_main_region(tree)))


def _prune_boilerplate(node: Node, page_chars: int, landmarks: frozenset[str]) -> None:
    """Remove boilerplate and link lists, keeping the article's header and enclosing containers."""
    landmarks |= {node.label.landmark}
    has_prose = any(map(_is_prose, node.children))

    def should_keep(child: Node) -> bool:
        if child.label.is_furniture:
            return _is_article_header(child, landmarks) or _is_page_container(
                child, page_chars
            )
        if (
            child.slot.link_chars <= MAX_LINK_SHARE * child.slot.chars
            or child.has_headline
        ):
            return True
        return (
            child.label.tag in HEADING_TAGS
            and has_prose
            or any(map(_is_prose, walk(child)))
        )

    node.children = [
        child for child in node.children if child.chars and should_keep(child)
    ]
    if node.children and _is_container(node):
        node.blocks = [
            b for b in node.blocks if b.link_chars <= MAX_LINK_SHARE * len(b.text)
        ]
    for child in node.children:
        _prune_boilerplate(child, page_chars, landmarks)


def _is_article_header(node: Node, landmarks: frozenset[str]) -> bool:
    """Return whether a node marked as boilerplate is actually the article's header."""
    is_header = node.label.tag == "header" or "header" in node.label.names
    if "article" in landmarks or is_header and node.label.names & ARTICLE_NAMES:
        return (
            node.has_headline
            or is_header
            and any(n.label.tag in TITLE_TAGS for n in walk(node))
        )
    return "main" in landmarks and is_header and node.has_headline


def _is_page_container(node: Node, page_chars: int) -> bool:
    """Return whether a node marked as boilerplate actually wraps the page's main content."""
    descendants = [n for child in node.children for n in walk(child)]
    if node.has_headline and 2 * node.chars > page_chars:
        return True
    if node.label.tag == "form" and node.chars >= PAGE_FORM_SHARE * page_chars:
        return any(n.label.is_furniture or n.label.landmark for n in descendants)
    return any(n.label.landmark == "main" for n in (node, *descendants))


def _drop_asides(tree: Node, total_chars: int) -> None:
    """Remove containers with a template caption if they are small or follow the article text.

    A nested article that follows the article text is treated as a reply and also removed.
    """
    title_seen = body_started = False

    def should_keep(node: Node, parent: Node, in_article: bool) -> bool:
        nonlocal title_seen, body_started
        if (
            body_started
            and in_article
            and node.label.landmark == "article"
            and not node.has_headline
        ):
            return False
        if _is_container(node) and (
            body_started or node.chars < MINOR_SHARE * total_chars
        ):
            if _is_aside(node, parent, in_article) and (
                body_started or not any(map(_can_start_article, walk(node)))
            ):
                return False
        title_seen = (
            title_seen or node.label.tag in TITLE_TAGS and _has_varying_text(node)
        )
        body_started = (
            body_started
            or title_seen
            and node.label.tag == "p"
            and _has_varying_text(node)
        )
        in_article = in_article or node.label.landmark == "article"
        node.children = [
            child for child in node.children if should_keep(child, node, in_article)
        ]
        return True

    tree.children = [
        child for child in tree.children if should_keep(child, tree, False)
    ]


def _is_aside(container: Node, parent: Node, in_article: bool) -> bool:
    """Return whether a container's caption marks it as an aside.

    Within the article, a constant heading may be a section title, so it only counts if the
    container also holds repeated records.
    """
    caption_node = container
    while caption_node.children and (
        not caption_node.blocks or caption_node.children[0].label.tag in HEADING_TAGS
    ):
        caption_node = caption_node.children[0]
    if (
        not caption_node.blocks
        or container.has_headline
        and any(map(_can_start_article, walk(container)))
    ):
        return False
    captions = [block.text for block in caption_node.blocks[: container.repeats]]
    if len(captions) < container.repeats:
        return False
    in_content = in_article or any(
        sibling.label.tag in PROSE_TAGS for sibling in parent.children
    )
    if all(map(BOILERPLATE_CAPTION_PATTERN.fullmatch, captions)):
        return True
    if len(captions[0]) == container.chars and COPYRIGHT_PATTERN.match(captions[0]):
        return not in_content
    if caption_node.label.tag not in HEADING_TAGS or not all(
        map(caption_node.slot.is_constant, captions)
    ):
        return False
    return not in_content or any(
        n.slot.repeats and n.children for n in walk(container) if n is not container
    )


def _detect_headline_tag(blocks: list[TextBlock]) -> str:
    """Return ``h2`` if there is no ``h1`` and the only ``h2`` is near the start, otherwise ``h1``."""
    title_tags = [
        block.owner.label.tag for block in blocks if block.owner.label.tag in TITLE_TAGS
    ]
    if title_tags != ["h2"]:
        return "h1"
    chars_before = sum(
        len(b.text) for b in takewhile(lambda b: b.owner.label.tag != "h2", blocks)
    )
    return (
        "h2"
        if chars_before < MINOR_SHARE * sum(len(block.text) for block in blocks)
        else "h1"
    )


def _compute_subtree_weights(
    node: Node, exclude_template: bool, headline_tag: str
) -> None:
    """Weight each subtree by its non-link content length, downweighting repeated records like comments."""
    for child in node.children:
        _compute_subtree_weights(child, exclude_template, headline_tag)
    node.weight = sum(
        len(block.text) - block.link_chars
        for block in _get_content_blocks(node, exclude_template)
    )
    node.weight += sum(child.weight for child in node.children)
    if node.repeats > 1 and node.children and node.label.tag not in PROSE_TAGS:
        node.weight *= RECORD_WEIGHT
    elif node.weight:
        # An article that starts with an h3-h6 heading is a teaser for another article.
        is_teaser = any(
            first.label.tag in HEADING_TAGS - TITLE_TAGS for first in node.children[:1]
        )
        is_content_landmark = bool(node.label.landmark) and not is_teaser
        node.has_article = is_content_landmark or any(
            child.has_article for child in node.children
        )
    has_headline = node.label.tag == headline_tag or any(
        child.has_headline for child in node.children
    )
    node.has_headline = has_headline and node.weight > 0


def _find_main_region(node: Node) -> Node:
    """Descend to the container holding the article, stopping where it is split across siblings."""
    if node.label.landmark == "article":
        return node
    containers = [
        child for child in node.children if child.weight and _is_container(child)
    ]
    containers.sort(
        key=lambda c: (c.has_article, c.has_headline, c.weight), reverse=True
    )
    min_weight = MINOR_SHARE * sum(child.weight for child in node.children)
    for container in containers:
        has_body = any(
            n.weight and n.blocks and n.label.tag not in HEADING_TAGS
            for n in walk(container)
        )
        if container.has_article and (
            container.has_headline or container.weight >= min_weight
        ):
            return _find_main_region(container)
        if container.has_headline and has_body and container.weight >= min_weight:
            return _find_main_region(container)
        if (
            not node.has_headline
            and container.weight >= MAIN_REGION_SHARE * node.weight
        ):
            return _find_main_region(container)
    return node


def _get_content_blocks(node: Node, exclude_template: bool) -> list[TextBlock]:
    return [
        block
        for block in node.blocks
        if not (exclude_template and node.slot.is_template(block.text))
    ]


def _has_varying_text(node: Node) -> bool:
    return any(not node.slot.is_constant(block.text) for block in node.blocks)


def _can_start_article(node: Node) -> bool:
    """Return whether an article can start at this node."""
    return (
        bool(node.label.landmark)
        or node.label.tag in TITLE_TAGS
        and _has_varying_text(node)
    )


def _has_varying_headline(tree: Node) -> bool:
    return any(
        node.label.tag == "h1" and _get_content_blocks(node, True)
        for node in walk(tree)
    )


def _is_prose(node: Node) -> bool:
    return (
        node.label.tag == "p"
        and node.slot.link_chars <= MAX_LINK_SHARE * node.slot.chars
    )


def _is_container(node: Node) -> bool:
    return (
        node.label.tag not in PROSE_TAGS
        or node.label.tag in TABLE_TAGS
        and node.has_headline
    )
