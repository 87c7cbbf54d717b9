"""Select the article nodes of a page layout using site-wide statistics."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import chain

from feedmill.llm.page_outline import ARTICLE, FURNITURE, HEADLINE, MAIN, PASSAGE, PROSE

# A node with s styles inherits a fraction ATTENUATION ** s of its importance from its children.
ATTENUATION = 0.9
# A subtree is noise if its peak importance is below this fraction of the main content's importance.
NOISE_THRESHOLD = 0.4
DOMINANT_SHARE = 0.99


class _Subtree:
    """A node and its descendants. ``weight`` is characters per page multiplied by importance."""

    def __init__(self, node: Mapping):
        self.key = node["key"]
        self.role = node["role"]
        self.part = node["part"]
        self.is_main = self.role == MAIN
        self.children: list[_Subtree] = []
        # Small samples are unreliable, so smooth diversity towards 1 when there are few pages.
        confidence = (node["pages"] - 1) / (node["pages"] + 0.5)
        diversity = 1 - confidence * (1 - node["content"])
        self.own_chars = node["chars"]
        self.own_importance = (
            diversity * (1 - node["link_share"]) if node["chars"] else 0.0
        )
        self.own_weight = self.own_chars * self.own_importance
        self._presentation = node["presentation"]
        self._inherited = ATTENUATION ** node["styles"]

    def sum_up(self) -> None:
        """Aggregate the subtree's metrics. Its children must already be aggregated."""
        self.parts = [
            child for child in self.children if child.role != FURNITURE and child.chars
        ]
        self.chars = self.own_chars + sum(part.chars for part in self.parts)
        self.weight = self.own_weight + sum(part.weight for part in self.parts)
        self.importance = self.weight / self.chars if self.chars else 0.0
        if self.parts:
            weighted_sum = self.own_weight + sum(
                part.importance * part.chars for part in self.parts
            )
            presentation_score = (1 - self._inherited) * self._presentation
            self.importance = (
                presentation_score + self._inherited * weighted_sum / self.chars
            )
        self.peak = max(
            [self.importance, self.own_importance, *(part.peak for part in self.parts)]
        )

        headlines = (child.headline for child in self.children if child.headline)
        self.headline = (
            self if self.role == HEADLINE and self.chars else next(headlines, None)
        )
        has_article_role = self.role in (MAIN, ARTICLE)
        self.holds_mark = has_article_role or any(
            part.holds_mark for part in self.parts
        )
        self.holds_prose = self.role == PROSE or any(
            part.holds_prose for part in self.parts
        )
        has_text = self.own_chars > 0 or any(part.holds_body for part in self.parts)
        self.holds_body = has_text and self.role != HEADLINE
        self.is_story = self.headline is not None and self.holds_body
        self.holds_marked_story = (has_article_role and self.is_story) or any(
            part.holds_marked_story for part in self.parts
        )
        self.gross_weight = self.own_weight + sum(
            child.gross_weight for child in self.children
        )
        self.holds_furniture = any(
            c.role == FURNITURE or c.holds_furniture for c in self.children
        )


def select_article_nodes(
    nodes: Sequence[Mapping], noise_threshold: float = NOISE_THRESHOLD
) -> list[int]:
    """Return the node keys to keep. Each node must have site metrics and follow its parent."""
    subtrees = [_Subtree(node) for node in nodes]
    for node, subtree in zip(nodes[1:], subtrees[1:]):
        subtrees[node["parent"]].children.append(subtree)
    _reclassify_article_wrappers(subtrees)

    page = subtrees[0]
    roots, headline = _find_article(
        page, noise_threshold * _main_content_importance([page])
    )
    content = _iter_content_subtrees(
        roots, noise_threshold * _main_content_importance(roots)
    )
    return [
        subtree.key
        for subtree in chain(
            content, _iter_content_subtrees([headline] if headline else [], 0)
        )
    ]


def _main_content_importance(roots: Sequence[_Subtree]) -> float:
    return max(
        _iter_content_subtrees(roots, 0), key=lambda subtree: subtree.own_weight
    ).own_importance


def _reclassify_article_wrappers(subtrees: list[_Subtree]) -> None:
    """Aggregate all subtrees and relabel article wrappers (a form, a "sidebar-layout") as MAIN."""
    total_weight = sum(subtree.own_weight for subtree in subtrees)
    for subtree in reversed(subtrees):
        subtree.sum_up()
        if subtree.role == FURNITURE:
            body_weight = subtree.weight - (
                subtree.headline.weight if subtree.headline else 0
            )
            is_titled = subtree.headline or any(
                child.role == MAIN for child in subtree.children
            )
            is_whole_page = (
                subtree.holds_furniture
                and subtree.gross_weight > DOMINANT_SHARE * total_weight
            )
            if body_weight > total_weight / 2 and (is_titled or is_whole_page):
                subtree.role = MAIN


def _find_article(
    page: _Subtree, min_importance: float
) -> tuple[list[_Subtree], _Subtree | None]:
    """Return the article's subtrees and its headline, which may be just outside them.

    The search descends into a container only if the markup identifies it as the article, or if it
    has no important siblings. Text length does not indicate whether it belongs to the article.
    """
    subtree, headline, is_within_main = page, None, False
    while True:
        # Skip the page-level header, which holds the site name rather than the article headline.
        candidates = subtree.parts if subtree is page else subtree.children
        headlines = (child.headline for child in candidates if child.headline)
        headline = next(
            (heading for heading in headlines if heading.peak >= min_importance),
            headline,
        )
        if subtree.role == ARTICLE:
            return [subtree], headline

        # Keep a marked-up article with a headline even if most of the site's pages duplicate it.
        parts = [
            part
            for part in subtree.parts
            if part.peak >= min_importance or (part.holds_mark and part.headline)
        ]
        is_within_main = is_within_main or subtree.is_main
        if not is_within_main:
            parts = _drop_comment_lists(parts)
        containers = [part for part in parts if part.role not in (PROSE, HEADLINE)]
        has_own_text = subtree.own_chars and subtree.own_importance >= min_importance
        if article := _find_article_by_markup(
            containers, is_titled=any(part.headline for part in parts)
        ):
            subtree = article
        elif (
            not containers or has_own_text or any(part.role == PROSE for part in parts)
        ):
            return [subtree], headline
        elif len(parts) > 1:
            return parts, headline
        else:
            subtree = containers[0]


def _find_article_by_markup(
    containers: list[_Subtree], is_titled: bool
) -> _Subtree | None:
    """Return the container marked up as the whole article (body and any headline), or None."""
    candidates = [container for container in containers if container.holds_mark]
    candidates = [
        container for container in candidates if container.holds_marked_story
    ] or candidates
    if len(candidates) != 1:
        return None
    main = candidates[0]
    # Containers that share a name are sections of the same article.
    if main.part and sum(container.part == main.part for container in containers) > 1:
        return None
    return main if main.is_story or (main.role == MAIN and not is_titled) else None


def _drop_comment_lists(parts: list[_Subtree]) -> list[_Subtree]:
    """Drop comment lists with no identifying markup from the end of an article's container."""
    article = next((part for part in parts if part.is_story and part.holds_prose), None)
    end = len(parts)
    while article and _looks_like_comment_list(parts[end - 1], article):
        end -= 1
    # An article body can resemble a comment list, so keep the tail if it outweighs the rest.
    head_weight, tail_weight = (
        sum(part.weight for part in group) for group in (parts[:end], parts[end:])
    )
    return parts if tail_weight > head_weight else parts[:end]


def _looks_like_comment_list(container: _Subtree, article: _Subtree) -> bool:
    """Check that a container has only same-named leaves and no markup linking it to the article."""
    if (
        container.own_chars
        or container.holds_prose
        or container.holds_mark
        or len(container.parts) < 2
    ):
        return False
    if PASSAGE in (container.role, container.parts[0].role) or (
        container.part and container.part == article.part
    ):
        return False
    name = container.parts[0].part
    return name != 0 and all(
        entry.part == name and not entry.parts for entry in container.parts
    )


def _iter_content_subtrees(
    roots: Sequence[_Subtree], min_importance: float
) -> Iterator[_Subtree]:
    """Yield subtrees, skipping boilerplate and noise. Plain paragraphs stay with their parent."""
    stack = list(roots)
    while stack:
        subtree = stack.pop()
        yield subtree
        for part in subtree.parts:
            is_plain = part.role == HEADLINE or part.role == PROSE and not part.part
            if is_plain or part.peak >= min_importance:
                stack.append(part)
