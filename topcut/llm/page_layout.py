"""Parse an HTML page into text blocks and nested containers, scored for article extraction.

The parser is lenient and only tracks tag nesting, in one pass, so malformed markup adds no cost.
"""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from html import unescape

import xxhash

# HTML tag categories.
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section "
    "table td".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = CONTAINER_TAGS.union(
    HEADING_TAGS,
    "address blockquote br caption dd dl dt figcaption figure hr li ol p pre summary".split(),
    "th tr ul".split(),
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLIED_TAGS = frozenset("body head html tbody tfoot thead".split())
FORMATTING_TAGS = frozenset("a b big em font i s small strike strong tt u".split())

# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLICIT_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Tags, and keywords in a class, id or role, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
LANDMARK_TAGS = frozenset("aside footer nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog discussion disqus foot footer gdpr login masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo recommended related replies reply share "
    "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
STORY_WORDS = frozenset("article entry post story".split())
ARTICLE_WORDS = STORY_WORDS | {"content", "main"}

# A class or id that unambiguously identifies a user comment section.
COMMENT_SECTION_PATTERN = re.compile(
    r"(reader|user)?[-_]?(comments?|disqus|replies)[-_]?(area|list|section|thread)?"
)

# Classes that describe a page's state or topic rather than an element's role.
IGNORED_CLASS_PATTERN = re.compile(
    r"(has|is|js|no|with|author|category|tag)[-_]|(active|even|odd|.*-(disabled|enabled|free))$"
)

MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
         | (script|style|title|textarea|noscript|iframe)(?=[\s>]) .*? (?:</\1(?=[\s/>])[^>]*+>?|\Z)
         | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
         | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
DECIMAL_REFERENCE_PATTERN = re.compile(r"&#(?=[0-9])0*+([0-9]{0,8})[0-9]*+")

# Fraction of a container's score propagated to its parent, so a parent ranks higher only if its
# other content outweighs its best child. Sections and containers without nested blocks are
# treated as parts of a larger text and propagate more.
DECAY, PART_DECAY = 0.5, 0.75
ARTICLE_BONUS = 1.3
SEPARATOR = ">"


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. After parsing, its text statistics include its descendants."""

    tag: str
    parent: "Element | None"
    step: str = ""
    classes: str = ""
    anchor: str = ""
    furniture: bool = False
    suspect: bool = False
    plainly_named: bool = False
    header: bool = False
    named_article: bool = False
    named_story: bool = False
    links_in_sentence: bool = False
    holds_title: bool = False
    holds_blocks: bool = False
    characters: int = 0
    prose: int = 0
    linked: int = 0
    links: int = 0
    direct: int = 0
    score: float = 0.0

    def merit(self) -> float:
        """Return the score, counting text next to the title twice and boosting article-like names."""
        weighted_score = self.score + self.direct * self.holds_title
        return weighted_score * ARTICLE_BONUS if self.named_article else weighted_score

    def closest(self, tag: str) -> "Element | None":
        """Return this element or its nearest ancestor matching ``tag``, if any."""
        element = self
        while element and element.tag != tag:
            element = element.parent
        return element


def _unescape_html(text: str) -> str:
    """Decode character references, first truncating overlong numbers that ``int`` would reject."""
    return (
        unescape(DECIMAL_REFERENCE_PATTERN.sub(r"&#0\1", text)) if "&" in text else text
    )


def _words(names: str) -> set[str]:
    """Split names such as "side-bar" or "adSlot" into lowercase words."""
    return {
        word.lower() for word in re.findall(r"[A-Z]+(?![a-z])|[A-Za-z][a-z]*", names)
    }


def _parse_attributes(element: Element, markup: str) -> None:
    """Set an element's normalized path step and role flags from its attributes."""
    attributes = {
        name.lower(): a or b or c for name, a, b, c in ATTRIBUTE_PATTERN.findall(markup)
    }
    element.classes, element.anchor = attributes.get("class", ""), attributes.get(
        "id", ""
    )
    classes = [
        name
        for name in element.classes.split()
        if not IGNORED_CLASS_PATTERN.match(name)
    ]
    labels = classes or [element.anchor]
    normalized_labels = {re.sub(r"\d.*|[^\w-]", "", label.lower()) for label in labels}
    element.step = ".".join([element.tag, *sorted(normalized_labels - {""})])

    # A heading's id is usually a slug of its text, such as "side-effects".
    if element.tag in HEADING_TAGS and attributes.get("id") not in BOILERPLATE_WORDS:
        attributes.pop("id", None)
    names = " ".join(
        [*classes, *(attributes.get(name, "") for name in ("id", "role", "itemprop"))]
    )
    full_names = names.lower().split()
    words = _words(names)
    if STORY_WORDS.isdisjoint(full_names):
        element.plainly_named = not BOILERPLATE_WORDS.isdisjoint(full_names)
        element.furniture |= element.tag != "main" and any(
            map(COMMENT_SECTION_PATTERN.fullmatch, full_names)
        )
    else:
        element.named_story = True
    element.suspect |= element.tag != "main" and not words.isdisjoint(BOILERPLATE_WORDS)
    element.header |= "header" in words
    element.named_article |= not words.isdisjoint(ARTICLE_WORDS)
    element.furniture |= (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or "display:none" in attributes.get("style", "").replace(" ", "")
    )


def _hash_step(above: int, step: str) -> int:
    return xxhash.xxh64_intdigest(step.encode(), above) >> 1


def path_hash(path: str) -> int:
    """Return the hash that identifies ``path`` in ``Page.path_hashes``."""
    return reduce(_hash_step, path.split(SEPARATOR)[1:], 0)


class Page:
    """A parsed page's elements and text blocks, in document order."""

    def __init__(self, html: str) -> None:
        self.root = Element("body", None, "body")
        self.elements = [self.root]
        self.blocks: list[tuple[Element, str]] = []
        self._open, self._depth = self.root, Counter()
        self._owners = [self.root]
        self._pending = []
        self._muted = 0
        self._link_owner: Element | None = None

        tokens = MARKUP_PATTERN.split(html)
        self._add_text(tokens[0])
        for i in range(1, len(tokens), 5):
            _, closing, tag, attributes, text = tokens[i : i + 5]
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()
        self._clear_chapters()
        self._find_furniture()
        self._score()
        self._candidates = self._clear_containers()

    def _add_text(self, text: str) -> None:
        if not self._muted:
            owner = self._owners[-1]
            text = _unescape_html(text)
            self._pending.append(text)
            if self._link_owner:
                owner.linked += len(text.strip())
            elif owner.links and owner.tag == "p":
                owner.links_in_sentence |= any(map(str.isalpha, text))

    def _end_block(self) -> None:
        if self._pending and (text := " ".join("".join(self._pending).split())):
            self.blocks.append((self._owners[-1], text))
            self._owners[-1].characters += len(text)
        self._pending.clear()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            while (
                self._owners[-1].tag in ("p", *IMPLICIT_END_TAGS.get(tag, "").split())
                and tag != "br"
            ):
                self._end(self._owners[-1].tag)
        elif tag == "a":
            self._end("a")
            is_named_anchor = (
                "name" in attributes.lower() and "href" not in attributes.lower()
            )
            self._link_owner = None if is_named_anchor else self._owners[-1]
            self._owners[-1].links += not is_named_anchor
        is_self_closing = (
            attributes.endswith("/") and tag not in BLOCK_TAGS and tag != "a"
        )
        if tag in VOID_TAGS or tag in IMPLIED_TAGS or is_self_closing:
            return
        element = Element(tag, self._open, tag)
        element.furniture, element.suspect = (
            tag in BOILERPLATE_TAGS and tag != "form",
            tag == "form",
        )
        element.header, element.named_article = tag == "header", tag in (
            "article",
            "main",
        )
        element.named_story = tag == "article"
        # Inside a code block, a class such as "comment" is only for syntax highlighting.
        if attributes and (
            tag in BLOCK_TAGS or not (self._depth["pre"] or self._depth["code"])
        ):
            _parse_attributes(element, attributes)
        # Plain formatting is not tracked, so that a misplaced end tag cannot close a block.
        if tag in FORMATTING_TAGS and not (element.furniture or element.suspect):
            return
        self.elements.append(element)
        self._open = element
        self._depth[tag] += 1
        if tag in BLOCK_TAGS:
            self._owners[-1].holds_blocks = True
            self._owners.append(element)
        else:
            self._muted += element.furniture or element.suspect

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        elif tag == "a":
            self._link_owner = None
        target_depth = self._depth[tag] - 1
        while self._depth[tag] > max(target_depth, 0):
            element, self._open = self._open, self._open.parent
            self._depth[element.tag] -= 1
            if element is self._owners[-1]:
                self._end_block()
                if self._owners.pop() is self._link_owner:
                    self._link_owner = None
            else:
                self._muted -= element.furniture or element.suspect

    def _clear_chapters(self) -> None:
        """Clear suspected-boilerplate flags on sections whose id is a slug of their heading.

        An id such as "side-effects" does not indicate a role if an unflagged sibling with the same
        classes, such as "dosage", is named the same way.
        """
        sections = [
            owner.parent
            for owner, text in self.blocks
            if owner.tag in HEADING_TAGS
            and owner.parent.tag == "section"
            and owner.parent.anchor
            and _words(owner.parent.anchor) == _words(text)
        ]
        content_groups = {
            (section.parent, section.classes)
            for section in sections
            if not section.suspect
        }
        for section in sections:
            if (section.parent, section.classes) in content_groups:
                section.suspect = section.plainly_named = False

    def _page_wide_form(self) -> Element | None:
        """Find a form that wraps all page text, including boilerplate, as some frameworks emit."""
        if not self.blocks:
            return None
        first_form, last_form = (self.blocks[i][0].closest("form") for i in (0, -1))
        is_layout = (
            first_form
            and first_form is last_form
            and any(e.tag in LANDMARK_TAGS for e in self.elements)
        )
        return first_form if is_layout else None

    def _wrapped_story(self) -> Element | None:
        """Return an untitled page's first article if all its articles are in suspected boilerplate."""
        in_suspect_wrapper = {self.root: False}
        first_article = None
        for element in self.elements[1:]:
            is_excluded = element.furniture or element.header or element.plainly_named
            if element.parent in in_suspect_wrapper and not is_excluded:
                in_suspect_wrapper[element] = (
                    in_suspect_wrapper[element.parent] or element.suspect
                )
                if element.holds_title or (
                    element.named_story and not in_suspect_wrapper[element]
                ):
                    return None
                if element.named_story:
                    first_article = first_article or element
        return first_article

    def _find_furniture(self) -> None:
        """Aggregate text statistics bottom-up and flag boilerplate elements."""
        for element in self.elements:
            element.score = element.direct = max(element.characters - element.linked, 0)
            element.prose = 0 if element.tag in HEADING_TAGS else element.direct
            element.holds_title = element.tag in ("h1", "main")
        if content_root := self._wrapped_story() or self._page_wide_form():
            content_root.holds_title = True
        for element in self.elements[:0:-1]:
            is_link_dense = (
                element.links > 2 and element.linked > 0.6 * element.characters
            )
            has_standalone_links = (
                element.prose < 5 * element.links and not element.links_in_sentence
            )
            is_menu = is_link_dense and has_standalone_links
            element.furniture |= (
                element.suspect or is_menu
            ) and not element.holds_title
            if not element.furniture:
                parent = element.parent
                parent.characters += element.characters
                parent.prose += element.prose
                parent.linked += element.linked
                parent.links += element.links
                parent.holds_title |= element.holds_title
        # A form or a "sidebar" layout containing the title and most of the prose is only a wrapper.
        for element in self.elements:
            element.furniture |= (
                element.suspect and 2 * element.prose <= self.root.prose
            )

    def _score(self) -> None:
        """Score each element by its non-link text, giving less weight to deeply nested text."""
        for element in self.elements[:0:-1]:
            if element.furniture or element.header:
                continue
            if element.tag in CONTAINER_TAGS:
                is_part = element.tag == "section" or not element.holds_blocks
                element.parent.score += element.score * (
                    PART_DECAY if is_part else DECAY
                )
            else:
                element.parent.score += element.score
                element.parent.direct += element.direct

    def _clear_containers(self) -> list[Element]:
        """Return the containers outside boilerplate and headers."""
        eligible = dict.fromkeys([self.root])
        for element in self.elements[1:]:
            if (
                element.parent in eligible
                and not element.furniture
                and not element.header
            ):
                eligible[element] = None
        return [
            element
            for element in eligible
            if element is self.root or element.tag in CONTAINER_TAGS
        ]

    def best_container(self) -> Element:
        """Return the most likely article container, expanded to include the article's title."""
        best = max(reversed(self._candidates), key=Element.merit)
        ancestor = best
        while ancestor is not self.root:
            if ancestor.tag == "article":
                return ancestor
            if (
                ancestor.prose == best.prose
                and ancestor.holds_title
                and not best.holds_title
            ):
                best = ancestor
            ancestor = ancestor.parent
        return best

    def path_to(self, container: Element) -> str:
        """Return the tag and class path from the root to ``container``, without page-specific parts."""
        steps = []
        while container is not self.root:
            if container.tag in CONTAINER_TAGS:
                steps.append(container.step)
            container = container.parent
        return SEPARATOR.join([self.root.step, *reversed(steps)])

    def path_hashes(self) -> set[int]:
        """Hash each candidate container's path incrementally, so the cost is independent of depth."""
        hashes = {self.root: 0}
        for element in self.elements[1:]:
            hashes[element] = hashes[element.parent]
            if element.tag in CONTAINER_TAGS:
                hashes[element] = _hash_step(hashes[element], element.step)
        return {hashes[element] for element in self._candidates}

    def containers_at(self, path: str) -> list[Element]:
        """Return the best container at ``path`` and any other matches with the same classes.

        This handles articles that are split across several containers.
        """
        steps = path.split(SEPARATOR)
        matched_depths = {self.root: 1}
        for element in self.elements[1:]:
            if depth := matched_depths.get(element.parent):
                if element.tag not in CONTAINER_TAGS:
                    matched_depths[element] = depth
                elif steps[depth : depth + 1] == [element.step]:
                    matched_depths[element] = depth + 1
        matches = [
            element
            for element in self._candidates
            if matched_depths.get(element) == len(steps)
        ]
        if not matches:
            return []
        best = max(matches, key=Element.merit)
        return (
            [match for match in matches if match.classes == best.classes]
            if best.classes
            else [best]
        )

    def text_of(self, containers: Sequence[Element]) -> str:
        """Extract non-boilerplate text from ``containers``, keeping only headings in article headers."""
        in_header = dict.fromkeys(containers, False)
        for element in self.elements[1:]:
            is_page_header = element.header and self.root in in_header
            if (
                element.parent in in_header
                and not element.furniture
                and not is_page_header
            ):
                in_header[element] = element.header or in_header[element.parent]
        return "\n".join(
            text
            for owner, text in self.blocks
            if owner in in_header
            and (owner.tag in HEADING_TAGS or not in_header[owner])
        )
