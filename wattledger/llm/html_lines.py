"""Extract visible text lines from HTML and classify them by their markup."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Elements that start and end a line.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre "
    "section summary table td th tr ul".split()
)

# Elements with no content or end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements that contain prose.
PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre table".split())

# Elements, ARIA roles and class or id tokens that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form iframe menu nav noscript object script select style svg "
    "template textarea title video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)

# Class names or ids that indicate an article container.
ARTICLE_NAME_PATTERN = re.compile(
    r"(article|content|entry|main|post|story)([-_]?(body|content|text))?"
)

# Class names such as "has-sidebar" or "tag-social" describe the page, not the element.
MODIFIER_NAME_PATTERN = re.compile(r"(category|has|is|no|tag|with)[-_]")

# For elements with optional end tags, maps each start tag to the open elements it implicitly closes.
CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}


class Line(NamedTuple):
    text: str
    # True for prose inside an element that the markup identifies as the article.
    declared: bool


class _Context(NamedTuple):
    tag: str = ""
    skipped: bool = False
    # 0 outside the article, 1 in a likely article container, 2 in an explicit article element.
    article: int = 0
    prose: bool = False
    link: bool = False


def extract_content_lines(html: str) -> list[Line]:
    """Return candidate article lines, with entities decoded and whitespace collapsed.

    Excludes boilerplate elements, hidden elements and link-only lines outside the article. If the
    markup identifies an article, everything outside it is excluded too.
    """
    parser = _LineParser()
    # Python rejects integers with thousands of digits, and no valid code point is that long.
    parser.feed(re.sub("&#[0-9]{100,}", "&#xFFFD", html))
    parser.close()
    parser.end_line()
    max_level = max((context.article for _, context in parser.lines), default=0)
    return [
        Line(text, max_level > 0 and ctx.prose)
        for text, ctx in parser.lines
        if ctx.article == max_level
    ]


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.stack = [_Context()]
        self.open = Counter()
        self.parts: list[tuple[str, _Context]] = []
        self.lines: list[tuple[str, _Context]] = []

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self.end_line()
            if tag != "br" and self.open["p"]:
                self.handle_endtag("p")
            if self.stack[-1].tag in CLOSED_BY.get(tag, ()):
                self.handle_endtag(self.stack[-1].tag)
        if tag not in VOID_TAGS:
            self.open[tag] += 1
            self.stack.append(_make_child_context(self.stack[-1], tag, dict(attrs)))

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self.end_line()
        target_depth = self.open[tag] - 1
        while self.open[tag] > target_depth >= 0:
            self.open[self.stack.pop().tag] -= 1

    def handle_data(self, data):
        if not self.stack[-1].skipped:
            self.parts.append((data, self.stack[-1]))

    def parse_marked_section(self, i, report=1):
        # The base class raises on a malformed "<![...", which browsers parse as a comment.
        return self.parse_bogus_comment(i, report)

    def end_line(self):
        if contexts := [context for data, context in self.parts if data.strip()]:
            first = contexts[0]
            if (
                first.article
                or first.prose
                or not all(context.link for context in contexts)
            ):
                self.lines.append(
                    (" ".join("".join(data for data, _ in self.parts).split()), first)
                )
        self.parts.clear()


def _make_child_context(
    parent: _Context, tag: str, attributes: dict[str, str | None]
) -> _Context:
    names, role = [], attributes.get("role")
    if "main" in (tag, role) and "hidden" not in attributes:
        # Keep main content even inside a form or layout wrapper that spans the whole page.
        return _Context(tag, article=max(parent.article, 2 if tag == "article" else 1))
    if parent.skipped or tag in BOILERPLATE_TAGS:
        return _Context(tag, skipped=True)
    if attributes and tag not in ("html", "body"):
        names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower().split()
    tokens = {
        token
        for name in names
        if not MODIFIER_NAME_PATTERN.match(name)
        for token in re.split("[^a-z]", name)
    }
    is_skipped = (
        role in BOILERPLATE_ROLES
        or not tokens.isdisjoint(BOILERPLATE_NAMES)
        or ((tag == "header" or "header" in tokens) and not parent.article)
        or "hidden" in attributes
        or "display:none" in (attributes.get("style") or "").replace(" ", "")
    )
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        article_level = 2
    else:
        article_level = int(any(map(ARTICLE_NAME_PATTERN.fullmatch, names)))
    in_prose = parent.prose or tag in PROSE_TAGS
    in_link = parent.link or tag == "a"
    return _Context(
        tag, is_skipped, max(parent.article, article_level), in_prose, in_link
    )
