"""Generate synthetic training pages for an unlabelled corpus by placing its own text in random layouts.

The article and the surrounding boilerplate use the same text, so only DOM structure and class or id names
distinguish them. A site may mark its sections with landmark elements, with descriptive names, or not at all.
"""

from collections.abc import Sequence
from html import escape
from random import Random

MAIN_ATTRIBUTE = "data-main"

# Common class and id names for each page section, and the landmark element for sections that have one.
_CLASS_NAMES_BY_PART = {
    "article": "article content post entry story main main-content post-body entry-content articleBody text",
    "menu": "nav navbar navigation menu main-nav topnav breadcrumbs crumbs pagination pager toolbar tabs links",
    "header": "header site-header masthead topbar top banner branding logo page-head hdr",
    "footer": "footer site-footer foot bottom copyright legal colophon contentinfo imprint credits ftr",
    "sidebar": "sidebar side aside widget rail complementary related-posts recommended popular trending teaser",
    "notice": "cookie cookie-banner consent gdpr notice alert popup modal overlay disclaimer privacy paywall",
    "advert": "ad ads advert advertisement ad-slot adsense adbox sponsor sponsored promo promotion banner",
    "form": "form search login signup newsletter subscribe contact comment-form",
    "comments": "comments comment-list post-comments discussion replies responses thread reviews feedback",
    "comment": "comment reply comment-body comment-content response review",
    "share": "share social sharing tags meta post-meta byline author related more article-footer",
    "frame": "page wrapper wrap container layout row col grid inner outer site app",
}
_LANDMARK_TAGS = {
    **{part: part for part in ("article", "header", "footer", "form")},
    **{"menu": "nav", "sidebar": "aside", "comments": "section", "comment": "article"},
}
_NEUTRAL_CLASS_NAMES = "box block item module panel section row col inner left right wide small clearfix".split()
_BLOCK_CLASS_NAMES = (
    "lead intro para text body note summary title headline subtitle".split()
)


def generate_labelled_layouts(
    blocks: Sequence[str], num_pages: int, seed: int = 0
) -> list[str]:
    """Generate ``num_pages`` pages from the text ``blocks``, labelling main-text elements with ``data-main``."""
    rng = Random(seed)
    blocks = blocks or ["Some text."]
    words = " ".join(blocks).split()
    return [_SiteTemplate(rng, blocks, words).page() for _ in range(num_pages)]


class _SiteTemplate:
    """Page generator with randomly sampled markup conventions for one site."""

    def __init__(self, rng: Random, blocks: Sequence[str], words: Sequence[str]):
        self.random = rng
        self.blocks = blocks
        self.words = words
        self.landmarks = rng.choice([0, 0, 0.5, 1, 1])
        self.names = rng.choice([0, 0.7, 1, 1, 1])
        self.length = rng.choice([3, 12, 40, 40, 90])
        self.linking = rng.choice([0, 0, 0.1, 0.5])

    def page(self) -> str:
        body = self.article()
        for _ in range(self.random.choice([0, 0, 1, 1, 2, 3])):
            before = self.some(0.12, self.menu, self.sidebar, self.advert, self.notice)
            after = self.some(
                0.2, self.share, self.comments, self.sidebar, self.advert, self.form
            )
            body = self.frame(before, body, after)
        before = self.some(0.55, self.header, self.menu) + self.some(
            0.25, self.notice, self.advert, self.sidebar
        )
        after = self.some(
            0.25, self.comments, self.sidebar, self.advert, self.form, self.notice
        )
        if self.chance(0.04):
            return body
        body = "" if self.chance(0.03 * self.names) else body
        body = before + body + after + self.some(0.8, self.footer)
        if "<h1 " in body and self.chance(0.04):
            body = f"<form>{body}</form>"
        class_attr = (
            f' class="has-{self.random.choice(list(_CLASS_NAMES_BY_PART))}"'
            * self.chance(0.15)
        )
        return f"<html><body{class_attr}>{body}</body></html>"

    def frame(self, before: str, body: str, after: str) -> str:
        if self.chance(0.2 * (1 - self.landmarks)):
            top, bottom = (
                f"<tr><td>{cell}</td></tr>" * self.chance(0.5)
                for cell in (self.links(2), self.phrase(16))
            )
            return f"<table>{top}<tr><td>{before}</td><td>{body}</td><td>{after}</td></tr>{bottom}</table>"
        if "<main" not in body and self.chance(0.5 * self.landmarks):
            return f"<main>{before}{body}{after}</main>"
        return self.part("frame", before + body + after)

    def article(self) -> str:
        title = (
            self.main("h1" if self.chance(0.85) else "h2", self.phrase(12))
            if self.chance(0.85)
            else ""
        )
        if title and self.chance(0.15):
            tag = "header" if self.chance(self.landmarks) else "div"
            title = f"<{tag}{self.random.choice(['', ' class=entry-header'])}>{title}</{tag}>"
        tag = self.random.choice(["p"] * 9 + ["div"])
        blocks = [
            self.block(tag)
            for _ in range(
                self.random.choice([0 if title else 1, 1, 1, 2, 3, 4, 6, 9, 14, 30])
            )
        ]
        for _ in range(self.random.choice([0, 0, 0, 1, 2])):
            index = self.random.randint(0, len(blocks))
            blocks.insert(
                index, self.inset(self.advert, self.sidebar, self.notice, self.form)
            )
        if self.chance(0.25):
            step = self.random.choice([2, 4, 99])
            wrapper = self.random.choice(["section", "div", "div class=content"])
            groups = (
                "".join(blocks[start : start + step])
                for start in range(0, len(blocks), step)
            )
            blocks = [f"<{wrapper}>{group}</{wrapper.split()[0]}>" for group in groups]
        trailer = (
            self.inset(self.share, self.comments, self.footer, self.menu)
            if self.chance(0.25)
            else ""
        )
        if self.chance(0.07):
            return title + "".join(blocks)
        if self.chance(0.07):
            return self.part(
                "article",
                title + "<br>".join(self.prose() for _ in range(3)),
                f" {MAIN_ATTRIBUTE}",
            )
        if self.chance(0.07):
            return title * ("<header" not in title) + self.part(
                "article", "".join(blocks) + trailer
            )
        return self.part("article", title + "".join(blocks) + trailer)

    def block(self, tag: str) -> str:
        def render_many(render) -> str:
            return "".join(render() for _ in range(self.random.randint(2, 4)))

        def render_row() -> str:
            return "<tr>" + render_many(lambda: self.main("td", self.phrase(3)))

        if self.chance(0.8):
            return self.main(tag, self.prose(self.linking))
        return self.random.choice(
            [
                lambda: self.main(self.random.choice(["h2", "h3"]), self.phrase(8)),
                lambda: self.main(
                    self.random.choice(["blockquote", "pre"]), self.prose()
                ),
                lambda: f"<blockquote>{self.main('p', self.prose())}</blockquote>",
                lambda: f"<figure><img>{self.main('figcaption', self.phrase(12))}</figure>",
                lambda: "<ul>"
                + render_many(lambda: self.main("li", self.phrase(20)))
                + "</ul>",
                lambda: "<table>" + render_many(render_row) + "</table>",
            ]
        )()

    def inset(self, *renderers) -> str:
        """Render boilerplate inside the article, forcing markup that distinguishes it from the main text."""
        saved_name_prob, self.names = self.names, 1
        markup = self.random.choice(renderers)()
        self.names = saved_name_prob
        return markup

    def menu(self) -> str:
        return self.part("menu", self.links(2))

    def header(self) -> str:
        tag = self.random.choice(["h1", "h2", "div", "p"])
        site_name = self.phrase(3)
        logo = f"<{tag}>{f'<a href=/>{site_name}</a>' if self.chance(0.5) else site_name}</{tag}>"
        return self.part(
            "header",
            logo
            + f"<p>{self.phrase(10)}</p>" * self.chance(0.4)
            + self.some(0.6, self.menu),
        )

    def footer(self) -> str:
        return self.part("footer", self.remarks() + self.links(3) * self.chance(0.5))

    def sidebar(self) -> str:
        widgets = (
            self.heading() + (self.links(9) if self.chance(0.65) else self.remarks())
            for _ in range(2)
        )
        return self.part(
            "sidebar",
            (
                next(widgets)
                if self.chance(0.7)
                else "".join(f"<div>{w}</div>" for w in widgets)
            ),
        )

    def notice(self) -> str:
        if self.chance(0.15):
            return f"<div {self.random.choice(['hidden', 'style=display:none'])}>{self.remarks()}</div>"
        return self.part(
            "notice",
            self.remarks() + f" <a href=#>{self.phrase(2)}</a>" * self.chance(0.5),
        )

    def advert(self) -> str:
        return self.part(
            "advert",
            f"<a href=#>{self.phrase(14)}</a>" if self.chance(0.3) else self.remarks(),
        )

    def form(self) -> str:
        form = f"<form>{self.remarks() * self.chance(0.5)}<label>{self.phrase(3)}</label><input></form>"
        return self.part("form", self.heading() + form) if self.chance(0.3) else form

    def share(self) -> str:
        return self.part(
            "share",
            self.heading() + self.links(4) if self.chance(0.7) else self.phrase(6),
        )

    def comments(self) -> str:
        author_template = self.random.choice(
            ["", "<b>{}</b> ", "<div>{}</div>", "<h4><a href=#>{}</a></h4>"]
        )
        num_posts = self.random.randint(1, 6)
        posts = [
            author_template.format(self.phrase(2)) + self.remarks()
            for _ in range(num_posts)
        ]
        if self.chance(0.2 * self.names):
            return f'<h3 id="comments">{self.phrase(3)}</h3><ol class="comments"><li>{"<li>".join(posts)}</ol>'
        wrap = self.chance(0.8)
        return self.part(
            "comments",
            self.heading()
            + "".join(self.part("comment", p) if wrap else p for p in posts),
        )

    def part(self, kind: str, content: str, attributes: str = "") -> str:
        tag = _LANDMARK_TAGS.get(kind, "div") if self.chance(self.landmarks) else "div"
        is_semantic_tag = (
            tag in ("nav", "header", "footer", "aside", "form") or tag == kind
        )
        if kind == "article" and tag == "article" and self.chance(0.2):
            tag = "main"
        elif (
            kind in ("advert", "notice", "share")
            and "<" not in content
            and self.chance(0.2)
        ):
            tag = "p"
        if self.chance(self.names * (0.3 if is_semantic_tag else 1)):
            name = self.random.choice(_CLASS_NAMES_BY_PART[kind].split())
            name += f" {self.random.choice(_NEUTRAL_CLASS_NAMES)}" * self.chance(0.15)
            attributes += f' {self.random.choice(["class", "class", "id"])}="{name}"'
        elif self.chance(0.25):
            attributes += f' class="{self.random.choice(_NEUTRAL_CLASS_NAMES)}"'
        return f"<{tag}{attributes}>{content}</{tag}>"

    def main(self, tag: str, content: str) -> str:
        class_attr = (
            f' class="{self.random.choice(_BLOCK_CLASS_NAMES + _NEUTRAL_CLASS_NAMES)}"'
            * self.chance(0.08)
        )
        return f"<{tag} {MAIN_ATTRIBUTE}{class_attr}>{content}</{tag}>"

    def heading(self) -> str:
        return f"<h3>{self.phrase(3)}</h3>" * self.chance(0.5)

    def links(self, max_words: int) -> str:
        links = [
            f"<a href=#>{self.phrase(max_words)}</a>"
            for _ in range(self.random.randint(1, 6))
        ]
        template = self.random.choice(
            ["<li>{}</li>", "<li>{}</li>", "<div>{}</div>", "<p>{}</p>", "{} | ", "{} "]
        )
        return ("<ul>{}</ul>" if "li" in template else "{}").format(
            "".join(map(template.format, links))
        )

    def remarks(self) -> str:
        if self.chance(0.5):
            return self.prose() if self.chance(0.4) else self.phrase(16)
        return "".join(
            f"<p>{self.prose()}</p>" for _ in range(self.random.choice([1, 1, 2, 3]))
        )

    def prose(self, link_prob: float = 0) -> str:
        text = (
            escape(self.random.choice(self.blocks))
            if self.chance(0.4)
            else self.phrase(2 * self.length) + "."
        )
        return (
            f"{text} <a href=#>{self.phrase(5)}</a> {self.phrase(6)}."
            if self.chance(link_prob)
            else text
        )

    def phrase(self, max_words: int) -> str:
        start = self.random.randrange(len(self.words))
        indices = range(start, start + self.random.randint(1, max_words))
        return escape(
            " ".join(self.words[index % len(self.words)] for index in indices)
        )

    def some(self, probability: float, *renderers) -> str:
        return "".join(
            render()
            for render in self.random.sample(renderers, len(renderers))
            if self.chance(probability)
        )

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
