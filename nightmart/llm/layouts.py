"""Synthetic training pages with known article text, covering layouts missing from crawl labels.

A crawl provides labels only for pages that mark up their article, and those may all come from a few
templates. These pages add common patterns of boilerplate around and within an article. The text is
filler, since no feature depends on the words; its letter distinguishes article from boilerplate.
"""

from functools import partial
from random import Random

from nightmart.llm.dom import WORDS_BY_HINT
from nightmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

_ARTICLE, _OTHER = "a", "z"


def compose_page(seed: int) -> str:
    """Generate an HTML page of random boilerplate that almost always includes a random article."""
    return _SyntheticPageBuilder(seed).page()


def is_article_text(block: str) -> bool:
    """Return whether a text block of a synthetic page belongs to its article."""
    return _ARTICLE in block


class _SyntheticPageBuilder(Random):
    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self.semantic, self.named = self.choice((0, 0.7, 1, 1)), self.choice(
            (0, 0.7, 1, 1)
        )
        self.boxed, self.clutter = self.choices((0.95, 0), (9, 1))[0], self.choice(
            (0, 0.3, 0.4)
        )
        templates = ("<p>{}</p>", "<div>{}</div>", "<div><p>{}</p></div>", "{}<br><br>")
        (self.paragraph_shell,) = self.choices(templates, (6, 1, 1, 1))

    def page(self) -> str:
        if self.chance(0.03):
            return self.choice((self.flow(), self.loose(self.prose(_ARTICLE, 20))))
        title = self.link(_ARTICLE, 8) if self.chance(0.1) else self.title(_ARTICLE)
        headline = self.tagged(self.choices(("h1", "h2"), (9, 1))[0], title)
        outer_headline = ""
        inner_headline = self.maybe(0.85, headline)
        if self.chance(0.2):
            outer_headline = self.choice(
                (headline, self.box("header", headline, "header"))
            )
            inner_headline = ""
        after_article = self.some(
            self.comments, self.comments, self.related, self.advert, self.form
        )
        after_article += self.maybe(0.1, self.notice())
        tail, after_article = (
            (after_article, "") if self.chance(0.25) else ("", after_article)
        )
        content = (
            self.maybe(0.98, outer_headline + self.article(inner_headline, tail))
            + after_article
        )
        if self.chance(0.1):
            content = self.box(
                "content", self.loose(self.prose(_ARTICLE, 15)), "article"
            )
        if self.chance(self.boxed / 2):
            content = self.box(
                "content", self.some(self.menu, self.advert) + content, "main"
            )
        build_left, build_right = self.choices(
            (self.sidebar, self.menu, self.advert), (4, 1, 1), k=2
        )
        columns = [
            self.maybe(0.3, build_left()),
            content,
            self.maybe(0.55, build_right()),
        ]
        if self.chance(0.15):
            columns[-1] = self.choice((columns[-1], self.loose(self.prose(_OTHER, 15))))
            content = f"<table><tr><td>{'<td>'.join(columns)}</table>"
        else:
            content = self.wrapped("".join(columns))
        top = self.some(self.notice, self.advert) + self.maybe(0.6, self.masthead())
        top += self.maybe(0.75, self.menu()) + self.some(
            self.advert, self.notice, self.form
        )
        bottom = self.some(self.comments, self.related, self.advert, self.form)
        bottom += self.maybe(0.85, self.footer()) + self.some(self.notice)
        page = self.wrapped(self.maybe(0.9, top) + content + self.maybe(0.9, bottom))
        return self.tagged("form", f"<input>{page}") if self.chance(0.05) else page

    def article(self, headline: str, tail: str) -> str:
        if headline and self.chance(0.25):
            byline = self.maybe(0.5, self.tagged("p", self.title(_ARTICLE)))
            headline = self.box("header", headline + byline, "header")
        if self.chance(0.25):
            template = self.box(self.choice(("content", "")), "{}", "section")
            body = "".join(self.section(template) for _ in range(self.randint(1, 4)))
            if self.chance(0.2):
                lead_section = template.format(headline + self.flow())
                return lead_section + self.maybe(0.5, self.advert()) + body + tail
        else:
            body = self.flow()
        body = (
            headline + (self.box("content", body) if self.chance(0.35) else body) + tail
        )
        return self.box("content", body, "article") if self.chance(self.boxed) else body

    def section(self, template: str) -> str:
        inner_html = self.maybe(0.6, self.heading(_ARTICLE))
        inner_html += self.inset() if self.chance(0.25) else self.flow()
        return template.format(inner_html) + self.maybe(0.2, self.advert())

    def flow(self) -> str:
        inset_prob = self.choice((0, 0.15, 0.4))
        boilerplate_prob = self.choice((0, 0, 0.15))
        parts = [self.inset() if self.chance(inset_prob) else self.paragraph()]
        for _ in range(int(self.expovariate(1 / 6))):
            if self.chance(boilerplate_prob):
                builders = (
                    self.advert,
                    self.advert,
                    self.notice,
                    self.related,
                    self.form,
                    self.menu,
                )
                parts.append(self.choice(builders)())
            if self.chance(inset_prob):
                parts.append(self.inset())
            parts.append(self.paragraph())
        return "".join(parts) + self.maybe(inset_prob, self.inset())

    def paragraph(self) -> str:
        text = self.prose(_ARTICLE, 50)
        if self.chance(0.25):
            text += f" {self.link(_ARTICLE)} {self.prose(_ARTICLE, 15)}"
        if self.chance(0.05):
            return self.tagged(
                "p", self.choice((self.remark(_ARTICLE), f"<a href>{text}</a>"))
            )
        return text if self.chance(0.02) else self.paragraph_shell.format(text)

    def inset(self) -> str:
        build_entry = self.choice(
            (self.title, self.remark, partial(self.prose, typical_words=40))
        )
        entries = [build_entry(_ARTICLE) for _ in range(self.randint(2, 6))]
        rows = "".join(f"<tr><td>{cell}<td>{_ARTICLE}" for cell in entries)
        paragraphs = "".join(self.paragraph() for _ in range(self.randint(1, 3)))
        table = self.tagged("table", rows)
        code = self.tagged("pre", entries[0])
        return self.choice(
            (
                self.heading(_ARTICLE) + self.paragraph(),
                self.heading(_ARTICLE) + self.paragraph(),
                self.listed(entries),
                self.choice((table, code)),
                self.box("", self.choice((table, code))),
                self.box("", self.prose(_ARTICLE, 40)),
                self.box(
                    "", self.maybe(0.3, self.tagged("div", entries[0])) + paragraphs
                ),
                self.tagged("blockquote", self.tagged("p", self.prose(_ARTICLE, 25))),
                self.tagged("blockquote", entries[0]),
                self.tagged("figure", self.tagged("figcaption", self.title(_ARTICLE))),
            )
        )

    def masthead(self) -> str:
        site_name = self.choice((self.link(), self.words(_OTHER, self.randint(1, 3))))
        logo = self.tagged(self.choice(("div", "div", "p", "h1")), site_name)
        tagline = self.maybe(0.4, self.tagged("p", self.title()))
        return self.box(
            "header", logo + tagline + self.some(self.menu, self.form), "header"
        )

    def menu(self) -> str:
        links = [self.link() for _ in range(self.randint(2, 9))]
        entries = self.listed(links) if self.chance(0.6) else " | ".join(links)
        return (
            self.box("menu", entries, "nav")
            if self.chance(self.boxed)
            else f"<hr>{entries}<hr>"
        )

    def advert(self) -> str:
        text = self.prose(_OTHER, 12)
        text = self.choice((text, f"<a href>{text}</a>", f"{text} {self.link()}"))
        return self.aside("advert", text, self.choice(("div", "div", "aside")))

    def notice(self) -> str:
        action = self.choice(("", "<button></button>", self.link()))
        return self.aside("notice", f"{self.prose(_OTHER, 22)} {action}")

    def aside(self, hint: str, text: str, semantic_tag: str = "div") -> str:
        """Render short text in a container, or among the paragraphs with an identifying class."""
        if self.chance(0.25 * self.named):
            class_and_text = f"class={self.choice(WORDS_BY_HINT[hint].split())}>{text}"
            return self.choice(
                (f"<p {class_and_text}</p>", f"<hr><span {class_and_text}</span><hr>")
            )
        return self.box(hint, self.loose(text), semantic_tag)

    def form(self) -> str:
        return self.box(
            "extra", f"{self.loose(self.title())}<input><button></button>", "form"
        )

    def related(self) -> str:
        links = [f"<a href>{self.title()}</a>" for _ in range(self.randint(2, 5))]
        teasers = (
            self.box(
                "extra", f"<h3>{link}</h3><p>{self.prose(_OTHER, 20)}</p>", "article"
            )
            for link in links
        )
        entries = "".join(teasers) if self.chance(0.35) else self.listed(links)
        tag = self.choice(("aside", "section"))
        return self.box("extra", self.maybe(0.7, self.heading()) + entries, tag)

    def sidebar(self) -> str:
        about = self.maybe(0.6, self.heading()) + self.tagged(
            "p", self.prose(_OTHER, 35)
        )
        widgets = self.some(
            self.related, self.related, self.menu, self.advert, self.form
        )
        return self.box(
            "side", self.maybe(0.5, about) + widgets if widgets else about, "aside"
        )

    def comments(self) -> str:
        comment_template = self.box(
            "comment", "{}", self.choice(("article", "div", "li"))
        )
        author_template = self.choice(
            ("<div>{}</div>", "{}<br><br>", "<a href>{}</a>", "<h4>{}</h4>")
        )
        # Omit author names only when the markup identifies the thread as comments.
        author_template = (
            "" if self.named == 1 and self.chance(0.4) else author_template
        )
        body_template = self.choice(
            ("<p>{}</p>", "<p>{}</p>", "{}", "<p>{}</p><a href>z</a>")
        )
        thread = "".join(
            comment_template.format(
                author_template.format(self.words(_OTHER, 2))
                + body_template.format(self.prose(_OTHER, 35))
            )
            for _ in range(self.randint(1, 8))
        )
        if self.chance(0.1):
            return thread
        thread = self.maybe(0.7, self.heading()) + thread + self.some(self.form)
        return self.box("comment", thread, "section")

    def footer(self) -> str:
        text = self.loose(self.maybe(0.7, "© ") + self.prose(_OTHER, 12))
        if not self.chance(self.boxed):
            return f"<hr>© {self.prose(_OTHER, 8)}<hr>"
        return self.box("footer", self.some(self.menu) + text, "footer")

    def wrapped(self, inner_html: str) -> str:
        """Wrap HTML in up to two layout containers, whose names may refer to nearby boilerplate."""
        for _ in range(self.choice((0, 0, 1, 1, 2))):
            inner_html = self.box(
                self.choices(("", "content", "side", "menu"), (8, 4, 2, 1))[0],
                inner_html,
            )
        return inner_html

    def box(self, hint: str, inner_html: str, semantic_tag: str = "div") -> str:
        tag = semantic_tag if self.chance(self.semantic) else "div"
        hint_prob = self.named if tag in ("div", "section", "li") else self.named / 2
        element_id = (
            self.choice(WORDS_BY_HINT[hint].split())
            if hint and self.chance(hint_prob)
            else f"x{hint}"
        )
        id_suffix = self.maybe(0.1 * hint_prob, " content")
        return (
            f'<{tag} class="x{hint}" id="{element_id}{id_suffix}">{inner_html}</{tag}>'
        )

    def some(self, *builders) -> str:
        selected = dict.fromkeys(
            builder for builder in builders if self.chance(self.clutter)
        )
        return "".join(builder() for builder in selected)

    def listed(self, entries: list[str]) -> str:
        return self.tagged("ul", "".join(f"<li>{entry}" for entry in entries))

    def loose(self, text: str) -> str:
        return self.tagged("p", text) if self.chance(0.5) else text

    def heading(self, letter: str = _OTHER) -> str:
        return self.tagged(self.choice(("h2", "h3")), self.title(letter))

    def link(self, letter: str = _OTHER, max_words: int = 3) -> str:
        return f"<a href>{self.words(letter, self.randint(1, max_words))}</a>"

    def remark(self, letter: str) -> str:
        return f"{self.maybe(0.6, self.link(letter, 8))} {self.prose(letter, 8)}"

    def title(self, letter: str = _OTHER) -> str:
        return (
            self.prose(letter, 7)
            if self.chance(0.4)
            else self.words(letter, self.randint(1, 9))
        )

    def prose(self, letter: str, typical_words: int) -> str:
        remaining_words = 1 + int(typical_words * self.lognormvariate(-0.3, 1.1))
        sentences = []
        while remaining_words > 0:
            length = min(self.randint(2, 18), remaining_words)
            sentences.append(f"{self.words(letter, length)}.")
            remaining_words -= length
        return " ".join(sentences)

    def words(self, letter: str, count: int) -> str:
        return " ".join([letter * self.randint(3, 7)] * count)

    def maybe(self, probability: float, fragment: str) -> str:
        return fragment if self.chance(probability) else ""

    def chance(self, probability: float) -> bool:
        return self.random() < probability

    @staticmethod
    def tagged(tag: str, inner_html: str) -> str:
        return f"<{tag}>{inner_html}</{tag}>"
