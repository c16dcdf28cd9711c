"""Generate synthetic training pages with labelled main content by embedding articles in random layouts.

Layouts vary in markup (landmark elements, classes, or neither) and in the boilerplate around and within the article.
Apart from occasional cue words, boilerplate text is sampled from other articles so that topic does not leak the label.
"""

import random
import string
from collections.abc import Callable, Sequence
from html import escape

from triplemill.llm.html_blocks import Block, extract_leaf_blocks
from triplemill.llm.page_parts import PAGE_PARTS

# Words typical of each page part, in English, German, French and Spanish.
_CUE_WORDS = {
    "menu": "about accueil contact home inicio kontakt login menu next previous startseite",
    "footer": "© © © copyright datenschutz derechos droits impressum privacy reserved. rights terms",
    "sidebar": "archive categories popular recommended related tags trending",
    "notice": "accept accepter aceptar akzeptieren consent cookie cookies cookies. javascript",
    "advert": "advertisement advertisement: anzeige buy publicidad publicité sponsored sponsored:",
    "form": "abonnieren e-mail email newsletter password search submit subscribe suscríbete",
    "sharing": "compartir follow partager print share teilen tweet",
    "comments": "ago antworten comentarios comment commentaires comments kommentare replies reply says: wrote:",
}

# Site markup styles, as (probability of a landmark element, probability of a descriptive class name).
_MARKUP_PROBS = [
    (0.9, 1),
    (0.5, 1),
    (0.5, 1),
    (0, 1),
    (0, 1),
    (0, 0.8),
    (1, 0),
    (0.6, 0),
    (0, 0),
    (0, 0),
]

# Probability of each part appearing before, within and after the article.
_BEFORE_ARTICLE_PROBS = {
    "notice": 0.3,
    "header": 0.6,
    "menu": 0.8,
    "form": 0.15,
    "advert": 0.4,
    "sidebar": 0.25,
}
_WITHIN_ARTICLE_PROBS = {
    "advert": 0.06,
    "sidebar": 0.03,
    "sharing": 0.02,
    "form": 0.02,
    "notice": 0.01,
}
_AFTER_ARTICLE_PROBS = {
    "sharing": 0.2,
    "advert": 0.2,
    "comments": 0.45,
    "form": 0.25,
    "sidebar": 0.4,
    "footer": 0.8,
    "notice": 0.2,
}

# Probability of each part having its own <h1> heading.
_HEADING_PROBS = {"header": 0.5, "sidebar": 0.25, "comments": 0.25, "footer": 0.25}

# Article wrappers whose tag or class names describe the page layout rather than their own content.
_WRAPPER_TEMPLATES = [
    "<form>{}</form>",
    '<form id="page">{}</form>',
    '<div class="has-sidebar">{}</div>',
    '<div class="content with-ads">{}</div>',
    '<div class="no-sidebar">{}</div>',
]

# Private-use character that marks article text until the page has been split into blocks.
_SENTINEL_CHAR = chr(0xE000)


def generate_labelled_page(
    article: Sequence[str], words: Sequence[str], rng: random.Random
) -> tuple[list[Block], list[bool]]:
    """Generate a random page around an article, and return its blocks and labels (True for article content)."""
    blocks = extract_leaf_blocks(_LayoutGenerator(words, rng).page(article))
    labels = [block.text.startswith(_SENTINEL_CHAR) for block in blocks]
    return [
        block._replace(text=block.text.removeprefix(_SENTINEL_CHAR) or _SENTINEL_CHAR)
        for block in blocks
    ], labels


def generate_article(rng: random.Random) -> list[str]:
    """Generate a heading followed by paragraphs of random words."""

    def make_sentence() -> str:
        return " ".join(
            _random_word(rng) for _ in range(rng.randint(2, 16))
        ).capitalize()

    paragraphs = (
        " ".join(f"{make_sentence()}." for _ in range(rng.randint(1, 7)))
        for _ in range(rng.randint(1, 9))
    )
    return [make_sentence(), *paragraphs]


class _LayoutGenerator:
    def __init__(self, words: Sequence[str], rng: random.Random):
        self._words, self._draw = words, rng
        self._landmarks, self._classes = rng.choice(_MARKUP_PROBS)

    def page(self, article: Sequence[str]) -> str:
        if self._chance(0.05):
            return self._article(article, in_marked_element=False)
        is_marked = self._is_marked("article")
        if is_marked and self._chance(0.12):
            before = self._some({"header": 1})
            after = self._some(dict.fromkeys(["comments", "sidebar", "footer"], 0.5))
            return "".join(
                [
                    *before,
                    self._wrap("article", self._article(article, is_marked)),
                    *after,
                ]
            )
        after = self._some(_AFTER_ARTICLE_PROBS)
        nested_end = (
            self._draw.randint(0, len(after))
            if self._classes == 1 and self._chance(0.4)
            else 0
        )
        main = self._wrap(
            "article", self._article(article, is_marked) + "".join(after[:nested_end])
        )
        sibling_end = self._draw.randint(nested_end, len(after))
        middle = self._perhaps_in(
            self._draw.choice(["neutral", "article"]),
            main + "".join(after[nested_end:sibling_end]),
        )
        sections = (
            "".join(self._some(_BEFORE_ARTICLE_PROBS)),
            middle,
            "".join(after[sibling_end:]),
        )
        wrapper_template = (
            self._draw.choice(_WRAPPER_TEMPLATES) if self._chance(0.15) else "{}"
        )
        return wrapper_template.format(
            self._perhaps_in(
                "neutral",
                "".join(self._perhaps_in("neutral", section) for section in sections),
            )
        )

    def _article(self, article: Sequence[str], in_marked_element: bool) -> str:
        heading, *paragraphs = (_SENTINEL_CHAR + escape(text) for text in article)
        title_templates = ["<h1>{}</h1>"] * 9 + ["<h2>{}</h2>"] * 4 + ["<p>{}</p>"]
        title_templates += ["<header><h1>{}</h1></header>"] * 2 * in_marked_element
        plain_template = self._draw.choice(
            ["<p>{}</p>"] * 8
            + ["<p>{}", "<div>{}</div>"] * 2
            + ["<div><p>{}</p></div>"]
        )
        inline_templates = [
            f"<p><{tag}>{{}}</{tag}></p>" for tag in ("b", "em", "i", "span", "strong")
        ]
        quote_templates = [
            "<blockquote>{}</blockquote>",
            "<blockquote><p>{}</p></blockquote>",
            "<pre><code>{}</code></pre>",
        ]
        paragraph_templates = [plain_template] * 32 + [
            *inline_templates,
            *quote_templates,
            "<ul><li>{}</li></ul>",
            "<section><p>{}</p></section>",
        ]
        body = []
        for paragraph in paragraphs:
            if self._chance(0.1):
                body.append(
                    "<{0}>{1}</{0}>".format(
                        self._draw.choice(["h2", "h3"]),
                        _SENTINEL_CHAR + self._text(2, 7),
                    )
                )
            if self._chance(0.05):
                body.append(self._list(lambda: _SENTINEL_CHAR + self._text(2, 10)))
            if self._chance(0.03):
                body.append(self._table(lambda: _SENTINEL_CHAR + self._text(1, 4)))
            link = (
                f" <a>{self._text(1, 3)}</a> {self._text(1, 6)}."
                if self._chance(0.15)
                else ""
            )
            body.append(self._draw.choice(paragraph_templates).format(paragraph + link))
            body.extend(
                self._some(
                    {
                        part: prob
                        for part, prob in _WITHIN_ARTICLE_PROBS.items()
                        if self._is_marked(part)
                    }
                )
            )
        title_html = self._draw.choice(title_templates).format(heading)
        if body and self._chance(0.12):
            title_html = f"<div>{title_html}{body.pop(0)}</div>"
        return title_html + self._perhaps_in("article", "".join(body))

    def _is_marked(self, part: str) -> bool:
        return self._classes == 1 or (
            self._landmarks == 1 and bool(PAGE_PARTS[part][0])
        )

    def _some(self, part_probs: dict[str, float]) -> list[str]:
        parts = [
            self._wrap(part, self._furniture(part))
            for part, prob in part_probs.items()
            if self._chance(prob)
        ]
        return (
            self._draw.sample(parts, len(parts))
            if parts and self._chance(0.3)
            else parts
        )

    def _furniture(self, part: str) -> str:
        def make_text(min_words: int, max_words: int) -> str:
            words = self._text(min_words, max_words).split() or [""]
            if part in _CUE_WORDS and self._chance(0.3):
                words[self._draw.randrange(len(words))] = self._draw.choice(
                    _CUE_WORDS[part].split()
                )
            return " ".join(words)

        def make_link(max_words: int) -> str:
            return f"<a>{make_text(1, max_words)}</a>"

        def make_paragraph(max_words: int) -> str:
            return paragraph_template.format(make_text(3, max_words))

        def make_comments() -> str:
            author_template = self._draw.choice(
                [
                    "",
                    "",
                    "<div><a>{}</a></div>",
                    "<b>{}</b>",
                    "<span>{}</span>",
                    "<p>{}</p>",
                ]
            )
            comments = [
                author_template.format(make_text(1, 3)) + make_paragraph(60)
                for _ in range(self._draw.randint(1, 8))
            ]
            wrapper_template = self._wrap(
                self._draw.choice(["comments", "comments", "neutral", "article"]), "{}"
            )
            return "".join(map(wrapper_template.format, comments))

        paragraph_template = self._draw.choice(
            ["<p>{}.</p>", "<p>{}.</p>", "<p>{}</p>", "<div>{}.</div>", "{}.", "{}"]
        )
        heading = "<{0}>{1}</{0}>".format(
            self._draw.choice(["h2", "h3", "h4"]), make_text(1, 3)
        ) * self._chance(0.5)
        if self._is_marked(part) and self._chance(_HEADING_PROBS.get(part, 0)):
            # Hard negative: only the markup distinguishes this part from an article.
            num_paragraphs = (
                0 if part == "header" else self._draw.choice([1, 2, 3, 6, 16])
            )
            return f"<h1>{make_text(1, 12)}</h1>" + "".join(
                f"<p>{make_text(3, 60)}.</p>" for _ in range(num_paragraphs)
            )
        match part:
            case "menu" | "sharing":
                return (
                    self._list(lambda: make_link(2))
                    if self._chance(0.7)
                    else " | ".join(make_link(2) for _ in range(4))
                )
            case "header":
                return self._draw.choice(
                    [
                        make_link(3),
                        f"<h1>{make_link(3)}</h1>",
                        make_paragraph(8),
                        make_link(3) + make_paragraph(12),
                    ]
                )
            case "sidebar":
                links = self._list(lambda: make_link(9))
                return heading + self._draw.choice(
                    [
                        links,
                        links + make_paragraph(40),
                        make_paragraph(50),
                        make_link(8) + make_paragraph(30),
                    ]
                )
            case "comments":
                return heading + make_comments()
            case "form":
                return f"{heading}{make_paragraph(15) * self._chance(0.5)}<label>{make_text(1, 4)}</label><button>OK</button>"
        controls = self._draw.choice(
            [
                "",
                "",
                "",
                make_link(3),
                "<button>OK</button>",
                self._list(lambda: make_link(2)),
            ]
        )
        return (
            make_paragraph(30) + controls
            if self._chance(0.7)
            else controls + make_paragraph(30)
        )

    def _wrap(self, part: str, html: str) -> str:
        landmark_tags, class_names = (choices.split() for choices in PAGE_PARTS[part])
        tag = (
            self._draw.choice(landmark_tags)
            if landmark_tags and self._chance(self._landmarks)
            else None
        )
        class_name = (
            self._draw.choice(class_names) if self._chance(self._classes) else ""
        )
        class_attr = "" if tag and self._chance(0.7) else f' class="{class_name}"'
        tag = tag or self._draw.choice(["div"] * 8 + ["section", "td"])
        element = f"<{tag}{class_attr}>{self._perhaps_in('neutral', html)}</{tag}>"
        return f"<table><tr>{element}</tr></table>" if tag == "td" else element

    def _perhaps_in(self, part: str, html: str) -> str:
        return self._wrap(part, html) if self._chance(0.25) else html

    def _list(self, make_item: Callable[[], str]) -> str:
        tag = self._draw.choice(["ul", "ul", "ol"])
        items = "".join(
            f"<li>{make_item()}</li>" for _ in range(self._draw.randint(2, 6))
        )
        return f"<{tag}>{items}</{tag}>"

    def _table(self, make_cell: Callable[[], str]) -> str:
        rows = (
            "".join(f"<{tag}>{make_cell()}" for _ in range(3))
            for tag in (self._draw.choice(["th", "td"]), "td")
        )
        return f"<table><tr>{'<tr>'.join(rows)}</table>"

    def _text(self, min_words: int, max_words: int) -> str:
        num_words = self._draw.randint(min_words, max_words)
        start = self._draw.randint(0, max(0, len(self._words) - num_words))
        return escape(" ".join(self._words[start : start + num_words]))

    def _chance(self, probability: float) -> bool:
        return self._draw.random() < probability


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
