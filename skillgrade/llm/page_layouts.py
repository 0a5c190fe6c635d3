"""Synthetic HTML pages with known main text, used to train the extractor when no labelled pages are available.

The words are random filler. The goal is layout variety: semantic tags, descriptive class names, opaque class
names or tables, with typical boilerplate (menus, notices, adverts, sidebars, forms, comments) in and around the article.
"""

import random
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skillgrade.session import register_module_by_value

register_module_by_value(__name__)

# Maps each page part to its semantic tag and common class names.
_PARTS = {
    "article": (
        "article",
        "post entry-content article-body story main-content content",
    ),
    "main": ("main", "main content page-body primary"),
    "wrapper": ("div", "wrapper container page row layout has-sidebar"),
    "menu": ("nav", "menu navbar breadcrumbs pagination main-nav"),
    "header": ("header", "header masthead topbar site-header"),
    "title": ("header", "entry-header post-head title"),
    "footer": ("footer", "footer site-footer legal bottom"),
    "sidebar": ("aside", "sidebar widget rail secondary"),
    "notice": ("div", "cookie-banner consent notice alert popup"),
    "advert": ("div", "ad advert sponsored promo ad-slot"),
    "form": ("form", "newsletter search signup"),
    "comments": ("section", "comments discussion responses"),
    "comment": ("article", "comment reply comment-body"),
    "teaser": ("aside", "related-posts share social tags trending"),
    "byline": ("div", "byline post-meta author"),
}
# Topic words that are also page part names, and CSS classes used by subheadings within an article.
_TOPIC_WORDS = "advertising author comment cookie discussion feedback form legal popular related search side social"
_HEADING_CLASSES = "section-header section-head sub-header heading subtitle"


def sample_layouts(spark: SparkSession, n_pages: int = 2000) -> DataFrame:
    """Generate ``n_pages`` deterministic rows of ``html`` and its main ``text``."""
    return spark.range(n_pages).mapInArrow(
        _generate_page_batches, "html string, text string"
    )


def _generate_page_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        html, text = zip(*(sample_page(seed) for seed in batch["id"].to_pylist()))
        yield pa.record_batch({"html": html, "text": text})


def sample_page(seed: int) -> tuple[str, str]:
    """Generate a page from ``seed`` and return its HTML and main text."""
    generator = _PageGenerator(random.Random(seed))
    return generator.html(), "\n".join(generator.main_text)


class _PageGenerator:
    def __init__(self, rng: random.Random):
        self._rng = rng
        self._style = rng.choice(
            ["semantic"] * 4 + ["named"] * 4 + ["opaque"] * 2 + ["tables"]
        )
        self._paragraph_words = rng.choice([12, 40, 80, 150])
        self.main_text = []

    def html(self) -> str:
        if self._rng.random() < 0.04:
            return self._perhaps_in(
                "article", self._several(1, 3, lambda: self._block("p", 1, 20, "."))
            )
        top = (
            self._some(0.4, self._notice)
            + self._some(0.6, self._header, self._menu)
            + self._some(0.4, self._advert)
        )
        middle = self._some(0.96, self._article) + self._some(
            0.3, self._teaser, self._form, self._advert
        )
        middle += self._some(0.45, self._comments)
        middle = self._perhaps_in("main", middle, 0.4)
        middle = self._perhaps_in(
            "wrapper",
            self._some(0.25, self._sidebar) + middle + self._some(0.4, self._sidebar),
        )
        bottom = (
            self._some(0.15, self._comments)
            + self._some(0.85, self._footer)
            + self._some(0.2, self._notice)
        )
        body = middle if self._rng.random() < 0.05 else top + middle + bottom
        return self._perhaps_in("form", self._perhaps_in("wrapper", body), 0.03)

    def _some(self, chance: float, *builders: Callable[[], str]) -> str:
        return "".join(builder() for builder in builders if self._rng.random() < chance)

    def _several(
        self, min_count: int, max_count: int, builder: Callable[[], str]
    ) -> str:
        return "".join(
            builder() for _ in range(self._rng.randint(min_count, max_count))
        )

    def _part(self, part: str, content: str, is_labelled: bool = False) -> str:
        tag, class_names = _PARTS[part]
        if self._style == "tables" and not is_labelled:
            cell = self._rng.choice(["<td>{}</td>", "<tr><td>{}</td></tr>"]).format(
                content
            )
            return f"<table>{content if '</td>' in content else cell}</table>"
        if (
            self._style == "semantic"
            and tag != "div"
            and (not part.startswith("comment") or self._rng.random() < 0.1)
        ):
            return f"<{tag}>{content}</{tag}>"
        is_opaque = not is_labelled and (
            self._style == "opaque" or self._rng.random() < 0.08
        )
        if (part != "form" or is_labelled) and (
            self._style != "semantic" or tag == "div"
        ):
            tag = self._rng.choice(["div", "div", "section" if "<" in content else "p"])
        # Only parts identifiable by their structure get an ambiguous id that could also be a topic name.
        ambiguous_ids = ['id="{}-other"'] * (
            part in ("menu", "form", "teaser", "comments")
        )
        attr = self._rng.choice(['class="{}"'] * 4 + ['id="{}"'] * 2 + ambiguous_ids)
        return f"<{tag} {attr.format('x1' if is_opaque else self._rng.choice(class_names.split()))}>{content}</{tag}>"

    def _perhaps_in(self, part: str, content: str, chance: float = 0.5) -> str:
        return self._part(part, content) if self._rng.random() < chance else content

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"{self._rng.getrandbits(20):x}"
            for _ in range(self._rng.randint(min_words, max_words))
        )

    def _prose(self, min_words: int, max_words: int) -> str:
        return self._rng.choice(
            ["<p>{}.</p>", "<p>{}.</p>", "<div>{}.</div>", "{}. "]
        ).format(self._words(min_words, max_words))

    def _caption(self) -> str:
        return self._rng.choice(
            ["<h2>{}</h2>", "<h3>{}</h3>", "<div>{}</div>", ""]
        ).format(self._words(1, 4))

    def _links(self, max_words: int = 2) -> str:
        wrapper, item = self._rng.choice(
            [("<ul>{}</ul>", "<li>{}</li>")] * 2
            + [("{}", "{} | "), ("{}", "<p>{}</p>")]
        )
        return wrapper.format(
            self._several(
                1, 8, lambda: item.format(f"<a>{self._words(1, max_words)}</a>")
            )
        )

    def _menu(self, is_labelled: bool = False) -> str:
        return self._part("menu", self._links(), is_labelled)

    def _header(self) -> str:
        template = self._rng.choice(
            [
                "<h1><a>{}</a></h1>",
                "<h1>{}</h1>",
                "<div>{}</div>",
                "<a>{}</a>",
                "<p>{}</p>",
            ]
        )
        extras = self._some(0.4, lambda: self._prose(3, 12), self._menu, self._form)
        return self._part("header", template.format(self._words(1, 3)) + extras)

    def _footer(self, is_labelled: bool = False) -> str:
        links = self._some(0.3, self._links) + self._some(
            0.3, lambda: f"<a>{self._words(1, 3)}</a>"
        )
        legal_text = self._several(
            1, 2, lambda: self._prose(2, self._rng.choice([8, 40]))
        )
        return self._part(
            "footer",
            self._rng.choice([links + legal_text, legal_text + links]),
            is_labelled,
        )

    def _notice(self, is_labelled: bool = False) -> str:
        button = self._rng.choice(["<button>ok</button>", "<a>ok</a>", ""])
        return self._part("notice", self._prose(8, 50) + button, is_labelled)

    def _advert(self, is_labelled: bool = False) -> str:
        return self._part(
            "advert",
            self._prose(2, 30) + self._some(0.3, lambda: "<a>more</a>"),
            is_labelled,
        )

    def _form(self, is_labelled: bool = False) -> str:
        return self._part(
            "form",
            self._caption() + self._prose(2, 25) + "<input><button>go</button>",
            is_labelled,
        )

    def _teaser(self, is_labelled: bool = False) -> str:
        summaries = self._several(
            2,
            4,
            lambda: f"<div><h3><a>{self._words(3, 9)}</a></h3>{self._prose(8, 35)}</div>",
        )
        return self._part(
            "teaser",
            self._caption() + self._rng.choice([self._links(9), summaries]),
            is_labelled,
        )

    def _sidebar(self, is_labelled: bool = False) -> str:
        def build_widget() -> str:
            content = self._caption() + self._rng.choice(
                [self._links(7), self._prose(10, 70)]
            )
            return self._rng.choice(["<div>{}</div>", "{}"]).format(content)

        return self._part(
            "sidebar",
            self._several(1, 3, build_widget)
            + self._some(0.2, self._advert, self._form),
            is_labelled,
        )

    def _comments(self, is_labelled: bool = False) -> str:
        author_template = self._rng.choice(
            ["<div><a>{}</a></div>", "<b>{}</b>", "<p>{}</p>", "<h4>{}</h4>", ""]
        )
        reply = self._rng.choice(["<a>reply</a>", ""])
        is_list = self._rng.random() < 0.3

        def build_comment() -> str:
            content = (
                author_template.format(self._words(1, 4))
                + self._several(1, 2, lambda: self._prose(3, 80))
                + reply
            )
            return f"<li>{content}</li>" if is_list else self._part("comment", content)

        thread = ("<ol>{}</ol>" if is_list else "{}").format(
            self._several(1, 7, build_comment)
        )
        return self._part(
            "comments",
            self._caption() + thread + self._some(0.3, self._form),
            is_labelled,
        )

    def _block(
        self,
        tag: str,
        min_words: int,
        max_words: int,
        suffix: str = "",
        link_chance: float = 0.01,
    ) -> str:
        content = (
            self._words(min_words, max_words)
            + self._some(0.15, lambda: f" <a>{self._words(1, 5)}</a>")
            + suffix
        )
        self.main_text.append(re.sub("</?a>", "", content))
        content = (
            self._some(link_chance, lambda: f"<a>{self.main_text[-1]}</a>") or content
        )
        return f"<{tag}>{content}</{tag}>" if tag else f"{content}<br><br>"

    def _anchor(self, chance: float) -> str:
        """With probability ``chance``, return a topic-based id attribute that may resemble a page part name."""
        template = self._rng.choice(
            ["{}-topic", "{}-topic", "topic-and-{}", "topic", "{}"]
        )
        return self._some(
            chance,
            lambda: f' id="{template.format(self._rng.choice(_TOPIC_WORDS.split()))}"',
        )

    def _subheading(self) -> str:
        heading = self._block("h2", 1, 9)
        class_attr = f' class="{self._rng.choice(_HEADING_CLASSES.split())}"'
        if self._rng.random() < 0.15:
            return self._rng.choice(
                [f"<header>{heading}</header>", f"<div{class_attr}>{heading}</div>"]
            )
        return heading.replace(
            "<h2>", f"<h2{self._anchor(0.3)}{self._some(0.3, lambda: class_attr)}>"
        )

    def _article(self) -> str:
        tag = self._rng.choice(["p"] * 8 + ["div", ""])

        def build_paragraph() -> str:
            return self._block(
                tag, 1, self._paragraph_words, self._rng.choice([".", ".", ".", ""])
            )

        def build_row() -> str:
            return f"<tr>{self._several(2, 3, lambda: self._block('td', 1, 5))}</tr>"

        def build_section() -> str:
            wrapper = self._rng.choice(["section", "section", "div"])
            return f"<{wrapper}{self._anchor(0.7)}>{self._subheading()}{self._several(1, 4, build_paragraph)}</{wrapper}>"

        def build_boilerplate() -> str:
            part_builders = (
                self._advert,
                self._teaser,
                self._form,
                self._sidebar,
                self._notice,
                self._footer,
                self._menu,
            )
            return self._rng.choice([*part_builders, self._advert])(is_labelled=True)

        optional_builders = [
            self._subheading,
            lambda: f"<ul>{self._several(2, 5, lambda: self._block('li', 1, 20))}</ul>",
            lambda: f"<ul>{self._several(2, 4, lambda: self._block('li', 2, 9, link_chance=0.7))}</ul>",
            lambda: f"<blockquote>{self._block('p', 5, 50, '.')}</blockquote>",
            lambda: self._block(self._rng.choice(["pre", "blockquote"]), 3, 40),
            lambda: f"<figure><img>{self._block('figcaption', 3, 15)}</figure>",
            lambda: f"<table>{self._several(1, 3, build_row)}</table>",
            build_section,
            build_section,
            lambda: f"<div>{self._several(1, 3, build_paragraph)}</div>",
            build_boilerplate,
            build_boilerplate,
        ]
        builders = [build_paragraph] * 8 + self._rng.sample(
            optional_builders, self._rng.choice([0, 2, 5])
        )
        title = self._some(
            0.9, lambda: self._block(self._rng.choice(["h1"] * 4 + ["h2"]), 1, 12)
        )
        title += self._some(
            0.2, lambda: self._part("byline", self._words(2, 8), is_labelled=True)
        )
        body = build_paragraph() + self._several(
            0, self._rng.choice([1, 5, 12, 25]), lambda: self._rng.choice(builders)()
        )
        body = self._rng.choice(
            ["{}", "{}", "<div>{}</div>", '<div class="entry-content">{}</div>']
        ).format(body)
        body += self._some(0.2, build_boilerplate) + self._some(
            0.1, lambda: self._comments(is_labelled=True)
        )
        title = self._perhaps_in("title", title, 0.2)
        if self._rng.random() < 0.1:
            return title + self._part("article", body)
        return self._perhaps_in("article", title + body, 0.93)
