"""Synthetic training data for the default extraction model: generated articles in common web page layouts.

The words are random strings. The model learns from DOM structure, text density and element names.
"""

import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tallylake.sources.shipping import ship_package

# Maps each page component to its semantic HTML tag and its common class, id or role values.
LAYOUT_COMPONENTS = {
    "wrapper": (
        "div",
        "page wrapper container site layout row col-8 inner grid has-sidebar no-ads primary content",
    ),
    "main": ("main", "main main-content content content-area primary site-main"),
    "article": (
        "article",
        "article post entry story blog-post news-item hentry content main-text",
    ),
    "body": (
        "section",
        "entry-content post-body articleBody story-text rich-text prose body section chapter",
    ),
    "title": ("header", "entry-header post-title headline article-head"),
    "byline": ("footer", "byline meta post-meta author-bio entry-footer tags dateline"),
    "header": ("header", "header site-header masthead topbar banner logo branding"),
    "menu": (
        "nav",
        "nav menu navbar navigation main-menu breadcrumb breadcrumbs pagination pager toc links",
    ),
    "sidebar": (
        "aside",
        "sidebar widget side rail complementary related related-posts recommended popular teaser",
    ),
    "footer": (
        "footer",
        "footer site-footer contentinfo colophon copyright bottom legal foot",
    ),
    "notice": (
        "dialog",
        "cookie-banner cookies consent notice gdpr alert popup modal overlay disclaimer paywall",
    ),
    "advert": (
        "aside",
        "ad ads advert advertisement ad-slot sponsor sponsored-content promo adsbygoogle",
    ),
    "sharing": ("div", "share social share-buttons sharing toolbar follow"),
    "form": ("form", "newsletter subscribe signup search login comment-form"),
    "comments": (
        "section",
        "comments comment-list discussion responses replies thread reader-comments feedback",
    ),
    "comment": ("article", "comment reply comment-body user-comment"),
}


def generate_synthetic_pages(spark: SparkSession, num_pages: int) -> DataFrame:
    """Generate a deterministic DataFrame of ``html`` pages labelled with their main ``text``."""
    ship_package(spark)

    @arrow_udf("html string, text string")
    def generate_pages(seeds: pa.Array) -> pa.Array:
        return pa.array(
            [
                dict(zip(("html", "text"), _PageGenerator(seed).page()))
                for seed in seeds.to_pylist()
            ]
        )

    return (
        spark.range(num_pages, numPartitions=4)
        .select(generate_pages("id").alias("page"))
        .select("page.*")
    )


class _PageGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.words = [
            "".join(self.random.choices(string.ascii_lowercase, k=2 + n % 8))
            for n in range(200)
        ]
        self.main_text: list[str] = []
        # Sites vary in how often they use semantic tags and descriptive class names.
        self.semantic, self.telling = self.random.choice(
            [0, 0.5, 1, 1]
        ), self.random.choice([0.1, 0.9, 1, 1, 1])
        self.paragraph_tag = "p" if self.chance(0.85) else "div"
        # Short articles often have less text than the surrounding boilerplate.
        self.is_brief = self.chance(0.12)

    def page(self) -> tuple[str, str]:
        body = self.article() if self.chance(0.96) else ""
        noise_rate = self.random.choice([0, 0.2, 0.5, 0.5, 0.8])
        if self.chance(0.5):
            boilerplate = self.some(noise_rate / 2, "menu", "advert"), self.some(
                noise_rate, "sharing", "sidebar", "comments"
            )
            body = self.box("main", boilerplate[0] + body + boilerplate[1])
        for _ in range(self.random.choice([0, 0, 0, 1, 2, 5])):
            body = self.box(
                "wrapper",
                self.some(noise_rate / 4, "sidebar")
                + body
                + self.some(noise_rate / 3, "sidebar"),
            )
        if self.chance(0.04):
            body = f"<table><tr><td>{self.links()}</td><td>{body}</td></tr></table>"
        prefix = self.some(noise_rate, "notice", "header", "menu", "advert")
        body = (
            prefix
            + body
            + self.some(
                noise_rate * 0.7,
                "comments",
                "sidebar",
                "advert",
                "form",
                "footer",
                "notice",
            )
        )
        if self.chance(0.3):
            body = (
                self.box("wrapper", body)
                if self.chance(0.85)
                else f"<form>{body}</form>"
            )
        return (
            f"<html><body>{body}</body></html>" if self.chance(0.9) else body
        ), "\n\n".join(self.main_text)

    def article(self) -> str:
        title = (
            self.kept(self.random.choice(["h1", "h1", "h1", "h2"]), 14)
            if self.chance(0.85)
            else ""
        )
        if title and self.chance(0.3):
            title = self.box("title", title + self.some(0.5, "byline"))
        noise_rate = self.random.choice([0, 0, 0.1])
        rich_block_rate = self.random.choice([0, 0.25, 0.5])
        blocks = (
            self.block(rich_block_rate)
            + self.some(noise_rate, "advert", "sidebar", "form", "notice")
            for _ in range(self.length(2 if self.is_brief else 40))
        )
        body = "".join(
            self.box("body", block) if self.chance(0.05) else block for block in blocks
        )
        body = self.box("body", body) if self.chance(0.4) else body
        footer = self.some(
            self.random.choice([0, 0.3]),
            "sharing",
            "byline",
            "menu",
            "comments",
            "comment",
        )
        article_html = title + body + footer
        return self.box("article", article_html) if self.chance(0.85) else article_html

    def block(self, rich_block_rate: float) -> str:
        def generate_items(tag: str, max_words: int) -> str:
            return "".join(
                self.kept(tag, max_words) for _ in range(self.random.randint(2, 4))
            )

        builders = [
            lambda: self.kept(self.random.choice(["h2", "h3", "h4", "h5", "h6"]), 8)
            + self.kept("p", 150),
            lambda: "<{0}>{1}</{0}>".format(
                self.random.choice(["ul", "ol"]), generate_items("li", 25)
            ),
            lambda: f"<blockquote>{self.kept('p', 60)}</blockquote>",
            lambda: self.kept(self.random.choice(["pre", "blockquote", "center"]), 80),
            lambda: f"<table>{self.kept('caption', 6)}<tr>{generate_items('th', 3)}</tr><tr>{generate_items('td', 6)}</tr></table>",
            lambda: f"<dl>{self.kept('dt', 3)}{self.kept('dd', 30)}</dl>",
            lambda: f"<figure><img src=x>{self.kept('figcaption', 20)}</figure>",
            lambda: f"<details>{self.kept('summary', 8)}{self.kept('p', 80)}</details>",
            lambda: self.kept("span", 200) + "<hr>",
            lambda: self.kept("div", 300),
        ]
        return (
            self.random.choice(builders)()
            if self.chance(rich_block_rate)
            else self.kept(self.paragraph_tag, 400)
        )

    def kept(self, tag: str, max_words: int) -> str:
        words = self.text(5 if self.is_brief else max_words).split()
        self.main_text.append(" ".join(words))
        if (
            len(words) < 15
            and tag in ("p", "h1", "h2", "h3", "td")
            and self.chance(0.08)
        ):
            return f"<{tag}><a href=x>{self.main_text[-1]}</a></{tag}>"
        for _ in range(self.random.choice([0, 0, 1, 3]) if len(words) > 2 else 0):
            index = self.random.randrange(len(words))
            words[index] = self.random.choice(
                ["<a href=x>{}</a>", "<b>{}</b>", "{}<br>"]
            ).format(words[index])
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def furniture(self, component: str) -> str:
        def generate_line(max_words: int) -> str:
            template = self.random.choice(
                ["{}", "{}", "<p>{}</p>", "{} <a href=x>more</a>"]
            )
            return template.format(self.text(max_words) + "!")

        def generate_paragraphs() -> str:
            return "".join(
                f"<p>{self.text(120)}!</p>" for _ in range(self.random.randrange(4))
            ) or generate_line(120)

        heading = f"<h3>{self.text(3)}!</h3>" if self.chance(0.5) else ""
        logo = self.random.choice(
            [
                "<h1><a href=x>{}!</a></h1>",
                "<h1>{}!</h1>",
                "<a href=x>{}!</a>",
                "<p>{}!</p>",
            ]
        )
        builders = {
            "header": lambda: logo.format(self.text(6))
            + self.some(0.4, "menu", "form"),
            "menu": self.links,
            "sharing": self.links,
            "sidebar": lambda: heading
            + (self.links() if self.chance(0.5) else generate_paragraphs())
            + self.some(0.2, "advert"),
            "footer": lambda: generate_line(40) + self.some(0.3, "menu"),
            "notice": lambda: generate_line(50)
            + ("<button>ok!</button>" if self.chance(0.6) else ""),
            "form": lambda: f"{heading}{generate_line(20)}<label>{self.text(3)}!</label><input><button>go!</button>",
            "comments": lambda: heading
            + "".join(self.furniture("comment") for _ in range(self.length(12))),
            "comment": lambda: f"<a href=x>{self.text(2)}!</a>" * self.chance(0.6)
            + f"<p>{self.text(150)}!</p>",
        }
        if (
            component in ("advert", "byline", "notice")
            and self.telling > 0.5
            and self.chance(0.15)
        ):
            return f'<p class="{self.random.choice(LAYOUT_COMPONENTS[component][1].split())}">{self.text(40)}!</p>'
        return self.box(component, builders.get(component, lambda: generate_line(40))())

    def links(self) -> str:
        links = [
            f"<a href=x>{self.text(6)}!</a>" for _ in range(self.random.randint(1, 10))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self.chance(0.6)
            else " | ".join(links)
        )

    def box(self, component: str, inner_html: str) -> str:
        semantic_tag, class_names = LAYOUT_COMPONENTS[component]
        tag = (
            semantic_tag
            if self.chance(
                self.semantic * (0.3 if component in ("advert", "notice") else 1)
            )
            else "div"
        )
        class_name = (
            self.random.choice(class_names.split()) if self.chance(self.telling) else ""
        )
        if (
            tag in ("main", "article", "header", "footer", "nav", "aside", "form")
            and component != "comment"
        ):
            class_name *= self.chance(0.5)
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def some(self, probability: float, *components: str) -> str:
        return "".join(
            self.furniture(component)
            for component in components
            if self.chance(probability)
        )

    def text(self, max_words: int) -> str:
        return " ".join(
            self.random.choices(
                self.words, k=max(self.length(max_words), self.length(max_words))
            )
        )

    def length(self, max_length: int) -> int:
        return round(max_length ** self.random.random())

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
