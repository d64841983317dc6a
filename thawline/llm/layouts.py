"""Training data generation for the extractor when no labelled pages are available.

Pages whose markup identifies the article are labelled automatically. Their paragraphs are also placed in random
layouts, with and without semantic tags and class names, so that the model generalizes to sites outside the sample.
"""

from __future__ import annotations

import random
from html import escape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thawline.llm import dom

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_PARAGRAPH_TEMPLATES = [
    *["<p>{}</p>"] * 8,
    "<p><a>{}</a></p>",
    "<p><b>{}<br>",
    "<ul><li>{}</li></ul>",
    "<blockquote><p>{}</p></blockquote>",
    "<table><tr><td>{}</td></tr></table>",
    "<section><p>{}</p></section>",
]
_FILLER = "word"


class _SyntheticLayout:
    """A random site layout. The model ignores the words themselves, so boilerplate is filler of a plausible length."""

    def __init__(self, seed: int):
        self._rng = random.Random(seed)
        self._named_share = self._rng.choice([0.0, 0.7, 1.0, 1.0])

    def _words(self, max_words: int) -> str:
        return " ".join(
            [_FILLER.upper()] * self._rng.randint(max(max_words // 8, 1), max_words)
        )

    def _links(self, max_words: int) -> str:
        item_template, list_template = self._rng.choice(
            [("<li><a>{}</a></li>", "<ul>{}</ul>"), ("<a>{}</a> | ", "{}")]
        )
        return list_template.format(
            "".join(
                item_template.format(self._words(max_words))
                for _ in range(self._rng.randint(2, 7))
            )
        )

    def _note(self, max_words: int) -> str:
        template = self._rng.choice(
            ["{}", "<p>{}</p>", "<p>{} <a>MORE</a></p>", "<h3>NOTE</h3><p>{}</p>"]
        )
        return template.format(self._words(max_words))

    def _box(self, role: str, inner_html: str, semantic_prob: float) -> str:
        if self._rng.random() >= semantic_prob:
            return f"<div>{inner_html}</div>"
        if role in _SEMANTIC_TAGS and self._rng.random() < 0.5:
            return f"<{_SEMANTIC_TAGS[role]}>{inner_html}</{_SEMANTIC_TAGS[role]}>"
        class_name = self._rng.choice(
            ["", "", "", "", "post-", "content-"]
        ) + self._rng.choice(dom.ROLE_WORDS[role].split())
        return f'<div class="{class_name}">{inner_html}</div>'

    def _comments(self) -> str:
        role = self._rng.choice(["comments", "article"])
        text_template = self._rng.choice(["<p>{}</p>", "{}"])
        comment_template = self._rng.choice(
            [
                "<div><a>NAME</a> DATE</div>{}",
                "<h4>NAME</h4>{}<div><a>REPLY</a></div>",
                "{}",
            ]
        )
        comments = (
            comment_template.format(text_template.format(self._words(90)))
            for _ in range(self._rng.randint(1, 5))
        )
        return "<h3>REMARKS</h3>" + "".join(
            self._box(role, comment, self._named_share) for comment in comments
        )

    def _parts(
        self, roles: str, include_prob: float, semantic_prob: float
    ) -> list[str]:
        builders = {
            "menu": lambda: self._links(2),
            "links": lambda: self._rng.choice(["", "<h3>MORE</h3>"]) + self._links(10),
            "header": lambda: self._rng.choice(
                ["<h1><a>SITE</a></h1>", "<h1>SITE</h1>", ""]
            )
            + self._note(10),
            "sidebar": lambda: self._note(80)
            + self._rng.choice([self._links(6), self._note(80)]),
            "form": lambda: f"{self._note(12)}<input><button>SEND</button>",
            "comments": self._comments,
        }
        selected_roles = (
            role for role in roles.split() if self._rng.random() < include_prob
        )
        return [
            self._box(role, builders.get(role, lambda: self._note(40))(), semantic_prob)
            for role in selected_roles
        ]

    def page(self, paragraphs: list[str]) -> tuple[str, str]:
        """Generate a page from a random sample of ``paragraphs`` and return its HTML and main text."""
        rng, semantic_prob = self._rng, self._named_share
        templates = rng.choice(
            [
                _PARAGRAPH_TEMPLATES,
                _PARAGRAPH_TEMPLATES,
                ["<p>{}</p>"],
                ["<p>{}</p>"],
                ["<div>{}</div>"],
                ["{}<br>"],
            ]
        )
        blocks = [
            (rng.choice(templates), text)
            for text in rng.choices(paragraphs, k=rng.choice([1, 2, 4, 8, 16]))
        ]
        headings = [
            " ".join(text.split()[: rng.randint(1, 12)])
            for text in rng.choices(paragraphs, k=3)
        ]
        for heading in headings[: rng.choice([0, 0, 1, 2])]:
            blocks.insert(
                rng.randrange(len(blocks)),
                (rng.choice(["<h2>{}</h2>", "<ol><li>{}</li></ol>"]), heading),
            )
        if rng.random() < 0.9:
            blocks.insert(
                0,
                (
                    rng.choice([*["<h1>{}</h1>"] * 4, "<header><h1>{}</h1></header>"]),
                    headings[-1],
                ),
            )

        body = [template.format(escape(text)) for template, text in blocks]
        if rng.random() < 0.3:
            body[1:] = [self._box("content", "".join(body[1:]), semantic_prob)]
        for boilerplate in self._parts(
            "advert advert links sidebar form hidden notice menu comments footer",
            0.12,
            1.0,
        ):
            body.insert(rng.randint(1, len(body)), boilerplate)
        html = self._box("article", "".join(body), semantic_prob)
        for roles_before, roles_after in (
            ("advert", "links comments"),
            ("sidebar", "sidebar advert"),
        ):
            html = "".join(
                [
                    *self._parts(roles_before, 0.3, semantic_prob),
                    html,
                    *self._parts(roles_after, 0.4, semantic_prob),
                ]
            )
            html = rng.choice(
                [
                    html,
                    self._box(
                        rng.choice(["article", "content"]), html, semantic_prob / 2
                    ),
                ]
            )
        html = "".join(
            [
                *self._parts("notice header menu", 0.6, semantic_prob),
                html,
                *self._parts("form footer", 0.6, semantic_prob),
            ]
        )
        return (f"<form>{html}</form>" if rng.random() < 0.05 else html), "\n".join(
            text for _, text in blocks
        )


def generate_training_pages(
    pages: DataFrame,
    sample_pages: int = 100,
    max_page_bytes: int = 1 << 18,
    n_layouts: int = 500,
) -> DataFrame:
    """Generate ``html`` and ``main_text`` rows from at most ``sample_pages`` pages, sampled by ``html`` hash."""
    eligible_pages = pages.select("html").filter(
        F.octet_length("html").between(1, max_page_bytes)
    )
    sample = sorted(
        {
            row.html
            for row in eligible_pages.orderBy(F.xxhash64("html"))
            .limit(sample_pages)
            .collect()
        }
    ) or [""]
    nodes = dom.parse(sample)
    roles = nodes.roles | nodes.above
    labelled_pages = [
        pair
        for pair in zip(sample, nodes.join_texts(roles & ~dom.CONTENT == dom.ARTICLE))
        if pair[1]
    ]
    paragraphs = [line for _, text in labelled_pages for line in text.split("\n")]
    paragraphs += [" ".join([_FILLER] * n_words) for n_words in range(1, 120)]
    labelled_pages += [
        _SyntheticLayout(seed).page(paragraphs) for seed in range(n_layouts)
    ]
    return pages.sparkSession.createDataFrame(
        pa.table(list(zip(*labelled_pages)), ["html", "main_text"])
    )
