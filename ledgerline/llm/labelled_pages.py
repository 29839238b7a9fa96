"""Labelled web pages for training the main-text extractor.

The pages are made up for training: layouts found on many sites, filled with meaningless words.  An element that carries
the attribute ``main`` holds main text.
"""

from __future__ import annotations

import random

SYLLABLES = ("ba", "ken", "lo", "ri", "ton", "is", "mer", "al", "du", "en", "sha", "vi", "or", "pe", "té", "ün", "ño")

#: Containers of the main text.
CONTAINERS = (
    '<article>{}</article>', '<main>{}</main>', '<main><article>{}</article></main>',
    '<div class="content">{}</div>', '<div id="main-content">{}</div>', '<div class="post-body">{}</div>',
    '<div class="wrapper"><div class="entry">{}</div></div>', '<section class="story">{}</section>',
    '<article class="article-text">{}</article>', '<table><tr><td>{}</td></tr></table>', '<div>{}</div>',
)

#: Parts that are not main text and stand before, after or (those of INSIDE) within it.
BEFORE = (
    '<header><a href="/">{w}</a><p>{s}</p></header>', '<nav><ul>{l}</ul></nav>', '<div class="menu">{l}</div>',
    '<div class="ad">{s}</div>', '<div class="cookie-notice"><p>{s}</p><button>{w}</button></div>',
    '<ol class="breadcrumb">{l}</ol>', '<div id="banner">{s}</div>',
    '<form action="/find"><label>{w}</label><input name="q"><button>{w}</button></form>',
    '<div class="notice"><p>{s}</p></div>', '<div role="alert" class="consent">{s} {s}</div>',
)
INSIDE = (
    '<div class="ad">{s}</div>', '<aside><p>{p}</p></aside>', '<div class="advert"><p>{s}</p></div>',
    '<form><p>{s}</p><button>{w}</button></form>', '<div class="share">{l}</div>', '<nav>{l}</nav>',
    '<div class="newsletter"><p>{s}</p></div>', '<div class="sponsored"><a href="/x">{s}</a></div>',
)
AFTER = (
    '<aside><h3>{w}</h3><ul>{l}</ul></aside>', '<div class="sidebar"><p>{p}</p>{l}</div>', '<footer>&copy; {w} {s}</footer>',
    '<section id="comments"><h2>{w}</h2><div class="comment"><p>{p}</p></div><div class="comment"><p>{s}</p></div></section>',
    '<div class="comments"><ul><li><p>{p}</p></li><li><p>{s}</p></li></ul></div>', '<div class="related">{l}</div>',
    '<footer><p>{s}</p><ul>{l}</ul></footer>', '<div class="promo"><p>{p}</p></div>',
    '<div class="comment-form"><form><textarea>{w}</textarea><button>{w}</button></form></div>',
)

#: Blocks of the main text.
MAIN = ('<p main>{p}</p>', '<p main>{p}', '<p main>{s}</p>', '<p main>{w}.</p>', '<h2 main>{w} {w}</h2>',
        '<ul><li main>{s}</li><li main>{s}</li></ul>', '<blockquote main>{p}</blockquote>',
        '<p main>{s} <a href="/y">{w}</a> {s}</p>', '<pre main>{s}</pre>', '<p main><b>{p}</b><br>')


def _word(rng: random.Random) -> str:
    return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))


def _sentence(rng: random.Random) -> str:
    return " ".join(_word(rng) for _ in range(rng.randint(3, 22))).capitalize() + "."


def _filled(part: str, rng: random.Random) -> str:
    """A part with its words {w}, sentences {s}, paragraphs {p} and links {l} put in."""
    makers = {"w": _word, "s": _sentence, "p": lambda r: " ".join(_sentence(r) for _ in range(r.randint(1, 7))),
              "l": lambda r: "".join(f'<li><a href="/{_word(r)}">{_word(r)}</a></li>' for _ in range(r.randint(2, 8)))}
    for name, make in makers.items():
        while f"{{{name}}}" in part:
            part = part.replace(f"{{{name}}}", make(rng), 1)
    return part


def labelled_pages(count: int = 400, seed: int = 5) -> list[str]:
    """``count`` different pages, the same ones for the same seed."""
    rng = random.Random(seed)
    pages = []
    for _ in range(count):
        title = " ".join(_word(rng) for _ in range(rng.randint(2, 9)))
        blocks = [_filled(rng.choice(MAIN), rng) for _ in range(rng.randint(1, 12))]
        if rng.random() < 0.4:
            blocks.insert(rng.randint(0, len(blocks)), _filled(rng.choice(INSIDE), rng))
        text = f"<h1 main>{title}</h1>" * (rng.random() < 0.85) + "".join(blocks)
        before = "".join(_filled(x, rng) for x in rng.sample(BEFORE, rng.randint(1, 4)))
        after = "".join(_filled(x, rng) for x in rng.sample(AFTER, rng.randint(1, 4)))
        pages.append(f"<html><head><title>{title}</title></head><body>{before}"
                     f"{rng.choice(CONTAINERS).replace('{}', text)}{after}</body></html>")
    return pages
