"""Main text of web pages by a recurrent block labeller.

A page is cut into blocks, the runs of text between block-level tags.  Each block
becomes a vector of its hashed tag path (tags, classes and ids), its hashed words
and its length.  A bidirectional LSTM reads a page's blocks in both directions and
labels each as main text or not, so a block is judged with the whole page in view.
The network is small, written in numpy and trained on generated page layouts.
"""

from __future__ import annotations

import functools
import html
import random
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemetrics.llm.common import read

# Comments, and tags of elements whose contents are never text for readers.
UNREAD = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(/?)(script|style|noscript|template|svg|iframe|object|title|select|textarea|button)(?=[\s/>]|\Z)")
# Nothing but their own closing tag ends these; without one they run to the end of the page.
RAW_END = {name: re.compile(rf"(?i)</{name}(?=[\s/>])[^>]*>") for name in ("script", "style", "title", "textarea")}
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^"'<>]|"[^"<]*+"|'[^'<]*+'|["'])*+)>|<[!?][^>]*>""")
NAMES = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

PATH_SIZE, WORD_SIZE, HIDDEN = 96, 16, 16
INPUT = PATH_SIZE + WORD_SIZE + 3
PAGES_AT_ONCE = 64


def readable(page: str) -> str:
    """The page with a space for each comment and each element that is not for readers.

    An element that is never closed hides nothing, unless it is one of ``RAW_END``.
    """
    hidden, opened, at = [], {}, 0
    while tag := UNREAD.search(page, at):
        start, at = tag.span()
        name = (tag[2] or "").lower()
        if not name:
            hidden.append((start, at))
        elif tag[1]:
            if opened.get(name):
                first = opened[name].pop()
                hidden.append((first, page.find(">", at) + 1 or len(page)))
                for starts in opened.values():  # what is still open inside ends here too
                    while starts and starts[-1] > first:
                        starts.pop()
        elif (name == "svg" or opened.get("svg")) and (whole := TAG.match(page, start)) and whole[3].endswith("/"):
            hidden.append((start, whole.end()))
        elif name in RAW_END:
            end = RAW_END[name].search(page, at)
            at = end.end() if end else len(page)
            hidden.append((start, at))
        else:
            opened.setdefault(name, []).append(start)
    pieces, at = [], 0
    for start, end in sorted(hidden):
        if start >= at:
            pieces.append(page[at:start])
        at = max(at, end)
    return " ".join([*pieces, page[at:]])


def page_blocks(page: str) -> list[tuple[tuple[str, ...], str, int]]:
    """Blocks in page order: path of open tags with their classes and ids, text, characters inside links."""
    page = readable(page)
    blocks, path, pieces, linked, at = [], [], [], 0, 0

    def close():
        nonlocal linked
        if text := " ".join(html.unescape("".join(pieces)).split()):
            blocks.append((tuple(name for _, name in path if name), text, linked))
        pieces.clear()
        linked = 0

    for tag in TAG.finditer(page):
        piece = page[at : tag.start()]
        pieces.append(piece)
        if any(name == "a" for name, _ in path[-3:]):
            linked += len(piece)
        at = tag.end()
        name = (tag[2] or "").lower()
        if name in VOID or not name:
            pieces.append(" " if name in ("br", "img", "input") else "")
            if name == "hr":
                close()
            continue
        if name not in INLINE:
            close()
        opened = [n for n, _ in path]
        if tag[1]:
            if name in opened:
                del path[len(opened) - 1 - opened[::-1].index(name) :]
        else:
            if name in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and name in opened[-3:]:
                del path[len(opened) - 1 - opened[::-1].index(name) :]
            names = " ".join(" ".join(x) for x in NAMES.findall(tag[3])) if "=" in tag[3] else ""
            path.append((name, "" if name in INLINE else f"{name} {names}".strip().lower()))
    pieces.append(page[at:])
    close()
    return blocks


def path_vector(path: tuple[str, ...]) -> np.ndarray:
    """Counts of hashed tag, class and id words; html and body are on every path and left out."""
    vector = np.zeros(PATH_SIZE, dtype=np.float32)
    for name in path:
        for word in re.split(r"[^a-z0-9]+", name):
            if word and word not in ("html", "body"):
                vector[zlib.crc32(word.encode()) % PATH_SIZE] = 1
    return vector


def block_vectors(blocks: list, path_vector=path_vector) -> np.ndarray:
    rows = np.zeros((len(blocks), INPUT), dtype=np.float32)
    for row, (path, text, linked) in zip(rows, blocks):
        hashed = np.fromiter((zlib.crc32(w) for w in text.lower().encode().split()), np.int64)
        row[:PATH_SIZE] = path_vector(path)
        row[PATH_SIZE:-3] = np.bincount(hashed % WORD_SIZE, minlength=WORD_SIZE) / len(hashed)
        row[-3:] = np.log(len(hashed)) / 5, linked / (len(text) + 1), text[-1] in ".!?:"
    return rows


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def lstm(x: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, list]:
    """Outputs for inputs of shape (steps, pages, INPUT), and what training needs of each step."""
    steps, pages, _ = x.shape
    h = c = np.zeros((pages, HIDDEN), dtype=np.float32)
    outputs, kept = np.zeros((steps, pages, HIDDEN), dtype=np.float32), []
    for t in range(steps):
        joint = np.concatenate([x[t], h, np.ones((pages, 1), dtype=np.float32)], axis=1)
        gates = joint @ weights
        i, f, o = (sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
        g, before = np.tanh(gates[:, 3 * HIDDEN :]), c
        c = f * before + i * g
        h = o * np.tanh(c)
        outputs[t] = h
        kept.append((joint, i, f, o, g, before, c))
    return outputs, kept


def lstm_gradient(kept: list, weights: np.ndarray, above: np.ndarray) -> np.ndarray:
    total, dh, dc = np.zeros_like(weights), 0.0, 0.0
    for (joint, i, f, o, g, before, c), out in zip(reversed(kept), above[::-1]):
        dh, squashed = dh + out, np.tanh(c)
        dc = dc + dh * o * (1 - squashed**2)
        gates = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], axis=1)
        total += joint.T @ gates
        dh, dc = (gates @ weights.T)[:, INPUT : INPUT + HIDDEN], dc * f
    return total


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages as one array (steps, pages, ...), and the order that reverses each page within its length."""
    lengths = np.array([len(p) for p in pages])
    x = np.zeros((lengths.max(), len(pages), *pages[0].shape[1:]), dtype=np.float32)
    for k, page in enumerate(pages):
        x[: len(page), k] = page
    steps = np.arange(lengths.max())[:, None]
    return x, np.where(steps < lengths, lengths - 1 - steps, steps)


def label_blocks(pages: list[np.ndarray], model: tuple) -> list[np.ndarray]:
    """Probability of being main text for every block of every page."""
    forward, backward, out = model
    found: list = [None] * len(pages)
    order = sorted((k for k in range(len(pages)) if len(pages[k])), key=lambda k: len(pages[k]))
    for at in range(0, len(order), PAGES_AT_ONCE):
        part = order[at : at + PAGES_AT_ONCE]
        x, turn = padded([pages[k] for k in part])
        column = np.arange(len(part))
        states = np.concatenate([lstm(x, forward)[0], lstm(x[turn, column], backward)[0][turn, column]], axis=2)
        scores = sigmoid(states @ out[:-1] + out[-1])
        for column, k in enumerate(part):
            found[k] = scores[: len(pages[k]), column]
    return [np.zeros(0) if f is None else f for f in found]


# Words that sites use in tags, classes and ids around main text and around everything else.
MAIN_NAMES = ["article", "main", "div class=content", "div id=content", "div class=post", "div class=entry-content", "div class=article-body",
              "section class=story", "div class=post-body", "div id=main", "div class=text", "article class=post", "div role=main"]
OTHER_NAMES = ["nav", "header", "footer", "aside", "div class=sidebar", "div class=ad", "div class=ads", "div class=advert", "div class=advertisement",
               "div class=banner", "div class=cookie-notice", "div class=notice", "div class=menu", "ul class=menu", "form", "div class=comments",
               "section id=comments", "div class=comment", "div class=related", "div class=share", "div class=social", "div class=newsletter",
               "div class=breadcrumb", "div class=promo", "div class=popup", "div id=footer", "div id=header", "div id=nav", "div class=sponsored",
               "div class=widget", "div class=copyright", "div class=subscribe", "div class=login", "div class=pagination", "div class=tags"]
WRAPPERS = ["div", "div class=wrapper", "div class=container", "div id=page", "section", "div class=row"]
MARK = "\u2060"  # stands in the main blocks of generated pages


def example_page(rng: random.Random) -> str:
    """A made-up page; its main blocks begin with ``MARK``."""
    def words(low, high):
        return " ".join("".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(low, high)))

    def inside(name, content):
        return f"<{name}>{content}</{name.split()[0]}>"

    def other():
        name, kind = rng.choice(OTHER_NAMES), rng.random()
        if kind < 0.4:
            content = inside("ul", "".join(inside("li", inside("a href=x", words(1, 4))) for _ in range(rng.randint(1, 8))))
        elif kind < 0.7:
            content = words(1, 40)
        else:
            content = "".join(inside(rng.choice(["p", "p", "div", "h3"]), words(2, 60)) for _ in range(rng.randint(1, 4)))
        return inside(name, content)

    main = [inside("h1", MARK + words(2, 20))] if rng.random() < 0.9 else []
    for _ in range(rng.choice([0, 1, 2, 3, 5, 8, 14])):
        main.append(inside(rng.choice(["p", "p", "p", "p", "h2", "blockquote", "li", "pre", "td"]), MARK + words(1, rng.choice([4, 30, 120]))))
        if rng.random() < 0.06:
            main.append(other())
    body = [other() for _ in range(rng.randint(0, 4))] + [inside(rng.choice(MAIN_NAMES), "".join(main))] + [other() for _ in range(rng.randint(0, 4))]
    page = "".join(body)
    return inside(rng.choice(WRAPPERS), page) if rng.random() < 0.4 else page


@functools.lru_cache(maxsize=1)
def trained_model(pages: int = 1_500, rounds: int = 8, rate: float = 0.01) -> tuple:
    """Weights of both directions and the output, fitted to generated pages; the same at every call."""
    rng, noise = random.Random(0), np.random.default_rng(0)
    examples = []
    for _ in range(pages):
        blocks = page_blocks(example_page(rng))
        marked = np.array([t.startswith(MARK) for _, t, _ in blocks], dtype=np.float32)
        examples.append((block_vectors([(p, t.lstrip(MARK) or "-", n) for p, t, n in blocks]), marked))
    size = INPUT + HIDDEN + 1
    model = [noise.normal(0, 0.1, (size, 4 * HIDDEN)).astype(np.float32) for _ in range(2)] + [noise.normal(0, 0.1, 2 * HIDDEN + 1).astype(np.float32)]
    first, second, step = [np.zeros_like(w) for w in model], [np.zeros_like(w) for w in model], 0
    examples = [e for e in examples if len(e[1])]
    for _ in range(rounds):
        rng.shuffle(examples)
        for at in range(0, len(examples), 32):
            part = examples[at : at + 32]
            x, turn = padded([v for v, _ in part])
            wanted, _ = padded([y for _, y in part])
            real, _ = padded([np.ones(len(y)) for _, y in part])
            column = np.arange(len(part))
            ahead, kept_ahead = lstm(x, model[0])
            back, kept_back = lstm(x[turn, column], model[1])
            states = np.concatenate([ahead, back[turn, column]], axis=2)
            error = (sigmoid(states @ model[2][:-1] + model[2][-1]) - wanted) * real / real.sum()
            above = error[:, :, None] * model[2][:-1]
            gradients = [
                lstm_gradient(kept_ahead, model[0], above[:, :, :HIDDEN]),
                lstm_gradient(kept_back, model[1], above[turn, column][:, :, HIDDEN:]),
                np.append((error[:, :, None] * states).sum(axis=(0, 1)), error.sum()),
            ]
            step += 1
            for w, g, m, v in zip(model, gradients, first, second):  # Adam
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return tuple(model)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id, url, html``).

    The text is the main blocks in page order, joined by empty lines; a null or
    empty page, or one without main text, gives an empty text.
    """
    model = trained_model()
    names = ["page_id", "url", "text"]

    def extract(batches):
        known_paths = functools.lru_cache(maxsize=50_000)(path_vector)
        for batch in batches:
            texts = []
            for at in range(0, batch.num_rows, 256):
                blocks = [page_blocks(x or "") for x in batch["html"].slice(at, 256).to_pylist()]
                scores = label_blocks([block_vectors(b, known_paths) for b in blocks], model)
                texts += ["\n\n".join(t for (_, t, _), s in zip(b, found) if s >= 0.5) for b, found in zip(blocks, scores)]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], names=names)

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return rows.mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_text(read(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
