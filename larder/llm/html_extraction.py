"""Main text of web pages by a linear-chain conditional random field over leaf blocks.

Each page becomes a sequence of text blocks.  A block's features are its ancestor tags with
the words of their class, id and role, and the shape of its text.  The field labels the
sequence as article or surroundings; Viterbi decoding picks the best labelling.

A null or empty page has no blocks and gives an empty text.  Broken markup is read as far
as it goes.  Every row is handled alone, so repeated rows give repeated results.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import utf8
from larder.llm.html_blocks import Block, blocks_of
from larder.llm.labelled_pages import KEEP

_SECTIONS = frozenset("article main section aside nav header footer form dialog menu figure".split())


def path_features(path: tuple[str, ...]) -> list[str]:
    """Ancestor tags, the words of their names, the innermost tag and the chain of sections."""
    out = {"bias"}
    sections = []
    for element in path:
        tag, *names = element.split(".")
        out.add(f"tag:{tag}")
        out.update(f"name:{n}" for n in names)
        if tag in _SECTIONS:
            sections.append(tag)
    if path:
        out.add("leaf:" + path[-1].split(".")[0])
    out.add("sections:" + ">".join(sections[-2:]))
    return sorted(out)


def text_features(block: Block) -> list[str]:
    words = block.text.count(" ") + 1
    size = 0 if words < 3 else 1 if words < 8 else 2 if words < 20 else 3
    out = [f"size:{size}", f"linked:{math.ceil(block.linked * 2)}"]
    if block.text[-1] in ".!?…":
        out.append("sentence")
    if "©" in block.text:
        out.append("copyright")
    return out


class BlockField:
    """Two labels (0 surroundings, 1 article) with a weight per feature and per transition."""

    def __init__(self):
        self.weights: dict[str, float] = defaultdict(float)
        self.moves = [[0.0, 0.0], [0.0, 0.0]]
        self._paths: dict[tuple[str, ...], float] = {}

    def score(self, block: Block) -> float:
        """How much the block's own features speak for the article."""
        known = self._paths.get(block.path)
        if known is None:
            if len(self._paths) > 50_000:
                self._paths.clear()
            known = self._paths[block.path] = sum(self.weights.get(f, 0.0) for f in path_features(block.path))
        return known + sum(self.weights.get(f, 0.0) for f in text_features(block))

    def decode(self, blocks: list[Block]) -> list[int]:
        """The most likely labels of a page's blocks (Viterbi)."""
        if not blocks:
            return []
        (a, b), (c, d) = self.moves
        out, inside, back = 0.0, self.score(blocks[0]), []
        for block in blocks[1:]:
            from_out, from_in = int(inside + c > out + a), int(inside + d > out + b)
            out, inside = max(out + a, inside + c), max(out + b, inside + d) + self.score(block)
            back.append((from_out, from_in))
        labels = [int(inside > out)]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]

    def _marginals(self, scores: list[float]) -> tuple[list[float], list[list[float]]]:
        """Probability of the article for each block, and expected transitions."""
        n, m = len(scores), [[math.exp(x) for x in row] for row in self.moves]
        own = [(1.0, math.exp(max(-30.0, min(30.0, s)))) for s in scores]
        ahead = [(own[0][0], own[0][1])]
        for i in range(1, n):
            p, q = ahead[-1]
            x, y = (p * m[0][0] + q * m[1][0]) * own[i][0], (p * m[0][1] + q * m[1][1]) * own[i][1]
            ahead.append((x / (x + y), y / (x + y)))
        behind = [(1.0, 1.0)] * n
        moved = [[0.0, 0.0], [0.0, 0.0]]
        for i in range(n - 2, -1, -1):
            nxt = [own[i + 1][k] * behind[i + 1][k] for k in (0, 1)]
            pair = [[ahead[i][j] * m[j][k] * nxt[k] for k in (0, 1)] for j in (0, 1)]
            total = sum(map(sum, pair))
            for j in (0, 1):
                for k in (0, 1):
                    moved[j][k] += pair[j][k] / total
            x, y = (m[j][0] * nxt[0] + m[j][1] * nxt[1] for j in (0, 1))
            behind[i] = (x / (x + y), y / (x + y))
        share = [a[1] * b[1] / (a[0] * b[0] + a[1] * b[1]) for a, b in zip(ahead, behind, strict=True)]
        return share, moved

    def fit(self, pages: list[tuple[list[Block], list[int]]], epochs: int = 8, rate: float = 0.3) -> BlockField:
        """Raise the likelihood of the given labels, page by page, with a step size per weight."""
        squares: dict = defaultdict(lambda: 1e-6)
        features = [[path_features(b.path) + text_features(b) for b in blocks] for blocks, _ in pages]
        for _ in range(epochs):
            for (_, labels), known in zip(pages, features, strict=True):
                scores = [sum(self.weights[f] for f in fs) for fs in known]
                share, moved = self._marginals(scores)
                slope: dict = defaultdict(float)
                for fs, label, p in zip(known, labels, share, strict=True):
                    for f in fs:
                        slope[f] += label - p
                for f, g in slope.items():
                    squares[f] += g * g
                    self.weights[f] += rate * g / math.sqrt(squares[f])
                for a, b in zip(labels, labels[1:], strict=False):
                    moved[a][b] -= 1
                for j in (0, 1):
                    for k in (0, 1):
                        squares[j, k] += moved[j][k] ** 2
                        self.moves[j][k] -= rate * moved[j][k] / math.sqrt(squares[j, k])
        self.weights = dict(self.weights)
        return self


def labelled_blocks(page: str) -> tuple[list[Block], list[int]]:
    """Blocks of a labelled page; those whose text starts with ``KEEP`` belong to the article."""
    blocks = blocks_of(page)
    labels = [int(b.text.startswith(KEEP)) for b in blocks]
    for b in blocks:
        b.text = b.text.removeprefix(KEEP) or "-"
    return blocks, labels


def train(pages: list[str]) -> BlockField:
    """Fit the field on labelled pages (see ``labelled_pages``)."""
    return BlockField().fit([x for x in map(labelled_blocks, pages) if x[0]])


def main_text(page: str, field: BlockField) -> str:
    blocks = blocks_of(page)
    return "\n".join(b.text for b, keep in zip(blocks, field.decode(blocks), strict=True) if keep)


def extract(df: DataFrame, field: BlockField, html: str = "html") -> Column:
    """A string column with the main text of each page of ``df``."""
    shared = df.sparkSession.sparkContext.broadcast(field)

    @F.arrow_udf("string")
    def text(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py().decode("utf-8", "replace"), shared.value) for p in pages], pa.string())

    return text(utf8(html))
