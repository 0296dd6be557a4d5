"""Main text of web pages, found by a linear-chain conditional random field over their leaf blocks.

Each block is main text or not.  Its score is the sum of its features' weights; a weight for each
pair of neighbouring labels makes runs of main text likelier than single blocks.  Weights maximise the
likelihood of labelled pages, and Viterbi's method finds the likeliest labels of a page.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.batches import map_texts
from staylens.llm.page_blocks import Block, page_blocks
from staylens.llm.page_layouts import labelled_pages


@dataclass
class BlockChain:
    """``weights`` of features in favour of main text, and ``steps[i][j]`` from label i to label j."""
    weights: dict[str, float]
    steps: list[list[float]]

    def main_blocks(self, blocks: list[Block]) -> list[Block]:
        """The blocks that are main text in the likeliest labelling; ties go to main text."""
        (other_other, other_main), (main_other, main_main) = self.steps
        other = main = 0.0
        from_main: list[tuple[bool, bool]] = []
        for i, block in enumerate(blocks):
            score = sum(self.weights.get(f, 0.0) for f in block.features)
            if i == 0:
                main = score
                continue
            to_other, to_main = main + main_other >= other + other_other, main + main_main >= other + other_main
            from_main.append((to_other, to_main))
            other, main = (main + main_other if to_other else other + other_other,
                           score + (main + main_main if to_main else other + other_main))
        label, kept = main >= other, []
        for i in range(len(blocks) - 1, -1, -1):
            if label:
                kept.append(blocks[i])
            if i:
                label = from_main[i - 1][label]
        return kept[::-1]


def _expected(scores: np.ndarray, steps: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How likely each block is main text, and the expected number of each step; pages are padded rows."""
    count, longest = scores.shape
    local = np.stack([np.zeros_like(scores), scores], axis=2)
    forward, backward = np.zeros((2, count, longest, 2))
    forward[:, 0] = local[:, 0]
    for t in range(1, longest):
        forward[:, t] = local[:, t] + np.logaddexp(*(forward[:, t - 1, i, None] + steps[i] for i in (0, 1)))
    for t in range(longest - 2, -1, -1):
        ahead = local[:, t + 1] + backward[:, t + 1]
        inside = (t + 1 < sizes)[:, None]
        backward[:, t] = np.where(inside, np.logaddexp(*(ahead[:, j, None] + steps[:, j] for j in (0, 1))), 0.0)
    total = np.logaddexp(*(forward + backward)[:, 0].T)
    likely = np.exp(forward[..., 1] + backward[..., 1] - total[:, None])
    pairs = forward[:, :-1, :, None] + steps + (local + backward)[:, 1:, None, :] - total[:, None, None, None]
    used = np.arange(1, longest) < sizes[:, None]
    return likely, np.exp(pairs[used]).sum(axis=0)


def fit_chain(pages: list[str], rounds: int = 300, rate: float = 0.15, penalty: float = 0.1) -> BlockChain:
    """Learns from pages whose main text lies in elements with ``data-label="main"``.

    Maximises the likelihood of the labels, less ``penalty`` times half the sum of squared weights, by
    ``rounds`` steps over all pages (Adam).  Give it a bounded sample; pages without text don't count.
    """
    read = [blocks for blocks in map(page_blocks, pages) if blocks]
    numbers = {f: i for i, f in enumerate(sorted({f for blocks in read for b in blocks for f in b.features}))}
    sizes = np.array([*map(len, read)])
    cells = [(p * sizes.max() + t, numbers[f]) for p, blocks in enumerate(read) for t, b in enumerate(blocks) for f in b.features]
    cell, feature = np.array(cells).T
    labels = np.zeros((len(read), sizes.max()))
    for p, blocks in enumerate(read):
        labels[p, :sizes[p]] = [b.main for b in blocks]
    inside = np.arange(sizes.max()) < sizes[:, None]
    before, after = labels[:, :-1][inside[:, 1:]].astype(int), labels[:, 1:][inside[:, 1:]].astype(int)
    seen_steps = np.bincount(2 * before + after, minlength=4)
    x, mean, square = np.zeros((3, len(numbers) + 4))
    for n in range(1, rounds + 1):
        scores = np.bincount(cell, x[feature], labels.size).reshape(labels.shape)
        likely, steps = _expected(scores, x[-4:].reshape(2, 2), sizes)
        missed = np.where(inside, labels - likely, 0.0).ravel()
        slope = np.append(np.bincount(feature, missed[cell], len(numbers)), seen_steps - steps.ravel()) - penalty * x
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        x += rate * mean / (1 - 0.9 ** n) / (np.sqrt(square / (1 - 0.999 ** n)) + 1e-9)
    return BlockChain(dict(zip(numbers, x.tolist())), x[-4:].reshape(2, 2).tolist())


def extract_main_text(pages: DataFrame, chain: BlockChain | None = None, training_pages: int = 1200) -> DataFrame:
    """``page_id``, ``url``, ``text`` (main text, a line per block) and ``n_chars`` of each page.

    Character references are decoded, white space in a block becomes one space, and blocks follow in
    page order.  Pages without main text, null and empty ones have an empty text.  Without ``chain``,
    one is fitted on ``training_pages`` made-up pages of many layouts.
    """
    chain = chain or fit_chain(labelled_pages(training_pages))

    def extract(texts: list[bytes]) -> list[pa.Array]:
        found = ["\n".join(b.text for b in chain.main_blocks(page_blocks(t.decode()))) for t in texts]
        return [pa.array(found, pa.string()), pa.array([*map(len, found)], pa.int64())]

    rows = pages.select(pages["page_id"], pages["url"], F.coalesce(pages["html"], F.lit("")).alias("text"))
    return map_texts(rows, "text string, n_chars bigint", lambda: extract)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all web pages."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
