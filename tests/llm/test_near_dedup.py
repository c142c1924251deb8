"""Near-duplicates among pages made from one template, against a comparison of all pairs.  All texts are made up."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import near_dedup
from skyledger.llm.textscan import find_words, slices


def template_pages(pages: int, own_words: int, edits: int, seed: int = 1) -> list[str]:
    """Pages that share 150 words; every third one is an edited copy of the page before it."""
    draw = np.random.RandomState(seed)
    shared, texts = [f"menu{k}" for k in range(150)], []
    for k in range(pages):
        words = [*shared, *(f"w{draw.randint(10**9)}" for _ in range(own_words))]
        if k % 3 == 2:
            words = texts[-1].split(" ")
            for place in draw.randint(len(words), size=edits):
                words[place] = f"e{draw.randint(10**9)}"
        texts.append(" ".join(words))
    return texts


def similar_pairs(texts: list[str], weights: np.ndarray) -> set[tuple[int, int]]:
    pairs = [(a, b) for b in range(len(texts)) for a in range(b)]
    first, second = (pa.array([texts[pair[side]] for pair in pairs]) for side in (0, 1))
    return {pair for pair, found in zip(pairs, near_dedup.weighted_jaccard(first, second, weights)) if found >= 0.8}


def test_similar_texts_share_a_rare_shingle():
    texts = template_pages(90, 50, 3) + template_pages(30, 15, 2, seed=2)
    draw = np.random.RandomState(3)
    weights = draw.uniform(0.8, 1, 2**near_dedup.SLOT_BITS).astype(np.float32)
    for counts in (np.ones(2**8, np.int32), draw.randint(1, 99, 2**near_dedup.RARITY_BITS).astype(np.int32)):
        prefixes: list[set[int]] = [set() for _ in texts]
        for row, _, data, offsets in slices(pa.array(texts)):
            for k, value in zip(*near_dedup.rare_prefixes(find_words(data, offsets), weights, counts, 0.8)):
                prefixes[row + k].add(int(value))
        expected = similar_pairs(texts, weights)
        assert len(expected) > 40 and all(prefixes[a] & prefixes[b] for a, b in expected)
        assert all(len(prefix) < 60 for prefix in prefixes)


@pytest.mark.parametrize("own_words", [50, 18])
def test_template_pages_are_grouped_as_by_all_pairs(spark, own_words):
    """With 18 words of their own, many pages are close to the limit and share common shingles in their prefixes."""
    texts = template_pages(240, own_words, 2)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs).collect()}
    expected = similar_pairs(texts, near_dedup.shingle_weights(docs))
    together = {pair for pair in expected if found[pair[0]] == found[pair[1]]}
    assert len(expected) >= 60 and len(together) >= 0.9 * len(expected)
    root = list(range(len(texts)))
    for a, b in sorted(expected):
        old, new = root[b], root[a]
        root = [new if r == old else r for r in root]
    assert all(root[doc] == root[group] for doc, group in found.items())
