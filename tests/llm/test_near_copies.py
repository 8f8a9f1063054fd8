from collections import defaultdict

import pytest

from lodgetext.llm import near_copies
from lodgetext.llm.near_copies import find_near_copies, least_matches
from lodgetext.llm.staging import staged

from .conftest import by_id, words


def brute_force(docs: dict) -> dict:
    """Class and links of each document from all pairs."""
    sets = {}
    for i, text in docs.items():
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = defaultdict(set)
    for i in docs:
        for j in docs:
            both = sets[i] | sets[j]
            if i != j and ((docs[i] or "").lower() == (docs[j] or "").lower()
                           or both and len(sets[i] & sets[j]) / len(both) >= 0.8):
                links[i].add(j)
    label = {i: i for i in docs}
    for _ in docs:
        label = {i: min([label[i], *(label[j] for j in links[i])]) for i in docs}
    return {i: (label[i], len(links[i])) for i in docs}


def test_odd_texts_match_all_pairs(odd_docs):
    wanted = brute_force({r["doc_id"]: r["text"] for r in odd_docs.collect()})
    found = by_id(find_near_copies(odd_docs))
    assert {i: (r["class_id"], r["links"]) for i, r in found.items()} == wanted


def near_group(size: int) -> dict:
    """Texts that each differ from the next in a word; far ones are not similar."""
    base = words(1, 100).split()
    texts = {}
    for k in range(size):
        changed = list(base)
        changed[k // 4 % 99] = f"new{k}"
        changed[99 - k // 8 % 99] = f"other{k}"
        texts[k] = " ".join(changed)
    return texts


@pytest.mark.parametrize("block", [7, 16])
def test_large_group_is_compared_in_blocks(spark, monkeypatch, block):
    texts = near_group(60)
    monkeypatch.setattr(near_copies, "BLOCK", block)
    monkeypatch.setattr(near_copies, "BUCKET", block)
    found = by_id(find_near_copies(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    assert {i: (r["class_id"], r["links"]) for i, r in found.items()} == brute_force(texts)


def test_links_grow_with_the_group_and_not_its_square(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 16)
    base, links = words(1, 200), {}

    def counted(rows):
        rows = staged(rows)
        if "beyond" in rows.columns or "dst" in rows.columns:
            links[size] = links.get(size, 0) + rows.count()
        return rows
    monkeypatch.setattr(near_copies, "staged", counted)
    for size in (80, 160):
        texts = [(k, f"{base} new{k}") for k in range(size)]
        found = find_near_copies(spark.createDataFrame(texts, "doc_id long, text string")).collect()
        assert {(r["class_id"], r["links"]) for r in found} == {(0, size - 1)}
    assert links[160] <= 2.1 * links[80]


def test_empty_and_repeated_rows(no_docs, repeated_docs):
    assert find_near_copies(no_docs).count() == 0
    rows = find_near_copies(repeated_docs).collect()
    assert len(rows) == 6 and sorted(r["links"] for r in rows) == [0, 0, 0, 2, 2, 2]


def test_pruning_keeps_pairs_at_the_threshold():
    for n, least in least_matches(0.8, 1e-6, 150, 15):
        assert least < 0.8 * n
    assert least_matches(0.8, 1e-6, 150, 15)[-1][1] > 75
