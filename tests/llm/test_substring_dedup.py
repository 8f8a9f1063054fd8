import re

import pytest

from lodgetext.llm.substring_dedup import remove_repeated_passages

from .conftest import by_id


def brute_force(docs: dict, length: int) -> dict:
    """Words left in each document, from a dictionary of all windows."""
    texts = {i: re.findall(r"[^\x20\x09-\x0D]+", docs[i] or "") for i in sorted(docs)}
    first = {}
    for i, words in texts.items():
        for k in range(len(words) - length + 1):
            first.setdefault(tuple(words[k:k + length]), i)
    kept = {}
    for i, words in texts.items():
        covered = set()
        for k in range(len(words) - length + 1):
            if first[tuple(words[k:k + length])] < i:
                covered.update(range(k, k + length))
        kept[i] = (len(words), len(covered), " ".join(w for k, w in enumerate(words) if k not in covered))
    return kept


@pytest.mark.parametrize("length", [2, 7, 50])
def test_matches_a_dictionary_of_windows(odd_docs, length):
    wanted = brute_force({r["doc_id"]: r["text"] for r in odd_docs.collect()}, length)
    found = by_id(remove_repeated_passages(odd_docs, length=length))
    assert {i: (r["n_words"], r["n_removed"], r["kept"]) for i, r in found.items()} == wanted


def test_empty_and_repeated_rows(no_docs, repeated_docs):
    assert remove_repeated_passages(no_docs).count() == 0
    rows = remove_repeated_passages(repeated_docs, length=2).collect()
    assert len(rows) == 6 and all(r["n_removed"] == 0 for r in rows)
