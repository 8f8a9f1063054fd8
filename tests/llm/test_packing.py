import random
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from lodgetext.llm.packing import pack_pieces, plan_packing, token_pieces
from lodgetext.llm.tokenizers_io import read_tokenizer


def check_places(places: list[tuple[int, int, int]], capacity: int) -> int:
    """Sequences are filled from 0 without gaps, and none over its capacity."""
    sequences = defaultdict(list)
    for sequence, offset, length in places:
        sequences[sequence].append((offset, length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


@pytest.mark.parametrize("kind", ["mixed", "large", "halves", "small", "one"])
def test_packs_tightly(spark, kind):
    pick = random.Random(3)
    lengths = {"mixed": [min(1000, int(pick.expovariate(1 / 200)) + 1) for _ in range(3000)],
               "large": [pick.randint(300, 700) for _ in range(2000)], "halves": [501] * 50,
               "small": [7] * 1000, "one": [1000]}[kind]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "n long, length long")
    rows = pack_pieces(pieces, 1000, "n").collect()
    assert sorted(r["n"] for r in rows) == list(range(len(lengths)))
    used = check_places([(r["sequence_id"], r["offset"], r["length"]) for r in rows], 1000)
    least = {"halves": 50, "large": 1000}.get(kind, -(-sum(lengths) // 1000))
    assert used <= least * 1.06 + 1


def test_plan_grows_with_lengths_not_rows():
    counts = sorted(Counter(random.Random(1).choices(range(1, 4097), k=20_000)).items(), reverse=True)
    few, many = plan_packing(counts, 4096), plan_packing([(s, 1000 * n) for s, n in counts], 4096)
    assert len(many.placed) < 5 * len(few.placed)


def test_pieces_are_the_librarys_ids(spark, odd_docs, no_docs, repeated_docs):
    file = read_tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_str(file.content.decode())
    pieces = defaultdict(dict)
    for r in token_pieces(odd_docs, file, 512, end_id=1).collect():
        assert len(r["ids"]) == 4 * r["length"] <= 2048 and r["start"] == 512 * r["piece"]
        pieces[r["id"]][r["piece"]] = bytes(r["ids"])
    for r in odd_docs.collect():
        joined = b"".join(pieces[r["doc_id"]][k] for k in range(len(pieces[r["doc_id"]])))
        ids = [int.from_bytes(joined[k:k + 4], "little") for k in range(0, len(joined), 4)]
        assert ids == library.encode(r["text"] or "", add_special_tokens=False).ids + [1]
    packed = token_pieces(no_docs, file, 512, end_id=1)
    assert pack_pieces(packed, 512, "id").count() == 0
    assert token_pieces(repeated_docs, file, 512, end_id=1).count() == 6
