import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from lodgetext.llm.piece_bpe import PieceEncoder, decode_documents, encode_documents, piece_encoder
from lodgetext.llm.token_counts import count_tokens
from lodgetext.llm.tokenizers_io import TokenizerFile, read_tokenizer, token_counter

from .conftest import by_id

PARTS = [" ", "  ", "▁", "a", "th", "ing", "日", "本", "é", "́", "\n", "\t", "<s>", "</s>", "12", "😀", "\x00",
         "ß", "tion", "The", ".", "<|endoftext|>", "'s", " ", "\r\n"]


def made_up(count: int) -> list[str]:
    pick = random.Random(4)
    return ["".join(pick.choice(PARTS) for _ in range(pick.randint(0, 30))) for _ in range(count)]


def test_piece_encoder_equals_the_library():
    encoder = PieceEncoder(read_tokenizer("piece_bpe_32k.model"))
    for text in made_up(1500) + [" " * k for k in range(40)]:
        ids = encoder.encode(text)
        assert ids.tolist() == encoder.model.encode(text)
        assert encoder.decode(ids) == encoder.model.decode(ids.tolist())


def test_model_with_rules_of_its_own_is_refused():
    file = read_tokenizer("piece_bpe_32k.model")
    assert piece_encoder(file).model.encode("a  b") != piece_encoder(file).model.encode("a b")
    at = file.content.rindex(b"identity")
    keeps, removes = b"\x20\x00", b"\x20\x01"     # the flag that removes extra white space
    changed = file.content[:at] + file.content[at:].replace(keeps, removes, 1)
    assert changed != file.content
    with pytest.raises(ValueError, match="changes .* before encoding"):
        piece_encoder(TokenizerFile("changed.model", changed))


def test_documents_make_a_round_trip(odd_docs, no_docs, repeated_docs):
    file = read_tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=file.content)
    found = by_id(decode_documents(encode_documents(odd_docs, file), file))
    for r in odd_docs.collect():
        ids = library.encode(r["text"] or "")
        assert found[r["doc_id"]]["ids"] == [*ids, library.eos_id()] and found[r["doc_id"]]["text"] == library.decode(ids)
    assert encode_documents(no_docs, file).count() == 0 and encode_documents(repeated_docs, file).count() == 6


def test_counts_equal_the_library():
    file = read_tokenizer("byte_bpe_50k.json")
    count, library = token_counter(file), Tokenizer.from_str(file.content.decode())
    for text in made_up(1500):
        assert count(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_second_run_encodes_only_new_texts(spark, odd_docs, no_docs, repeated_docs, tmp_path):
    file, cache = read_tokenizer("byte_bpe_50k.json"), str(tmp_path / "counts")
    count = token_counter(file)
    first = by_id(count_tokens(odd_docs.where("doc_id < 100"), file, cache))
    stored = spark.read.parquet(cache).count()
    assert stored == len({r["digest"] for r in first.values()})
    both = by_id(count_tokens(odd_docs, file, cache))
    assert spark.read.parquet(cache).count() == len({r["digest"] for r in both.values()}) > stored
    for r in odd_docs.collect():
        text = r["text"] or ""
        assert (both[r["doc_id"]]["n_tokens"], both[r["doc_id"]]["n_bytes"]) == (count(text), len(text.encode()))
    assert count_tokens(no_docs, file, cache).count() == 0
    assert count_tokens(repeated_docs, file, cache).count() == 6
