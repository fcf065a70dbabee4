import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rill.llm.bpe import BpeCodec, decode_texts, encode_texts, with_token_ids
from rill.llm.corpus import tokenizer_file

PATH = tokenizer_file("byte_bpe_50k.tiktoken")
SMALL = BpeCodec(PATH, piece_chars=24, first_window=8)
WHOLE = Tokenizer.from_file(os.path.join(os.path.dirname(PATH), "byte_bpe_50k.json"))
PARTS = st.sampled_from(["a", "the", "ing", " ", "   ", "\n", "'s", "'", "!!", "'re", "12", "é", "你好", "\U0001f600",
                         "<|endoftext|>", "<|endof", "x" * 40, " " * 30, "=" * 33, "ß́"])


@settings(max_examples=400, deadline=None)
@given(st.lists(PARTS, max_size=60).map("".join))
def test_joined_halves_equal_the_whole(text):
    ids = SMALL.encode(text)
    assert ids == WHOLE.encode(text, add_special_tokens=False).ids
    assert SMALL.decode(ids) == WHOLE.decode(ids, skip_special_tokens=False) == text


@pytest.mark.parametrize("unit", ["abcdefgh", "z", "你", "!'s", " \n"])
def test_long_text_without_a_split(unit):
    text = unit * 3_000
    assert SMALL.encode(text) == WHOLE.encode(text, add_special_tokens=False).ids


def test_odd_rows(odd_docs):
    texts = sorted((r["doc_id"], r["text"] or "") for r in odd_docs.collect())
    encoded = encode_texts(odd_docs, PATH)
    assert sorted(tuple(r) for r in decode_texts(encoded, PATH).collect()) == texts
    assert encode_texts(odd_docs.limit(0), PATH).count() == 0


def test_slices_change_nothing(odd_docs, monkeypatch):
    from rill.llm import corpus

    whole = with_token_ids(odd_docs, PATH).collect()
    monkeypatch.setattr(corpus, "SLICE_BYTES", 5)
    again = with_token_ids(odd_docs.coalesce(1), PATH)
    assert sorted(whole, key=repr) == sorted(again.collect(), key=repr)
    assert with_token_ids(again, PATH).columns == again.columns


def test_token_ids_are_decoded_again(odd_docs, monkeypatch):
    rows = with_token_ids(odd_docs, PATH).collect()
    assert len(rows) == 7 and all(r["decodes_to_text"] for r in rows)
    assert {r["doc_id"]: r["token_ids"] for r in rows} == {r["doc_id"]: r["token_ids"] for r in encode_texts(odd_docs, PATH).collect()}
    whole = SMALL._whole
    monkeypatch.setattr(SMALL, "_whole", lambda text: whole(text)[:-1])  # an encoder that loses a token
    assert not SMALL.encode_checked("the cat sat")[1]
