"""Directly addressable codes and the token files made of them, on rows made up here."""

import random
import struct
from functools import lru_cache

import numpy as np
import pytest

from fxflow.llm.addressable import Codes, encode
from fxflow.llm.token_files import TokenFile, read_token_files, write_token_files
from fxflow.llm.tokens import word_encoder, word_vocabulary

END = 2


@pytest.mark.parametrize("top", [1, 200, 256, 70_000, 1 << 62])
def test_codes_give_any_number(top):
    rng = random.Random(top)
    for n in (0, 1, 511, 512, 513, 5000):
        numbers = [rng.choice([rng.randrange(top), rng.randrange(min(top, 300))]) for _ in range(n)]
        data = encode(np.array(numbers, dtype=np.uint64))
        codes = Codes(lambda at, size: data[at:at + size])
        assert len(codes) == n and codes.run(0, n).tolist() == numbers
        for _ in range(50 if n else 0):
            a, b = sorted(rng.choices(range(n + 1), k=2))
            assert codes.run(a, b).tolist() == numbers[a:b]
            place = rng.randrange(n)
            assert codes[place] == numbers[place]
        with pytest.raises(IndexError):
            codes[n]


@lru_cache
def _tokenizer():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(word_vocabulary())
    tokenizer.encode_special_tokens = True
    return tokenizer


def _whole(text: str) -> list[int]:
    return _tokenizer().encode(text, add_special_tokens=False).ids


def test_word_encoder_equals_tokenizer():
    rng, own = random.Random(1), word_encoder(word_vocabulary())
    parts = [*"ab 's \n\t\r éÉİΣ漢1,.!_-\x1c\x85\xa0　\x00̸́", "<|endoftext|>", "  ", "'LL", "Word", "$$$", "a<"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 20)))
        assert np.frombuffer(own.encode(text), "<u4").tolist() == _whole(text)


def test_files_hold_every_document_in_order(spark):
    rng, big = random.Random(5), 1 << 60
    texts = [" ".join(rng.choices(["red", "Blue,", "don't", "naïve", "漢字", "\x00"], k=rng.randrange(60))) for _ in range(60)]
    # Ids over 2^53 beside missing ones, repeated rows, empty and null texts, and a long one.
    rows = [(big + i, t, "x") for i, t in enumerate(texts)]
    rows += [(None, "no id", "x"), (None, "no id", "x"), (7, "", "x"), (7, None, "x"), (8, "long " * 5000, "x"), (-3, "least", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    manifest = write_token_files(docs, word_vocabulary(), END, max_tokens=300)
    assert manifest.count() > 3
    got = sorted(read_token_files(manifest).collect(), key=lambda r: r.start)
    want = sorted((d is not None, d or 0, len(_whole(t or "")) + 1, _whole(t or "") + [END]) for d, t, _ in rows)
    at = 0
    for row in got:
        assert row.start == at
        at += row.n_tokens
    assert [(r.doc_id is not None, r.doc_id or 0) for r in got] == [w[:2] for w in want]
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.n_tokens, list(struct.unpack(f"<{r.n_tokens}I", r.ids))) for r in got) == want
    # One document, and one token, straight from a file.
    first = manifest.orderBy("start").first()
    with TokenFile(first.file) as file:
        assert len(file) == first.documents and len(file.tokens) == first.tokens
        assert file.document(1).tolist() == [*struct.unpack(f"<{got[1].n_tokens}I", got[1].ids)]
        assert file.tokens[got[1].start] == file.document(1)[0]
    assert read_token_files(write_token_files(docs.limit(0), word_vocabulary(), END)).count() == 0

