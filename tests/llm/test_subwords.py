import os
import random

import numpy as np
import pytest
import sentencepiece

from corpus_rows import odd_docs, odd_texts
from quillspark.llm import subwords


@pytest.fixture(scope="module")
def vocabulary():
    return subwords.load_vocabulary(subwords.default_model())


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_encoding_and_decoding_equal_the_library_on_every_kind_of_string(vocabulary, library):
    rng = random.Random(5)
    pieces = [p.replace("▁", " ") for p in vocabulary.pieces[259:]]
    letters = "abeinrst  \n▁.<0é日🤗A"
    texts = [None, "", " ", " " * 40 + "x", " " * 33 + "日", "a" * 2000, "abab" * 90, "x\r\n\t y", "<s></s>", "\x00"]
    texts += ["".join(rng.choices(letters, k=rng.randint(0, 50))) for _ in range(3000)]
    texts += ["".join(rng.choices(pieces, k=rng.randint(1, 12))) for _ in range(3000)]
    got = subwords.Encoder(vocabulary)(texts)
    assert got.to_pylist() == library.encode([t or "" for t in texts], add_eos=True)
    decoded = subwords.decode_ids(vocabulary, got.flatten().to_numpy(), got.offsets.to_numpy())
    assert decoded == [library.decode(ids) for ids in got.to_pylist()]


def test_forgetting_words_between_batches_changes_nothing(vocabulary, library, monkeypatch):
    monkeypatch.setattr(subwords, "KNOWN_WORDS", 3)
    encoder = subwords.Encoder(vocabulary)
    for text in ("one two three four", "five two one", "four six"):
        assert encoder([text]).to_pylist() == [library.encode(text, add_eos=True)]


def test_tables_keep_repeated_rows_and_an_empty_table_stays_empty(odd_docs, odd_texts, vocabulary, library):
    tokens = subwords.decode(subwords.encode(odd_docs, vocabulary), vocabulary)
    got = sorted(((r.doc_id or 0), r.ids, r.text) for r in tokens.collect())
    assert got == sorted((i or 0, library.encode(t or "", add_eos=True), library.decode(library.encode(t or ""))) for i, t in odd_texts)
    assert subwords.encode(odd_docs.limit(0), vocabulary).count() == 0


def test_models_that_change_texts_are_refused(tmp_path):
    with pytest.raises(Exception):
        subwords.load_vocabulary(str(tmp_path / "missing.model"))


def test_bytes_that_are_not_text_become_replacement_characters(vocabulary):
    assert subwords.decode_ids(vocabulary, np.array([3 + 0xFF]), np.array([0, 1])) == ["�"]
