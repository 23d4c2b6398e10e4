"""Token ids and token counts against the tokenizer's own library. The texts are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm import sequences, token_counts
from forecourt.llm.splitting import character_classes

PARTS = ["'s", "'", "'re", "'ll", "s", "t", " ", "  ", "\n", "\t", "\r\x1c", "\x85", "\xa0", "　", "a", "é", "ß", "中", "1", "²",
         "!", "...", "<|endoftext|>", "<|endo", "😀", "é", "\x00", "'ve", "'V", "՘", "token", "ization", " the"]


@pytest.fixture(scope="module")
def tokenizer_json() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def library(tokenizer_json):
    from tokenizers import Tokenizer
    return Tokenizer.from_str(tokenizer_json)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Random joins of parts that pieces may break at, runs longer than a chunk, and texts without characters."""
    rng = np.random.default_rng(8)
    mixed = ["".join(rng.choice(PARTS, rng.integers(0, 90))) for _ in range(3000)]
    return [None, "", *mixed, *("aaaaaaa" * k for k in range(30)), "abcab" * 500, " " * 3000, "\n\n a", "'", "x" * 3000, ""]


def test_token_counts_equal_the_library(tokenizer_json, library, texts):
    counter = token_counts.TokenCounter(tokenizer_json, character_classes(tokenizer_json))
    want = [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert list(counter.count(pa.array(texts))) == want


def test_counts_stay_when_the_machine_is_built_anew(tokenizer_json, library, monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_TRANSITIONS", 20)
    counter = token_counts.TokenCounter(tokenizer_json, character_classes(tokenizer_json))
    words = ["straightforwardness and", "unbelievably long-winded", "straightforwardness"]
    assert list(counter.count(pa.array(words))) == [len(library.encode(w).ids) for w in words]


def test_encoder_equals_the_library(tokenizer_json, library, texts):
    encoder = sequences.TextEncoder(tokenizer_json, character_classes(tokenizer_json), 2)
    want = library.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [list(ids) for ids in encoder.encode(pa.array(texts))] == [[*e.ids, 2] for e in want]


def test_encoder_keeps_many_pieces_in_little_memory(tokenizer_json, library, monkeypatch):
    monkeypatch.setattr(sequences, "KNOWN_BYTES", 200_000)
    encoder, asked = sequences.TextEncoder(tokenizer_json, character_classes(tokenizer_json), 2), []

    class Library:
        def encode_batch_fast(self, pieces, **options):
            asked.extend(pieces)
            return library.encode_batch_fast(pieces, **options)

    encoder.tokenizer = Library()
    text = " ".join(np.base_repr(7919 * i, 36).translate(str.maketrans("0123456789", "abcdefghij")) for i in range(3000))
    for more in ("", " unseen", " again", " x" * 3):
        assert list(encoder.encode(pa.array([text + more]))[0]) == [*library.encode(text + more).ids, 2]
    assert len(asked) == len(set(asked))
    monkeypatch.setattr(sequences, "KNOWN_BYTES", 100)  # everything is forgotten before each text
    assert list(encoder.encode(pa.array([text]))[0]) == [*library.encode(text).ids, 2]
    assert len(asked) > len(set(asked))


def test_character_classes_equal_the_tokenizers(tokenizer_json, library):
    classes = character_classes(tokenizer_json)
    points = np.r_[0:0x3000, 0xA000:0xD800, 0x1F000:0x1F100]
    for kind, known in enumerate("a1!"):
        cut = np.zeros(2 * len(points) + 1, bool)
        cut[[start for _, (start, _) in library.pre_tokenizer.pre_tokenize_str("".join(known + chr(p) for p in points))]] = True
        assert list(classes.of(points) == kind) == list(~cut[1::2])


def test_count_tokens_of_odd_and_empty_tables(spark, tokenizer_json, library):
    rows = [(1, None, 5), (2, "", 6), (3, "Grüße an alle", 7), (3, "Grüße an alle", 7), (4, "word " * 5000, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")
    got = sorted(map(tuple, token_counts.count_tokens(docs, tokenizer_json, limit=512).collect()))
    assert got == sorted((i, len((t or "").encode()), n := len(library.encode(t or "").ids), n > 512) for i, t, _ in rows)
    assert token_counts.count_tokens(docs.limit(0), tokenizer_json).count() == 0


def test_any_sequence_is_found_without_reading_those_before(spark, tokenizer_json, tmp_path, monkeypatch):
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(4000)], "doc_id long, text string").coalesce(1)
    folder = f"file://{tmp_path}/sequences"
    files = sequences.write_sequences(docs, folder, tokenizer_json, 2, length=8).orderBy("part").collect()
    file = max(files, key=lambda f: f.n_tokens)
    with pa.ipc.open_stream(pa.memory_map(f"{tmp_path}/sequences/{file.file}.arrow")) as reader:
        table = reader.read_all()
    assert len(table) > 2 * sequences.BATCH_SEQUENCES or len(files) > 1
    for number in {0, 1, len(table) // 2, len(table) - 1}:
        ids, mask = sequences.sequence(folder, file.file, number)
        assert list(ids) == table["input_ids"][number].as_py() and mask.to_pylist() == table["mask"][number].as_py()
