"""Token ids read back from files and from packed sequences, against plain encoding of made-up texts."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from glowcast.llm import tokens
from glowcast.llm.packing import K1, B, Index, Weights, packed
from glowcast.llm.token_frames import FrameReader, FrameWriter, read_frames, write_frames

TEXTS = [None, "", "Two  words.\n", "é ü 漢字 <|endoftext|>", "a b c " * 2000, "same text", "same text"]


def _plain(path, end):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, end], "<u4") for t in TEXTS]


def test_frames_round_trip(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    expected, start = [], 0
    for i, ids in enumerate(_plain(path, 0)):
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read_frames(write_frames(docs, path, end=0)).collect())) == expected
    assert read_frames(write_frames(docs.limit(0), path, end=0)).count() == 0


def test_every_id_is_packed_once(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    pieces = packed(docs, path, end=1, length=64).orderBy("doc_id", "start").collect()
    for i, ids in enumerate(_plain(path, 1)):
        done = 0
        for p in (p for p in pieces if p.doc_id == i):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (done, len(ids), zlib.crc32(ids[done : done + p.length].tobytes()))
            done += p.length
        assert done == len(ids)
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 64


def test_null_ids_repeated_rows_and_empty_tables(spark, tokenizer_dir):
    words, frames = (os.path.join(tokenizer_dir, f"{n}.json") for n in ("word_bpe_49k", "byte_bpe_50k"))
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, None), (3, None)], "doc_id long, text string")
    for rows in (packed(docs, words, end=1), read_frames(write_frames(docs, frames, end=0))):
        assert sorted((r.doc_id or 0, r.doc_tokens if "length" in rows.columns else r.n_tokens) for r in rows.collect()) == [(0, 3), (0, 3), (3, 1), (3, 1)]
    assert packed(docs.limit(0), words, end=1).count() == 0


def test_reads_single_documents(tmp_path):
    """Only the frames of wanted documents are unpacked, in any order."""
    path, rows = str(tmp_path / "ids"), [np.arange(n, dtype="<u4") for n in (0, 5, 70_000, 1)]
    writer = FrameWriter(pa.OSFile(path, "wb"))
    for i, ids in enumerate(rows):
        writer.add(i * 10, ids)
    writer.close()
    with pa.OSFile(path) as source:
        reader = FrameReader(source)
        found = [(i, ids.tolist()) for i, ids in reader.documents([3, 1, 2, 0])]
    assert found == [(i * 10, rows[i].tolist()) for i in (3, 1, 2, 0)]


def test_related_texts_far_apart_share_a_sequence(spark, tokenizer_dir):
    """Made-up texts: 1500 pairs share a few words, all texts share common ones, and ids keep partners apart."""
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    words = sorted(w for w in Tokenizer.from_file(path).get_vocab() if w.isascii() and w.isalpha() and w.islower() and len(w) > 4)
    draw = random.Random(3)
    common, topics = words[:12], [draw.sample(words[12:], 6) for _ in range(1500)]
    docs = spark.createDataFrame([(i, " ".join(common + topics[i % 1500])) for i in range(3000)], "doc_id long, text string")
    sequences = {}
    for p in packed(docs, path, end=1, length=256).collect():
        sequences.setdefault(p.doc_id, set()).add(p.sequence_id)
    assert sum(bool(sequences[i] & sequences[i + 1500]) for i in range(1500)) > 1350


def test_words_encoded_together_keep_their_ids(tokenizer_dir, monkeypatch):
    """Made-up words, some of which come apart in lower case, over several memories."""
    monkeypatch.setattr(tokens, "REMEMBERED", 20)
    texts = [f"The İx word{i} größe-{i} naïve can't Ǆx ﬁn {chr(0x4E00 + i)}字 éte {'ab' * (i % 9)} end" for i in range(60)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = os.path.join(tokenizer_dir, name)
        encoder, plain = tokens.Encoder(path), Tokenizer.from_file(path)
        for start in range(0, 60, 10):
            part = texts[start : start + 10]
            ids, first = encoder.encode(pa.array(part))
            assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:], strict=True)] == [plain.encode(t, add_special_tokens=False).ids for t in part]


def test_neighbours_in_bm25_order():
    """Scores and order against plain BM25, with made-up token ids and a few ties."""
    draw = np.random.default_rng(5)
    texts = [(draw.zipf(1.4, size=int(draw.integers(1, 60))) % 500).astype("<u4") for _ in range(90)]
    texts += [texts[3], texts[3], np.array([499], "<u4")]
    found = np.bincount(np.concatenate([np.unique(t) for t in texts]), minlength=500)
    mean = float(np.mean([len(t) for t in texts]))
    index = Index(texts, Weights(found, len(texts), mean))

    def plain(query, text):
        total = 0.0
        for term in set(query.tolist()):
            tf, df = text.tolist().count(term), int(found[term])
            total += np.log1p((len(texts) - df + 0.5) / (df + 0.5)) * tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(text) / mean))
        return total

    for seed in (0, 3, 40, 92):
        expected = np.array([plain(texts[seed], t) for t in texts])
        np.testing.assert_allclose(index.scores(texts[seed]), expected, rtol=1e-5)
        index.unused[seed] = False
        order = sorted(np.flatnonzero(index.unused), key=lambda i: (-round(expected[i], 5), i))
        lengths = np.cumsum([len(texts[i]) for i in order])
        for room in (0, 100, 900, 10**6):
            near = index.neighbours(texts[seed], room)
            count = min(int((lengths <= room).sum()) + 1, len(order))
            assert [round(expected[i], 4) for i in near] == [round(expected[i], 4) for i in order[:count]]
