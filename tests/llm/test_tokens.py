"""Encoding, counting and token files against the tokenizer libraries and brute force."""

import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from quire.llm import merge_dropout, token_counts, token_files


@pytest.fixture(scope="module")
def piece_model(tokenizer_dir):
    return f"{tokenizer_dir}/piece_bpe_32k.model"


def test_dropout_varies_the_pieces_and_keeps_the_text(docs, piece_model):
    run = lambda **k: {r.doc_id: r for r in merge_dropout.encode(docs, piece_model, **k).collect()}
    a, b, c = run(), run(seed=7), run()
    assert all(r.restored and r.n_pieces == len(r.pieces) for x in (a, b) for r in x.values())
    assert a == c
    long = [i for i, r in a.items() if r.n_pieces > 100]
    assert long and all(a[i].pieces != b[i].pieces for i in long)


def test_every_occurrence_of_a_word_has_its_own_draw(spark, piece_model):
    with open(piece_model, "rb") as f:
        data = f.read()
    codec = merge_dropout.Codec(data, 0.1, 1)
    met, whole = codec.whole[" garden"]
    found = [codec.encode("garden", document).tobytes() for document in range(4000)]
    # Skipped merges may still lead to the whole word by another way.
    assert 0.9**met < found.count(whole) / 4000 < 0.9 and len(set(found)) > 5
    lines = codec.encode("garden\n" + " garden" * 300).tobytes()
    assert len(lines) > len(whole) * 301 and lines.count(whole) > 50
    # Long words, whose cuts are not remembered, follow the same draws.
    codec.whole.clear()
    short, merge_dropout.SHORT = merge_dropout.SHORT, 0
    try:
        assert found == [codec.encode("garden", document).tobytes() for document in range(4000)]
    finally:
        merge_dropout.SHORT = short
    copies = spark.createDataFrame([(1, "the garden of words " * 20, n) for n in range(1, 5)], "doc_id long, text string, copy int")
    rows = merge_dropout.encode(copies, piece_model, copy=copies["copy"]).collect()
    assert len({tuple(r.pieces) for r in rows}) == 4 and all(r.restored for r in rows)


def test_short_words_are_cut_side_by_side_like_single_ones(texts, piece_model, monkeypatch):
    with open(piece_model, "rb") as f:
        data = f.read()
    # Made up for the test: line breaks, runs of spaces, space marks and signs that no piece has.
    texts = [t or "" for t in texts] + ["", " ", "\n", "  \n\n a ", "\u2581x \u2581\u2581 y", "\U0001f389\U0001f389 \u1401\u1402 end", "x" * 17 + " " + "y" * 15]
    numbers = list(range(-2, len(texts) - 2))
    for dropout in (0.0, 0.1, 0.6, 1.0):
        codec = merge_dropout.Codec(data, dropout, 1)
        ids, sizes = codec.encode_all(texts, numbers)
        assert [codec.decode(x) for x in np.split(ids, np.cumsum(sizes)[:-1])] == texts
        with monkeypatch.context() as m:
            m.setattr(merge_dropout, "SHORT", 0)
            alone = [codec.encode(t, n) for t, n in zip(texts, numbers)]
        assert sizes.tolist() == list(map(len, alone)) and ids.tolist() == np.concatenate(alone).tolist()
    codec = merge_dropout.Codec(data, 0.1, 1)
    codec.encode_all(["the garden of words"] * 50, list(range(50)))
    assert not codec.whole


def test_without_dropout_pieces_are_those_of_the_library(texts, piece_model):
    with open(piece_model, "rb") as f:
        data = f.read()
    codec, library = merge_dropout.Codec(data, 0.0, 1), sentencepiece.SentencePieceProcessor(model_proto=data)
    for text in texts:
        # The library reads a literal space mark as a space.
        if text and "▁" not in text:
            assert codec.encode(text).tolist() == library.encode(text)


def test_counts_match_a_search_without_the_trie(texts, piece_model):
    with open(piece_model, "rb") as f:
        counter = token_counts.Counter(f.read())

    def plain(word):
        text, best = "▁" + word, [(0.0, 0)]
        for end in range(1, len(text) + 1):
            size = len(text[end - 1].encode())
            ways = [(best[-1][0] + size * counter.byte, best[-1][1] - size)]
            ways += [(best[k][0] + counter.scores[text[k:end]], best[k][1] - 1) for k in range(end) if text[k:end] in counter.scores]
            best.append(max(ways))
        return -best[-1][1]

    some = [t for t in texts if t is not None and len(t) < 1000]
    for text, (words, pieces) in zip(some, counter.totals(some)):
        assert (words, pieces) == (len(text.split()), sum(map(plain, text.split())))


def test_token_files_round_trip(spark, docs, tokenizer_dir, tmp_path):
    path, folder = f"{tokenizer_dir}/byte_bpe_50k.json", str(tmp_path / "ids")
    manifest = token_files.write_tokens(docs, path, 2, folder)
    found = {r.doc_id: r for r in token_files.read_documents(manifest, folder).collect()}
    tokenizer, start = Tokenizer.from_file(path), 0
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        assert found[r.doc_id][1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    sizes = 0
    for r in manifest.collect():
        reader = token_files.SequenceReader(folder, r["name"])
        for k in range(reader.ids.num_record_batches):
            ids, mask = reader.sequences(k)
            assert not ids.flags.owndata and not mask.flags.owndata
            mask = np.unpackbits(mask, axis=1, bitorder="little")
            assert ids.shape == mask.shape and ids.shape[1] == token_files.SEQUENCE
            sizes += int(mask.sum())
    assert sizes == start
