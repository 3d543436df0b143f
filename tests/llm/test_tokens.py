"""Token counts and packing against the tokenizer libraries themselves."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np

from hourglass.llm.packing import best_fit, pack_documents
from hourglass.llm.token_counts import count_tokens


def test_counts_equal_those_of_whole_texts(docs, no_docs, texts, tokenizers):
    import sentencepiece

    model = f"{tokenizers}/piece_bpe_32k.model"
    whole = sentencepiece.SentencePieceProcessor(model_file=model)
    found = {r.doc_id: r for r in count_tokens(docs, model).collect()}
    assert len(found) == len(texts)
    for i, text in texts.items():
        n = len(whole.encode(text or ""))
        assert (found[i].n_bytes, found[i].n_tokens, found[i].over_limit) == (len((text or "").encode()), n, n > 4096)
    assert count_tokens(no_docs, model).count() == 0


def test_packing_keeps_every_token_once(docs, no_docs, texts, tokenizers):
    from tokenizers import Tokenizer

    path = f"{tokenizers}/byte_bpe_50k.json"
    whole = Tokenizer.from_file(path)
    rows = pack_documents(docs, path).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in texts.items():
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        at = 0
        for k, r in enumerate(sorted(pieces[i], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (k, at)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], dtype="<u4").tobytes())
            assert k == 0 or r.length == 1024
            at += r.length
        assert at == len(ids)
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 1024
    assert pack_documents(no_docs, path).count() == 0


def test_best_fit_takes_the_tightest_bin():
    assert len(set(best_fit(np.array([6, 5, 4, 5]), 10).tolist())) == 2
