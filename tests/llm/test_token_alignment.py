"""Token alignment, against a plain comparison of all byte ranges, with the libraries' own tokenizer files."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerline.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
LETTERS = {chr(c): b for b, c in zip([*range(33, 127), *range(161, 173), *range(174, 256)], [*range(33, 127), *range(161, 173), *range(174, 256)])}
LETTERS |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in LETTERS.values())}


def plain_tokens(text: str) -> list[list[tuple[int, bytes]]]:
    """Both tokenizers' ids and bytes, read from the vocabulary that describes them in letters."""
    a = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    encoded = a.encode(f" {text}", add_special_tokens=False)
    b = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    pieces = [(k, b.id_to_piece(k)) for k in b.encode(text)]
    return [[(k, bytes(LETTERS[c] for c in t)) for k, t in zip(encoded.ids, encoded.tokens)], [(k, bytes([int(p[3:5], 16)]) if b.is_byte(k) else p.replace("▁", " ").encode()) for k, p in pieces]]


def expected_rows(rows: list[tuple]) -> list[tuple]:
    found = []
    for doc, text in rows:
        a, b = plain_tokens(text) if text else ([], [])
        if not text or any(b"".join(t for _, t in side) != b" " + text.encode() for side in (a, b)):
            a, b = [], []
        spans = [[(k, sum(len(t) for _, t in side[:n]), sum(len(t) for _, t in side[: n + 1])) for n, (k, _) in enumerate(side)] for side in (a, b)]
        links = [(x, y) for x, s, e in spans[0] for y, t, f in spans[1] if s < f and t < e]
        cuts = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups = ["|".join(",".join(str(k) for k, _, e in side if low < e <= cut) for side in spans) for low, cut in zip([0, *cuts], cuts)]
        found.append((doc, len(a), len(b), groups, links))
    counts = Counter(pair for *_, links in found for pair in set(links))
    best: dict[int, int] = {}
    for (x, _), n in counts.items():
        best[x] = max(n, best.get(x, 0))
    return sorted(((doc, a, b, len(groups), ";".join(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links)) for doc, a, b, groups, links in found), key=str)


@pytest.mark.parametrize("batch,chunk", [(400_000, 20_000_000), (60, 150)])
def test_alignment_equals_plain_comparison(spark, monkeypatch, batch, chunk):
    monkeypatch.setattr(token_alignment, "BATCH_BYTES", batch)
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", chunk)
    rng = random.Random(1)
    parts = ["the ", "token", "isation", " été", "中文", "  ", "\n", "<s>", "<|endoftext|>", "\x00", "12", "𝔘", "'ll", "!?"]
    rows = [(k, "".join(rng.choice(parts) for _ in range(rng.randrange(1, 25)))) for k in range(60)]
    rows += [(100, None), (101, ""), (None, "the token"), (3, rows[3][1]), (102, "a▁b"), (103, " "), (104, "word " * 300)]
    df = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id bigint, text string, chunk int, links string")
    ranks, pieces = f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model"
    encoders = lambda: (token_alignment.byte_encoder(ranks), token_alignment.piece_encoder(pieces))
    got = token_alignment.aligned(df.repartition(3), encoders).collect()
    assert sorted(map(tuple, got), key=str) == expected_rows(rows)
    assert token_alignment.aligned(df.limit(0), encoders).collect() == []
