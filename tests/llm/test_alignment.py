"""Aligned tokens against the tokenizers' own libraries and a comparison of every two tokens."""

import os
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tablefeed.llm import alignment, jobs


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")


def byte_alphabet():
    """The character that byte-level vocabularies write for each byte: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def plainly(text, tokenizers, alphabet=byte_alphabet()):
    """Ids, groups and links of one text, from the byte range of each token."""
    a, b = tokenizers
    if not text:
        return 0, 0, [], []
    encoded = a.encode(" " + text, add_special_tokens=False)
    left = [(i, bytes(alphabet[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens)]
    right = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
    whole = (" " + text).encode()
    if any(b"".join(t for _, t in side) != whole for side in (left, right)):
        return 0, 0, [], []
    spans = []
    for side in (left, right):
        at, found = 0, []
        for i, token in side:
            found.append((i, at, at := at + len(token)))
        spans.append(found)
    ends = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
    groups = [[[i for i, s, e in side if start <= s and e <= end] for side in spans] for start, end in zip([0, *ends], ends)]
    links = []
    for start, end in zip([0, *ends], ends):
        inside = [[t for t in side if start <= t[1] and t[2] <= end] for side in spans]
        links += [(x[0], y[0]) for x in inside[0] for y in inside[1] if x[1] < y[2] and y[1] < x[2]]
    return len(left), len(right), groups, links


TEXTS = [
    None,
    "",
    " ",
    "Hello world",
    "Hello world",
    "  two  spaces\n\n\tand a tab ",
    "naïve Größe 漢字かな 🙂🙂 \x00 ﬁ",
    "a sign ▁ of its own",
    "<|endoftext|> </s> <0x41>",
    "unbelievablyintertwinedwordsthatbothcutelsewhere " * 40,
    "1234567890.12345, 3.14159e-10",
]


def test_texts_against_every_pair_of_tokens(spark, tokenizers, monkeypatch):
    monkeypatch.setattr(alignment, "BUCKET_LINKS", 100)
    monkeypatch.setattr(alignment, "BLOCK_LINKS", 50)
    docs = spark.createDataFrame([(i, t, "kept", i) for i, t in enumerate(TEXTS)], "doc_id int, text string, groups string, n_a int").repartition(3)
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    want = [plainly(t, tokenizers) for t in TEXTS]
    assert any(len(a) > 1 and len(b) > 1 for _, _, groups, _ in want for a, b in groups)
    counts = Counter(p for *_, links in want for p in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    found = alignment.linked(docs, *paths).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(TEXTS)))
    for r in found:
        n_a, n_b, groups, links = want[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (n_a, n_b, len(groups), len(links)), TEXTS[r.doc_id]
        assert r.groups == ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert (r.count_sum, r.n_best) == (sum(counts[p] for p in links), sum(counts[p] == best[p[1]] for p in links))
    assert alignment.linked(docs.where("false"), *paths).collect() == []


def test_corpus_job(spark, data_root, tokenizers):
    rows = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text").collect()
    found = jobs.aligned_tokens(spark, f"{data_root}/odd")
    assert found.dtypes == [("doc_id", "bigint"), *((c, "bigint") for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")), ("groups_sha256", "string")]
    by_id = {r.doc_id: r for r in found.collect()}
    assert sorted(by_id) == sorted(r.doc_id for r in rows)
    for row in [r for r in rows if len(r.text or "") < 400]:
        n_a, n_b, groups, links = plainly(row.text, tokenizers)
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        r = by_id[row.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (n_a, n_b, len(groups), len(links))
        assert r.groups_sha256 == (sha256(text.encode()).hexdigest() if groups else "")
