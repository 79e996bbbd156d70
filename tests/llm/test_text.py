"""Text operators against plain readings of what they compute, on rows that the tests build."""

import base64
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from tablefeed.llm import byte_bpe, packing, simhash, substring_dedup, token_counts
from tablefeed.llm.components import connected_components
from tablefeed.llm.sharding import interleaved_shards

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \t\n", "one", "é ü  漢字\x85 x", "a" * 5000, "it's 12 o'clock!\r\n  \n", "<|endoftext|>"]


def made_up(n, seed=0, vocabulary=400):
    r = random.Random(seed)
    return [" ".join(f"w{r.randrange(vocabulary)}" for _ in range(r.randrange(120))) for _ in range(n)]


def frame(spark, texts):
    """Documents with a column whose name an operator uses for its own."""
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, block string, n long")


@pytest.fixture(scope="module")
def texts():
    made = made_up(60)
    passage = " ".join(f"p{i}" for i in range(60))
    shared = [made[1] + " " + passage, passage + "\t" + made[2], passage * 2, made[3], made[3], made[3]]
    return ODD + made + shared + ["again and " * 60, " ".join(["long"] + made_up(40, 5))]


@pytest.mark.parametrize("window", [3, 35])
def test_repeated_windows_are_removed(spark, texts, window):
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    found = {r.row.doc_id: r for r in substring_dedup.remove_repeats(frame(spark, texts), window=window).collect()}
    assert len(found) == len(texts)
    for doc, w in enumerate(words):
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i : i + window])] > 1:
                gone.update(range(i, i + window))
        row = found[doc]
        assert (row.n_words, row.n_removed) == (len(w), len(gone))
        assert row.kept_text == " ".join(x for i, x in enumerate(w) if i not in gone)
        assert {i for s in row.removed for i in range(s.start, s.start + s.length)} == gone
        assert all(a.start + a.length < b.start for a, b in zip(row.removed, row.removed[1:]))


def test_byte_pairs_match_the_reference_encoder_and_decode_back(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    r = random.Random(2)
    parts = ["a", "b", " ", "  ", "\n", "é", "漢", "'s", " ", "\x1c", "12", "!", "the ", "ing", "ab" * 40]
    texts = texts + ["".join(r.choice(parts) for _ in range(12)) for _ in range(500)]
    back = byte_bpe.decode(byte_bpe.encode(frame(spark, texts), path), path).collect()
    assert len(back) == len(texts)
    for row in back:
        text = texts[row.doc_id] or ""
        assert row.ids == known.encode_ordinary(text)
        assert row.decoded == text.encode()


def test_longest_matches_are_counted(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        vocabulary = {base64.b64decode(line.split()[0]) for line in file}

    def greedy(word):
        n = 0
        while word:
            word = word[max(i for i in range(1, min(len(word), 200) + 1) if word[:i] in vocabulary) :]
            n += 1
        return n

    for row in token_counts.with_token_counts(frame(spark, texts), path).collect():
        assert row.n_tokens == sum(greedy(b" " + w.encode()) for w in (row.text or "").split())


def plain_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_reach_the_smallest_id(spark, texts):
    texts = texts + [t + " Ärger" for t in texts if t and len(t) > 300] + ["ONE", " one "]
    found = {r.doc_id: r for r in simhash.near_duplicates(frame(spark, texts)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        component = [min(component[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    for i, p in enumerate(prints):
        assert found[i].fingerprint % 2**64 == p
        assert found[i].component_id == component[i]


@pytest.mark.parametrize("radius", [1, 3, 5])
def test_bit_sliced_comparison_finds_every_link(radius):
    r = np.random.default_rng(radius)
    for n in (1, 2, 63, 64, 65, 300):
        prints = r.integers(0, 2**63, 5, dtype=np.uint64)[r.integers(0, 5, n)]
        for _ in range(4):
            prints ^= np.where(r.random(n) < 0.6, np.uint64(1) << r.integers(0, 64, n).astype(np.uint64), np.uint64(0))
        group = np.sort(r.integers(0, 3, n))
        prints = prints[np.lexsort((prints, group))]
        near = (np.bitwise_count(prints[:, None] ^ prints) <= radius) & (group[:, None] == group)
        least = np.arange(n)
        for _ in range(n):
            least = np.where(near, least, n).min(1)
        assert (simhash.join_groups(prints, group, radius) == least).all()


def test_large_groups_are_compared_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP", 8)
    prints = [(1 << i) | (1 << j) for i in range(12) for j in range(i)] + [(1 << 50) * 7, 2**62 - 1]
    links = simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 3)
    joined = {r.node for r in connected_components(links).collect()}
    assert joined == set(prints[:-2]) - {min(prints)}


def test_components_of_chains_stars_and_nothing(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(20, 60)] + [(5, 5), (300, 299), (299, 300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(101, 141), 100), **dict.fromkeys(range(20, 60), 7), 300: 299}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_shards_hold_the_mixture(spark):
    texts = ODD + made_up(600, 3)
    rows = interleaved_shards(frame(spark, texts), shards=16).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(16)}
    sizes = [len(v) for v in slots.values()]
    assert max(sizes) - min(sizes) <= 1 and all(v == list(range(len(v))) for v in slots.values())
    for source in {r.source for r in rows}:
        held = Counter(r.shard for r in rows if r.source == source)
        assert max(held.values()) - min(held[s] for s in range(16)) <= 2
    assert all(r.size == len((texts[r.doc_id] or "").encode()) + 1 for r in rows)


def test_packed_pieces_fill_sequences(spark, texts):
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    known.encode_special_tokens = True
    pieces = packing.packed(packing.token_pieces(frame(spark, texts), path, capacity=64), capacity=64).collect()
    for doc, text in enumerate(texts):
        ids = known.encode(text or "", add_special_tokens=False).ids + [2]
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.piece)
        assert [p.piece for p in own] == list(range(len(own))) and all(p.length == 64 for p in own[1:])
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == ids
        assert [p.start for p in own] == [sum(p.length for p in own[:i]) for i in range(len(own))]
    at = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == at[p.sequence_id]
        at[p.sequence_id] += p.length
    assert max(at.values()) <= 64 and len(at) <= -(-sum(at.values()) // 64) * 1.05 + 1


def test_exchanges_empty_a_bin():
    bins = [[6, 3], [5, 4], [2]]  # room for 1 each: 2 fits nowhere, but 3 and 4 make room for larger ones
    packing.empty_underfull(bins, 10)
    assert sum(map(sum, bins)) == 20 and [sum(b) for b in bins if b] == [10, 10]


def test_frequent_lengths_fill_bins():
    lengths = np.repeat([400, 350, 270], 1000)  # best fit pairs equal lengths, though one of each fills a bin
    bins, offsets = packing.pack_lengths(lengths, 1024)
    assert len(set(bins.tolist())) == 1000
    assert np.bincount(bins, lengths).max() <= 1024 and (offsets + lengths).max() <= 1024


def test_no_documents(spark):
    empty = frame(spark, ["x"]).where("false")
    tokens = os.environ["TOKENIZER_DIR"]
    assert substring_dedup.remove_repeats(empty).count() == 0
    assert byte_bpe.encode(empty, os.path.join(tokens, "byte_bpe_50k.tiktoken")).count() == 0
    assert simhash.near_duplicates(empty).count() == 0
    assert interleaved_shards(empty).count() == 0
    assert packing.packed(packing.token_pieces(empty, os.path.join(tokens, "byte_bpe_50k.tiktoken"))).count() == 0
    assert token_counts.with_token_counts(empty, os.path.join(tokens, "byte_bpe_50k.tiktoken")).count() == 0


def test_digests_name_the_kept_text(spark, texts, tmp_path):
    from tablefeed.llm import jobs

    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    digests = {r.doc_id: r for r in jobs.repeated_passages(spark, str(tmp_path)).collect()}
    assert digests[0].kept_sha256 == hashlib.sha256(b"").hexdigest()
    assert digests[3].kept_sha256 == hashlib.sha256(b"one").hexdigest()
