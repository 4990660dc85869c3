"""Token alignment against a plain version that compares every pair of tokens."""

import os
from collections import Counter, defaultdict

import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from tessera.llm import alignment, bpe


def plain_tokens(text):
    """(id, start, end) of every token of both vocabularies, or nothing if bytes are lost."""
    folder, whole = os.environ["TOKENIZER_DIR"], (" " + text).encode()
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = bpe.byte_letters()
    a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for i in second.encode(text):
        piece = second.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
    if not text or any(b"".join(t for _, t in side) != whole for side in (a, b)):
        return [], []
    spans = []
    for side in (a, b):
        at, found = 0, []
        for i, token in side:
            found.append((i, at, at + len(token)))
            at += len(token)
        spans.append(found)
    return spans


def plain_groups(a, b):
    cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
    inside = lambda side, low, high: ",".join(str(i) for i, s, e in side if low <= s and e <= high)
    return ";".join(f"{inside(a, low, high)}|{inside(b, low, high)}" for low, high in zip([0, *cuts], cuts))


def test_alignment_equals_a_plain_version(docs, texts):
    odd = ["<s> a <0x41>\x00 b", "▁a b", "naïve façade—don't", "1𞤀's 𐐀𐐀", " " * 6000 + "x", "🙂🙂 　 ﬁ  "]
    rows = list(enumerate([t for t in texts if not t or len(t) < 3000] + odd))
    spans = {i: plain_tokens(t or "") for i, t in rows}
    links = {i: [(x, y) for x, s, e in a for y, s2, e2 in b if s < e2 and s2 < e] for i, (a, b) in spans.items()}
    counts = Counter(pair for found in links.values() for pair in set(found))
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    arrays = {r.row.doc_id: r for r in alignment.align_documents(docs(rows)).collect()}
    found = alignment.rate_links(docs(rows), lambda x: (x.groups(),), {"groups": pa.string()}).collect()
    assert len(found) == len(arrays) == len(rows)
    for r in found:
        (a, b), mine, whole = spans[r.row.doc_id], links[r.row.doc_id], arrays[r.row.doc_id]
        assert (whole.a_ids, whole.b_ids) == ([x[0] for x in a], [x[0] for x in b])
        assert (sum(whole.a_sizes), sum(whole.b_sizes), len(whole.a_sizes)) == (len(a), len(b), len(whole.b_sizes))
        assert sorted(whole.links) == sorted(x << 32 | y for x, y in mine)
        assert r.groups == plain_groups(a, b)
        assert (r.n_links, r.n_best, r.count_sum) == (
            len(mine), sum(counts[p] == best[p[0]] for p in mine), sum(counts[p] for p in mine))


def test_counts_reach_across_chunks(docs, monkeypatch):
    rows = [(None, "a b"), (1, "a b"), (1, "a b"), (2, None), (3, "a b a"), (4, "c")]
    rated = lambda table: alignment.rate_links(table, lambda x: (), {}).select("row.doc_id", "n_links", "n_best", "count_sum")
    want = sorted([(None, 2, 2, 8), (1, 2, 2, 8), (1, 2, 2, 8), (2, 0, 0, 0), (3, 3, 3, 12), (4, 1, 1, 1)], key=str)
    for links in (1, 10**6):
        monkeypatch.setattr(alignment, "CHUNK_LINKS", links)
        monkeypatch.setattr(alignment, "SLICE_ROWS", 1)
        assert sorted(map(tuple, rated(docs(rows)).collect()), key=str) == want
    assert rated(docs(rows).where("false")).isEmpty()


def test_known_words_are_not_aligned_again(monkeypatch):
    aligner, learned = alignment.load_aligner(None, None), []
    learn = alignment.TokenAligner.learn
    monkeypatch.setattr(alignment.TokenAligner, "learn", lambda self, words: learned.append(words) or learn(self, words))
    texts = ["one two one", None, "two  three ", "two one\n", "ﬁ two"]
    align = lambda: [[x.tolist() for x in found] for found in aligner.align(texts)]
    first = align()
    assert learned == [["one", "two", "two  three ", "one\n", "ﬁ"]]
    assert align() == first and len(learned) == 1
    # A worker that forgets its words aligns them anew, with the same result.
    monkeypatch.setattr(alignment, "MAX_TOKENS", 0)
    assert align() == align() == first and learned[1:] == learned[:1]
