"""Token counts of documents under a unigram vocabulary, without making the tokens.

The best segmentation of a prefix does not depend on what follows it. So the distinct words
are walked in order, as a depth-first walk of their trie: each word keeps the scores of the
prefix it shares with the word before and computes only what is new.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
MAX_WORDS = 500_000


@dataclass
class UnigramCounter:
    """Log probabilities of the pieces; ``known`` remembers counts of words seen before."""

    pieces: dict[str, float]
    fallback: float
    known: dict[str, int] = field(default_factory=dict)

    @staticmethod
    def load(path: str) -> UnigramCounter:
        """Read a ``sentencepiece`` model. Its pieces are ranked by frequency, and as merge
        models store only the rank, a piece's probability is taken from it by Zipf's law."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        usual = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        total = log(sum(1 / (r + 3) for r in range(len(usual))))
        pieces = {model.id_to_piece(i): -log(r + 3) - total for r, i in enumerate(usual)}
        return UnigramCounter(pieces, min(pieces.values()) - 10)

    def __getstate__(self) -> dict:
        return {"pieces": self.pieces, "fallback": self.fallback, "known": {}}

    def count(self, words: list[str]) -> dict[str, int]:
        """Tokens in the best segmentation of each word; equal scores go to fewer tokens.

        Where no piece ends, the last character is as many tokens as it has bytes.
        """
        get, longest = self.pieces.get, max(map(len, self.pieces))
        found, before = {}, ""
        best, tokens = [0.0], [0]
        for word in sorted(set(words)):
            text = MARK + word
            shared = len(os.path.commonprefix([before, text]))
            del best[shared + 1:], tokens[shared + 1:]
            for end in range(shared + 1, len(text) + 1):
                top, fewest = None, 0
                for start in range(max(0, end - longest), end):
                    score = get(text[start:end])
                    if score is not None:
                        score += best[start]
                        if top is None or score > top or score == top and tokens[start] < fewest:
                            top, fewest = score, tokens[start]
                if top is None:
                    fewest = len(text[end - 1].encode("utf-8", "replace"))
                    top, fewest = best[end - 1] + self.fallback * fewest, tokens[end - 1] + fewest - 1
                best.append(top)
                tokens.append(fewest + 1)
            found[word] = tokens[-1]
            before = text
        return found

    def count_texts(self, texts: list[str | None]) -> list[tuple[int, int]]:
        """Number of words and of tokens in each text."""
        split = [[w.decode("utf-8", "replace") for w in (t or "").encode("utf-8", "replace").split()] for t in texts]
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        fresh = {w for words in split for w in words if w not in self.known}
        self.known.update(self.count(list(fresh)))
        return [(len(words), sum(map(self.known.__getitem__, words))) for words in split]


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every document.

    Words are separated by ASCII white space. ``vocabulary`` is the path of the model file, by
    default ``piece_bpe_32k.model`` in the folder that the environment variable TOKENIZER_DIR
    names. Null and empty texts have no tokens; repeated rows are counted alike.
    """
    counter = UnigramCounter.load(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    shared = docs.sparkSession.sparkContext.broadcast(counter)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                found = np.array(shared.value.count_texts(part.column(1).to_pylist()), dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(found[:, 0]), pa.array(found[:, 1])], names=["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id"), F.col("text")).mapInArrow(count, f"doc_id {kind}, n_words long, n_tokens long")
