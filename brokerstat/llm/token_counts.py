"""Token counts under a unigram vocabulary, shared over a trie of pre-tokens.

A pre-token's best segmentation maximises the sum of its pieces' scores.  The best score of a
prefix depends on the prefix alone, so pre-tokens are inserted in a trie whose nodes keep it: a
prefix shared by many words is scored once.  The node where a pre-token ends stores the number of
pieces, and a text's count is the sum over its pre-tokens.

Pre-tokens are the words between white space, each with a leading word mark.  Pieces come from a
vocabulary file ordered by frequency; a piece's score is the log-probability that Zipf's law gives
its rank.  A character outside the vocabulary costs one piece per UTF-8 byte.  Null and empty texts
have no tokens.
"""

from __future__ import annotations

import functools
import math
import os
from collections import deque

from pyspark.sql import DataFrame, SparkSession

from brokerstat.llm.corpus import corpus_table, per_text

VOCABULARY = "piece_bpe_32k.model"
WORD_MARK = "▁"
ZIPF_SHIFT = 2.7
BYTE_SCORE = -25.0       # score of one byte of an unknown character: below that of any piece
MEMORY_NODES = 800_000  # trie nodes a Python worker keeps before it starts afresh
LONGEST_SHARED = 200    # characters of a word that gets trie nodes; longer ones hardly share prefixes


class PrefixCounts(dict):
    """Number of pieces of each pre-token seen; new ones are walked into the trie."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.scores, self.longest = scores, max(map(len, scores), default=1)
        # Every ending of a piece, with the piece's score if it is one: no longer piece ends where none is found.
        self.endings = {piece[i:]: -math.inf for piece in scores for i in range(1, len(piece))} | scores
        self._start()

    def _start(self) -> None:
        self.clear()
        self.next: dict[tuple[int, str], int] = {}
        self.score, self.count = [0.0], [0]  # of each node: best score of its prefix, and its pieces

    def __missing__(self, word: str) -> int:
        if len(self.score) > MEMORY_NODES:
            self._start()
        if len(word) > LONGEST_SHARED:
            return self._alone(WORD_MARK + word)
        text, node, path = WORD_MARK + word, 0, [0]
        for letter in text:
            node = self.next.get((node, letter))
            if node is None:
                self._extend(text, path)
                break
            path.append(node)
        count = self[word] = self.count[path[-1]]
        return count

    def _alone(self, text: str) -> int:
        """The count of a long word: the same scores, of which only as many as a piece is long are kept."""
        scores, counts = deque([0.0], self.longest), deque([0], self.longest)
        for end in range(1, len(text) + 1):
            size = len(text[end - 1].encode())
            best, pieces = scores[-1] + BYTE_SCORE * size, counts[-1] + size
            first = end - len(scores)
            for start in range(first, end):
                score = self.scores.get(text[start:end])
                if score is not None and score + scores[start - first] > best:
                    best, pieces = score + scores[start - first], counts[start - first] + 1
            scores.append(best)
            counts.append(pieces)
        return counts[-1]

    def _extend(self, text: str, path: list[int]) -> None:
        """Nodes for the prefixes of ``text`` that have none, each scored from the nodes of its own prefixes."""
        endings, scores = self.endings, [self.score[node] for node in path]
        for end in range(len(path), len(text) + 1):
            letter, best, first = text[end - 1], -math.inf, end
            for start in range(end - 1, -1, -1):
                score = endings.get(text[start:end])
                if score is None:
                    break
                score += scores[start]
                if score >= best:
                    best, first = score, start
            size = 1 if letter < "\x80" else len(letter.encode())
            unknown = scores[-1] + BYTE_SCORE * size
            if best > unknown:
                pieces = self.count[path[first]] + 1
            else:
                best, pieces = unknown, self.count[path[-1]] + size
            self.next[path[-1], letter] = len(self.score)
            path.append(len(self.score))
            scores.append(best)
            self.score.append(best)
            self.count.append(pieces)


@functools.cache
def prefix_counts(path: str) -> PrefixCounts:
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = sum(1 / (rank + ZIPF_SHIFT) for rank in range(len(pieces)))
    # Single characters stand last in the file whatever their frequency; they keep their rank.
    return PrefixCounts({p: -math.log((rank + ZIPF_SHIFT) * total) for rank, p in enumerate(pieces)})


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per document: its pre-tokens and its tokens."""

    def count(text: str) -> tuple[int, int]:
        words = text.split()
        return len(words), sum(map(prefix_counts(vocabulary).__getitem__, words))

    counted = per_text(count, {"n_words": "bigint", "n_tokens": "bigint"})
    return docs.select("doc_id", counted("text").alias("c")).select("doc_id", "c.n_words", "c.n_tokens")


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return token_counts(corpus_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
