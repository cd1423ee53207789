"""Token counts of documents under a unigram model of word pieces.

The most probable split of a word is found from left to right: the best score
of a prefix is the best over its last piece.  Words share prefixes, so the
distinct words of a block are put into a trie and each node is scored once.
The nodes of one depth are scored together, as NumPy arrays.  The counts at
the words' last nodes are then summed by document.  Very long words, such as
texts without spaces, have hardly a prefix in common and are scored one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_engine.llm.words import mixed, split_words, text_blocks

#: What stands for the space before a word.
SPACE = "▁"
_STEP = np.uint64(0x9E3779B97F4A7C15)
TRIE_BYTES = 8 << 20
#: Characters of the longest word that goes into the trie.
TRIE_DEPTH = 100


def piece_scores(model_path: str) -> dict[str, float]:
    """Log-probabilities of a SentencePiece vocabulary's pieces.

    The pieces are listed by falling frequency, so that their probability
    follows from their rank by Zipf's law.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    whole = np.log(np.sum(1 / np.arange(1, len(pieces) + 1)))
    return {p: float(-np.log(r + 1) - whole) for r, p in enumerate(pieces)}


class PieceTrie:
    """Best splits of words into pieces.

    A character that no piece covers counts as one token for each of its UTF-8
    bytes, each scored ``missing``.  Of equally probable splits the one with
    fewer tokens is taken.
    """

    def __init__(self, scores: dict[str, float]):
        self.missing = min(scores.values(), default=0.0) - 10
        self.longest = max(map(len, scores), default=1)
        self.pieces = scores
        keys = np.array([self._key(p) for p in scores], np.uint64)
        order = np.argsort(keys)
        self.scores = np.append(np.array(list(scores.values()))[order], -np.inf)
        self.keys = np.append(keys[order], np.uint64(2**64 - 1))
        self.slots = np.searchsorted(self.keys, np.arange(1 << 16, dtype=np.uint64) << np.uint64(48))
        self.depth = int(np.diff(np.append(self.slots, len(self.keys))).max())

    @staticmethod
    def _key(piece: str) -> int:
        h = 0
        for c in piece:
            h = (h * int(_STEP) + ord(c) + 1) % 2**64
        return int(mixed(np.array([h], np.uint64))[0])

    def _score(self, h: np.ndarray) -> np.ndarray:
        """Scores of substrings by hash; minus infinity for those that are no piece."""
        h = mixed(h)
        at = self.slots[h >> np.uint64(48)]
        out = np.full(len(h), -np.inf)
        left = np.arange(len(h))
        for _ in range(self.depth + 1):
            key = self.keys[at.clip(max=len(self.keys) - 1)]
            same = key == h[left]
            out[left[same]] = self.scores[at[same]]
            more = key < h[left]
            left, at = left[more], at[more] + 1
            if not len(left):
                break
        return out

    def count(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens and log-probability of each word, the space before it included."""
        short = np.fromiter((len(w) < TRIE_DEPTH for w in words), bool, len(words))
        tokens, score = np.zeros(len(words), np.int64), np.zeros(len(words))
        tokens[short], score[short] = self._shared([words[k] for k in np.flatnonzero(short)])
        for k in np.flatnonzero(~short):
            tokens[k], score[k] = self._alone(SPACE + words[k])
        return tokens, score

    def _alone(self, word: str) -> tuple[int, float]:
        """Tokens and log-probability of one word."""
        kept = self.longest + 1  # no piece reaches further back
        best, tokens = [0.0] * kept, [0] * kept
        for end, c in enumerate(word, 1):
            bytes_ = 1 + (c > "\x7f") + (c > "\u07ff") + (c > "\uffff")
            top, n = best[(end - 1) % kept] + self.missing * bytes_, tokens[(end - 1) % kept] + bytes_
            for start in range(end - 1, max(end - self.longest, 0) - 1, -1):
                own = self.pieces.get(word[start:end])
                if own is not None:
                    own, with_it = own + best[start % kept], tokens[start % kept] + 1
                    if own > top + 1e-9 or own > top - 1e-9 and with_it < n:
                        top, n = own, with_it
            best[end % kept], tokens[end % kept] = top, n
        return tokens[len(word) % kept], best[len(word) % kept]

    def _shared(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens and log-probability of many words, each common prefix scored once."""
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        codes = np.frombuffer((SPACE + SPACE.join(words)).encode("utf-32-le", "surrogatepass"), np.uint32) if words else np.empty(0, np.uint32)
        first = np.cumsum(sizes) - sizes
        tokens, score = np.zeros(len(words), np.int64), np.zeros(len(words))
        live, node = np.arange(len(words)), np.zeros(len(words), np.int64)  # a word's node at the last depth
        root = (np.zeros(1, np.uint64), np.zeros(1), np.zeros(1, np.int64), np.zeros(1, np.int64))
        levels, power = [root], [np.uint64(1)]  # hash, score, tokens and parent of each node, by depth
        depth = 0
        while len(live):
            code = codes[first[live] + depth].astype(np.uint64)
            pair, at, back = np.unique(node.astype(np.uint64) << np.uint64(32) | code, return_index=True, return_inverse=True)
            parent, code = node[at], code[at]
            h = levels[-1][0][parent] * _STEP + code + np.uint64(1)
            bytes_ = 1 + (code > 0x7F).astype(np.int64) + (code > 0x7FF) + (code > 0xFFFF)
            best = levels[-1][1][parent] + self.missing * bytes_
            n = levels[-1][2][parent] + bytes_
            up = parent
            power.append(power[-1] * _STEP)
            for size in range(1, min(depth + 1, self.longest) + 1):
                before = levels[-size]
                own = self._score(h - before[0][up] * power[size]) + before[1][up]
                with_it = before[2][up] + 1
                better = (own > best + 1e-9) | (own > best - 1e-9) & (with_it < n)
                best, n = np.where(better, own, best), np.where(better, with_it, n)
                up = before[3][up]
            levels.append((h, best, n, parent))
            if len(levels) > self.longest + 1:
                levels.pop(0)
                power = power[:self.longest + 1]
            depth += 1
            node = back.reshape(-1)
            ended = sizes[live] == depth
            tokens[live[ended]], score[live[ended]] = n[node[ended]], best[node[ended]]
            live, node = live[~ended], node[~ended]
        return tokens, score


def token_counts(docs: DataFrame, scores: dict[str, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of each whole text: ``doc_id``, ``n_words``, ``n_tokens``, ``log_prob``.

    Words are separated by ASCII white space.  Null and empty texts have no
    tokens; repeated rows are counted each; other columns are ignored; an empty
    table gives an empty result.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PieceTrie(scores)
        for rows, data, at in text_blocks(batches, block_bytes=TRIE_BYTES):
            words = split_words(data, at)
            _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
            held = data.tobytes()
            n, score = trie.count([held[a:b].decode() for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())])
            texts = words.text_of()
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(np.diff(words.bounds)),
                 pa.array(np.bincount(texts, n[which], rows.num_rows).astype(np.int64)),
                 pa.array(np.bincount(texts, score[which], rows.num_rows).astype(float))],
                ["doc_id", "n_words", "n_tokens", "log_prob"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(count, "doc_id long, n_words long, n_tokens long, log_prob double"))
