"""Scoring texts by the probability of all their segmentations into subword pieces.

The pieces are those of an existing vocabulary.  Its file ranks pieces but holds
no probabilities, so these are learned from the corpus: ranks give the first
guess, and expected counts over all segmentations of the corpus's words refine
it.  A text's words are independent given the pieces, as none crosses a word's
start, so each different word is summed over its segmentations once (forward
recursion in log space).  Each word of the corpus is one more piece, which only
that word can use, with a probability from its count; pieces that start a word
give up the same mass.  The result is the marginal probability of the text.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from math import exp, log, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgcube.llm.common import checkpointed

END = "</s>"
WORD_START = "▁"
BYTES = [f"<0x{b:02X}>" for b in range(256)]
ROUNDS = 2
#: A word with at least this share of all training words is known to every task; there can be at most 2**17 of them.
FREQUENT = 2.0 ** -17
#: Longer words are summed one by one, the others in arrays of words of one length.
MOST_LETTERS = 64
#: Letters in one such array.
LETTERS_AT_ONCE = 1 << 15
#: Odd factors of the 64-bit hash that tells pieces apart.
HASH_FACTORS = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], np.uint64)
#: Different words that a task counts before it hands them on.
WORDS_IN_TASK = 800_000


def vocabulary_pieces(model_file: str) -> list[str]:
    """The pieces of a SentencePiece vocabulary that can occur inside one word, in order of rank, with bytes and the end."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ranked = sorted((-model.get_score(i), model.id_to_piece(i)) for i in range(len(model))
                    if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return [END, *BYTES, *(p for _, p in ranked if WORD_START not in p[1:])]


class Lattice:
    """Natural log probabilities of words under independent pieces."""

    def __init__(self, probabilities: dict[str, float]):
        spelling = {p: log(probabilities[p]) for p in BYTES}
        self._log = {p: log(x) for p, x in probabilities.items() if p != END and p not in spelling}
        self._longest = max(map(len, self._log))
        self.end = log(probabilities[END])
        self._spelled = lru_cache(1 << 12)(lambda character: sum(spelling[BYTES[b]] for b in character.encode()))
        hashes = np.zeros(len(self._log), np.uint64)
        for length in range(1, self._longest + 1):
            own = [i for i, p in enumerate(self._log) if len(p) == length]
            if own:
                letters = _letters([p for p in self._log if len(p) == length])
                for row in letters:
                    hashes[own] = _longer(hashes[own], row)
        order = np.argsort(hashes)
        self._hashes, self._pieces = hashes[order], np.array(list(self._log), object)[order]
        self._scores = np.append(np.array(list(self._log.values()))[order], -np.inf)
        self._seen = np.zeros(1 << 20, bool)
        self._seen[hashes >> np.uint64(44)] = True

    def words(self, words: list[bytes]) -> np.ndarray:
        """The marginal log probability of each word."""
        scores = np.empty(len(words))
        for own, texts in self._alike(words):
            scores[own] = self._forward(texts[0])[0][-1] if len(texts[0]) > MOST_LETTERS else self._forward_all(_letters(texts))[0][-1]
        return scores

    def expect_all(self, words: list[bytes], counts: list[int], uses: dict[str, float]) -> None:
        """Add each piece's expected uses in all words, each taken ``counts`` times, to ``uses``."""
        counts = np.array(counts, np.float64)
        for own, texts in self._alike(words):
            if len(texts[0]) > MOST_LETTERS:
                self.expect(words[own[0]], counts[own[0]], uses)
                continue
            letters = _letters(texts)
            forward, arcs, pieces = self._forward_all(letters)
            share, used = np.zeros_like(forward), np.zeros_like(arcs)
            share[-1] = counts[own]
            for end in range(len(letters), 0, -1):
                n = min(pieces.shape[1], end)
                before = forward[end - n:end][::-1]
                used[end - 1, 0] = share[end] * np.exp(arcs[end - 1, 0] + before[0] - forward[end])
                used[end - 1, 1:n + 1] = share[end] * np.exp(arcs[end - 1, 1:n + 1] + before - forward[end])
                share[end - n:end] += used[end - 1, 1:n + 1][::-1]
                share[end - 1] += used[end - 1, 0]
            of_pieces = np.bincount(pieces.ravel(), used[:, 1:].ravel(), len(self._pieces) + 1)[:-1]
            for piece in np.nonzero(of_pieces)[0]:
                uses[self._pieces[piece]] += float(of_pieces[piece])
            found, at = np.unique(letters, return_inverse=True)
            for letter, n in zip(found.tolist(), np.bincount(at.ravel(), used[:, 0].ravel()).tolist()):
                for b in chr(letter).encode():
                    uses[BYTES[b]] += n

    def _alike(self, words: list[bytes]) -> Iterator[tuple[list[int], list[str]]]:
        """Groups of words of one length, with their places in ``words``; long words come alone."""
        groups = defaultdict(list)
        for i, text in enumerate(map(self._text, words)):
            groups[len(text)].append((i, text))
        for length, group in groups.items():
            size = LETTERS_AT_ONCE // length if length <= MOST_LETTERS else 1
            for start in range(0, len(group), size):
                yield tuple(map(list, zip(*group[start:start + size])))

    def _forward_all(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``_forward`` for words of one length, one in each column of ``letters``.

        Returns the log probability of each beginning; for each end the scores of
        its last letter in bytes and of the pieces of 1, 2 and more letters that end
        there; and the numbers of those pieces.
        """
        length, n_words = letters.shape
        longest = min(self._longest, length)
        arcs = np.empty((length, longest + 1, n_words))
        pieces = np.full((length, longest, n_words), len(self._pieces), np.int32)
        found, at = np.unique(letters, return_inverse=True)
        arcs[:, 0] = np.array([self._spelled(chr(c)) for c in found.tolist()])[at.reshape(letters.shape)]
        hashes = np.zeros(letters.shape, np.uint64)
        for n in range(1, longest + 1):
            hashes = _longer(hashes[:length - n + 1], letters[n - 1:])
            start, word = np.nonzero(self._seen[hashes >> np.uint64(44)])
            wanted = hashes[start, word]
            piece = np.minimum(np.searchsorted(self._hashes, wanted), len(self._hashes) - 1)
            known = self._hashes[piece] == wanted
            pieces[start[known] + n - 1, n - 1, word[known]] = piece[known]
        arcs[:, 1:] = self._scores[pieces]
        forward = np.zeros((length + 1, n_words))
        for end in range(1, length + 1):
            n = min(longest, end)
            terms = arcs[end - 1, :n + 1].copy()
            terms[0] += forward[end - 1]
            terms[1:] += forward[end - n:end][::-1]
            top = terms.max(axis=0)
            forward[end] = top + np.log(np.exp(terms - top).sum(axis=0))
        return forward, arcs, pieces

    def word(self, word: bytes) -> float:
        """The marginal log probability of ``word``."""
        return self._forward(self._text(word))[0][-1]

    @staticmethod
    def _text(word: bytes) -> str:
        return WORD_START + word.decode("utf-8", "replace")

    def _forward(self, text: str) -> tuple[list[float], list[list[tuple[int, float, str | None]]]]:
        """The log probability of each beginning of ``text``, and the (start, log probability, piece) that end there.

        No piece stands for a character written in bytes.
        """
        score_of, longest, forward, arcs = self._log.get, self._longest, [0.0], []
        for end in range(1, len(text) + 1):
            here = [(start, score, piece) for start in range(max(0, end - longest), end)
                    if (score := score_of(piece := text[start:end])) is not None]
            here.append((end - 1, self._spelled(text[end - 1]), None))
            forward.append(_log_sum([forward[start] + score for start, score, _ in here]))
            arcs.append(here)
        return forward, arcs

    def expect(self, word: bytes, count: float, counts: dict[str, float]) -> None:
        """Add each piece's expected uses in ``count`` such words to ``counts``."""
        text = self._text(word)
        forward, arcs = self._forward(text)
        share = [0.0] * len(text) + [float(count)]
        for end in range(len(text), 0, -1):
            if not share[end]:
                continue
            for start, score, piece in arcs[end - 1]:
                uses = share[end] * exp(forward[start] + score - forward[end])
                share[start] += uses
                for p in [piece] if piece else [BYTES[b] for b in text[start].encode()]:
                    counts[p] += uses


def _letters(texts: list[str]) -> np.ndarray:
    """Code points of texts of one length, a text in each column."""
    return np.ascontiguousarray(np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").reshape(len(texts), -1).T)


def _longer(hashes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """The hashes of texts that one more letter follows."""
    return (hashes + letters + np.uint64(1)) * HASH_FACTORS[0] ^ (hashes >> np.uint64(29)) * HASH_FACTORS[1]


def _log_sum(terms: list[float]) -> float:
    top = max(terms)
    return top + log(sum([exp(t - top) for t in terms]))


def count_words(texts: DataFrame) -> DataFrame:
    """``word, count`` for every word of ``texts`` (text, held_out); held-out texts add nothing to the counts.

    Words are bytes in lower case between white space; repeats are added up in each task first.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text, held in zip(*batch.columns):
                found = text.as_py().lower().split()
                counts.update(dict.fromkeys(found, 0) if held.as_py() else found)
                if len(counts) > WORDS_IN_TASK:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "count"])

    return texts.select("text", "held_out").mapInArrow(counted, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


class SubwordModel:
    """Piece probabilities learned from word counts."""

    def __init__(self, words: DataFrame, documents: int, vocabulary_file: str):
        """``words`` has ``word, count``; ``documents`` says how many ends of text go with them."""
        pieces = vocabulary_pieces(vocabulary_file)
        weights = {p: 1 / (rank + 3) for rank, p in enumerate(pieces)}
        for _ in range(ROUNDS):
            self.probabilities = self._shares(weights)
            weights = {p: 0.1 for p in pieces}
            weights[END] += documents
            for row in self._expected(words).collect():
                weights[row.piece] += row.uses
        self.probabilities = self._shares(weights)

    @staticmethod
    def _shares(weights: dict[str, float]) -> dict[str, float]:
        whole = sum(weights.values())
        return {p: w / whole for p, w in weights.items()}

    def _expected(self, words: DataFrame) -> DataFrame:
        """``piece, uses``: at most one row for each piece of the vocabulary."""
        probabilities = self.probabilities

        def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lattice, counts = Lattice(probabilities), defaultdict(float)
            for batch in batches:
                lattice.expect_all(*(c.to_pylist() for c in batch.columns), counts)
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.float64())], names=["piece", "uses"])
        return words.select("word", "count").mapInArrow(expected, "piece string, uses double").groupBy("piece").agg(F.sum("uses").alias("uses"))


def score_words(words: DataFrame, probabilities: dict[str, float], tokens: int, kinds: int) -> DataFrame:
    """``word, count`` with each word's marginal natural log probability as ``score``.

    ``tokens`` and ``kinds`` count all and different training words.  A word is
    taken whole with probability ``count / (tokens + kinds)`` and spelled in
    pieces with ``kinds / (tokens + kinds)``: new words came up ``kinds`` times.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(probabilities)
        spell = log(kinds / (tokens + kinds)) if kinds else 0.0
        whole = log((1 - probabilities[END]) / max(tokens + kinds, 1))

        for batch in batches:
            counts = batch.column(1).to_numpy()
            with np.errstate(divide="ignore"):
                scores = np.logaddexp(spell + lattice.words(batch.column(0).to_pylist()), whole + np.log(counts))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=["word", "count", "score"])

    return words.select("word", "count").mapInArrow(scored, "word binary, count long, score double")


def score_texts(docs: DataFrame, held_out: Column, vocabulary_file: str) -> DataFrame:
    """Score every text by a model learned from the documents that are not held out.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``.  Tokens are a text's words in lower case and one end; ``n_known``
    counts those seen in training.  ``base_score`` is the log10 probability
    under single words with one added to each count, ``score`` that under the
    lattice of subwords and whole training words.  A null or empty text has only its end.  Repeated rows are
    learned from and scored each time; a null ``held_out`` counts as false.
    Other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    ends, words = texts.filter("NOT held_out").count(), checkpointed(count_words(texts))
    learned = words.filter("count > 0")
    size = learned.agg(F.sum("count").alias("tokens"), F.count("*").alias("kinds")).first()
    total, kinds = (size.tokens or 0) + ends, size.kinds + (ends > 0)
    model = SubwordModel(learned, ends, vocabulary_file).probabilities
    words = checkpointed(score_words(words, model, size.tokens or 0, size.kinds))
    base = lambda count: log10((count + 1) / (total + kinds + 1))
    frequent = {bytes(r.word): (base(r["count"]), r.score) for r in words.filter(F.col("count") >= max(1.0, FREQUENT * total)).collect()}
    base_end, score_end = base(ends), log(model[END])
    schema = pa.schema([("row", pa.int64()), ("word", pa.binary()), ("n", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()),
                        ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row of sums for each text, under a key that no word equals, and a row for each of its words that is not frequent."""
        rows: list[tuple] = []
        for batch in batches:
            for row, doc_id, held, text in zip(*batch.columns):
                row, known, base_score, score = row.as_py(), int(ends > 0), base_end, score_end
                counts = Counter(text.as_py().lower().split())
                for word, n in counts.items():
                    if (own := frequent.get(word)) is None:
                        rows.append((row, word, n, None, None, 0, 0, 0.0, 0.0))
                    else:
                        known, base_score, score = known + n, base_score + n * own[0], score + n * own[1]
                rows.append((row, b"\xff" + row.to_bytes(8), 0, doc_id.as_py(), held.as_py(), counts.total() + 1, known, base_score, score))
                if len(rows) > 50_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    parts = texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "text").mapInArrow(
        summed, "row long, word binary, n long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    own = F.log10((F.coalesce("count", F.lit(0)) + 1) / F.lit(float(total + kinds + 1)))
    words = words.withColumnRenamed("score", "word_score")
    return (parts.join(words, "word", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("count") > 0, F.col("n")).otherwise(0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), F.sum(F.col("base_score") + F.col("n") * own).alias("base_score"),
        (F.sum(F.col("score") + F.col("n") * F.coalesce("word_score", F.lit(0.0))) / log(10)).alias("score")).drop("row"))
