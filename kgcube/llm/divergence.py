"""Quality rules: texts whose characters or words are distributed unlike their language.

Each language gets a reference from the corpus itself: how often each class of
characters and each of its most common words occurs.  A text is set apart by the
Jensen-Shannon distance between its own histograms and the reference, after a few
fixed rules on length and repetition.  References are computed twice, the second
time without the texts that the first ones set apart, so junk does not shape them.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kgcube.llm.common import checkpointed, stored

COMMON_WORDS = 50
#: Texts with fewer words fail; a reference needs more words than this to judge any text.
LEAST_WORDS, LEAST_REFERENCE_WORDS = 50, 5_000
#: Largest distances (0 to 1) of a text from its language, beside what is allowed for short texts.
MOST_CHARACTER_DISTANCE, MOST_WORD_DISTANCE = 0.15, 0.25
#: Both allowances are squared distances, divided by the number of words.  One long odd word, such as an address,
#: moves the characters by about 3.  A sample from k classes is by chance about k / (8 ln 2) from its source.
ODD_WORD, CHANCE = 3.0, COMMON_WORDS / (8 * np.log(2))
WHITE_SPACE = r"[\x20\x09-\x0D]+"

SYMBOLS = b"#*$%&|<>"
#: Character classes; the last two are other ASCII characters and all characters beyond ASCII.
CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\v\f\r", b".,", b"\"'()-:;?!", SYMBOLS]
N_CLASSES = len(CLASSES) + 2


def _class_of_bytes() -> np.ndarray:
    """The class of each byte value; bytes that continue a character have the number after the last class."""
    classes = np.full(256, len(CLASSES))
    for i, members in enumerate(CLASSES):
        classes[list(members)] = i
    classes[0x80:0xC0], classes[0xC0:] = N_CLASSES, N_CLASSES - 1
    return classes


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """How many words lie in a run of ``window`` words that occurs twice or more."""
    runs = list(zip(*(words[i:] for i in range(window))))
    counts = Counter(runs)
    if len(counts) == len(runs):
        return 0
    covered = np.zeros(len(words), bool)
    starts = np.nonzero(np.fromiter((counts[run] > 1 for run in runs), bool, len(runs)))[0]
    for i in range(window):
        covered[starts + i] = True
    return int(covered.sum())


def repeated_lines(text: bytes) -> int:
    """How many lines with a word equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


FEATURES = pa.schema([("doc_id", pa.int64()), ("lang", pa.string()), *((name, pa.int64()) for name in (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), ("characters", pa.list_(pa.int64())), ("words", pa.list_(pa.int64()))])


def measure_texts(batches):
    """Counts and histograms of (doc_id, lang, text, common words) rows."""
    classes, symbols = _class_of_bytes(), CLASSES.index(SYMBOLS)
    common: dict[str, list[bytes]] = {}
    for batch in batches:
        rows = []
        for doc_id, lang, text, known in zip(*(batch.column(i) for i in range(4))):
            lang, text = lang.as_py(), text.as_py()
            if lang not in common:
                common[lang] = [w.encode() for w in known.as_py() or []]
            words = text.split()
            characters = np.bincount(classes, np.bincount(np.frombuffer(text, np.uint8), minlength=256), N_CLASSES + 1)[:N_CLASSES].astype(np.int64)
            counts = Counter(words)
            found = [counts[w] for w in common[lang]] + [0] * (COMMON_WORDS - len(common[lang]))
            rows.append((doc_id.as_py(), lang, len(words), int(characters.sum() - characters[3]), int(characters[symbols]),
                         repeated_lines(text), repeated_words(words), characters.tolist(), [*found, len(words) - sum(found)]))
        columns = zip(*rows) if rows else [[]] * len(FEATURES)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, FEATURES)], schema=FEATURES)


def common_words(docs: DataFrame) -> DataFrame:
    """``lang, known``: the most common words of each language, as written."""
    words = docs.select("lang", F.explode(F.split("text", WHITE_SPACE)).alias("word")).filter("word <> ''")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    counts = words.groupBy("lang", "word").agg(F.count("*").alias("n"))
    best = counts.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= COMMON_WORDS)
    return best.groupBy("lang").agg(F.array_sort(F.collect_list("word")).alias("known"))


def squared_distance(counts: Column, reference: Column) -> Column:
    """The squared Jensen-Shannon distance of two histograms: their divergence in bits, from 0 to 1.

    An empty histogram is at no distance from any other; that from a null one is null.
    """
    total = lambda h: F.aggregate(h, F.lit(0.0), lambda a, x: a + x)
    part = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
    shares = lambda h: F.transform(h, lambda x: F.try_divide(x, total(h)))
    halves = F.zip_with(shares(counts), shares(reference),
                        lambda p, q: (part(p, (p + q) / 2) + part(q, (p + q) / 2)) / 2)
    return F.when(counts.isNotNull() & reference.isNotNull(), F.greatest(total(halves), F.lit(0.0)))


def judge_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, five counts of each text, ``base_failed``, ``kept`` and the distances behind it.

    ``word_chars`` are the characters in words, ``n_symbols`` those of ``#*$%&|<>``,
    ``n_dup_lines`` the lines with a word that equal an earlier one, and ``n_repeat_words``
    the words in runs of three that occur twice or more.  A text fails the base rules
    with under 50 words or if over half of its words are repeated.  It is kept
    if it passes them and is not set apart from the texts of the same ``lang``.

    Words are runs without ASCII white space; a null text is empty.  Null counts as a
    language of its own.  A language with too few words for a reference
    sets no text apart, and its distances are null.  Each row is judged by itself, repeated ones too.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # Read back from files, the word lists have a known size, and Spark does not shuffle the texts to join them.
    known = stored(common_words(texts), "common-words")
    measured = checkpointed(texts.join(known, "lang", "left").select("doc_id", "lang", F.col("text").cast("binary").alias("text"), "known").mapInArrow(
        measure_texts, "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                       "characters array<long>, words array<long>")
        .withColumn("base_failed", F.expr(f"n_words < {LEAST_WORDS} OR 100 * n_repeat_words > 50 * n_words")))

    sums = lambda column, n: F.array(*(F.sum(F.get(column, F.lit(i))).cast("double") for i in range(n))).alias(f"all_{column}")
    reference = lambda rows: rows.groupBy("lang").agg(F.sum("n_words").alias("all"), sums("characters", N_CLASSES), sums("words", COMMON_WORDS + 1)).filter(
        F.col("all") >= LEAST_REFERENCE_WORDS)

    def with_distances(rows: DataFrame, references: DataFrame) -> DataFrame:
        return rows.join(references, "lang", "left").withColumns({
            "character_distance": F.sqrt(squared_distance(F.col("characters"), F.col("all_characters"))),
            "word_distance": F.sqrt(squared_distance(F.col("words"), F.col("all_words")))}).drop("all", "all_characters", "all_words")

    within = lambda distance, most, per_word: F.pow(distance, F.lit(2)) <= most ** 2 + F.try_divide(F.lit(per_word), F.col("n_words"))
    fits = (within("character_distance", MOST_CHARACTER_DISTANCE, ODD_WORD) & within("word_distance", MOST_WORD_DISTANCE, CHANCE))
    passed = measured.filter(~F.col("base_failed"))
    first = stored(reference(passed), "references")
    second = stored(reference(with_distances(passed, first).filter(fits)), "references")
    return with_distances(measured, second).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(fits, F.lit(True))).alias("kept"), "character_distance", "word_distance")
