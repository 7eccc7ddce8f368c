"""Quality rules from what a public tokenizer makes of a text.

A vocabulary trained on ordinary prose cuts ordinary prose into few, varied pieces. Text in
capitals, decorated words, tables and stuttering show up as pieces that are too many per word,
too short or too monotonous. Each document is compared with the documents of its own language
(or script, where the language is unknown) and of about its own length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.common import TOKENIZER_DIR, WordCache, record_batches
from emporium.session import written

SYMBOLS = b"#*$%&|<>"
MEASURES = ("chars_per_token", "tokens_per_word", "token_entropy", "byte_share")
POINTS = [(2 * i + 1) / 30 for i in range(15)]  # evenly spread ranks that stand for a source
LEAST_TEXTS = 50  # distinct texts that a length class needs for a band of its own

_MEASURED = pa.schema([
    ("doc_id", pa.int64()), ("text_hash", pa.int64()), ("n_words", pa.int64()),
    ("word_chars", pa.int64()), ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()),
    ("n_repeat_words", pa.int64()), ("source", pa.string()), ("script", pa.string()),
    ("band", pa.string()), ("length_class", pa.int32()),
    *[(name, pa.float64()) for name in MEASURES]])
_MULTIPLIERS = (np.random.default_rng(8).integers(1, 2**63, 8).astype(np.uint64) << np.uint64(1)
                ) | np.uint64(1)


def _pieces(model_file: str) -> WordCache:
    """Word (UTF-8) -> its piece ids as packed 32-bit integers; freed with the task that made it."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return WordCache(lambda word: np.array(model.encode(word.decode()), "<u4").tobytes())


def _byte_pieces(model_file: str) -> np.ndarray:
    """Ids of the pieces that stand for single bytes."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return np.array([i for i in range(model.get_piece_size()) if model.is_byte(i)] or [-1])


def repeated_window_words(words: list[bytes], width: int = 8) -> int:
    """Words that lie in a ``width``-word window found at least twice in the list."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for k in range(width):
        windows += hashes[k:k + n] * _MULTIPLIERS[k]
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    marks = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.isin(windows, again))
    np.add.at(marks, starts, 1)
    np.add.at(marks, starts + width, -1)
    return int((np.cumsum(marks)[:-1] > 0).sum())


def repeated_lines(text: bytes) -> int:
    """Lines holding a word that equal an earlier line."""
    lines = text.split(b"\n")
    if len(set(lines)) == len(lines):
        return 0
    with_words = [line for line in lines if line.strip()]
    return len(with_words) - len(set(with_words))


def script_of(text: str) -> str:
    """A coarse script name for texts of unknown language."""
    if text.isascii():
        return "latin"
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    codes = codes[codes >= 0x41]
    blocks = {"latin": (codes < 0x370).sum(), "greek-cyrillic": ((codes >= 0x370) & (codes < 0x530)).sum(),
              "east-asian": ((codes >= 0x2E80) & (codes < 0xFB00)).sum()}
    blocks["other"] = len(codes) - sum(blocks.values())
    return max(blocks, key=blocks.get)


def _measure(model_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, byte_ids = _pieces(model_file), _byte_pieces(model_file)

        def rows():
            for batch in batches:
                for doc_id, text, lang, source, text_hash in zip(
                        *[c.to_pylist() for c in batch.columns]):
                    text = text or ""
                    data = text.encode("utf-8", "replace")
                    words = data.split()
                    joined = b"".join(words)
                    n, chars = len(words), len(joined.decode())
                    script = "script " + script_of(text)
                    base = (doc_id, text_hash, n, chars,
                            len(joined) - len(joined.translate(None, SYMBOLS)),
                            repeated_lines(data), repeated_window_words(words), source, script)
                    band = lang or script
                    ids = np.sort(np.frombuffer(b"".join(map(pieces.__getitem__, words)), "<u4"))
                    tokens = len(ids)
                    if not tokens:
                        yield *base, band, 0, None, None, None, None
                        continue
                    edges = np.flatnonzero(np.diff(ids, prepend=-1, append=-1))
                    share = np.diff(edges) / tokens
                    single = (np.searchsorted(ids, byte_ids, "right")
                              - np.searchsorted(ids, byte_ids, "left")).sum()
                    yield (*base, band, n.bit_length(), chars / tokens, tokens / n,
                           float(-(share * np.log2(share)).sum()), float(single) / tokens)

        yield from record_batches(rows(), _MEASURED)
    return run


def measure(docs: DataFrame, model_file: str) -> DataFrame:
    """One row per document with its word counts and tokenizer measures (one pass, no shuffle)."""
    lang = F.lower(F.trim("lang")) if "lang" in docs.columns else F.lit(None).cast("string")
    source = F.col("source") if "source" in docs.columns else F.lit(None)
    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), lang.alias("lang"),
                         source.cast("string").alias("source"),
                         F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    return narrow.mapInArrow(
        _measure(model_file),
        "doc_id long, text_hash long, n_words long, word_chars long, n_symbols long, "
        "n_dup_lines long, n_repeat_words long, source string, script string, band string, "
        "length_class int, "
        + ", ".join(f"{name} double" for name in MEASURES))


def judge(measured: DataFrame, width: float = 4.0, slack: float = 0.03) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents.

    A band reaches ``width`` robust standard deviations (at least the share ``slack`` of the
    median) from the median of a measure towards its bad side, per language or script and
    power-of-two length class, over all documents that pass the word rules. The deviation is
    taken from the good side of the median, where junk does not widen it. Each distinct text
    counts once and each source as much as any other. Where a class holds few texts, the band of
    the whole language counts, and that of the script where the language holds few. Too many
    pieces per word, too few characters per piece, an entropy too low or a byte share too high
    rejects a document.
    """
    base_failed = (F.col("n_words") < 20) | (
        100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measured = measured.withColumn("base_failed", base_failed)
    levels = [F.concat_ws("/", F.lit("class"), "band", "length_class"),
              F.concat_ws("/", F.lit("language"), "band"), F.concat_ws("/", F.lit("all"), "script")]
    texts = measured.where(~F.col("base_failed")).groupBy("text_hash", "source", "band", "script").agg(
        F.first("length_class").alias("length_class"), *[F.first(name).alias(name) for name in MEASURES])
    sources = texts.select("source", *MEASURES, F.explode(F.array(*levels)).alias("level")).groupBy(
        "level", "source").agg(F.count("*").alias("n"), *[
            F.percentile_approx(name, POINTS, 1000).alias(name) for name in MEASURES])
    points = sources.select("level", F.posexplode(F.arrays_zip(*MEASURES)).alias("at", "point"),
                            F.when(F.col("at") == 0, F.col("n")).alias("n"))
    # one row per language and power of two: a few hundred rows whatever the number of documents
    bands = points.groupBy("level").agg(F.sum("n").alias("n"), F.struct(*[
        F.percentile_approx(f"point.{name}", [0.25, 0.5, 0.75], 1000).alias(name)
        for name in MEASURES]).alias("q"))
    judged = measured
    for i, level in enumerate(levels):
        judged = judged.withColumn(f"level_{i}", level).join(
            F.broadcast(bands.toDF(f"level_{i}", f"n_{i}", f"q_{i}")), f"level_{i}", "left")
    enough = [F.when(F.col(f"n_{i}") >= LEAST_TEXTS, F.col(f"q_{i}")) for i in range(len(levels))]
    judged = judged.withColumn("q", F.coalesce(*enough, F.col(f"q_{len(levels) - 1}")))

    def beyond(name: str, side: int):
        q = F.col(f"q.{name}")
        good = q[1] - q[0] if side > 0 else q[2] - q[1]
        spread = F.greatest(width * good / 0.6745, slack * q[1])
        return F.coalesce(side * (F.col(name) - q[1]) > spread + 1e-9, F.lit(False))

    odd = (beyond("chars_per_token", -1) | beyond("tokens_per_word", 1)
           | beyond("token_entropy", -1) | beyond("byte_share", 1))
    return judged.withColumn("kept", ~F.col("base_failed") & ~odd).drop(
        "q", *[f"{c}_{i}" for c in ("level", "n", "q") for i in range(len(levels))])


def judged_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Measures and verdict per document, computed once and kept in the scratch folder.

    Null or empty texts have no words and fail. Repeated rows are judged alike. Further columns
    of ``docs`` play no part.
    """
    model_file = model_file or os.path.join(TOKENIZER_DIR, "piece_bpe_32k.model")
    return judge(written(measure(docs, model_file), "quality"))


def good_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text passes the rules."""
    bad = judged_documents(docs, model_file).where(~F.col("kept")).select(
        F.col("doc_id").alias("_bad_id"), F.col("text_hash").alias("_bad_hash")).distinct()
    return docs.join(bad, docs["doc_id"].cast("long").eqNullSafe(bad["_bad_id"]) & (
        F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == bad["_bad_hash"]), "left_anti")


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts, tokenizer measures and verdict for every document of ``folder``."""
    judged = judged_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "band", *MEASURES)
