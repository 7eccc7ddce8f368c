"""Document probabilities from a public subword vocabulary, tuned to a training corpus.

A word can be cut into vocabulary pieces in many ways; its probability is the sum over all of
them, found by a forward recursion in log space. Piece weights start from the scores that the
vocabulary ships with and are updated by how often the training documents use each piece. Words
seen in training also count as pieces of their own. Word counts are kept per language, and a
document's probability is the sum over the languages it may be written in.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.common import TOKENIZER_DIR
from emporium.session import written

END = b"\n"          # stands for the end of a document; no word holds a line feed
MARK = "\N{LOWER ONE EIGHTH BLOCK}"  # opens a word in the vocabulary
DISCOUNT = 0.6       # taken off every seen word's count and given to the subword lattice
PRIOR = 1000.0       # training pieces that the vocabulary's own scores are worth
BLOCK_BYTES = 16_000_000
_models: dict[str, object] = {}


def _model(file: str):
    import sentencepiece
    if file not in _models:
        _models[file] = sentencepiece.SentencePieceProcessor(model_file=file)
    return _models[file]


def score_weights(file: str) -> np.ndarray:
    """Piece probabilities by the vocabulary's own scores.

    A unigram vocabulary stores log probabilities. A merge vocabulary stores ranks, which turn
    into probabilities by Zipf's law.
    """
    model = _model(file)
    scores = np.array([model.get_score(i) for i in range(model.get_piece_size())])
    ranked = np.all(scores == np.round(scores))
    weights = 1 / (10 - scores) if ranked else np.exp(scores)
    weights[[i for i in range(len(scores)) if model.is_control(i) or model.is_unknown(i)]] = 0
    return weights / weights.sum()


class Lattice:
    """Log probability of a word, summed over all its segmentations."""

    def __init__(self, file: str, weights: np.ndarray):
        model = _model(file)
        logs = np.log(np.maximum(weights, 1e-300))
        self.byte = {}
        self.piece = {}
        for i in range(model.get_piece_size()):
            name = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte[int(name[3:5], 16)] = float(logs[i])
            elif weights[i] > 0:
                self.piece[name] = float(logs[i])
        self.longest = max(map(len, self.piece))

    def log_probability(self, word: str) -> float:
        text = MARK + word
        piece, longest, exp, log = self.piece.get, self.longest, math.exp, math.log
        unknown = {sign for sign in text if sign not in self.piece}  # spelt out in bytes
        forward = [0.0]
        for end in range(1, len(text) + 1):
            terms = [forward[start] + p for start in range(max(0, end - longest), end)
                     if (p := piece(text[start:end])) is not None]
            if unknown and text[end - 1] in unknown:
                terms.append(forward[end - 1] + sum(
                    self.byte.get(b, -20.0) for b in text[end - 1].encode("utf-8", "replace")))
            if len(terms) == 1:
                forward.append(terms[0])
                continue
            top = max(terms)
            forward.append(top + log(sum([exp(t - top) for t in terms])))
        return forward[-1]


def _tokens(text: str | None) -> list[bytes]:
    words = (text or "").encode("utf-8", "replace").lower().split()
    words.append(END)
    return words


def _count_block(languages: int):
    def run(table: pa.Table) -> pa.Table:
        """Training counts by language of every word in a block, also of words seen elsewhere."""
        seen: dict[bytes, None] = {}
        counts = [Counter() for _ in range(languages)]
        for text, language, held_out in zip(table["text"].to_pylist(),
                                            table["language"].to_pylist(),
                                            table["held_out"].to_pylist()):
            if held_out:
                seen.update(dict.fromkeys(_tokens(text)))
            else:
                counts[language].update(_tokens(text))
        for counter in counts:
            seen.update(dict.fromkeys(counter))
        block = table["block"][0].as_py() if len(table) else 0
        columns = {"word": pa.array(list(seen), pa.binary()),
                   "block": pa.array(np.full(len(seen), block, np.int32))}
        for i, counter in enumerate(counts):
            columns[f"c{i}"] = pa.array([counter.get(word, 0) for word in seen], pa.int64())
        return pa.table(columns)
    return run


def _piece_counts(file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(file)
        total = np.zeros(model.get_piece_size())
        for batch in batches:
            words = [w.decode("utf-8", "replace") for w in batch.column(0).to_pylist()]
            ids = model.encode(words, num_threads=1)
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            weights = np.repeat(batch.column(1).to_numpy(zero_copy_only=False), lengths)
            flat = np.fromiter((i for word in ids for i in word), np.int64, int(lengths.sum()))
            total += np.bincount(flat, weights, len(total))
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["piece", "n"])
    return run


def _with_lattice(file: str, weights: np.ndarray, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(file, weights)
        for batch in batches:
            logs = [lattice.log_probability(w.decode("utf-8", "replace")) if w != END else None
                    for w in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(logs, pa.float64())],
                                             schema=schema)
    return run


def _score_block(totals: dict, end_weight: float):
    names = [f"c{i}" for i in range(len(totals["n"]))]
    n, v = np.array(totals["n"], float), np.array(totals["v"], float)
    all_n, all_v = n.sum(), float(totals["all_v"])
    shares = np.log((np.array(totals["docs"], float) + 0.5) / (sum(totals["docs"]) + 0.5 * len(n)))

    def discounted(counts, size, kinds, lower):
        size = np.maximum(size, 1)
        seen = np.maximum(counts - DISCOUNT, 0) / size
        return seen + np.where(kinds > 0, DISCOUNT * kinds / size, 1) * lower

    def run(docs: pa.Table, words: pa.Table) -> pa.Table:
        index = {word: i for i, word in enumerate(words["word"].to_pylist())}
        counts = np.column_stack([words[name].to_numpy() for name in names]).astype(float)
        lattice = words["lattice"].to_numpy()
        lower = np.exp(np.where(np.isnan(lattice), math.log(end_weight), lattice))
        together = counts.sum(1)
        general = discounted(together, all_n, all_v, lower)
        logs = np.log(np.maximum(discounted(counts, n, v, general[:, None]), 1e-300))
        # words too long for a plain number keep their log probability
        tiny = (together == 0) & (lattice < -600)
        logs[tiny] = lattice[tiny, None]
        base = np.log10((together + 0.5) / (all_n + 0.5 * (all_v + 1)))
        known = together > 0
        rows = []
        for doc_id, text, held_out in zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist(),
                                          docs["held_out"].to_pylist()):
            tokens = _tokens(text)
            at = np.fromiter(map(index.__getitem__, tokens), np.int64, len(tokens))
            by_language = shares + logs[at].sum(0)
            top = by_language.max()
            score = (top + math.log(np.exp(by_language - top).sum())) / math.log(10)
            rows.append((doc_id, held_out, len(at), int(known[at].sum()), int(all_n),
                         float(base[at].sum()), score))
        return pa.table([pa.array(column) for column in zip(*rows)] if rows else [[]] * 7,
                        schema=_SCORED)
    return run


_SCORED = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()),
                     ("n_known", pa.int64()), ("train_tokens", pa.int64()),
                     ("base_score", pa.float64()), ("score", pa.float64())])


def score_documents(docs: DataFrame, held_out: Column, file: str | None = None) -> DataFrame:
    """Log10 probability of every document, learnt from the rows where ``held_out`` is false.

    Also returns the token counts and a plain smoothed word model's score. Null and empty texts
    are a single end token. Without training documents only the vocabulary's own scores count.
    Repeated rows and null ids keep a row each. ``lang`` is used if there is such a column;
    languages with under a hundredth of the documents share one set of counts.
    """
    file = file or os.path.join(TOKENIZER_DIR, "piece_bpe_32k.model")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("")) if "lang" in docs.columns else F.lit("")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       lang.alias("lang"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    sizes = rows.groupBy("lang").agg(
        F.sum(F.octet_length("text")).alias("bytes"), F.count("*").alias("docs"),
        F.count_if(~F.col("held_out")).alias("train"))
    total = sizes.agg(F.sum("bytes"), F.sum("docs"), F.sum("train")).first()
    # at most a hundred languages pass
    large = sizes.where(F.col("docs") * 100 >= (total[1] or 0)).orderBy("lang").collect()
    blocks = max(1, math.ceil((total[0] or 0) / BLOCK_BYTES))
    language = F.lit(len(large))
    for i, row in enumerate(large):
        language = F.when(F.col("lang") == row["lang"], i).otherwise(language)
    rows = rows.select("doc_id", "text", "held_out", language.alias("language"),
                       F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block"))

    n = len(large) + 1
    names = [f"c{i}" for i in range(n)]
    columns = ", ".join(f"{name} long" for name in names)
    counted = rows.groupBy("block").applyInArrow(
        _count_block(n), f"word binary, block int, {columns}")
    words = written(counted.groupBy("word").agg(
        *[F.sum(name).alias(name) for name in names], F.collect_list("block").alias("blocks")),
        "word-counts")
    together = sum((F.col(name) for name in names), F.lit(0))
    sums = words.agg(*[F.sum(name).alias(f"n_{name}") for name in names],
                     *[F.count_if(F.col(name) > 0).alias(f"v_{name}") for name in names],
                     F.count_if(together > 0).alias("all_v"),
                     F.max(F.when(F.col("word") == END, together)).alias("ends")).first()
    trained = {row["lang"]: row["train"] for row in large}
    totals = {"n": [sums[f"n_{name}"] or 0 for name in names],
              "v": [sums[f"v_{name}"] for name in names], "all_v": sums["all_v"],
              "docs": [*trained.values(), (total[2] or 0) - sum(trained.values())]}

    used = words.where((together > 0) & (F.col("word") != END)).select(
        "word", together.cast("double")).mapInArrow(_piece_counts(file), "piece long, n double")
    # one row per vocabulary entry at most
    pieces = used.groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
    weights = score_weights(file) * PRIOR
    weights[pieces["piece"].to_numpy(np.int64)] += pieces["n"].to_numpy()
    ends = (sums["ends"] or 0) + 1.0
    end_weight = ends / (ends + weights.sum())
    weights *= (1 - end_weight) / weights.sum()

    exploded = words.select("word", *names, "blocks")
    schema = pa.schema([("word", pa.binary()), *[(name, pa.int64()) for name in names],
                        ("blocks", pa.list_(pa.int32())), ("lattice", pa.float64())])
    priced = exploded.mapInArrow(_with_lattice(file, weights, schema),
                                 f"word binary, {columns}, blocks array<int>, lattice double")
    vocabulary = priced.select(F.explode("blocks").alias("block"), "word", *names, "lattice")
    return rows.groupBy("block").cogroup(vocabulary.groupBy("block")).applyInArrow(
        _score_block(totals, end_weight),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double")


def likelihood_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents of ``folder``, a fifth of which (by id) is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_documents(spark.read.parquet(f"{folder}/documents.parquet"), held_out)
